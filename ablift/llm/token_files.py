"""Binary files of token ids: compressed with a range coder, or flat.

A compressed file holds whole documents in the order of their ids::

    magic | header length | header | blocks | documents

The header (JSON) gives the number of documents, ids and blocks.  Each block has
its checksum and size in front and can be decoded alone.  Documents are listed
at the end: ids, then their numbers of tokens.

A flat file is nothing but little-endian 16-bit ids with an end id after each
document; documents run on from file to file.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.llm.coder import IDS, decode_blocks, encode_blocks
from ablift.llm.storage import make_folder, new_folder, read_bytes, stored, write_bytes
from ablift.llm.tokens import encoder, text_slices, tokenizer_file
from ablift.sources.tables import read_table

MAGIC = b"TOKENS02"
BLOCK_IDS = 2048


def pack_file(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """Parts of a compressed file.  Blocks differ in length by one id at most."""
    if len(ids) and ids.max() >= IDS:
        raise ValueError(f"token ids must be below {IDS}")
    lanes = max(1, -(-len(ids) // BLOCK_IDS))
    length = -(-len(ids) // lanes)
    ends = np.arange(1, lanes + 1) * len(ids) // lanes
    starts = np.concatenate([[0], ends[:-1]])
    rows = np.minimum(starts[:, None] + np.arange(length), ends[:, None] - 1)  # a shorter block repeats its last id
    blocks = encode_blocks(ids[rows]) if length else []
    heads = [struct.pack("<III", zlib.crc32(ids[a:b].astype("<u2").tobytes()), b - a, len(block)) for a, b, block in zip(starts, ends, blocks, strict=False)]
    header = json.dumps({"documents": len(doc_ids), "ids": len(ids), "blocks": len(blocks), "length": int(length)}).encode()
    return [MAGIC, struct.pack("<I", len(header)), header, *[x for pair in zip(heads, blocks, strict=True) for x in pair],
            doc_ids.astype("<i8").tobytes(), sizes.astype("<i8").tobytes()]


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of tokens and all ids; a damaged block is an error."""
    if data[:8] != MAGIC:
        raise ValueError("not a file of compressed token ids")
    at = 12 + struct.unpack_from("<I", data, 8)[0]
    header = json.loads(data[12:at])
    blocks, sums, counts = [], [], []
    for _ in range(header["blocks"]):
        checksum, count, size = struct.unpack_from("<III", data, at)
        blocks.append(data[at + 12:at + 12 + size])
        sums.append(checksum)
        counts.append(count)
        at += 12 + size
    rows = decode_blocks(blocks, header["length"]) if blocks else []
    parts = [row[:n] for row, n in zip(rows, counts, strict=True)]
    for number, (part, checksum) in enumerate(zip(parts, sums, strict=True)):
        if zlib.crc32(part.astype("<u2").tobytes()) != checksum:
            raise ValueError(f"block {number} is damaged")
    documents = np.frombuffer(data, "<i8", 2 * header["documents"], at).reshape(2, -1)
    return documents[0], documents[1], np.concatenate([np.zeros(0, np.uint16), *parts])


def ordered(docs: DataFrame) -> DataFrame:
    """Documents in ascending order of their ids, over partitions and within them."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write every document's ids, then ``end_id``, to compressed files in ``folder``.

    Returns the list of files: ``path``, ``first_id`` and ``last_id`` of its documents
    and ``n_tokens``.  A task that is run again writes files of its own, so only
    files in this list count.  Null texts are empty; rows without an id are left out.
    """
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(text_slices(batches)):
            ids, starts = encoder(tokenizer).encode(batch.column("text"), end_id)
            doc_ids = batch.column("doc_id").to_numpy()
            path = f"{folder}/{doc_ids[0]}-{number}-{uuid.uuid4().hex}.tokens"
            write_bytes(path, *pack_file(doc_ids, np.diff(starts), ids))
            yield pa.RecordBatch.from_pylist([{"path": path, "first_id": int(doc_ids[0]), "last_id": int(doc_ids[-1]), "n_tokens": len(ids), "number": number}])

    return stored(ordered(docs).mapInArrow(write, "path string, first_id long, last_id long, n_tokens long, number long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    before = Window.orderBy("first_id", "last_id", "number").rowsBetween(Window.unboundedPreceding, -1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, sizes, ids = unpack_file(read_bytes(row["path"]))
                ends, view = np.cumsum(sizes), memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(view[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_flat_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ids as flat 16-bit files, one per task, and list them.

    Columns ``path``, ``first_id`` (of the first document), ``number`` (among the files of its task) and ``bytes``.
    """
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(text_slices(batches)):
            ids, _ = encoder(tokenizer, marks=False).encode(batch.column("text"), end_id)
            path = f"{folder}/{uuid.uuid4().hex}.u16"
            write_bytes(path, ids.astype("<u2").tobytes())
            first = batch.column("doc_id")[0].as_py()
            yield pa.RecordBatch.from_pylist([{"path": path, "first_id": first, "number": number, "bytes": 2 * len(ids)}])

    return stored(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(write, "path string, first_id long, number long, bytes long"), "flat-files")


def scan_flat_files(files: DataFrame, end_id: int, block_bytes: int = 4 << 20) -> DataFrame:
    """Count the tokens of every document in flat files by searching for the end id.

    ``files`` has ``path`` and ``bytes``.  Files are searched in blocks, each in a
    task of its own.  A block knows the documents that end in it, but not how much of
    the first one lies in earlier blocks: that is summed up from one row per
    block.  Returns ``path``, ``document`` (its number in the file, from 0),
    ``start`` (tokens of the file before it) and ``n_tokens``, the end id included.
    Tokens after the last end id are a document without end (``ended`` is false).
    """
    blocks = files.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(block_bytes))).alias("at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(read_bytes(row["path"], row["at"], min(block_bytes, row["bytes"] - row["at"])), "<u2")
                ends = np.flatnonzero(ids == end_id) + 1 + row["at"] // 2
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "at": row["at"], "until": row["at"] // 2 + len(ids), "final": row["at"] + block_bytes >= row["bytes"], "ends": ends.tolist()}],
                                                 schema=pa.schema([("path", pa.string()), ("at", pa.int64()), ("until", pa.int64()), ("final", pa.bool_()), ("ends", pa.list_(pa.int64()))]))

    found = stored(blocks.repartition("path", "at").mapInArrow(search, "path string, at long, until long, final boolean, ends array<long>"), "ends")
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "at", F.size("ends").alias("many"), F.get("ends", F.size("ends") - 1).alias("last"))
    carried = summary.select("path", "at", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open"))
    tail = F.col("final") & (F.coalesce(F.get("ends", F.size("ends") - 1), F.col("open")) < F.col("until"))
    stops = F.when(tail, F.concat("ends", F.array("until"))).otherwise(F.col("ends"))
    return (
        found.join(carried, ["path", "at"])
        .select("path", "documents", "open", tail.alias("tail"), stops.alias("stops"))
        .select("path", "documents", "tail", "stops", F.concat(F.array("open"), "stops").alias("starts"), F.posexplode("stops").alias("place", "stop"))
        .select("path", (F.col("documents") + F.col("place")).alias("document"), F.get("starts", F.col("place")).alias("start"),
                (F.col("stop") - F.get("starts", F.col("place"))).alias("n_tokens"), (~(F.col("tail") & (F.col("place") == F.size("stops") - 1))).alias("ended"))
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Compress the ids of all documents to files and read them back."""
    files = write_token_files(read_table(spark, folder, "documents"), new_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), 0)
    return read_token_files(files)


def flat_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens by its end id."""
    files = write_flat_files(read_table(spark, folder, "documents"), new_folder(spark, "flat"), tokenizer_file("byte_bpe_50k.json"), 50256)
    return scan_flat_files(files, 50256)
