"""Remove long passages that occur earlier in the corpus.

Every string of ``length`` bytes is filed under one of the shorter strings in it,
the one with the smallest hash, so equal strings meet under the same one
wherever they are.  Stretches that are equal as a whole need no closer
look.  Stretches that differ are put together in blocks, whose suffixes are
sorted: extending intervals of the Burrows-Wheeler transform backwards, byte by
byte, finds common prefixes by increasing length and stops at ``length``.  Where
one short string has more stretches than a block holds, as with a line that many
documents share, their strings of ``length`` bytes are grouped one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.llm.near_copies import scrambled
from ablift.llm.storage import stored
from ablift.llm.tokens import text_slices
from ablift.sources.tables import read_table

ROW = ["doc_id", "_twin"]  # what tells the rows of documents apart, in the order of the corpus
KEY_BYTES = 32
PLACE_BITS = 26
STEP = 0x5851F42D4C957F2D
SLICE_BYTES = 1 << 20  # of text at once: the search needs a hundred times as much memory
BLOCK_BYTES = 256 << 10


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each value and the ``width - 1`` after it."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that are filed under the same place.

    ``data`` are the bytes of all documents and ``ends`` where each one ends.  Returns per
    run: document, start in ``data``, number of starts, hash of the key, hash of the whole stretch.
    """
    size = len(data) - length + 1
    if size <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    keys = scrambled(data.astype(np.uint64) + np.uint64(1))
    reach = 1
    while reach < KEY_BYTES:
        keys = scrambled(keys[:-reach] * np.uint64(3) + keys[reach:])
        reach *= 2
    low = np.uint64((1 << PLACE_BITS) - 1)
    filed = (least_ahead(keys & ~low | np.arange(len(keys), dtype=np.uint64), length - KEY_BYTES + 1) & low).astype(np.int64)
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    whole = document[:size] == document[length - 1:]
    fresh = whole.copy()
    fresh[1:] &= ~whole[:-1] | (filed[1:] != filed[:-1])
    start = np.flatnonzero(fresh)
    held = np.concatenate([[0], np.cumsum(whole)])
    many = held[np.append(start[1:], size)] - held[start]
    powers = np.cumprod(np.full(len(data), STEP, np.uint64))
    back = np.cumprod(np.full(len(data), pow(STEP, -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * (data.astype(np.uint64) + np.uint64(1)))])
    content = scrambled((sums[start + many + length - 1] - sums[start]) * back[start] + many.astype(np.uint64))
    return document[start], start, many, keys[filed[start]], content


def joined_ranges(owner: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge ranges of the same owner that touch; they come sorted by owner and start, and ends never fall."""
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + size[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], (start[last] + size[last] - start[first] if len(first) else first)


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of every string of ``length`` bytes that an earlier piece, or place, also has."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1] + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[ends - 1], inside[-1] = False, False
    text[inside] = np.frombuffer(b"".join(pieces), np.uint8) + np.int64(len(pieces) + 1)
    text[ends - 1] = np.arange(1, len(pieces) + 1)  # every piece ends with a sign of its own

    rank, reach, total = text, 1, len(text)
    while True:  # sort suffixes by twice as many signs each time
        key = rank * (total + 300) + np.append(rank[reach:], np.zeros(min(reach, total), np.int64)) if reach < total else rank
        order = np.argsort(key)
        rank = np.empty(total, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if rank[order[-1]] == total - 1:
            break
        reach *= 2

    # Suffixes i - 1 and i share n + 1 signs if they begin alike and what follows shares n.
    follow = rank[np.minimum(order + 1, total - 1)].astype(np.int32)
    apart = np.ones(total, bool)
    apart[1:] = text[order[1:]] != text[order[:-1]]
    alike = np.flatnonzero(~apart).astype(np.int32)
    above, below = follow[alike - 1], follow[alike]
    for _ in range(length - 1):
        borders = np.cumsum(apart, dtype=np.int32)
        parted = borders.take(below) != borders.take(above)
        if parted.any():
            apart[alike[parted]] = True
            alike, above, below = alike[~parted], above[~parted], below[~parted]
    group = np.cumsum(apart) - 1
    earliest = np.minimum.reduceat(order, np.flatnonzero(apart))
    later = np.sort(order[order > earliest[group]])
    piece = np.searchsorted(ends, later, side="right")
    return piece, later - (ends[piece] - sizes[piece] - 1)


def file_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of all documents; those that repeat within a slice of the scan are ``done``, as ranges to remove."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            batch = batch.take(pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in ROW]))
            ids = np.stack([batch.column(c).to_numpy() for c in ROW], axis=1)
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            for one in ([slice(None)] if ends[-1] < 1 << PLACE_BITS else [slice(i, i + 1) for i in range(len(texts))]):
                yield from found(ids[one], texts[one])

    def found(ids: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        if len(texts) == 1 and len(texts[0]) >= 1 << PLACE_BITS:  # a huge text goes in overlapping parts
            step = (1 << PLACE_BITS) // 2
            for at in range(0, len(texts[0]) - length + 1, step):
                yield from records(ids, [texts[0][at:at + step + length - 1]], at)
        else:
            yield from records(ids, texts, 0)

    def records(ids: np.ndarray, texts: list[bytes], offset: int) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum([len(t) for t in texts])
        document, start, many, key, content = stretches(np.frombuffer(b"".join(texts), np.uint8), ends, length)
        _, first = np.unique(scrambled(key) ^ content, return_index=True)
        later = np.ones(len(key), bool)
        later[first] = False
        own = offset + start - (np.concatenate([[0], ends])[document])
        gone = joined_ranges(document[later], own[later], many[later] + length - 1)
        column = lambda a, b, kind: pa.array(np.concatenate([a, b]).astype(kind))
        yield pa.RecordBatch.from_arrays([
            column(scrambled((gone[0] + gone[1]).astype(np.uint64)).view(np.int64), key[~later].view(np.int64), np.int64),
            column(np.zeros(len(gone[0])), content[~later].view(np.int64), np.int64), *(column(i[gone[0]], i[document[~later]], np.int64) for i in ids.T),
            column(gone[1], own[~later], np.int64), column(gone[2], many[~later] + length - 1, np.int64), pa.array(np.arange(len(gone[0]) + (~later).sum()) < len(gone[0])),
        ], names=["key", "content", *ROW, "start", "size", "done"])

    return docs.mapInArrow(look, "key long, content long, doc_id long, _twin long, start long, size long, done boolean")


def compare_stretches(stretches: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Ranges to remove from stretches that share a key but differ."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for doc_id, twin, text, parts in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text", "parts")), strict=True):
                data = (text or "").encode()
                yield pa.RecordBatch.from_arrays([pa.array([p["key"] for p in parts], pa.int64()), pa.array([doc_id] * len(parts), pa.int64()), pa.array([twin] * len(parts), pa.int64()), pa.array([p["start"] for p in parts], pa.int64()),
                                                  pa.array([data[p["start"]:p["start"] + p["size"]] for p in parts], pa.binary())], names=["key", *ROW, "start", "piece"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("key").to_numpy()
            sizes = np.cumsum(pc.binary_length(batch.column("piece")).to_numpy().astype(np.int64))
            at, done = 0, 0
            for border in np.flatnonzero(np.diff(keys, prepend=waiting[-1].column("key")[-1].as_py() if waiting else keys[:1])):
                held = sum(b.column("piece").nbytes for b in waiting)
                if held + (sizes[border - 1] if border else 0) - done >= BLOCK_BYTES:  # blocks end between keys
                    yield from repeated([*waiting, batch.slice(at, border - at)])
                    waiting, at, done = [], border, sizes[border - 1] if border else 0
            waiting.append(batch.slice(at))
        yield from repeated(waiting)

    def repeated(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in (*ROW, "start")]) if batches else None
        if table is not None and table.num_rows > 1:
            piece, place = repeated_starts(table["piece"].to_pylist(), length)
            owner, start, size = joined_ranges(piece, place, np.full(len(piece), length))
            yield pa.RecordBatch.from_arrays([*(pa.array(table[c].to_numpy()[owner]) for c in ROW), pa.array(table["start"].to_numpy()[owner] + start), pa.array(size)], names=[*ROW, "start", "size"])

    parts = stretches.groupBy(*ROW).agg(F.collect_list(F.struct("key", "start", "size")).alias("parts"))
    return (
        docs.join(parts, ROW).select(*ROW, "text", "parts").mapInArrow(cut, "key long, doc_id long, _twin long, start long, piece binary")
        .repartition("key").sortWithinPartitions("key").mapInArrow(search, "doc_id long, _twin long, start long, size long")
    )


def compare_strings(stretches: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The same ranges as ``compare_stretches``, found without gathering the stretches of a key.

    The earliest place of each string is an aggregate; all other places are to go.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for doc_id, twin, text, parts in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text", "parts")), strict=True):
                data = (text or "").encode()
                for first in range(0, len(parts), 1000):
                    starts = [at for p in parts[first:first + 1000] for at in range(p["start"], p["start"] + p["size"] - length + 1)]
                    yield pa.RecordBatch.from_arrays([pa.array([hashlib.blake2b(data[at:at + length], digest_size=16).digest() for at in starts], pa.binary()),
                                                      pa.array([doc_id] * len(starts), pa.int64()), pa.array([twin] * len(starts), pa.int64()), pa.array(starts, pa.int64())], names=["string", *ROW, "start"])

    parts = stretches.groupBy(*ROW).agg(F.collect_list(F.struct("start", "size")).alias("parts"))
    strings = stored(docs.join(parts, ROW).select(*ROW, "text", "parts").mapInArrow(spell, "string binary, doc_id long, _twin long, start long"), "strings")
    earliest = strings.groupBy("string").agg(F.min(F.struct(*ROW, "start")).alias("place")).select("place.*")
    later = strings.select(*ROW, "start").join(earliest, [*ROW, "start"], "left_anti")
    run = F.col("start") - F.row_number().over(Window.partitionBy(*ROW).orderBy("start"))
    return later.withColumn("run", run).groupBy(*ROW, "run").agg(F.min("start").alias("start"), (F.count("*") - 1 + length).alias("size")).drop("run")


def tell_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_twin``, which counts the rows that share an id from 0."""
    shared = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    single = F.lit(0).cast("long")
    if shared.isEmpty():
        return docs.withColumn("_twin", single)
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns))
    twins = stored(docs.join(shared, "doc_id", "left_semi").withColumn("_twin", F.row_number().over(order).cast("long") - 1), "twins")
    return docs.join(shared, "doc_id", "left_anti").withColumn("_twin", single).unionByName(twins)


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``ranges`` (start and size in UTF-8 bytes, overlapping) to remove from each document.

    A range covers strings of ``length`` bytes that also start earlier: in a document with
    a smaller id, or further up in the same one.  Nothing matches across documents.
    Null texts are empty.  Rows without an id are left out; rows that share one are
    documents of their own, so of a row given twice one keeps its text.  Columns
    named ``ranges`` or ``_twin`` are replaced.
    """
    docs = docs.drop("ranges", "_twin")
    columns, whole = docs.columns, tell_apart(docs.where("doc_id IS NOT NULL"))
    docs = whole.select(*ROW, "text")
    same_key = Window.partitionBy("key", "done").orderBy("content", *ROW, "start")
    every = same_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filed = (
        file_stretches(docs, length)
        .withColumn("again", F.col("done") | F.coalesce(F.lag("content").over(same_key) == F.col("content"), F.lit(False)))
        .withColumn("differs", F.first("content").over(every) != F.last("content").over(every))
        .where("again OR differs")
    )
    filed = stored(filed.select("key", *ROW, "start", "size", "again"), "stretches")
    apart = filed.where("NOT again")
    crowded = stored(apart.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > BLOCK_BYTES).select("key"), "crowded-keys")
    ranges = filed.where("again").select(*ROW, "start", "size")
    ranges = ranges.union(compare_stretches(apart.join(crowded, "key", "left_anti"), docs, length))
    if not crowded.isEmpty():
        ranges = ranges.union(compare_strings(apart.join(crowded, "key", "left_semi"), docs, length))
    listed = ranges.groupBy(*ROW).agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    return whole.join(listed, ROW, "left").select(*columns, "ranges")


def without_ranges(text: str | None, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many runs."""
    data = (text or "").encode()
    if not ranges:
        return data, 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, np.minimum([r["start"] for r in ranges], len(data)), 1)
    np.add.at(change, np.minimum([r["start"] + r["size"] for r in ranges], len(data)), -1)
    gone = np.cumsum(change)[:-1] > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with texts without repeated passages; characters that lose a byte go as a whole."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")  # whatever they are called
    packed = docs.select("doc_id", "text", others)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True)
            left = pa.array([without_ranges(*r)[0].decode(errors="ignore") for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([left, batch.column("others")], names=["text", "others"])

    cleaned = repeated_ranges(packed, length).mapInArrow(clean, packed.select("text", "others").schema)
    return cleaned.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in passages of 100 bytes seen earlier, and a checksum of the rest."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [without_ranges(*r) for r in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in ([len(k) + n for k, n, _ in rows], [n for _, n, _ in rows], [s for *_, s in rows])),
                pa.array([hashlib.sha256(k).hexdigest() for k, *_ in rows], pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_ranges(read_table(spark, folder, "documents").select("doc_id", "text")).mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
