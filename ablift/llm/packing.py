"""Pack tokenized documents into sequences of bounded length.

Best-fit decreasing runs over the histogram of lengths, which has at most as
many rows as a sequence has tokens: it plans slots for runs of equally long
pieces at once.  Each piece then takes the slot planned for its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.llm.storage import stored
from ablift.llm.tokens import encoder, text_slices, tokenizer_file
from ablift.sources.tables import read_table

RANKED_TOKENS = 1 << 22  # sorted at once to rank the pieces of one length


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, which ends with ``end_id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, starts = encoder(tokenizer).encode(batch.column("text"), end_id)
            sizes = np.diff(starts)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            borders = np.append(starts[row] + start, len(ids)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                pa.ListArray.from_arrays(pa.array(borders), pa.array(ids.astype(np.int32))),
            ], names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids array<int>")


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of every length, longest first.

    Returns (length, first rank, rank after the last, first sequence, offset):
    the pieces of these ranks go to consecutive sequences at one offset.
    """
    plan, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, how many)
    free: list[int] = []

    def leave(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, many = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
                taken = min(many, total - rank)
                plan.append((length, rank, rank + taken, first, capacity - left))
                leave(left - length, first, taken)
                leave(left, first + taken, many - taken)
                rank += taken
            else:  # new sequences, each filled with pieces of this length
                layers = capacity // length
                many, rest = divmod(total - rank, layers)
                for n, layers in ((many, layers), (1, rest)):
                    for layer in range(layers if n else 0):
                        plan.append((length, rank, rank + n, opened, layer * length))
                        rank += n
                    if n and layers:
                        leave(capacity - layers * length, opened, n)
                        opened += n
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Give every piece of every document its sequence and its offset there.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids`` (the tokens), ``sequence_id`` and ``offset``.  A null or empty
    text is a piece with the end id alone; repeated rows are packed once each.
    The plan's size depends on ``capacity`` only, so it is broadcast.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(plan_best_fit(counts, capacity), np.int64).reshape(-1, 5)
    slots = spark.createDataFrame(
        pa.table(list(plan.T), names=["_length", "_from", "_to", "_sequence", "_offset"]))

    # A common length is ranked in parts, each counting on from those before it.
    shares = spark.createDataFrame([(n, 1 + n * count // RANKED_TOKENS) for n, count in counts.items()], "_of long, _parts long")
    salted = pieces.join(F.broadcast(shares), F.col("length") == F.col("_of")).withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), "_parts"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = salted.groupBy("length", "_salt").count().select(
        "length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids")
    rank = F.col("_before") + F.col("_place")
    return (
        salted.withColumn("_place", F.row_number().over(own) - 1)
        .join(parts, ["length", "_salt"])
        .join(F.broadcast(slots), (F.col("length") == F.col("_length")) & (rank >= F.col("_from")) & (rank < F.col("_to")))
        .select("doc_id", "piece", "start", "length", "ids",
                (F.col("_sequence") + rank - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset"))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with ``ids_crc32``, a checksum, in place of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            view, at = memoryview(ids.flatten().to_numpy().tobytes()), (ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()) * 4
            sums = [zlib.crc32(view[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            place = batch.schema.get_field_index("ids")
            yield batch.set_column(place, "ids_crc32", pa.array(sums, pa.int64()))

    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    kinds = {c: "ids_crc32 long" if c == "ids" else f"{c} {kind}" for c, kind in packed.dtypes}
    return packed.mapInArrow(digest, ", ".join(kinds.values()))
