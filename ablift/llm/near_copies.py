"""Group texts that are nearly the same, by signatures of their word shingles.

A signature imagines every shingle of a text sending arrivals at a rate equal to its
weight; each register keeps the shingle that arrives first.  Two texts agree in
a register with their Jaccard similarity under these weights, which are all equal
unless repeated shingles are to count for more.  Arrivals later than all
registers' first ones are never drawn.  Texts that agree in a whole band of
registers are compared by their shingles, under the same weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.llm.components import connected_components
from ablift.llm.storage import stored
from ablift.llm.tokens import text_slices
from ablift.sources.tables import read_table

BANDS, ROWS = 20, 7
REGISTERS = BANDS * ROWS
CENTRES = 6
HASH_BITS = 42
SQUARE = 4096


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of lower-case words: their text's row, hash and count, in that order.

    A text with fewer words is one shingle; one without words has none.
    """
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = pc.dictionary_encode(split.flatten())
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(coded.dictionary) else np.zeros(0, np.uint64)
    codes, filled = coded.indices.to_numpy(), np.array([w != "" for w in coded.dictionary.to_pylist()], bool)
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    if not filled.all():
        row, codes = row[filled[codes]], codes[filled[codes]]
    stream, row = np.concatenate([hashes[codes], np.zeros(words, np.uint64)]), np.concatenate([row, np.full(words, -1)])
    size = len(row) - words
    mixed = np.zeros(size, np.uint64)
    for i in range(words):
        mixed = scrambled(mixed + np.where(row[i:size + i] == row[:size], stream[i:size + i], np.uint64(0)) + np.uint64(i + 1))
    counts = np.bincount(row[:size], minlength=len(texts))
    place = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
    own = place < np.maximum(1, counts - words + 1)[row[:size]]
    keys, times = np.unique(row[:size][own].astype(np.uint64) << np.uint64(HASH_BITS) | mixed[own] >> np.uint64(64 - HASH_BITS), return_counts=True)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), times


def shingle_weights(times: np.ndarray, counted: bool) -> np.ndarray:
    """Weight of shingles that a text has so many times: 1, or growing with the logarithm if ``counted``."""
    return 1 + np.log(times) if counted else np.ones(len(times))


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For each text the elements that reach its registers first."""
    first, holder = np.full(texts * REGISTERS, np.inf), np.zeros(texts * REGISTERS, np.uint64)
    time, turn = np.zeros(len(row)), 0
    while len(row):
        turn += 1
        drawn = scrambled(element + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((drawn >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / weight
        at = row * REGISTERS + (scrambled(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        holder[at[won]] = element[won]
        still = time < first.reshape(-1, REGISTERS).max(axis=1)[row]
        row, element, weight, time = row[still], element[still], weight[still], time[still]
    return holder.reshape(-1, REGISTERS)


def sign_texts(docs: DataFrame, words: int, counted: bool = False) -> DataFrame:
    """``doc_id``, ``content`` (equal for equal shingles and weights) and ``bands`` of every text with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            row, element, times = shingles(batch.column("text"), words)
            weight = shingle_weights(times, counted)
            held = signatures(row, element, weight, batch.num_rows).reshape(-1, BANDS, ROWS)
            bands = np.zeros(held.shape[:2], np.uint64)
            for i in range(ROWS):
                bands = scrambled(bands + held[:, :, i] + np.uint64(1))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            some = np.flatnonzero(np.diff(ends))
            content = [hashlib.blake2b(element[ends[i]:ends[i + 1]].tobytes() + (weight[ends[i]:ends[i + 1]].tobytes() if counted else b""), digest_size=16).digest() for i in some]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(some)), pa.array(content, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands[some].view(np.int64).ravel()))], names=["doc_id", "content", "bands"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(sign, "doc_id long, content binary, bands array<long>")


def band_members(signed: DataFrame) -> DataFrame:
    """``doc_id``, ``band``, ``key`` and group size ``count`` of all texts that share a band."""
    entries = signed.select("doc_id", F.posexplode("bands").alias("band", "key"))
    return entries.join(entries.groupBy("band", "key").count().where("count > 1"), ["band", "key"])


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of the most typical texts of each band's group with all its members.

    A text that shares many bands with many others is typical of its group.  The
    pairs grow with the members, not with their square.
    """
    typical = members.groupBy("doc_id").agg(F.sum("count").alias("ties"))
    order = Window.partitionBy("band", "key").orderBy(F.desc("ties"), "doc_id")
    centres = members.join(typical, "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRES)
    centres = centres.select("band", "key", F.col("doc_id").alias("centre"))
    return (
        members.join(centres, ["band", "key"]).where("doc_id != centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    )


def remaining_pairs(members: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs that ``central_pairs`` may have missed: similar texts in groups that still hold several classes.

    With the shingles of each text in one common order, rarest first, two similar texts
    share one early on, with enough shingles left after it.  So all of these pairs
    are found by their rare shingles, and texts that only share common ones never meet.
    """
    known = members.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id"))
    mixed = known.where(F.col("count") > CENTRES + 1).groupBy("band", "key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    unsettled = known.join(mixed, ["band", "key"], "left_semi").select("doc_id", "class_id").distinct()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, class_id, held, weights in zip(*(batch.column(c) for c in ("doc_id", "class_id", "set", "weights")), strict=True):
                shingle = np.frombuffer(held.as_buffer(), np.int64)
                weight = np.frombuffer(weights.as_buffer()) if len(weights.as_buffer()) else np.ones(len(shingle))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingle), x)) for x in (doc_id.as_py(), class_id.as_py(), weight.sum())] + [pa.array(shingle), pa.array(weight)],
                                                 names=["doc_id", "class_id", "size", "shingle", "weight"])

    spelled = stored(sets.join(unsettled, "doc_id").mapInArrow(spread, "doc_id long, class_id long, size double, shingle long, weight double"), "shingles")
    ranked = spelled.join(spelled.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle")
    until = Window.partitionBy("doc_id").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("left", F.col("size") - F.sum("weight").over(until) + F.col("weight"))  # weight from this shingle on
    early = stored(ranked.where((F.col("texts") > 1) & (F.col("left") >= F.col("size") * threshold - 1e-6)), "early-shingles")
    # The smaller of two similar texts shares a shingle even earlier, since more than half of both must be common.
    first = early.withColumn("leads", F.col("left") >= F.col("size") * (2 * threshold / (1 + threshold)) - 1e-6)
    # Of two texts in different classes, one at least is outside the shingle's largest class.
    classes = first.groupBy("shingle", "class_id").agg(F.count("*").alias("texts"), F.count_if("leads").alias("leading"))
    shingles = classes.groupBy("shingle").agg(F.max_by("class_id", F.struct("texts", "class_id")).alias("largest"), F.count("*").alias("classes"),
                                              F.sum("texts").alias("all_texts"), F.sum("leading").alias("all_leading")).where("classes > 1 AND all_leading > 0")
    # A shingle of many texts is compared in squares of ``SQUARE`` by ``SQUARE``, each in a task of its own.
    rows, columns = (F.ceil(F.col(c) / SQUARE).cast("int") for c in ("all_texts", "all_leading"))
    known = first.drop("texts").join(shingles.select("shingle", "largest", rows.alias("rows"), columns.alias("columns")), "shingle")
    place = F.xxhash64("doc_id")

    def side(texts: DataFrame, own: str, other: str) -> DataFrame:
        dealt = texts.withColumn(own[:-1], F.pmod(place, F.col(own)).cast("int"))
        return dealt.withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    larger, smaller = side(known, "rows", "columns"), side(known.where("leads"), "columns", "rows")
    pairs = None
    for x, y in ((larger.where("class_id != largest"), smaller), (larger, smaller.where("class_id != largest"))):
        x, y = x.alias("x"), y.alias("y")
        enough = F.least("x.left", "y.left") >= F.expr("x.size + y.size") * (threshold / (1 + threshold)) - 1e-6
        same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("shingle", "row", "column")]
        met = x.join(y, same[0] & same[1] & same[2] & (F.col("x.class_id") != F.col("y.class_id")) & (F.col("x.size") >= F.col("y.size")) & enough)
        met = met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        pairs = met if pairs is None else pairs.union(met)
    return pairs.distinct()


def shingle_sets(docs: DataFrame, words: int, counted: bool = False) -> DataFrame:
    """``doc_id``, ``set``, its sorted shingles as 64-bit numbers, and their ``weights``, empty if all are 1."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, element, times = shingles(batch.column("text"), words)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            weight = shingle_weights(times, True) if counted else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([x[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()) for x in (element, weight))],
                                             names=["doc_id", "set", "weights"])

    return docs.select("doc_id", "text").dropDuplicates(["doc_id"]).mapInArrow(gather, "doc_id long, set binary, weights binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those pairs whose shingles have at least this Jaccard similarity under their weights."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for a, b, weights_a, weights_b in zip(*(batch.column(c) for c in ("set_a", "set_b", "weights_a", "weights_b")), strict=True):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if len(weights_a.as_buffer()):
                    u, v = np.frombuffer(weights_a.as_buffer()), np.frombuffer(weights_b.as_buffer())
                    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                    common = np.minimum(u[i], v[j]).sum()
                    held.append(common >= threshold * (u.sum() + v.sum() - common) - 1e-9)
                    continue
                small, large = sorted((len(x), len(y)))
                if small < threshold * large:
                    held.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                common = np.count_nonzero(both[1:] == both[:-1])
                held.append(common >= threshold * (small + large - common))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    first, second = (sets.select(F.col("doc_id").alias(x), F.col("set").alias(f"set_{x}"), F.col("weights").alias(f"weights_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b", "weights_a", "weights_b").mapInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, counted: bool = False) -> DataFrame:
    """Group of every document: ``doc_id``, ``class_id`` and ``kept``.

    Texts whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold`` belong together, as do texts connected through others.  With ``counted``
    a shingle weighs more the more often a text has it, in search and comparison.  A class is
    named by its smallest id, whose document is the one to keep.  Texts without words
    (null, empty) are classes of their own, and rows without an id are left out.
    """
    signed = stored(sign_texts(docs, words, counted), "signatures")
    contents = stored(signed.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "contents")
    members = stored(band_members(contents), "bands")
    sets = stored(shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), words, counted), "sets")
    links = stored(similar_pairs(stored(central_pairs(members), "pairs"), sets, threshold), "similar")
    classes = connected_components(links)
    more = stored(similar_pairs(stored(remaining_pairs(members, classes, sets, threshold), "remaining"), sets, threshold), "similar")
    if not more.isEmpty():
        classes = connected_components(links.union(more))
    named = contents.select("content", F.col("doc_id").alias("id")).join(classes, "id", "left").select("content", F.coalesce("component", "id").alias("class_id"))
    members = signed.join(named, "content").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    class_id = F.coalesce("class_id", "doc_id")
    return (
        docs.where("doc_id IS NOT NULL").select("doc_id").join(members, "doc_id", "left")
        .select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies among all documents."""
    return group_near_copies(read_table(spark, folder, "documents"))
