"""Group words with their spelling variants: words one letter apart, the rarer under the more common.

Every word that one edit can make of another is looked up in a Bloom filter of the vocabulary
first, which each task holds in memory.  Nearly all made-up words fail there.  Only the rest
are shuffled and joined with the vocabulary, which removes what the filter let through by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ablift.llm.lookups import look_up
from ablift.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
LONGEST = 64  # words of this length and longer ones share a part of the filter
BITS = 32  # of the filter for each word
PIECE = 1 << 15  # slots of 64 bits that are filled in one task
FILTER_SLOTS = 1 << 23  # 64 MB: the most that is broadcast at once; larger filters are searched part by part
CELLS = 1 << 18  # letters looked at together


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def marks(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for each letter at its place.  A word's key is their sum, so an edit changes it by a difference."""
    return mixed((places.astype(np.uint64) + np.uint64(1) << np.uint64(32)) + letters.astype(np.uint64))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def by_length(words: pd.Series) -> Iterator[np.ndarray]:
    """Letters of the words, grouped by length, about ``CELLS`` at once."""
    for length, group in words.groupby(words.str.len()):
        step = max(1, CELLS // length)
        for at in range(0, len(group), step):
            yield letters_of(group.iloc[at:at + step].tolist())


class Slots:
    """Where keys lie in a filter that has a part for each length, sized by its number of words."""

    def __init__(self, counts: dict[int, int]):
        self.sizes, self.starts = np.zeros(LONGEST + 1, np.uint64), np.zeros(LONGEST + 1, np.uint64)
        total = 0
        for length, count in sorted(counts.items()):
            self.sizes[length], self.starts[length] = count * BITS // 64 + 1, total
            total += int(self.sizes[length])
        self.total = total

    def places(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Slot and bits of keys of words of this length; a key's four bits share a slot."""
        length, spread = min(length, LONGEST), mixed(keys)
        if int(self.sizes[length]) >> 32:
            slot = spread % self.sizes[length]
        else:
            slot = (spread >> np.uint64(32)) * self.sizes[length] >> np.uint64(32)
        bits = np.uint64(1) << (spread & np.uint64(63))
        for shift in (6, 12, 18):
            bits = bits | np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
        return slot + self.starts[length], bits


def edited_keys(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys of all words that leaving out a letter or raising it in the alphabet makes: length, row numbers and keys.

    Of two words one edit apart, exactly one leads to the other in this way.
    """
    places = np.arange(letters.shape[1])
    own = marks(letters, places)
    whole = own.sum(axis=1, dtype=np.uint64)[:, None]
    rows = np.arange(len(letters))[:, None]
    if len(places) > 1:
        moved = marks(letters[:, 1:], places[:-1])  # letters after the gap move up a place
        after = np.zeros_like(own)
        after[:, :-1] = moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
        shorter = own.cumsum(axis=1, dtype=np.uint64) - own + after
        yield len(places) - 1, np.broadcast_to(rows, shorter.shape).ravel(), shorter.ravel()
    without = whole - own
    for letter in alphabet:
        raised = letters < letter
        yield len(places), np.broadcast_to(rows, raised.shape)[raised], (without + marks(letter, places))[raised]


def lower_case(word: Column) -> Column:
    """Lower-case A to Z only."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in whole texts, A to Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).withColumn("word", lower_case(F.col("word")))


def close_words(vocabulary: DataFrame, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart: ``a``, ``n_a``, ``b`` and ``n_b``, each pair once.

    ``vocabulary`` is a stored table of distinct words with their counts ``n``.
    """
    sizes = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("size")).count().collect()
    slots = Slots({r["size"]: r["count"] for r in sizes})
    alphabet = np.sort(np.array([ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).where("col != ''").distinct().collect()], np.uint32))

    def file_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in by_length(batch.column("word").to_pandas()):
                keys = marks(letters, np.arange(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                slot, bits = slots.places(keys, letters.shape[1])
                words = pa.array([row.tobytes().decode("utf-32-le") for row in letters], pa.string())
                yield pa.RecordBatch.from_arrays([words, *(pa.array(x.astype(np.int64)) for x in (keys, slot, bits, slot // np.uint64(PIECE)))], names=["word", "key", "slot", "bits", "piece"])

    def fill(words: pd.DataFrame) -> pd.DataFrame:
        filled = np.zeros(PIECE, np.uint64)
        np.bitwise_or.at(filled, words["slot"].to_numpy() % PIECE, words["bits"].to_numpy().astype(np.uint64))
        return pd.DataFrame({"piece": [words["piece"].iloc[0]], "filled": [filled.tobytes()]})

    spark = vocabulary.sparkSession
    filed = stored(vocabulary.repartition(max(spark.sparkContext.defaultParallelism, slots.total // PIECE), "word").mapInArrow(file_words, "word string, key long, slot long, bits long, piece long"), "words")
    pieces = stored(filed.select("slot", "bits", "piece").groupBy("piece").applyInPandas(fill, "piece long, filled binary"), "filter")

    found = None
    for first in range(0, slots.total, filter_slots):
        held = np.zeros(-(-min(filter_slots, slots.total - first) // PIECE) * PIECE, np.uint64)
        for row in pieces.where((F.col("piece") >= first // PIECE) & (F.col("piece") < (first + len(held)) // PIECE)).toLocalIterator():
            at = row["piece"] * PIECE - first
            held[at:at + PIECE] = np.frombuffer(row["filled"], np.uint64)
        bloom = spark.sparkContext.broadcast(held)

        def probe(batches: Iterator[pa.RecordBatch], bloom=bloom, first=first) -> Iterator[pa.RecordBatch]:
            held = bloom.value
            for batch in batches:
                for letters in by_length(batch.column("word").to_pandas()):
                    keys = marks(letters, np.arange(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                    for length, rows, edited in edited_keys(letters, alphabet):
                        if not slots.sizes[min(length, LONGEST)]:
                            continue
                        slot, bits = slots.places(edited, length)
                        slot = slot - np.uint64(first)  # earlier slots wrap around to large numbers
                        hit = np.flatnonzero(held.take(slot.astype(np.int64), mode="clip") & bits == bits)
                        hit = hit[slot[hit] < len(held)]
                        yield pa.RecordBatch.from_arrays([pa.array(x[hit].astype(np.int64)) for x in (keys[rows], edited)], names=["key_a", "key_b"])

        part = filed.select("word").mapInArrow(probe, "key_a long, key_b long")
        found = part if found is None else found.union(part)
    if found is None:
        return vocabulary.select(*[F.col(c).alias(f"{c_}") for c, c_ in (("word", "a"), ("n", "n_a"), ("word", "b"), ("n", "n_b"))]).where("false")
    counted = filed.select("word", "key").join(vocabulary, "word")
    a, b = (counted.select(F.col("key").alias(f"key_{x}"), F.col("word").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    return stored(found.distinct().join(b, "key_b").join(a, "key_a").where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct(), "close-words")


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Spelling variants among words, from rows with ``word``, one for each time that it occurs.

    Returns a row for every word with enough letters that is common enough: ``word``; ``form``, the most common word one edit away
    (of equally common ones the first in code-point order) if it occurs at least twice as often, else null;
    ``root``, where following forms ends; ``n``, how often it occurs; ``n_near``, the number of words one edit away; ``form_n``.
    Null words are left out.
    """
    vocabulary = stored(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    pairs = close_words(vocabulary, filter_slots)
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    near = both.groupBy(F.col("a").alias("word"), F.col("n_a").alias("n")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form"))).alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    near = stored(near.select("word", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    # Counts double at least from form to form, so few rounds reach every root, each going twice as far.
    roots = stored(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = stored(look_up(roots, roots.select(F.col("word").alias("root"), F.col("root").alias("beyond")), ["root"], ["word"]), "roots")
        if further.where("beyond IS NOT NULL").isEmpty():
            break
        roots = further.select("word", F.coalesce("beyond", "root").alias("root"))
    return (
        vocabulary.join(near, "word", "left").join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
