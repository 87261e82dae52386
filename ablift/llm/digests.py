"""Short fingerprints of texts that stay alike while the texts do.

Triplets of nearby bytes are hashed into buckets.  The digest says for each
bucket which quartile its count falls into, with the text's length on a
logarithmic scale in front, so two digests can be compared without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.llm.tokens import text_slices
from ablift.sources.tables import read_table

BUCKETS = 256
# Places of a triplet's bytes behind its first one, and the multipliers that hash them.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Cost of codes 0 to 3 quartiles apart, and its mean for unrelated texts.
APART = np.array([0, 1, 2, 6], np.uint8)
UNRELATED = BUCKETS * 26 / 16


def bucket_counts(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    mixed = data * np.uint32(MULTIPLIERS[0])
    for number, (second, third) in enumerate(TRIPLETS, 1):
        size = len(data) - third
        if size > 0:
            hashed = (mixed[:size] ^ data[second:second + size] * np.uint32(MULTIPLIERS[1])) + data[third:] * np.uint32(MULTIPLIERS[2])
            counts += np.bincount((hashed * np.uint32(2 * number + 1)) >> np.uint32(24), minlength=BUCKETS)
    return counts


def digests(texts: list[bytes]) -> np.ndarray:
    """One row per text: the length's code, then a quartile (0 to 3) for every bucket."""
    counts = np.array([bucket_counts(t) for t in texts]).reshape(-1, BUCKETS)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    lengths = np.minimum(255, np.round(8 * np.log2(1 + np.array([len(t) for t in texts], float))))
    return np.column_stack([lengths, codes]).astype(np.uint8)


def spelled(rows: np.ndarray) -> list[str]:
    """Digests as hexadecimal text, four buckets to a byte."""
    quads = rows[:, 1:].reshape(len(rows), -1, 4)
    packed = np.column_stack([rows[:, 0], quads @ np.array([64, 16, 4, 1], np.uint8)]).astype(np.uint8)
    return [row.tobytes().hex() for row in packed]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, about 0 for unrelated texts."""
    steps = np.abs(a.astype(np.int16) - b)
    return 1 - np.minimum(1.0, (APART[steps[:, 1:]].sum(axis=1, dtype=np.int64) + steps[:, 0]) / UNRELATED)


def with_next(docs: DataFrame) -> DataFrame:
    """Lay out ``doc_id`` and ``text`` so that every text's successor by id is in its partition.

    Ids are cut into ranges at ids that occur.  The document that opens a range
    is also copied (``extra``) to the end of the range before, and the very first
    one to the end of the last range.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    ranges = 4 * docs.rdd.getNumPartitions()
    found = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges).alias("cuts")).first()
    cuts = np.array(sorted({found["first"], *(found["cuts"] or [])} - {None}), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            part = np.searchsorted(cuts, ids, side="right") - 1
            opening = np.flatnonzero(cuts[part] == ids)
            rows = np.concatenate([np.arange(len(ids)), opening])
            yield pa.RecordBatch.from_arrays([
                *batch.take(pa.array(rows)).columns, pa.array(np.concatenate([part, (part[opening] - 1) % len(cuts)]).astype(np.int32)),
                pa.array(np.arange(len(rows)) >= len(ids))], names=["doc_id", "text", "part", "extra"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(place, f"doc_id {kind}, text string, part int, extra boolean").repartition("part").sortWithinPartitions("part", "extra", "doc_id")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited form of it.

    In the edited text the last half of the characters (rounded down) is replaced
    by as many from the start of the next document by id; the last one borrows
    from the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, ``near_edited`` and ``near_next`` (likeness to the edited and to
    the next text).  Null counts as an empty text; rows without an id have no
    place in the order and are left out; repeated ids follow each other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in text_slices(batches):
            rows = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            kept = batch.slice(batch.num_rows - 1)
            part, extra = rows["part"].to_numpy(), rows["extra"].to_numpy()
            own = np.flatnonzero(~extra[:-1] & (part[1:] == part[:-1]))
            texts = [t or "" for t in rows["text"].to_pylist()]
            edited = [(texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2]).encode() for i in own]
            plain, changed = digests([t.encode() for t in texts]), digests(edited)
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].take(pa.array(own)).combine_chunks(), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()), pa.array(spelled(plain[own]), pa.string()), pa.array(spelled(changed), pa.string()),
                pa.array(likeness(plain[own], changed)), pa.array(likeness(plain[own], plain[own + 1])),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).mapInArrow(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
