"""Read the flags of plain payloads a batch at a time.

Payloads are cut at ``, `` and every distinct entry of a batch is read once, since
properties such as ``'platform': 'ios'`` recur from row to row.  If a payload was cut inside a
text, or holds anything but plain entries, one of its parts is no entry, and the
payload is left to others.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = r"""['"]([^'"\\\x00-\x1f]*)['"]"""
NUMBER = r"-?(0|[1-9][0-9]{0,17})(?:\.[0-9]{1,15})?"
ENTRY = re.compile(rf"(\{{?){TEXT}: ?(?:{TEXT}|{NUMBER}|(true)|(false)|null)(\}}?)")
INTEGER_TEXT = re.compile(" *[+-]?[0-9]+ *")
OPENS, CLOSES, BROKEN = 1, 2, 4


@lru_cache(maxsize=100_000)
def read_entry(entry: str) -> tuple[int, str, bool | None]:
    """Whether the entry opens or closes its payload or is broken, its key without ``$`` around it, and its flag."""
    found = ENTRY.fullmatch(entry)
    if not found:
        return BROKEN, "", None
    opening, key, text, number, true, false, closing = found.groups()
    digits = number or (text if text and INTEGER_TEXT.fullmatch(text) else None)
    flag = True if true else False if false else None if digits is None else any(d in digits for d in "123456789")
    return OPENS * bool(opening) + CLOSES * bool(closing), key.strip("$"), flag


def flags_of(payloads: pa.Array, prefix: str) -> pa.Array:
    """Maps of the keys that start with ``prefix`` to their flags; null for payloads that are not plain."""
    parts = pc.split_pattern(pc.fill_null(payloads, ""), ", ")
    ends = parts.offsets.to_numpy().astype(np.int64)
    firsts, lasts = ends[:-1] - ends[0], ends[1:] - ends[0] - 1
    coded = pc.dictionary_encode(parts.flatten())
    codes = coded.indices.to_numpy()
    entries = [read_entry(e) for e in coded.dictionary.to_pylist()]
    expected = np.zeros(len(codes), np.int8)
    expected[firsts] += OPENS
    expected[lasts] += CLOSES
    wrong = np.array([place for place, _, _ in entries], np.int8)[codes] != expected
    plain = np.diff(np.concatenate([[0], np.cumsum(wrong)])[np.append(firsts, len(codes))]) == 0

    row = np.repeat(np.arange(len(payloads)), lasts - firsts + 1)
    at = np.flatnonzero(np.array([key.startswith(prefix) for _, key, _ in entries], bool)[codes] & plain[row])
    numbers: dict[str, int] = {}
    key_of = np.array([numbers.setdefault(key, len(numbers)) for _, key, _ in entries], np.int64)
    _, from_end = np.unique((row[at] * len(numbers) + key_of[codes[at]])[::-1], return_index=True)
    at = at[np.sort(len(at) - 1 - from_end)]  # of entries with the same key the last one counts
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row[at], minlength=len(payloads)))]).astype(np.int32)
    kept = pa.array(codes[at])
    return pa.MapArray.from_arrays(offsets, pa.array([key for _, key, _ in entries], pa.string()).take(kept),
                                   pa.array([flag for _, _, flag in entries], pa.bool_()).take(kept), mask=pa.array(~plain))


def plain_flags(payload: Column, prefix: str) -> Column:
    """:func:`flags_of` as a column."""
    @F.arrow_udf("map<string,boolean>")
    def read(payloads: pa.Array) -> pa.Array:
        return flags_of(payloads, prefix)

    return read(payload)
