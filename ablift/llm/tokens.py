"""Token ids of whole texts, worked out once per distinct word of a batch."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Splits of a byte-level BPE whose words keep the space before them.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Two spaces and then more white space belong together, which cutting at each space would miss.
LONG_GAP = "  ([^\\x21-\\x7e]|$)"
REMEMBERED_WORDS = 400_000
SLICE_BYTES = 8 << 20


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # the worker lives on, beside those of other stages


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` for every start and length, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encode texts as the tokenizer file does, without adding special tokens.

    With ``marks``, a special token spelled out in a text gets its own id, as is the
    library's default; without, it is text like any other, so that no text can hold an end id.

    The two kinds of byte-level BPE known here never merge across the spaces
    between words, so each distinct word of a batch is merged once by the
    tokenizer's model.  Other files go through the whole tokenizer.
    """

    def __init__(self, path: str, marks: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not marks
        self.alphabet = byte_alphabet()
        self.known: dict[str, bytes] = {}
        self.merge = self.tokenizer.model.tokenize
        with open(path, encoding="utf-8") as source:
            described = json.load(source)
        self.marks = "|".join(regex.escape(t["content"]) for t in described["added_tokens"]) if marks else ""
        before, normal = described["pre_tokenizer"] or {}, described["normalizer"]
        steps = before.get("pretokenizers", [])
        self.split = None
        self.spaced = normal is None and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        if self.spaced:
            self.split = regex.compile(BYTE_LEVEL_SPLIT).findall
        elif (normal and [x["type"] for x in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
              and [x["type"] for x in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and steps[0]["behavior"] == "Removed"):
            self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall

    def _merge(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.alphabet)
        ids = array("I", [t.id for t in self.merge(spelled)]).tobytes()
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = ids
        return ids

    def _spaced(self, words: list[str]) -> list[bytes]:
        """Ids of words with the space before them.  One of letters only is not split any further."""
        known, merge, piece = self.known, self._merge, self._piece
        return [known.get(w) or merge(w) if w[1:].isalpha() else piece(w) for w in [f" {w}" for w in words]]

    def _piece(self, text: str) -> bytes:
        if not self.spaced:
            text = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        known = self.known
        return b"".join([known.get(w) or self._merge(w) for w in self.split(text)])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of the texts, ``end_id`` after each, and where each text starts; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.split:
            pieces, codes, ends = self._whole(texts.to_pylist()), np.arange(len(texts)), np.arange(1, len(texts) + 1)
        else:
            apart = np.zeros(len(texts), bool)
            for pattern in ([LONG_GAP] if self.spaced else []) + ([self.marks] if self.marks else []):
                apart |= pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            cut = pc.if_else(pa.array(apart), "", texts)
            if not self.spaced:
                cut = pc.replace_substring(cut, "\n", " ")
            words = pc.split_pattern(cut, " ")
            ends = words.offsets.to_numpy().astype(np.int64)
            firsts, ends = ends[:-1] - ends[0], ends[1:] - ends[0]
            coded = pc.dictionary_encode(words.flatten())
            codes = coded.indices.to_numpy().astype(np.int64)
            distinct = coded.dictionary.to_pylist()
            if self.spaced:  # all but a text's first word have a space before them
                pieces = self._spaced(distinct)
                opening, where = np.unique(codes[firsts], return_inverse=True)
                codes[firsts] = len(pieces) + where
                pieces += [self._piece(distinct[c]) for c in opening]
            else:
                pieces = [self._piece(w) for w in distinct]
            codes[firsts[apart]] = len(pieces) + np.arange(apart.sum())
            pieces += self._whole(texts.filter(pa.array(apart)).to_pylist())
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        pool = np.frombuffer(b"".join(pieces), "<u4")
        lengths = sizes[codes]
        ids = gather(pool, (np.cumsum(sizes) - sizes)[codes], lengths)
        until = np.concatenate([[0], np.cumsum(lengths)])[ends]
        starts = np.concatenate([[0], until]) + np.arange(len(texts) + 1)
        return np.insert(ids, until, np.uint32(end_id)), starts


@lru_cache(maxsize=2)
def encoder(path: str, marks: bool = True) -> TextEncoder:
    """One encoder per worker process; its known words serve later tasks."""
    return TextEncoder(path, marks)
