"""Tell the language of texts with unigram models over a fixed vocabulary.

A word can be cut into vocabulary pieces in many ways.  Its probability in a
language is the sum over all of them, which a forward pass adds up position by
position; a text's is the product over its words.  Piece probabilities are
learned by expectation maximisation with the same passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ablift.llm.storage import stored
from ablift.llm.tokens import text_slices, tokenizer_file
from ablift.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_WORD = 40  # longer runs of letters are scored in parts
LIFT = 1e4  # factor for every letter, so that the product over a word of rare letters stays within double precision
LONGEST_PIECE = 12
LETTERS = regex.compile(rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{LONGEST_WORD - 1}}}")
REMEMBERED_WORDS = 200_000


def letter_pieces(vocabulary: str) -> dict[str, int]:
    """Number the vocabulary's pieces of lower-case letters; ``▁`` marks a word's start."""
    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    kept = [p for p in dict.fromkeys(pieces) if len(p) <= LONGEST_PIECE and p == p.lower() and (p == "▁" or regex.fullmatch(r"[\p{L}\p{M}]+", p.removeprefix("▁")))]
    return {p: i for i, p in enumerate(kept)}


@dataclass
class LanguageModel:
    """``chances[piece, language]``; the last two rows are a letter outside the vocabulary and no piece at all."""

    languages: list[str]
    pieces: dict[str, int]
    chances: np.ndarray

    @cached_property
    def lifted(self) -> np.ndarray:
        """``chances``, times ``LIFT`` for each letter of the piece."""
        return self.chances * LIFT ** np.array([*map(len, self.pieces), 1, 0])[:, None]

    def arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """For words of one length: the pieces between each two positions, by end and start."""
        find, none, length = self.pieces.get, len(self.pieces) + 1, len(words[0])
        for end in range(1, length + 1):
            for start in range(max(0, end - LONGEST_PIECE), end):
                other = none - (end - start == 1)
                yield start, end, np.fromiter((find(w[start:end], other) for w in words), np.int32, len(words))

    def forward(self, words: list[str], arcs: list | None = None) -> np.ndarray:
        """Probability, lifted, of every beginning of the words (of one length), by position, word and language."""
        reached = np.zeros((len(words[0]) + 1, len(words), len(self.languages)))
        reached[0] = 1
        for start, end, piece in arcs or self.arcs(words):
            reached[end] += reached[start] * self.lifted[piece]
        return reached

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for rows in by_length(words):
            marked = ["▁" + words[r] for r in rows]
            scores[rows] = np.log(self.forward(marked)[-1]) - len(marked[0]) * np.log(LIFT)
        return scores

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected use of every piece by language; ``counts[word, language]``."""
        used = np.zeros_like(self.chances)
        for rows in by_length(words):
            marked = ["▁" + words[r] for r in rows]
            arcs = list(self.arcs(marked))
            reached, rest = self.forward(marked, arcs), np.zeros((len(marked[0]) + 1, len(rows), len(self.languages)))
            rest[-1] = counts[rows] / reached[-1]
            for start, end, piece in reversed(arcs):
                onward = self.lifted[piece] * rest[end]
                rest[start] += onward
                for language in range(len(self.languages)):
                    used[:, language] += np.bincount(piece, (reached[start] * onward)[:, language], len(used))
        return used


def by_length(words: list[str], most: int = 20_000) -> Iterator[np.ndarray]:
    """Row numbers of words of one length, at most ``most`` at once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), most):
            yield group[at:at + most]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words between spaces: their codes in text order, each text's first position, and the distinct words in lower case."""
    flat = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    words = pc.split_pattern(pc.utf8_lower(flat), " ")
    coded = pc.dictionary_encode(words.flatten())
    starts = words.offsets.to_numpy().astype(np.int64)
    return coded.indices.to_numpy(), starts[:-1] - starts[0], coded.dictionary.to_pylist()


def train_languages(labelled: DataFrame, vocabulary: str, documents_per_language: int = 600,
                    rounds: int = 3, smoothing: float = 0.05) -> LanguageModel:
    """Learn piece probabilities from rows with ``doc_id``, ``text`` and ``lang``.

    A hash of the id picks about ``documents_per_language`` documents of each
    language, a bounded sample.  Rows without text or language teach nothing.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), letter_pieces(vocabulary)
    model = LanguageModel(languages, pieces, np.vstack([np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)), np.zeros(len(languages))]))
    if not languages:
        return model
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, documents_per_language / sizes[lang]))])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, starts, distinct = split_words(batch.column("text"))
            lang = np.repeat(pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy(), np.diff([*starts, len(codes)]))
            pairs, counts = np.unique(codes.astype(np.int64) * len(languages) + lang, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.string()).take(pa.array(pairs // len(languages))), pa.array(pairs % len(languages)), pa.array(counts)], names=["word", "lang", "n"])

    letters = F.explode(F.regexp_extract_all("word", F.lit(rf"(\p{{L}}[\p{{L}}\p{{M}}]{{0,{LONGEST_WORD - 1}}})"), F.lit(1)))
    per_language = [F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).cast("double") for i in range(len(languages))]
    words = stored(picked.mapInArrow(count_words, "word string, lang long, n long").select(letters.alias("word"), "lang", "n")
                   .groupBy("word").agg(F.array(*per_language).alias("counts")), "words")

    for _ in range(rounds):
        used = np.zeros_like(model.chances)
        for row in words.repartition(words.sparkSession.sparkContext.defaultParallelism).mapInArrow(expectation(model), "used binary").toLocalIterator():
            used += np.frombuffer(row["used"]).reshape(used.shape)
        used[:-1] += smoothing
        used[-1] = 0
        model = LanguageModel(languages, pieces, used / used.sum(axis=0))
    return model


def expectation(model: LanguageModel) -> Callable:
    """One array of expected piece counts for each task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros_like(model.chances)
        for batch in batches:
            if batch.num_rows:
                counts = batch.column("counts").flatten().to_numpy().reshape(-1, len(model.languages))
                used += model.expected_pieces(batch.column("word").to_pylist(), counts)
        yield pa.RecordBatch.from_arrays([pa.array([used.tobytes()], pa.binary())], names=["used"])

    return add_up


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    The score is the model's probability of the language it names, all being
    equally likely beforehand.  Texts that are null or have no letter get
    ``und`` and 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.zeros((REMEMBERED_WORDS, len(model.languages)), np.float32)
        for batch in text_slices(batches, limit=4 << 20):
            codes, starts, distinct = split_words(batch.column("text"))
            runs = [LETTERS.findall(w) for w in distinct]
            new = list({r for found in runs for r in found if r not in known})
            if len(known) + len(new) > len(table):
                known, new = {}, list({r for found in runs for r in found})
                table = np.zeros((max(len(new), REMEMBERED_WORDS), len(model.languages)), np.float32)
            if new:
                table[len(known):len(known) + len(new)] = model.word_scores(new)
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            many = np.fromiter(map(len, runs), np.int64, len(runs))
            rows = np.fromiter((known[r] for found in runs for r in found), np.int64, int(many.sum()))
            owner = np.repeat(np.arange(len(runs)), many)
            if len(starts):
                scores = np.column_stack([np.add.reduceat(np.bincount(owner, table[rows, i], len(runs))[codes], starts) for i in range(len(model.languages))] or [np.zeros((len(starts), 1))])
                lettered = np.add.reduceat(many[codes], starts) > 0
                best = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                if not model.languages:
                    lettered[:] = False
                names = pa.array([*model.languages, UNDETERMINED]).take(pa.array(np.where(lettered, best, len(model.languages))))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(np.where(lettered, share, 0.0))], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = train_languages(docs.where(~held_out()), tokenizer_file("piece_bpe_32k.model"))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
