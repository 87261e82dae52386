"""Prepare a corpus for training: from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.llm.language import UNDETERMINED, predict_languages, train_languages
from ablift.llm.mixing import mixed_documents
from ablift.llm.near_copies import group_near_copies
from ablift.llm.packing import pack_documents
from ablift.llm.repeats import remove_repeats
from ablift.llm.storage import stored
from ablift.llm.tokens import tokenizer_file
from ablift.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = train_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    told = predict_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(told, docs["doc_id"].eqNullSafe(told["_id"]), "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    kept = group_near_copies(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["_id"], "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents left blank go."""
    cleaned = remove_repeats(docs).where(F.length(F.trim("text")) > 0)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("repeats", without_repeats),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
