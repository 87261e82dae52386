"""Mix the sources of a corpus to target weights.

Each source has a target number of words.  The mix is made of blocks of equal
length; the Sainte-Laguë method (highest quotients ``target / (2 s - 1)``)
gives every source, and then every shard of a source, a whole number of them.
A shard's documents lie in a seeded order, and its quota takes them block by
block from the start, beginning anew when the shard is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.llm.storage import stored
from ablift.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh 1, 2, 3, 1, ...  They share
    the sum of all sizes by weight; a target stops at ``max_repeats`` times
    its source's size and the others share the rest.  Filling sources from the
    one that is full first, the water level rises while full ones leave and
    falls after the first that isn't, so its maximum is the final level.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    shares = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    return (
        sources.withColumn("_weight", F.get(weights, (F.row_number().over(order) - 1) % len(WEIGHTS)))
        .withColumn("_cap", F.col("source_size") * max_repeats)
        .withColumn("_level", left / shares)
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_cap", "_level")
    )


def apportion(parties: DataFrame, want: str, seats: str, into: str, group: list[str], key: list[str]) -> DataFrame:
    """Share the whole number ``seats`` of each group among its parties.

    The seats go to the highest quotients ``want / (2 s - 1)``.  Two divisors
    around the right one bound each party's seats from below and above; only
    the few seats between them are ranked.
    """
    whole = Window.partitionBy(*group)
    total, half = F.sum(want).over(whole), F.sum((F.col(want) > 0).cast("int")).over(whole) / 2
    seats_at = lambda n: F.floor(F.when(total > 0, F.col(want) / total * n).otherwise(0) + 0.5).cast("long")
    bounded = (
        parties.withColumn("_sure", seats_at(F.greatest(F.col(seats) - half, F.lit(0))))
        .withColumn("_most", F.when(F.col(want) > 0, seats_at(F.col(seats) + half)).otherwise(F.col("_sure")))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    )
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), *[F.col(k).asc_nulls_last() for k in key])
    numbers = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most"))).otherwise(F.array(F.lit(None).cast("long")))
    return (
        bounded.withColumn("_seat", F.explode(numbers))
        .withColumn("_quotient", F.col(want) / (2 * F.col("_seat") - 1))
        .withColumn("_won", (F.col("_seat").isNotNull() & (F.row_number().over(ranked) <= F.col("_open"))).cast("long"))
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum("_won")).alias(into))
    )


def mix_sources(docs: DataFrame, block_words: int = 16, max_repeats: int = 3, seed: int = 17,
                shard_words: int = 50_000, max_shards: int = 4096) -> DataFrame:
    """Words that the mix takes of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``taken`` (repeats counted, at
    most ``max_repeats`` times the size).  Null and blank texts have size 0 and are
    never taken; null is a source of its own; rows with the same id count each for
    themselves.  Other columns are ignored.  Large sources are cut into shards,
    so no task holds a whole source.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats)
    sources = (
        sources.withColumn("_total", F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long"))
        .withColumn("_shards", F.least(F.lit(max_shards), 1 + F.floor(F.col("source_size") / shard_words)).cast("int"))
    )
    sources = stored(apportion(sources, "target", "_total", "_blocks", [], ["source"]).drop("_total"), "sources")

    named = sources.withColumnRenamed("source", "_source")
    placed = (
        sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.col("_shards")))
    )
    shards = placed.groupBy("source", "_shard").agg(F.sum("size").alias("_shard_size"), F.first("_blocks").alias("_blocks"))
    quotas = apportion(shards, "_shard_size", "_blocks", "_quota", ["source"], ["_shard"]).select(
        F.col("source").alias("_source"), F.col("_shard").alias("_of"), "_shard_size", "_quota")

    cell = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size")
    quota = F.least(F.col("_quota") * block_words, F.col("_shard_size") * max_repeats)
    start = F.sum("size").over(cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.pmod("_words", "_shard_size") - F.col("_start")))
    return (
        placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_of")))
        .withColumn("_words", quota)
        .withColumn("_start", start)
        .withColumn("taken", F.when(F.col("size") > 0, F.floor(F.col("_words") / F.col("_shard_size")) * F.col("size") + rest).otherwise(0).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    A document taken by half or more of a pass counts as taken whole.  Rows
    that share an id share one decision.
    """
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    chosen = (
        mix_sources(docs, **options).where("taken > 0")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.max(copies).alias("_copies")).where("_copies > 0")
        .select("_id", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    )
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"])).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when the sources are mixed 1 : 2 : 3."""
    return mix_sources(read_table(spark, folder, "documents"))
