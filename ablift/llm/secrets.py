"""Find credentials in texts, and tell live-looking ones from widely copied examples.

Patterns find candidates: values assigned to names such as ``password``, access keys,
long hexadecimal numbers and long opaque tokens.  Patterns can't tell whether a value
is anyone's.  How many repositories and owners hold the same value can: a value
from a tutorial turns up with many owners, a live credential with one or two.  So every value is
counted over the whole corpus first.  Opaque tokens, which no name or prefix gives away, are
reported only if few owners hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.llm.lookups import look_up
from ablift.llm.storage import stored
from ablift.sources.tables import read_table

# Pattern, the group that holds the value, and its least length, by kind.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    "opaque": (r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
KINDS = list(PATTERNS)
NAMED = KINDS[:-1]
SHARED_BY = 3  # owners from which on a value counts as copied
VARIED = 12  # different characters in an opaque token


def found_pieces(text: Column, found: Column, pattern: str) -> Column:
    """What a pattern found, each match with the number of characters between it and the one before."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("long"))
    return F.when(F.size(found) > 0, F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("match")), F.lit(1), F.size(found)))


def find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Every candidate: ``doc_id``, ``text_hash``, ``owner``, ``repository``, ``kind`` (its number), ``start``, ``stop`` and ``value``, a digest."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(owner).cast("string").alias("owner"),
                        F.col(repository).cast("string").alias("repository"), text.alias("text"))
    keys = texts.columns[:-1]
    found = texts.select("*", *[F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, (pattern, _, _) in PATTERNS.items()])
    pieces = F.array(*[found_pieces(F.col("text"), F.col(kind), pattern) for kind, (pattern, _, _) in PATTERNS.items()])
    matches = (
        found.where(F.greatest(*[F.size(kind) for kind in KINDS]) > 0)
        .select(*keys, F.posexplode(pieces).alias("kind", "pieces"))
        .select(*keys, "kind", F.posexplode("pieces").alias("place", "piece")).select(*keys, "kind", "place", "piece.*").distinct()
    )
    until = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy(*keys, "kind").orderBy("place"))
    pattern, group, _ = PATTERNS["assign"]
    value = F.when(F.col("kind") == KINDS.index("assign"), F.regexp_extract("match", pattern, group)).otherwise(F.col("match"))
    least = F.element_at(F.array(*[F.lit(size) for _, _, size in PATTERNS.values()]), F.col("kind") + 1)
    varied = F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[0-9]") & (F.size(F.array_distinct(F.split("value", ""))) >= VARIED)
    return (
        matches.select(*keys, "kind", until.alias("stop"), F.length("match").alias("size"), value.alias("value"))
        .where((F.length("value") >= least) & ((F.col("kind") != KINDS.index("opaque")) | varied))
        .select(*keys, "kind", (F.col("stop") - F.col("size")).alias("start"), "stop", F.unhex(F.md5("value")).alias("value"))
    )


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", shared_by: int = SHARED_BY) -> DataFrame:
    """Secrets in every whole text, one row each.

    Columns: ``doc_id``, ``text_hash`` (tells apart rows that share an id), ``kind``, ``start`` and ``stop`` (characters,
    stop exclusive), ``n_repositories`` and ``n_owners`` that hold the value, and ``copied``: at least ``shared_by`` owners do.
    Opaque tokens that are copied are left out, other kinds stay.  Null texts are
    empty, rows without an owner count as one owner, and equal rows as one row.
    """
    found = stored(find_candidates(docs, owner, repository), "secrets")
    # One row per owner and repository first, so that a value copied everywhere never meets in one task.
    held = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    known = owners.groupBy("value").agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners"))
    told = look_up(found, known, ["value"], ["doc_id", "start"]).withColumn("copied", F.col("n_owners") >= shared_by)
    return (
        told.where((F.col("kind") != KINDS.index("opaque")) | ~F.col("copied"))
        .select("doc_id", "text_hash", F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1).alias("kind"), "start", "stop", "n_repositories", "n_owners", "copied")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document; a document's source owns it."""
    docs = read_table(spark, folder, "documents")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    spans = find_secrets(docs).select("doc_id", "text_hash", F.struct("start", rank.alias("rank"), "stop", "kind", "copied").alias("span"))
    every = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.lit(None).cast(spans.schema["span"].dataType).alias("span"))
    gathered = every.union(spans).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    named = F.filter("spans", lambda s: s["kind"].isin(NAMED))

    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in NAMED]
    return gathered.select("doc_id", *counts, F.sha2(places(named), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
                           F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"))
