"""Data-quality counts of a load and the landing-folder catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.functions import files
from ablift.functions.flags import experiment_flags
from ablift.operators.assignment import PARTLY_UNASSIGNED, SWITCHED

LANDING_ROOT = "/landing/abtest/"


def data_quality(parsed: DataFrame, payments: DataFrame, dedup: DataFrame, clean: DataFrame,
                 experiments: DataFrame, assign: DataFrame) -> DataFrame:
    """(check, experiment, n_rows) for every check; 0 when nothing is found.

    ``parsed`` holds the experiment flags of every snapshot row, null where the payload is no JSON object.
    Global checks: bad_payload, unflagged, duplicate_insert_id, debounced.
    Per experiment: switched and partly_unassigned users.
    """
    snap = parsed.select(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("flags").isNull()).alias("bad"),
        F.count_if(F.coalesce(F.size(experiment_flags(F.col("flags"))) > 0, F.lit(False))).alias("flagged"),
    )
    snap_rows = snap.select(F.inline(F.array(
        F.struct(F.lit("bad_payload").alias("check"), F.col("bad").alias("n")),
        F.struct(F.lit("unflagged").alias("check"), (F.col("rows") - F.col("flagged")).alias("n")),
    )))

    def signed(df: DataFrame, parts: list[tuple[str, int]]) -> DataFrame:
        n = F.count(F.lit(1))
        return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check"), (n * sign).alias("n")) for c, sign in parts])))

    pay_rows = (
        signed(payments, [("duplicate_insert_id", 1)])
        .unionByName(signed(dedup, [("duplicate_insert_id", -1), ("debounced", 1)]))
        .unionByName(signed(clean, [("debounced", -1)]))
        .groupBy("check").agg(F.sum("n").alias("n"))
    )
    global_rows = snap_rows.unionByName(pay_rows).select(
        "check", F.lit(None).cast("string").alias("experiment"), F.col("n").cast("bigint").alias("n_rows"))
    per = assign.where(F.col("status").isin(SWITCHED, PARTLY_UNASSIGNED)).groupBy(
        F.col("status").alias("check"), "experiment").agg(F.count(F.lit(1)).alias("n"))
    grid = experiments.select("experiment", F.explode(F.array(F.lit(SWITCHED), F.lit(PARTLY_UNASSIGNED))).alias("check"))
    per_rows = grid.join(per, ["check", "experiment"], "left").select(
        "check", "experiment", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))
    return global_rows.unionByName(per_rows)


def _named(landing: DataFrame, root: str) -> DataFrame:
    direct = landing.where(~F.col("is_dir") & F.col("path").startswith(root)).withColumn(
        "rest", F.substring(F.col("path"), len(root) + 1, 1 << 30))
    direct = direct.where(~F.col("rest").contains("/") & (F.length("rest") > 0))
    name = F.col("rest")
    return direct.select(
        "path", name.alias("file_name"), files.dataset_of(name).alias("dataset"),
        (files.extension(name) == ".csv").alias("is_csv"), files.file_date(name).alias("file_date"),
        files.date_token(name).alias("date_token"),
    ).where(F.col("is_csv") & F.col("dataset").isNotNull())


def daily_file_catalog(landing: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Daily export files directly inside ``root``: dataset, file date, name, path.

    Names must end in exactly ``.csv``, start with a dataset prefix
    (case-sensitive) and carry a valid ISO date as their third token.
    """
    named = _named(landing, root)
    return named.where(F.col("file_date").isNotNull()).select(
        "dataset", "file_date", "file_name", "path").orderBy("dataset", "file_date", "file_name")


def catalog_rejects(landing: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Export-like names whose date token is not a valid ISO date."""
    named = _named(landing, root)
    return named.where(F.col("file_date").isNull()).select(
        "dataset", "file_name", "path", "date_token", F.lit("invalid_date_token").alias("reason"))


def file_dates(snapshots: DataFrame, messages: DataFrame, payments: DataFrame) -> DataFrame:
    """(dataset, file_name, date, n_rows) for every export file of the three tables."""
    def per(df: DataFrame, dataset: str) -> DataFrame:
        return df.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(dataset).alias("dataset"), "file_name", files.file_date(F.col("file_name")).alias("date"),
            F.col("n_rows").cast("bigint"))
    return per(snapshots, "users").unionByName(per(messages, "messages")).unionByName(per(payments, "payments"))
