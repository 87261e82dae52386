"""Experiment discovery, arm encoding and user eligibility.

Arms: -1 unassigned (flag absent or null), 0 control (A), 1 treatment (B).
A user is analysed in an experiment only when every one of their user-days
carries the same arm, 0 or 1: switching arm, or being unassigned on some
days (as for a user first seen before the experiment started), excludes
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ELIGIBLE, SWITCHED, PARTLY_UNASSIGNED = "eligible", "switched", "partly_unassigned"


def list_experiments(parsed: DataFrame, prefix: str = "exp") -> DataFrame:
    """Every parsed key starting with ``prefix`` with its row and non-null counts.

    Runs on all parsed rows before any is dropped, so keys whose value is
    always null are listed too.
    """
    entries = parsed.select(
        F.explode(F.map_filter("flags", lambda k, v: k.startswith(prefix))).alias("experiment", "value")
    )
    return entries.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_flagged")
    )


def encode_arm(latest: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per (experiment, user-day) with arm -1, 0 or 1.

    ``experiments`` names them in its column ``experiment``; every user-day meets
    one row that holds all the names.
    """
    names = experiments.agg(F.sort_array(F.collect_set("experiment")).alias("names"))
    rows = latest.select("user_id", "date", "flags").crossJoin(names)
    rows = rows.select("user_id", "date", "flags", F.explode("names").alias("experiment"))
    arm = F.coalesce(F.try_element_at("flags", F.col("experiment")).cast("int"), F.lit(-1))
    return rows.select("experiment", "user_id", "date", arm.alias("arm"))


def assignments(latest: DataFrame) -> DataFrame:
    """Per (experiment, user) with any assigned day: status, arm and day count.

    ``n_days`` counts all the user's snapshot days; days without the
    experiment's flag are the unassigned ones.  A user's days are bounded by
    the calendar, so the per-user window is small; the later grouping by
    (experiment, user_id) reuses its partitioning by user_id.
    """
    per_user = Window.partitionBy("user_id")
    exploded = latest.withColumn("n_days", F.count(F.lit(1)).over(per_user)).select(
        "user_id", "n_days", F.explode("flags").alias("experiment", "flag")
    )
    counts = exploded.groupBy("experiment", "user_id").agg(
        F.first("n_days").alias("n_days"),
        F.count_if(F.col("flag")).alias("n1"),
        F.count_if(~F.col("flag")).alias("n0"),
    )
    n_unassigned = F.col("n_days") - F.col("n0") - F.col("n1")
    status = (
        F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.lit(SWITCHED))
        .when(n_unassigned > 0, F.lit(PARTLY_UNASSIGNED))
        .otherwise(F.lit(ELIGIBLE))
    )
    return counts.select(
        "experiment", "user_id", status.alias("status"),
        F.when(status == ELIGIBLE, F.when(F.col("n1") > 0, 1).otherwise(0)).cast("int").alias("arm"),
        F.col("n_days").cast("bigint").alias("n_days"),
    )


def eligible(assign: DataFrame) -> DataFrame:
    """(experiment, user_id, arm) of the users analysed in each experiment."""
    return assign.where(F.col("status") == ELIGIBLE).select("experiment", "user_id", "arm")


def assigned_only(user_days: DataFrame, assign: DataFrame) -> DataFrame:
    """User-days entering an experiment: eligible users keep all their days."""
    return eligible(assign).join(user_days, "user_id").select(
        "experiment", "user_id", "date", "arm", "messages_count", "price_usd"
    )


def first_day(latest: DataFrame) -> DataFrame:
    """First and last flagged day and the number of flagged days per user."""
    return latest.groupBy("user_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
    )
