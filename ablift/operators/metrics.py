"""Per-user metrics and the samples every statistical test reads.

An eligible user keeps all of their user-days whatever the experiment, so a
user's metric values do not depend on the experiment.  They are computed
once per user and joined to the eligible (experiment, user) pairs, instead
of aggregating user-days once per experiment.

A metric is a name, an aggregate over a user's user-days and a minimum
detectable effect; :func:`register` adds one next to the built-ins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ablift.operators.assignment import eligible

GROUP = ["experiment", "metric"]


@dataclass(frozen=True)
class Metric:
    """A per-user metric: ``aggregate()`` runs over one user's user-days.

    Aggregates may use the column ``first_date``, the user's first flagged
    day, next to the user_days columns.
    """

    name: str
    aggregate: Callable[[], Column]
    min_effect: float
    dtype: str = "double"


def _retention(offset_days: int = 1) -> Callable[[], Column]:
    return lambda: F.max((F.col("date") == F.date_add("first_date", offset_days)).cast("int"))


ARPU = Metric("arpu", lambda: F.sum("price_usd"), 0.5, "decimal(38,4)")
MESSAGES = Metric("messages", lambda: F.sum("messages_count"), 5.0, "bigint")
RETENTION = Metric("user_retention", _retention(1), 0.08, "int")

BUILTIN: dict[str, Metric] = {m.name: m for m in (ARPU, MESSAGES, RETENTION)}


def register(name: str, aggregate: Callable[[], Column], min_effect: float,
             registry: dict[str, Metric] | None = None, dtype: str = "double") -> dict[str, Metric]:
    """A registry with ``name`` added (the built-ins unchanged)."""
    out = dict(BUILTIN if registry is None else registry)
    out[name] = Metric(name, aggregate, min_effect, dtype)
    return out


def per_user_values(user_days: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """One row per user with one column per metric.

    The first-day window and the grouping share one shuffle by user_id; a
    user's rows are bounded by the number of days in the period.
    """
    dated = user_days.withColumn("first_date", F.min("date").over(Window.partitionBy("user_id")))
    return dated.groupBy("user_id").agg(*[m.aggregate().cast(m.dtype).alias(m.name) for m in metrics])


def metric_wide(user_days: DataFrame, assign: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """(experiment, user_id, arm, <metric columns>) for every eligible user."""
    return eligible(assign).join(per_user_values(user_days, metrics), "user_id")


def user_metrics(user_days: DataFrame, assign: DataFrame,
                 metrics: Sequence[Metric] = tuple(BUILTIN.values())) -> DataFrame:
    """Long samples: (experiment, metric, user_id, arm, value as double)."""
    wide = metric_wide(user_days, assign, metrics).select(
        "experiment", "user_id", "arm", *[F.col(m.name).cast("double").alias(m.name) for m in metrics]
    )
    return wide.unpivot(
        ["experiment", "user_id", "arm"], [m.name for m in metrics], "metric", "value"
    ).select("experiment", "metric", "user_id", F.col("arm").cast("int").alias("arm"), "value")


def effects_table(spark, metrics: Sequence[Metric]) -> DataFrame:
    """(metric, min_effect) of a registry, for metrics without a table row."""
    return spark.createDataFrame([(m.name, float(m.min_effect)) for m in metrics], "metric string, min_effect double")


def arm_totals(wide: DataFrame) -> DataFrame:
    """Users, revenue, messages and retained users per (experiment, arm)."""
    return wide.groupBy("experiment", "arm").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("arpu").cast("decimal(38,4)").alias("revenue"),
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("user_retention").cast("bigint").alias("retained"),
    )


def arm_summary(samples: DataFrame, keys: Sequence[str] = tuple(GROUP)) -> DataFrame:
    """Sizes, means, variances and difference of means per (experiment, metric), or by other ``keys``."""
    a = F.col("arm") == 0
    b = F.col("arm") == 1
    stats = samples.groupBy(*keys).agg(
        F.count_if(a).alias("n_a"), F.count_if(b).alias("n_b"),
        F.avg(F.when(a, F.col("value"))).alias("mean_a"),
        F.avg(F.when(b, F.col("value"))).alias("mean_b"),
        F.stddev_pop(F.when(a, F.col("value"))).alias("sd_pop_a"),
        F.stddev_pop(F.when(b, F.col("value"))).alias("sd_pop_b"),
        F.var_samp(F.when(a, F.col("value"))).alias("var_a"),
        F.var_samp(F.when(b, F.col("value"))).alias("var_b"),
    )
    return stats.select(
        *keys, "n_a", "n_b", "mean_a", "mean_b",
        (F.col("mean_b") - F.col("mean_a")).alias("delta"),
        F.when(F.col("n_a") > 0, F.col("n_b") / F.col("n_a")).alias("ratio"),
        "sd_pop_a", "var_a", "var_b", "sd_pop_b",
    )
