"""Experiments that start mid-period, measured on all of their users.

The usual rule leaves out users who were there before an experiment began.  Here each
user counts from the first day on which they have an arm, and what they did before that day
takes out the part of the differences between users that was there already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ablift.operators.metrics import GROUP, arm_summary
from ablift.operators.parametric import t_statistics


def since_start(user_days: DataFrame) -> DataFrame:
    """Revenue and messages of every user since and before their start in each experiment.

    Columns ``experiment``, ``metric``, ``user_id``, ``arm``, ``value`` (from the start on), ``before`` and ``earlier``
    (whether the user has days before the start).  Users who switched arms are left out.
    The running totals and the grouping share one shuffle by user.
    """
    user = Window.partitionBy("user_id")
    past = user.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = user_days.select(
        "user_id", "date", "flags", F.count(F.lit(1)).over(past).alias("n_before"),
        *[F.struct(F.sum(column).over(user).cast("decimal(38,4)").alias("total"),
                   F.coalesce(F.sum(column).over(past), F.lit(0)).cast("decimal(38,4)").alias("before")).alias(metric)
          for metric, column in (("arpu", "price_usd"), ("messages", "messages_count"))])
    assigned = days.select("user_id", "date", "n_before", "arpu", "messages", F.explode("flags").alias("experiment", "flag"))
    starts = assigned.groupBy("user_id", "experiment").agg(
        F.min("flag").alias("lowest"), F.max("flag").alias("highest"),
        F.min_by(F.struct("n_before", "arpu", "messages"), "date").alias("start"),
    ).where("lowest = highest")
    values = F.array(*[F.struct(
        F.lit(m).alias("metric"), (F.col(f"start.{m}.total") - F.col(f"start.{m}.before")).cast("double").alias("value"),
        F.col(f"start.{m}.before").cast("double").alias("before")) for m in ("arpu", "messages")])
    return starts.select("experiment", "user_id", F.col("highest").cast("int").alias("arm"),
                         (F.col("start.n_before") > 0).alias("earlier"), F.inline(values))


def late_start_effects(samples: DataFrame) -> DataFrame:
    """Differences between arms, plain and adjusted for earlier activity, from :func:`since_start`.

    ``theta`` is the slope of values over earlier ones among both arms' users; each value is
    lowered by theta times the user's lead over the mean before the start.  That
    leaves the expected difference as it is, since arms are dealt at random, and narrows its error.
    """
    slopes = samples.groupBy(*GROUP).agg(
        F.count_if("earlier").alias("n_earlier"), F.avg("before").alias("mean_before"),
        F.when(F.min("before") < F.max("before"), F.covar_pop("value", "before") / F.var_pop("before")).otherwise(F.lit(0.0)).alias("theta"))
    plain = t_statistics(arm_summary(samples)).select(*GROUP, "n_a", "n_b", "delta", "p_value")
    lowered = samples.join(slopes, GROUP).withColumn("value", F.col("value") - F.col("theta") * (F.col("before") - F.col("mean_before")))
    adjusted = t_statistics(arm_summary(lowered)).select(*GROUP, F.col("delta").alias("adjusted_delta"), F.col("p_value").alias("adjusted_p_value"))
    return plain.join(slopes, GROUP).join(adjusted, GROUP).select(
        *GROUP, "n_a", "n_b", "n_earlier", "theta", "delta", "p_value", "adjusted_delta", "adjusted_p_value")
