"""How much longer an experiment must run before a t-test can decide it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.functions.distributions import detectable_effect_udf
from ablift.operators.assignment import eligible, first_day
from ablift.operators.metrics import GROUP, arm_summary
from ablift.operators.parametric import ALPHA, POWER


def recent_users(latest: DataFrame, assign: DataFrame, days: int = 7) -> DataFrame:
    """Eligible users of each arm first seen in the last ``days`` calendar days: ``experiment``, ``new_a``, ``new_b``."""
    end = latest.agg(F.max("date").alias("end"))
    recent = first_day(latest).crossJoin(end).where(F.col("first_date") > F.date_sub("end", days)).select("user_id")
    return eligible(assign).join(recent, "user_id").groupBy("experiment").agg(
        F.count_if(F.col("arm") == 0).alias("new_a"), F.count_if(F.col("arm") == 1).alias("new_b"))


def _days(have: str, need: str, new: str, period: int) -> F.Column:
    """Whole days until an arm has the users it needs; null if it never will."""
    missing = F.col(need) - F.col(have)
    return F.when(missing <= 0, F.lit(0)).when(F.col(new) > 0, F.expr(f"({period} * ({need} - {have}) + {new} - 1) div {new}"))


def days_to_decision(samples: DataFrame, sizes: DataFrame, recent: DataFrame, period: int = 7,
                     alpha: float = ALPHA, power: float = POWER) -> DataFrame:
    """Days left at the pace of the last ``period`` days, and the effect that can be shown today.

    ``sizes`` is the output of ``sample_size_check`` for ``samples`` and ``recent`` that of
    :func:`recent_users`.  ``days_left`` is null where an arm that needs users gets none.
    ``detectable_effect`` is a difference of means in the metric's own unit.
    """
    spread = arm_summary(samples).select(*GROUP, "sd_pop_a")
    rows = sizes.join(spread, GROUP).join(recent, "experiment", "left").fillna(0, ["new_a", "new_b"])
    a, b = _days("n_a", "n_required_a", "new_a", period), _days("n_b", "n_required_b", "new_b", period)
    known = F.col("effect_size").isNotNull()
    effect = detectable_effect_udf(F.col("n_a"), F.col("ratio"), F.lit(alpha), F.lit(power)) * F.col("sd_pop_a")
    return rows.select(
        *GROUP, "n_a", "n_b", "n_required_a", "n_required_b", "new_a", "new_b",
        F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b)).cast("bigint").alias("days_left"),
        F.when(known, effect).alias("detectable_effect"))
