"""Sample-size check and t-tests on per-user samples, one row per group.

Everything up to the per-group moments is a Spark aggregate; only the
distribution functions run in pandas UDFs over the small group table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.functions import distributions as dist
from ablift.operators import decisions as dec
from ablift.operators.metrics import GROUP, arm_summary

ALPHA, POWER = 0.12, 0.8

T_COLUMNS = [
    "experiment", "metric", "test_name", "n_a", "n_b", "estimate", "statistic", "df", "p_value",
    "ci_low", "ci_high", "n_required", "decision", "direction", "reason",
]


def _required(summary: DataFrame, effects: DataFrame, alpha: float, power: float) -> DataFrame:
    # metric_effects holds one row per metric; broadcast is safe and bounded.
    joined = summary.join(F.broadcast(effects.select("metric", "min_effect")), "metric", "left")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") > 0) & (F.col("sd_pop_a") > 0) & F.col("min_effect").isNotNull()
    d = F.when(valid, F.col("min_effect") / F.col("sd_pop_a"))
    n1 = F.when(valid, dist.required_n1_udf(d, F.col("ratio"), F.lit(alpha), F.lit(power)))
    return joined.withColumn("effect_size", d).withColumn("n1", n1)


def sample_size_check(samples: DataFrame, effects: DataFrame, alpha: float = ALPHA,
                      power: float = POWER) -> DataFrame:
    """Whether each arm reaches the size a t-test needs for the minimum effect.

    n1 solves power(n1) = ``power`` for a two-sided two-sample t-test with
    ratio*n1 treatment users and effect size min_effect / sd_pop(A); each
    arm is compared with its own requirement.
    """
    req = _required(arm_summary(samples), effects, alpha, power)
    nra = F.ceil(F.col("n1")).cast("bigint")
    nrb = F.ceil(F.col("ratio") * F.col("n1")).cast("bigint")
    return req.select(
        *GROUP, "n_a", "n_b", "effect_size", "ratio",
        nra.alias("n_required_a"), nrb.alias("n_required_b"),
        F.coalesce((F.col("n_a") >= nra) & (F.col("n_b") >= nrb), F.lit(False)).alias("sufficient"),
    )


def sample_size_check_compat(samples: DataFrame, effects: DataFrame, alpha: float = ALPHA,
                             power: float = POWER) -> DataFrame:
    """The control-sized check: both arms compared with ceil(n1)."""
    req = _required(arm_summary(samples), effects, alpha, power)
    nr = F.ceil(F.col("n1")).cast("bigint")
    return req.select(
        *GROUP, "effect_size", "ratio", nr.alias("n_required"),
        F.coalesce((F.col("n_a") >= nr) & (F.col("n_b") >= nr), F.lit(False)).alias("sufficient"),
    )


def t_statistics(summary: DataFrame, equal_var: bool = False, alpha: float = ALPHA) -> DataFrame:
    """Adds se, df, statistic, p_value, ci_low, ci_high to an arm summary."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("var_a"), F.col("var_b")
    if equal_var:
        df = na + nb - 2
        s2 = ((na - 1) * va + (nb - 1) * vb) / df
        se = F.sqrt(s2 * (1 / na + 1 / nb))
    else:
        ua, ub = va / na, vb / nb
        se = F.sqrt(ua + ub)
        df = F.try_divide((ua + ub) * (ua + ub), ua * ua / (na - 1) + ub * ub / (nb - 1))
    defined = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se > 0)
    staged = summary.withColumn("se", F.when(defined, se)).withColumn("df", F.when(defined, df))
    staged = staged.withColumn("statistic", F.col("delta") / F.col("se"))
    staged = staged.withColumn("p_value", F.when(F.col("se").isNotNull(), dist.t_two_sided_p_udf("statistic", "df")))
    staged = staged.withColumn(
        "q", F.when(F.col("se").isNotNull(), dist.t_quantile_udf(F.lit(1 - alpha / 2), F.col("df")))
    )
    return (
        staged.withColumn("ci_low", F.col("delta") - F.col("q") * F.col("se"))
        .withColumn("ci_high", F.col("delta") + F.col("q") * F.col("se"))
    )


def t_test(samples: DataFrame, sizes: DataFrame, equal_var: bool = False, alpha: float = ALPHA) -> DataFrame:
    """Welch (or pooled, ``equal_var=True``) t-test of B against A per group.

    ``sizes`` is the output of :func:`sample_size_check`; an insufficient
    sample forces KEEP_RUNNING while the direction is still reported.
    """
    stats = t_statistics(arm_summary(samples), equal_var, alpha).join(
        sizes.select(*GROUP, "n_required_a", "n_required_b", "sufficient"), GROUP, "left"
    )
    p, lo, hi = F.col("p_value"), F.col("ci_low"), F.col("ci_high")
    decision = dec.decision(p, lo, hi, 0.0, alpha, F.col("sufficient"))
    base_reason = dec.standard_reason(p, lo, hi, dec.decision(p, lo, hi, 0.0, alpha), alpha)
    reason = F.when(
        ~F.coalesce(F.col("sufficient"), F.lit(False)),
        F.concat_ws("; ", F.format_string(
            "too few users for this test: %d in control and %d in treatment, where %s and %s are needed",
            F.col("n_a"), F.col("n_b"),
            F.coalesce(F.col("n_required_a").cast("string"), F.lit("undefined")),
            F.coalesce(F.col("n_required_b").cast("string"), F.lit("undefined")),
        ), base_reason),
    ).otherwise(base_reason)
    return stats.select(
        *GROUP, F.lit("t_test").alias("test_name"), "n_a", "n_b", F.col("delta").alias("estimate"),
        "statistic", "df", "p_value", "ci_low", "ci_high", F.col("n_required_a").alias("n_required"),
        decision.alias("decision"), dec.direction(p, lo, hi, 0.0, alpha).alias("direction"),
        reason.alias("reason"), "sufficient",
    )


def revenue_lift(samples: DataFrame, metric: str = "arpu") -> DataFrame:
    """Arm sizes and means of one metric with Welch's two-sided p-value."""
    stats = t_statistics(arm_summary(samples.where(F.col("metric") == metric)))
    return stats.select("experiment", "n_a", "mean_a", "n_b", "mean_b", "delta", "p_value")
