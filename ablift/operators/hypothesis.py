"""The four tests of an experiment, each one row per (experiment, metric).

* ``bootstrap_test``: p = (1 + #|d* - d| >= |d|) / (R + 1) on bootstrap
  deltas d*, interval from their 6th and 94th percentiles.  The compat form
  takes the share of d* >= d, which stays near 0.5 whatever the effect.
* ``permutation_test``: two-sided p = min(1, 2 min(G, L)) from the
  permutation null, interval from the bootstrap deltas.
* ``mann_whitney_test``: normal-approximation p of U, judged on A12 with a
  bootstrap interval around 0.5.  The compat form reports P(A > B).
* ``t_test`` lives in :mod:`ablift.operators.parametric`; its compat form,
  a pooled t-test of bootstrap means, is here.

Interval percentiles use Spark's exact ``percentile`` over the replicates
of a group, which are bounded by the replicate count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.functions import distributions as dist
from ablift.operators import decisions as dec
from ablift.operators import resampling
from ablift.operators.metrics import GROUP, arm_summary
from ablift.operators.parametric import ALPHA

# Values within this relative distance of the observed statistic count as equal.
REL_TOL = 1e-9


def _tolerance() -> F.Column:
    return F.lit(REL_TOL) * (F.abs("mean_a") + F.abs("mean_b") + F.lit(1.0))


def interval(replicates: DataFrame, alpha: float = ALPHA, keys=GROUP) -> DataFrame:
    """(keys, ci_low, ci_high, n_rep): linear-interpolated alpha/2 and 1 - alpha/2 percentiles."""
    return replicates.groupBy(*keys).agg(
        F.percentile("value", [alpha / 2, 1 - alpha / 2]).alias("__q"), F.count(F.lit(1)).alias("n_rep")
    ).select(*keys, F.col("__q")[0].alias("ci_low"), F.col("__q")[1].alias("ci_high"), "n_rep")


def _finish(df: DataFrame, test_name: str, null_value: float, alpha: float) -> DataFrame:
    p, lo, hi = F.col("p_value"), F.col("ci_low"), F.col("ci_high")
    decision = dec.decision(p, lo, hi, null_value, alpha)
    return df.select(
        *GROUP, F.lit(test_name).alias("test_name"), "n_a", "n_b", "estimate", "statistic",
        "p_value", "ci_low", "ci_high", decision.alias("decision"),
        dec.direction(p, lo, hi, null_value, alpha).alias("direction"),
        dec.standard_reason(p, lo, hi, decision, alpha).alias("reason"),
    )


def bootstrap_test(samples: DataFrame, boot_delta: DataFrame, alpha: float = ALPHA,
                   compat: bool = False) -> DataFrame:
    """Bootstrap test of the difference of means per group with both arms non-empty."""
    summary = arm_summary(samples).where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    joined = boot_delta.join(summary.select(*GROUP, "delta", "mean_a", "mean_b"), GROUP)
    tol = _tolerance()
    d = F.col("delta")
    counts = joined.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rep"),
        F.count_if(F.abs(F.col("value") - d) >= F.abs(d) - tol).alias("n_far"),
        F.count_if(F.col("value") >= d - tol).alias("n_ge"),
        F.percentile("value", [alpha / 2, 1 - alpha / 2]).alias("__q"),
    )
    p = (F.col("n_ge") / F.col("n_rep")) if compat else ((F.col("n_far") + 1) / (F.col("n_rep") + 1))
    stats = summary.join(counts, GROUP).select(
        *GROUP, "n_a", "n_b", F.col("delta").alias("estimate"), F.lit(None).cast("double").alias("statistic"),
        p.cast("double").alias("p_value"), F.col("__q")[0].alias("ci_low"), F.col("__q")[1].alias("ci_high"),
    )
    return _finish(stats, "bootstrap_test", 0.0, alpha)


def permutation_p_values(samples: DataFrame, perm_null: DataFrame) -> DataFrame:
    """Per group: delta, N and the two-sided and absolute-value p-values."""
    summary = arm_summary(samples).where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    joined = perm_null.join(summary.select(*GROUP, "delta", "mean_a", "mean_b"), GROUP)
    tol = _tolerance()
    d = F.col("delta")
    counts = joined.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_null"),
        F.bool_or("enumerated").alias("enumerated"),
        F.count_if(F.col("value") >= d - tol).alias("n_ge"),
        F.count_if(F.col("value") <= d + tol).alias("n_le"),
        F.count_if(F.abs(F.col("value")) >= F.abs(d) - tol).alias("n_abs"),
    )
    one = F.when(F.col("enumerated"), F.lit(0)).otherwise(F.lit(1))
    g = (F.col("n_ge") + one) / (F.col("n_null") + one)
    lo = (F.col("n_le") + one) / (F.col("n_null") + one)
    return summary.join(counts, GROUP).select(
        *GROUP, "n_a", "n_b", "delta", "n_null", "enumerated",
        F.least(F.lit(1.0), 2 * F.least(g, lo)).cast("double").alias("p_value"),
        ((F.col("n_abs") + 1) / (F.col("n_null") + 1)).cast("double").alias("p_abs"),
    )


def permutation_test(samples: DataFrame, perm_null: DataFrame, boot_delta: DataFrame,
                     alpha: float = ALPHA) -> DataFrame:
    """Permutation test of the difference of means with the bootstrap interval."""
    pv = permutation_p_values(samples, perm_null)
    stats = pv.join(interval(boot_delta, alpha).drop("n_rep"), GROUP, "left").select(
        *GROUP, "n_a", "n_b", F.col("delta").alias("estimate"),
        F.lit(None).cast("double").alias("statistic"), "p_value", "ci_low", "ci_high",
    )
    return _finish(stats, "permutation", 0.0, alpha)


def mann_whitney_test(mwu: DataFrame, a12_boot: DataFrame, alpha: float = ALPHA,
                      compat: bool = False) -> DataFrame:
    """Mann-Whitney test judged on A12 = P(B > A) + ties/2 (compat: P(A > B) + ties/2)."""
    boot = a12_boot.withColumn("value", 1 - F.col("value")) if compat else a12_boot
    nab = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    u = F.col("u_a") if compat else F.col("u_b")
    stats = mwu.join(interval(boot, alpha).drop("n_rep"), GROUP, "left").select(
        *GROUP, "n_a", "n_b", (u / nab).alias("estimate"), u.alias("statistic"), "p_value", "ci_low", "ci_high",
    )
    return _finish(stats, "mannwhitney", 0.5, alpha)


def t_test_compat(samples: DataFrame, sizes_compat: DataFrame, alpha: float = ALPHA,
                  replicates: int = resampling.REPLICATES, seed: int = resampling.SEED) -> DataFrame:
    """Pooled t-test of R' bootstrap means of B against R' of A.

    R' = max(R, n_required) per group.  The means are treated as observations, so t grows with sqrt(R'); this is
    the original test kept for comparison, not a valid test.
    """
    reps = sizes_compat.select(
        *GROUP, F.greatest(F.lit(replicates), F.coalesce("n_required", F.lit(0))).cast("long").alias("reps"), "n_required", "sufficient",
    )
    moments = resampling.bootstrap_mean_moments(samples, reps, seed)
    moments = moments.groupBy(*GROUP).agg(*[
        F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{x}") for arm, x in ((0, "a"), (1, "b")) for c in ("r", "m", "v")
    ]).fillna(0, ["r_a", "r_b"])
    ra, rb = F.col("r_a").cast("double"), F.col("r_b").cast("double")
    df = ra + rb - 2
    se = F.sqrt(((ra - 1) * F.col("v_a") + (rb - 1) * F.col("v_b")) / df * (1 / ra + 1 / rb))
    staged = moments.withColumn("se", F.when((F.col("r_a") >= 2) & (F.col("r_b") >= 2) & (se > 0), se))
    staged = staged.withColumn("df", df).withColumn("estimate", F.col("m_b") - F.col("m_a"))
    staged = staged.withColumn("statistic", F.col("estimate") / F.col("se"))
    staged = staged.withColumn("p_value", F.when(F.col("se").isNotNull(), dist.t_two_sided_p_udf("statistic", "df")))
    staged = staged.withColumn("q", F.when(F.col("se").isNotNull(), dist.t_quantile_udf(F.lit(1 - alpha / 2), F.col("df"))))
    staged = staged.withColumn("ci_low", F.col("estimate") - F.col("q") * F.col("se")).withColumn(
        "ci_high", F.col("estimate") + F.col("q") * F.col("se"))
    summary = arm_summary(samples).select(*GROUP, "n_a", "n_b")
    joined = staged.join(reps, GROUP).join(summary, GROUP)
    p, lo, hi = F.col("p_value"), F.col("ci_low"), F.col("ci_high")
    decision = dec.decision(p, lo, hi, 0.0, alpha, F.col("sufficient"))
    base_reason = dec.standard_reason(p, lo, hi, dec.decision(p, lo, hi, 0.0, alpha), alpha)
    reason = F.when(~F.coalesce("sufficient", F.lit(False)), F.concat_ws("; ", F.format_string(
        "too few users for this test: %d in control and %d in treatment, where %s are needed",
        F.col("n_a"), F.col("n_b"), F.coalesce(F.col("n_required").cast("string"), F.lit("undefined"))),
        base_reason)).otherwise(base_reason)
    return joined.select(
        *GROUP, F.lit("t_test").alias("test_name"), "n_a", "n_b", "estimate", "statistic", "df", "p_value",
        "ci_low", "ci_high", "n_required", decision.alias("decision"),
        dec.direction(p, lo, hi, 0.0, alpha).alias("direction"), reason.alias("reason"), "sufficient",
        F.col("reps").alias("replicates"),
    )
