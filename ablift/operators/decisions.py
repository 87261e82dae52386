"""Decisions per test, verdicts per experiment and the evidence behind them.

``REJECT`` rejects the change (no significant difference), ``ACCEPT``
accepts it with a direction, ``KEEP_RUNNING`` asks for more data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCEPT, REJECT, KEEP_RUNNING = "ACCEPT", "REJECT", "KEEP_RUNNING"

RESULT_COLUMNS = [
    "experiment", "metric", "test_name", "n_a", "n_b", "estimate", "statistic", "p_value",
    "ci_low", "ci_high", "decision", "direction", "reason",
]


def _bad(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def direction(p: Column, lo: Column, hi: Column, null_value: Column | float, alpha: float) -> Column:
    """``+`` / ``-`` when p <= alpha and the interval lies above / below the null."""
    nv = null_value if isinstance(null_value, Column) else F.lit(null_value)
    valid = ~(_bad(p) | _bad(lo) | _bad(hi))
    return (
        F.when(valid & (p <= alpha) & (lo > nv), F.lit("+"))
        .when(valid & (p <= alpha) & (hi < nv), F.lit("-"))
    )


def decision(p: Column, lo: Column, hi: Column, null_value: Column | float, alpha: float,
             sufficient: Column | None = None) -> Column:
    """REJECT when p > alpha; ACCEPT when the interval excludes the null value;
    KEEP_RUNNING otherwise, for undefined inputs, or when ``sufficient`` is not true."""
    nv = null_value if isinstance(null_value, Column) else F.lit(null_value)
    invalid = _bad(p) | _bad(lo) | _bad(hi)
    base = (
        F.when(invalid, F.lit(KEEP_RUNNING))
        .when(p > alpha, F.lit(REJECT))
        .when((lo > nv) | (hi < nv), F.lit(ACCEPT))
        .otherwise(F.lit(KEEP_RUNNING))
    )
    if sufficient is None:
        return base
    return F.when(F.coalesce(sufficient, F.lit(False)), base).otherwise(F.lit(KEEP_RUNNING))


def null_value_of(test_name: Column) -> Column:
    """0.5 for the Mann-Whitney A12 estimate, 0 for differences of means."""
    return F.when(test_name == "mannwhitney", F.lit(0.5)).otherwise(F.lit(0.0))


def fmt(c: Column) -> Column:
    """A number for a reason text, rounded to six decimals."""
    return F.coalesce(F.format_string("%.6f", c), F.lit("null"))


def standard_reason(p: Column, lo: Column, hi: Column, dec: Column, alpha: float) -> Column:
    """Plain-words reason for a decision on a p-value and an interval."""
    return (
        F.when(_bad(p) | _bad(lo) | _bad(hi), F.lit("statistic undefined: an arm is too small or constant"))
        .when(dec == REJECT, F.format_string("no effect shown: p = %s is above the level of %s", fmt(p), F.lit(str(alpha))))
        .when(dec == ACCEPT, F.format_string("effect shown: p = %s is within the level of %s and the interval (%s, %s) leaves out 'no effect'",
                                             fmt(p), F.lit(str(alpha)), fmt(lo), fmt(hi)))
        .otherwise(F.format_string("undecided: p = %s is within the level of %s, yet the interval (%s, %s) includes 'no effect'",
                                   fmt(p), F.lit(str(alpha)), fmt(lo), fmt(hi)))
    )


def decide(results: DataFrame, alpha: float = 0.12) -> DataFrame:
    """(experiment, metric, test_name, decision, direction) recomputed from p and CI.

    A ``t_test`` row whose own decision is KEEP_RUNNING for an insufficient
    sample keeps it; direction follows the same rule.
    """
    nv = null_value_of(F.col("test_name"))
    p, lo, hi = F.col("p_value"), F.col("ci_low"), F.col("ci_high")
    base = decision(p, lo, hi, nv, alpha)
    under = F.lit(False)
    if "sufficient" in results.columns:
        under = (F.col("test_name") == "t_test") & F.col("sufficient").eqNullSafe(F.lit(False))
    return results.select(
        "experiment", "metric", "test_name",
        F.when(under, F.lit(KEEP_RUNNING)).otherwise(base).alias("decision"),
        direction(p, lo, hi, nv, alpha).alias("direction"),
    )


def experiment_verdict(results: DataFrame) -> DataFrame:
    """One verdict per experiment from its decided test results.

    All REJECT: REJECTED.  No ACCEPT: KEEP_RUNNING.  Otherwise ACCEPTED with
    the effect from every row that has a direction: ``negative``,
    ``positive`` or ``mixed`` (then ``needs_review``).  One ACCEPT suffices.
    """
    agg = results.groupBy("experiment").agg(
        F.count_if(F.col("decision") == ACCEPT).alias("n_accept"),
        F.count_if(F.col("decision") == REJECT).alias("n_reject"),
        F.count_if(F.col("decision") == KEEP_RUNNING).alias("n_keep_running"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("direction") == "+").alias("n_plus"),
        F.count_if(F.col("direction") == "-").alias("n_minus"),
    )
    verdict = (
        F.when(F.col("n_reject") == F.col("n"), F.lit("REJECTED"))
        .when(F.col("n_accept") == 0, F.lit("KEEP_RUNNING"))
        .otherwise(F.lit("ACCEPTED"))
    )
    effect = F.when(verdict == "ACCEPTED", (
        F.when((F.col("n_plus") > 0) & (F.col("n_minus") > 0), F.lit("mixed"))
        .when(F.col("n_minus") > 0, F.lit("negative"))
        .when(F.col("n_plus") > 0, F.lit("positive"))
    ))
    return agg.select(
        "experiment", verdict.alias("verdict"), effect.alias("effect"),
        "n_accept", "n_reject", "n_keep_running",
        F.coalesce(effect == "mixed", F.lit(False)).alias("needs_review"),
    )


def verdict_by_lowest_p(results: DataFrame) -> DataFrame:
    """One verdict per experiment from the test with the lowest p-value.

    Undefined p-values are passed over; ties go to the first metric, then the first
    test name.  An experiment without any p-value keeps running.
    """
    p = F.col("p_value")
    usable = F.when(p.isNotNull() & ~F.isnan(p), F.struct("p_value", "metric", "test_name", "decision", "direction"))
    best = results.groupBy("experiment").agg(F.min(usable).alias("best"))
    effect = F.when(F.col("best.decision") == ACCEPT, F.when(F.col("best.direction") == "+", "positive").when(F.col("best.direction") == "-", "negative"))
    verdict = F.when(F.col("best.decision") == ACCEPT, "ACCEPTED").when(F.col("best.decision") == REJECT, "REJECTED").otherwise("KEEP_RUNNING")
    return best.select("experiment", verdict.alias("verdict"), effect.alias("effect"), "best.metric", "best.test_name", "best.p_value")


def verdict_evidence(results: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The results behind each verdict in reading order, ranked per experiment.

    ACCEPTED: ACCEPT rows, then the rest.  KEEP_RUNNING: only KEEP_RUNNING
    rows.  REJECTED: none.  Each block is ordered by metric, then test_name.
    """
    joined = results.join(verdicts.select("experiment", "verdict"), "experiment")
    kept = joined.where(
        (F.col("verdict") == "ACCEPTED")
        | ((F.col("verdict") == "KEEP_RUNNING") & (F.col("decision") == KEEP_RUNNING))
    )
    block = F.when(F.col("decision") == ACCEPT, 0).otherwise(1)
    w = Window.partitionBy("experiment").orderBy(block, "metric", "test_name")
    return kept.select(
        "experiment", F.row_number().over(w).cast("int").alias("rank"),
        "metric", "test_name", "decision", "direction", "reason",
    )
