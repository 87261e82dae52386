"""Rank statistics: running counts over sorted values, Mann-Whitney U, A12,
empirical distribution functions and exact percentiles.

A group's values are never sorted in one task.  Values are first collapsed
to distinct (group, value) rows with counts; those rows are cut into value
ranges whose bounds come from ``percentile_approx``; running sums are taken
inside each range and shifted by the range's offset, a prefix sum over the
small per-range totals.  The bounds only balance the work: any bounds give
the same, exact result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ablift.functions.distributions import erfc_udf
from ablift.operators.metrics import GROUP

DEFAULT_BLOCKS = 64


def value_counts(samples: DataFrame, keys: Sequence[str], value: str = "value",
                 by_arm: bool = False) -> DataFrame:
    """Distinct (keys, value) rows with count ``c`` (or ``c_a``/``c_b`` per arm)."""
    if by_arm:
        return samples.groupBy(*keys, value).agg(
            F.count_if(F.col("arm") == 0).alias("c_a"), F.count_if(F.col("arm") == 1).alias("c_b")
        )
    return samples.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def with_range_blocks(counts: DataFrame, keys: Sequence[str], value: str = "value",
                      blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Adds ``block``: the index of the value range a distinct value falls in."""
    if blocks <= 1:
        return counts.withColumn("block", F.lit(0))
    fractions = [i / blocks for i in range(1, blocks)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, fractions, 1000).alias("__bounds")
    )
    # One row per group: the bounds table is bounded by the number of groups.
    joined = counts.join(F.broadcast(bounds), list(keys))
    block = F.size(F.filter("__bounds", lambda b: b < F.col(value)))
    return joined.withColumn("block", block).drop("__bounds")


def running_below(counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str],
                  value: str = "value", blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """For each distinct (keys, value) add ``<c>_below``: the sum of ``c`` over
    strictly smaller values of the group, and ``<c>_total``: the group total."""
    blocked = with_range_blocks(counts, keys, value, blocks)
    totals = blocked.groupBy(*keys, "block").agg(*[F.sum(c).alias(f"__t_{c}") for c in count_cols])
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "block",
        *[F.coalesce(F.sum(f"__t_{c}").over(earlier), F.lit(0)).alias(f"__o_{c}") for c in count_cols],
        *[F.sum(f"__t_{c}").over(whole).alias(f"{c}_total") for c in count_cols],
    )
    inside = Window.partitionBy(*keys, "block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.select(
        *keys, "block", value, *count_cols,
        *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"__l_{c}") for c in count_cols],
    )
    joined = local.join(offsets, [*keys, "block"])
    return joined.select(
        *keys, value, *count_cols,
        *[(F.col(f"__o_{c}") + F.col(f"__l_{c}")).alias(f"{c}_below") for c in count_cols],
        *[F.col(f"{c}_total") for c in count_cols],
    )


def mann_whitney_u(samples: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """U statistics and the normal-approximation two-sided p-value per group.

    u_b counts pairs with b > a plus half the ties; u_a = n_a n_b - u_b.  The
    tie term and n_a n_b are doubles, since t^3 overflows a long.
    """
    ranked = running_below(value_counts(samples, GROUP, by_arm=True), GROUP, ["c_a", "c_b"], blocks=blocks)
    t = (F.col("c_a") + F.col("c_b")).cast("double")
    per_group = ranked.groupBy(*GROUP).agg(
        F.first("c_a_total").alias("n_a"), F.first("c_b_total").alias("n_b"),
        F.sum(F.col("c_b").cast("double") * (F.col("c_a_below") + F.col("c_a") / 2.0)).alias("u_b"),
        F.sum(t * t * t - t).alias("tie_term"),
    ).where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    nab = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    var = nab / 12.0 * (n + 1.0 - F.col("tie_term") / (n * (n - 1.0)))
    staged = per_group.select(
        *GROUP, F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"),
        (nab - F.col("u_b")).alias("u_a"), "u_b", "tie_term",
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0)).alias("sigma"),
    )
    z = F.when(F.col("sigma") > 0, (F.abs(F.col("u_a") - nab / 2.0) - 0.5) / F.col("sigma"))
    staged = staged.withColumn("z", z)
    p = F.when(F.col("sigma") > 0, F.least(F.lit(1.0), erfc_udf(F.col("z") / F.sqrt(F.lit(2.0))))).otherwise(F.lit(1.0))
    return staged.withColumn("p_value", p)


def a12_effect(mwu: DataFrame) -> DataFrame:
    """A12 = P(B > A) + half the ties, and its mirror P(A > B) + half the ties."""
    nab = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return mwu.select(*GROUP, (F.col("u_b") / nab).alias("a12"), (F.col("u_a") / nab).alias("a12_compat"))


def ecdf(samples: DataFrame, keys: Sequence[str] = (*GROUP, "arm"), blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """n_le (values <= v) and ecdf = n_le / n for every distinct value v."""
    ranked = running_below(value_counts(samples, keys), keys, ["c"], blocks=blocks)
    n_le = F.col("c_below") + F.col("c")
    return ranked.select(*keys, "value", n_le.cast("bigint").alias("n_le"),
                         (n_le / F.col("c_total")).alias("ecdf"))


def exact_quantiles(samples: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    names: Sequence[str], blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Linearly interpolated quantiles x_floor(h) + frac(h) (x_floor(h)+1 - x_floor(h)),
    h = p (n - 1), from exact order statistics; plus ``n``."""
    ranked = running_below(value_counts(samples, keys), keys, ["c"], blocks=blocks)
    n = F.col("c_total")
    aggs = [F.first(n).alias("n")]
    for p, name in zip(probs, names):
        h = F.lit(p) * (n - 1)
        i_lo = F.floor(h)
        i_hi = F.least(i_lo + 1, n - 1)
        end = F.col("c_below") + F.col("c")
        aggs += [
            F.min(F.when(end > i_lo, F.col("value"))).alias(f"__lo_{name}"),
            F.min(F.when(end > i_hi, F.col("value"))).alias(f"__hi_{name}"),
            F.first(h - i_lo).alias(f"__f_{name}"),
        ]
    agg = ranked.groupBy(*keys).agg(*aggs)
    return agg.select(
        *keys, F.col("n").cast("bigint").alias("n"),
        *[(F.col(f"__lo_{m}") + F.col(f"__f_{m}") * (F.col(f"__hi_{m}") - F.col(f"__lo_{m}"))).alias(m) for m in names],
    )
