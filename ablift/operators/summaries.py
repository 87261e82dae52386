"""Chart-ready tables behind distribution plots: histograms with automatic
bins, overlays on shared edges, Gaussian kernel densities and markers.

Each function takes any table of numeric ``value`` rows with group keys, so
it works on per-user samples and on resampled distributions alike.  Work is
done on distinct values with counts, in Spark aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.operators import ranks

GRID = 200
# Beyond this many bandwidths a Gaussian kernel is exactly 0.0 in doubles.
KERNEL_REACH = 40.0


def bin_rule(stats: DataFrame) -> DataFrame:
    """Adds ``k`` (bins), ``bin_lo`` and ``width`` from n, lo, hi, q1, q3.

    Width min(range / (log2 n + 1), max(2 IQR n^(-1/3), range / sqrt(n) / 2)),
    k = ceil(range / width) equal bins from lo to hi; a zero range gives one
    bin from lo - 0.5 to lo + 0.5.
    """
    n = F.col("n").cast("double")
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(n) + 1)
    fd = 2 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3.0)
    sqrt_half = rng / F.sqrt(n) / 2
    w = F.least(sturges, F.greatest(fd, sqrt_half))
    k = F.when(rng > 0, F.greatest(F.lit(1), F.ceil(rng / w))).otherwise(F.lit(1)).cast("int")
    staged = stats.withColumn("k", k)
    return staged.withColumn("bin_lo", F.when(rng > 0, F.col("lo")).otherwise(F.col("lo") - 0.5)).withColumn(
        "width", F.when(rng > 0, rng / F.col("k")).otherwise(F.lit(1.0)))


def _edge_stats(values: DataFrame, edge_keys: Sequence[str]) -> DataFrame:
    q = ranks.exact_quantiles(values, edge_keys, [0.25, 0.75], ["q1", "q3"])
    lim = values.groupBy(*edge_keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return bin_rule(q.join(lim, list(edge_keys)))


def histogram(values: DataFrame, keys: Sequence[str], edge_keys: Sequence[str] | None = None) -> DataFrame:
    """Density histogram per ``keys`` group; edges from ``edge_keys`` groups.

    With ``edge_keys`` a subset of ``keys`` several series share bin edges
    (an overlay) and each is normalised by its own count.  Empty bins are
    rows with count 0; the last bin includes the maximum.
    """
    keys = list(keys)
    edge_keys = list(edge_keys or keys)
    # One row per edge group: bounded by the number of groups.
    edges = F.broadcast(_edge_stats(values, edge_keys).select(*edge_keys, "k", "bin_lo", "width"))
    counts = ranks.value_counts(values, keys).join(edges, edge_keys)
    b = F.least(F.col("k"), F.floor((F.col("value") - F.col("bin_lo")) / F.col("width")).cast("int") + 1)
    edge = lambda n: F.col("bin_lo") + n * F.col("width")
    b = b - (F.col("value") < edge(b - 1)).cast("int") + ((b < F.col("k")) & (F.col("value") >= edge(b))).cast("int")
    binned = counts.groupBy(*keys, b.alias("bin")).agg(F.sum("c").alias("count"))
    series = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).join(edges, edge_keys)
    bins = series.select(*keys, "n", "k", "bin_lo", "width", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    out = bins.join(binned, [*keys, "bin"], "left").fillna(0, ["count"])
    low = F.col("bin_lo") + (F.col("bin") - 1) * F.col("width")
    high = F.when(F.col("bin") == F.col("k"), F.col("bin_lo") + F.col("k") * F.col("width")).otherwise(
        F.col("bin_lo") + F.col("bin") * F.col("width"))
    return out.select(
        *keys, F.col("bin").cast("int"), low.alias("bin_low"), high.alias("bin_high"),
        F.col("count").cast("bigint"), (F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
    )


def kde(values: DataFrame, keys: Sequence[str], grid: int = GRID) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max per group.

    Bandwidth h = stddev_samp * n^(-1/5); groups with n < 2 or zero spread
    give no rows.  Each distinct value only visits the grid points within
    ``KERNEL_REACH`` bandwidths, where its kernel is not exactly zero.
    """
    keys = list(keys)
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).withColumn(
        "step", (F.col("hi") - F.col("lo")) / (grid - 1))
    counts = ranks.value_counts(values, keys).join(F.broadcast(stats), keys)
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("lo")) / F.col("step"))).cast("int")
    last = F.least(F.lit(grid - 1), F.floor((F.col("value") + reach - F.col("lo")) / F.col("step"))).cast("int")
    pts = counts.where(first <= last).select(*keys, "value", "c", "lo", "step", "h",
                                             F.explode(F.sequence(first, last)).alias("i"))
    x = F.col("lo") + F.col("i") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    summed = pts.groupBy(*keys, "i").agg(F.sum(F.col("c") * F.exp(-z * z / 2)).alias("k_sum"))
    grid_rows = stats.select(*keys, "n", "h", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i"))
    out = grid_rows.join(summed, [*keys, "i"], "left").fillna(0.0, ["k_sum"])
    return out.select(
        *keys, F.col("i").cast("int"), (F.col("lo") + F.col("i") * F.col("step")).alias("x"),
        (F.col("k_sum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )
