"""A/A calibration of the t-test and the Mann-Whitney test.

For every (experiment, metric) the eligible users are pooled and split at
random into arms of the original sizes, ``n_splits`` times.  Each split is
tested by Welch's t-test and the Mann-Whitney normal approximation (no
sample-size rule); a calibrated test is significant in about ``alpha`` of
the splits.

A split only decides how many of each distinct value go to arm B, a
multivariate hypergeometric draw.  Draws go down a tree of value-range blocks
and then over the values of each block, one after the other, so the
work is distinct values x splits and no group is handled whole by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ablift.functions import distributions as dist
from ablift.functions import sampling
from ablift.operators import resampling
from ablift.operators.metrics import GROUP
from ablift.plans.load import Load

SPLITS = 1000


def _split_block(splits: int, seed: int):
    def run(values: pd.DataFrame, allocs: pd.DataFrame) -> pd.DataFrame:
        cols = ["experiment", "metric", "block", "split", "na", "sa", "sa2", "nb", "sb", "sb2", "u"]
        if values.empty or allocs.empty:
            return pd.DataFrame(columns=cols)
        values = values.sort_values("value")
        first = values.iloc[0]
        rng = sampling.generator(seed, int(first["bkey"]))
        draws = np.asarray(allocs.iloc[0]["alloc"], dtype=np.int64)
        counts = values["c"].to_numpy(dtype=np.int64)
        na, sa, sa2, nb, sb, sb2, u = np.zeros((7, splits))
        for v, c, b in zip(values["value"].to_numpy(dtype=float), counts, sampling.split_draws(rng, counts, draws, replace=False), strict=True):
            a = c - b
            u += b * (na + a / 2.0)
            na += a
            sa += a * v
            sa2 += a * (v * v)
            nb += b
            sb += b * v
            sb2 += b * (v * v)
        return pd.DataFrame({
            "experiment": first["experiment"], "metric": first["metric"], "block": int(first["block"]),
            "split": np.arange(1, splits + 1, dtype=np.int32),
            "na": na, "sa": sa, "sa2": sa2, "nb": nb, "sb": sb, "sb2": sb2, "u": u,
        })
    return run


def aa_calibration(samples: DataFrame, splits: int = SPLITS, seed: int = resampling.SEED,
                   alpha: float = 0.12, block_target: int = resampling.BLOCK_TARGET) -> DataFrame:
    """(experiment, metric, test_name, n_splits, share) for ``t_test`` and ``mannwhitney``."""
    sizes = samples.groupBy(*GROUP).agg(
        F.count_if(F.col("arm") == 0).alias("n_a"), F.count_if(F.col("arm") == 1).alias("n_b"))
    sizes = sizes.where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    counts = samples.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("c")).join(
        sizes.select(*GROUP), GROUP, "left_semi")
    t = F.col("c").cast("double")
    ties = counts.groupBy(*GROUP).agg(F.sum(t * t * t - t).alias("tie_term"))
    draws = sizes.select(*GROUP, F.col("n_b").alias("draws"))
    blocked, allocs = resampling.allocated_blocks(
        counts, GROUP, draws, "hypergeometric", splits, seed, "aa", block_target, resampling.range_blocks)
    schema = ("experiment string, metric string, block int, split int, na double, sa double, sa2 double, "
              "nb double, sb double, sb2 double, u double")
    keys = [*GROUP, "block"]
    parts = resampling.dealt(blocked, keys).groupBy(*keys).cogroup(resampling.dealt(allocs, keys).groupBy(*keys)).applyInPandas(
        _split_block(splits, seed), schema)
    before = Window.partitionBy(*GROUP, "split").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("prefix_a", F.coalesce(F.sum("na").over(before), F.lit(0.0)))
    per = parts.groupBy(*GROUP, "split").agg(
        *[F.sum(c).alias(c) for c in ("na", "sa", "sa2", "nb", "sb", "sb2")],
        F.sum(F.col("u") + F.col("nb") * F.col("prefix_a")).alias("u_b"),
    ).join(ties, GROUP)
    na, nb = F.col("na"), F.col("nb")
    var_a = (F.col("sa2") - F.col("sa") * F.col("sa") / na) / (na - 1)
    var_b = (F.col("sb2") - F.col("sb") * F.col("sb") / nb) / (nb - 1)
    ua, ub = F.greatest(var_a, F.lit(0.0)) / na, F.greatest(var_b, F.lit(0.0)) / nb
    se = F.sqrt(ua + ub)
    df = F.try_divide((ua + ub) * (ua + ub), ua * ua / (na - 1) + ub * ub / (nb - 1))
    defined = (na >= 2) & (nb >= 2) & (se > 0)
    staged = per.withColumn("t", F.when(defined, (F.col("sb") / nb - F.col("sa") / na) / se)).withColumn(
        "df", F.when(defined, df))
    staged = staged.withColumn("p_t", F.when(F.col("t").isNotNull(), dist.t_two_sided_p_udf("t", "df")))
    nab = na * nb
    n = na + nb
    sigma = F.sqrt(F.greatest(nab / 12.0 * (n + 1.0 - F.col("tie_term") / (n * (n - 1.0))), F.lit(0.0)))
    z = (F.abs(nab - F.col("u_b") - nab / 2.0) - 0.5) / sigma
    staged = staged.withColumn("sigma", sigma).withColumn("z", F.when(F.col("sigma") > 0, z))
    staged = staged.withColumn("p_mw", F.when(F.col("sigma") > 0, F.least(
        F.lit(1.0), dist.erfc_udf(F.col("z") / F.sqrt(F.lit(2.0))))).otherwise(F.lit(1.0)))
    long = staged.select(*GROUP, "split", F.inline(F.array(
        F.struct(F.lit("t_test").alias("test_name"), F.col("p_t").alias("p")),
        F.struct(F.lit("mannwhitney").alias("test_name"), F.col("p_mw").alias("p")),
    )))
    return long.groupBy(*GROUP, "test_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_splits"),
        (F.count_if(F.col("p") <= alpha) / F.count(F.lit(1))).cast("double").alias("share"),
    )


def aa_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    return aa_calibration(Load(spark, folder).user_metrics)
