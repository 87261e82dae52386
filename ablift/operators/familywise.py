"""All metrics of an experiment judged together at one error rate.

Each of several tests can be significant by chance.  Here users are relabelled with all
their values at once, and a metric is compared with the greatest difference that any
metric shows under the same labels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.functions import sampling
from ablift.operators import resampling
from ablift.operators.metrics import GROUP
from ablift.operators.parametric import ALPHA


def _sum_profiles(replicates: int, seed: int):
    """Every metric's sum over the users of one block that each replicate labels as treated."""
    def run(profiles: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        if profiles.empty:
            return pd.DataFrame(columns=["experiment", "metric", "replicate", "s"])
        values = np.stack(profiles["value"].to_numpy())
        order = np.lexsort(values.T)
        first = profiles.iloc[0]
        rng = sampling.generator(seed, int(first["bkey"]))
        draws = np.asarray(drawn.iloc[0]["alloc"], dtype=np.int64)
        sums = np.zeros((values.shape[1], replicates))
        for profile, part in zip(values[order], sampling.split_draws(rng, profiles["c"].to_numpy(np.int64)[order], draws, False), strict=True):
            for total, value in zip(sums, profile, strict=True):
                if value:
                    total += value * part
        return pd.DataFrame({
            "experiment": first["experiment"], "metric": np.repeat(np.asarray(first["names"], object), replicates),
            "replicate": np.tile(np.arange(1, replicates + 1, dtype=np.int32), len(sums)), "s": sums.ravel()})
    return run


def familywise_test(samples: DataFrame, alpha: float = ALPHA, replicates: int = resampling.REPLICATES,
                    seed: int = resampling.SEED, block_target: int = resampling.BLOCK_TARGET) -> DataFrame:
    """Permutation p-values per (experiment, metric) corrected for the number of metrics.

    ``samples`` holds one value of each metric for every user of an experiment.  ``statistic`` is the
    difference of means in standard deviations of all users; ``p_adjusted`` the share of
    relabellings whose greatest statistic reaches it.  A metric that is the same for all
    users has neither and takes no part.  Users with equal values count as one profile, and
    relabellings are drawn block by block, so no task holds an experiment's users.
    """
    treated = F.col("arm") == 1
    observed = samples.groupBy(*GROUP).agg(
        F.count_if(~treated).alias("n_a"), F.count_if(treated).alias("n_b"), F.sum("value").alias("total"),
        (F.avg(F.when(treated, F.col("value"))) - F.avg(F.when(~treated, F.col("value")))).alias("delta"),
        F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias("spread"),
    ).where("n_a > 0 AND n_b > 0").withColumn("statistic", F.abs("delta") / F.col("spread"))
    users = samples.groupBy("experiment", "user_id").agg(F.sort_array(F.collect_list(F.struct("metric", "value"))).alias("all"))
    profiles = users.groupBy("experiment", F.col("all.metric").alias("names"), F.col("all.value").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    draws = observed.groupBy("experiment").agg(F.max("n_b").alias("draws"))
    blocked, allocs = resampling.allocated_blocks(
        profiles.join(draws.select("experiment"), "experiment", "left_semi"), ["experiment"], draws, "hypergeometric", replicates, seed, "family", block_target)
    keys = ["experiment", "block"]
    sums = resampling.dealt(blocked, keys).groupBy(*keys).cogroup(resampling.dealt(allocs, keys).groupBy(*keys)).applyInPandas(
        _sum_profiles(replicates, seed), "experiment string, metric string, replicate int, s double").groupBy(*GROUP, "replicate").agg(F.sum("s").alias("s"))
    under_null = F.abs(F.col("s") / F.col("n_b") - (F.col("total") - F.col("s")) / F.col("n_a")) / F.col("spread")
    greatest = sums.join(observed, GROUP).groupBy("experiment", "replicate").agg(F.max(under_null).alias("greatest"))
    reached = F.col("greatest") >= F.col("statistic") * (1 - 1e-9) - 1e-12  # equal up to rounding counts
    p = observed.join(greatest, "experiment").groupBy(*GROUP).agg(F.avg(reached.cast("double")).alias("p_adjusted"))
    sign = F.when(F.col("delta") > 0, "+").when(F.col("delta") < 0, "-")
    return observed.join(p, GROUP, "left").select(
        *GROUP, "n_a", "n_b", "delta", "statistic", "p_adjusted", F.when(F.col("p_adjusted") <= alpha, sign).alias("direction"))
