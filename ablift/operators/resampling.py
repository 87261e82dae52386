"""Resampled distributions: bootstrap arm means and deltas, A12 bootstrap,
exact-size (multinomial) bootstrap and the permutation null.

Scale design.  Users with equal values are exchangeable, so every job
first collapses samples to distinct (group, arm, value) rows with counts;
the work is distinct values x replicates, never users x replicates.

* Poisson bootstrap: a value held by c users gets a Poisson(c) weight per
  replicate from a counter-based hash (:mod:`ablift.functions.sampling`).
  Tasks reduce their values to per-replicate partial sums before the
  shuffle, so the shuffled rows are tasks x groups x replicates.
* A12 bootstrap: values are cut into value ranges; each range reports its
  weight totals and within-range U per replicate, and a prefix sum over
  ranges completes U.
* Exact-size resamples (multinomial bootstrap, permutation): values are cut
  into hash blocks; each replicate's draws are split down a tree of blocks
  by their sizes, then within each block over its values.  That is exact.
* Permutation groups with at most R distinct splits are enumerated exactly.

Replicates are numbered 1..R; a replicate whose resample of an arm is empty
gives no row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ablift.functions import sampling
from ablift.operators import ranks
from ablift.operators.metrics import GROUP

SEED = 8
REPLICATES = 10_000
# Distinct values per block of the block-wise jobs; bounds task memory.
BLOCK_TARGET = 20_000
# The same for the A12 bootstrap, whose draws do not depend on the blocks.
A12_BLOCK = 5_000
# Values drawn per NumPy chunk (chunk x replicates weights in memory).
CHUNK = 256
# Parts of an arm's values that the Poisson bootstrap sums up apart from each other.
PARTS = 8
# Cells of the lattice on which the distribution of a resampled sum is worked out.
SUM_CELLS = 1 << 18
# Nodes among which the exact-size resamples split draws in one task.
FAN_OUT = 64
ARM_KEYS = [*GROUP, "arm"]


def _key(seed: int, purpose: str, *cols) -> F.Column:
    return F.xxhash64(F.lit(seed), F.lit(purpose), *cols)


def dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows dealt by ``keys`` to several tasks per core.

    The rows to resample are few, but each takes thousands of draws.  Without a fixed number of
    partitions Spark would merge such small ones, and a task or two would do all the work.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def arm_value_counts(samples: DataFrame, seed: int = SEED, purpose: str = "boot") -> DataFrame:
    """Distinct (experiment, metric, arm, value) with count ``c`` and draw key."""
    counts = samples.groupBy(*ARM_KEYS, "value").agg(F.count(F.lit(1)).alias("c"))
    return counts.withColumn("key", _key(seed, purpose, *[F.col(c) for c in ARM_KEYS], F.col("value")))


# ---------------------------------------------------------------- Poisson bootstrap

def _poisson_sums(keys_cols: list[str], replicates: int):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for group, sub in pdf.groupby(keys_cols, sort=False, dropna=False):
                reps = int(sub["reps"].iloc[0]) if "reps" in sub.columns else replicates
                sw = np.zeros(reps)
                swx = np.zeros(reps)
                keys = sampling.as_uint64(sub["key"].to_numpy())
                lam = sub["c"].to_numpy(dtype=float)
                vals = sub["value"].to_numpy(dtype=float)
                for start in range(0, len(sub), CHUNK):
                    sl = slice(start, start + CHUNK)
                    for r0 in range(1, reps + 1, 50_000):
                        count = min(50_000, reps + 1 - r0)
                        w = sampling.poisson_weights(keys[sl], lam[sl], r0, count)
                        sw[r0 - 1:r0 - 1 + count] += w.sum(axis=0)
                        swx[r0 - 1:r0 - 1 + count] += vals[sl] @ w
                out = pd.DataFrame({"replicate": np.arange(1, reps + 1, dtype=np.int32),
                                    "sw": sw, "swx": swx})
                for name, val in zip(keys_cols, group):
                    out.insert(0, name, val)
                yield out[[*keys_cols, "replicate", "sw", "swx"]]
    return run


def bootstrap_sums(samples: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                   purpose: str = "boot", reps_per_group: DataFrame | None = None) -> DataFrame:
    """(experiment, metric, arm, replicate, sw, swx): Poisson-weighted totals.

    ``reps_per_group`` (experiment, metric, reps) overrides the replicate
    count per group.
    """
    counts = arm_value_counts(samples, seed, purpose)
    if reps_per_group is not None:
        # One row per group: bounded by the number of groups.
        counts = counts.join(F.broadcast(reps_per_group.select(*GROUP, "reps")), GROUP)
    schema = "experiment string, metric string, arm int, replicate int, sw double, swx double"
    counts = dealt(counts.withColumn("part", F.pmod("key", F.lit(PARTS))), [*ARM_KEYS, "part"])
    partial = counts.mapInPandas(_poisson_sums(ARM_KEYS, replicates), schema)
    return partial.groupBy(*ARM_KEYS, "replicate").agg(F.sum("sw").alias("sw"), F.sum("swx").alias("swx"))


def resampled_sum(chances: np.ndarray, draws: int) -> np.ndarray:
    """Distribution of the sum, modulo ``len(chances)``, of ``draws`` independent cell numbers."""
    spectrum = np.fft.rfft(chances / chances.sum()) ** float(draws)
    total = np.fft.irfft(spectrum, len(chances))
    total[total < 1e-15] = 0  # rounding noise
    return total / total.sum()


def _mean_moments(seed: int, cells: int):
    """Moments of ``reps`` resampled means of one arm, from the cells that its values fall into."""
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        arm = pdf.iloc[0]
        n, reps = int(arm["n"]), int(arm["reps"])
        chances = np.bincount(pdf["cell"], pdf["weight"], cells)
        total = resampled_sum(chances, n)
        expected = n * (arm["mean"] - arm["low"]) / arm["step"]
        apart = np.mod(np.arange(cells) - expected + cells / 2, cells) - cells / 2
        some = np.flatnonzero(total)
        apart, total = apart[some], total[some]
        apart -= total @ apart
        spread = total @ apart**2
        if spread > 0:  # the cells' borders widen the distribution a little
            apart *= math.sqrt(n * arm["variance"] / spread)
        times = sampling.generator(seed, int(arm["key"])).multinomial(reps, total)
        off = times @ apart / reps
        return pdf[ARM_KEYS].head(1).assign(
            r=reps, m=arm["mean"] + off / n, v=times @ (apart - off) ** 2 / (reps - 1) / n**2 if reps > 1 else None)
    return draw


def bootstrap_mean_moments(samples: DataFrame, reps_per_group: DataFrame, seed: int = SEED, cells: int = SUM_CELLS) -> DataFrame:
    """(experiment, metric, arm, r, m, v): number, mean and variance of resampled means.

    ``reps_per_group`` (experiment, metric, reps) says how many to draw.  The sum of a
    whole resample has a known distribution, the n-fold convolution of the arm's
    values, and all replicates are drawn from it at once: a billion cost as much as ten.

    Values are counted on a lattice of at most ``cells`` cells, wide enough for every
    sum that Bernstein's inequality leaves a chance above 1e-13.  It is the
    values' own lattice (whole numbers, cents, hundredths of cents) where that fits, and so exact.  Otherwise
    a value between two cells is shared by them, which keeps the mean, and the variance is set right afterwards.
    """
    value = F.col("value")
    unit = F.lit(None).cast("double")
    for size in (1e-4, 1e-2, 1.0):  # the coarsest that holds all values wins
        unit = F.when(F.bool_and(F.abs(value / size - F.round(value / size)) < 1e-6), size).otherwise(unit)
    arms = samples.groupBy(*ARM_KEYS).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        F.min("value").alias("low"), F.max("value").alias("high"), unit.alias("unit"))
    farthest = F.greatest(F.col("high") - F.col("mean"), F.col("mean") - F.col("low"))
    jumps = farthest * (32 / 3)
    reach = F.least(F.col("n") * farthest, jumps + F.sqrt(jumps * jumps + 64 * F.col("n") * F.col("variance")))
    fits = F.coalesce(2 * reach / F.col("unit") < cells - 2, F.lit(False))
    arms = arms.where("n > 0").withColumn("exact", fits).withColumn(
        "step", F.when(fits, F.col("unit")).otherwise(2 * reach / (cells - 2)))
    arms = arms.join(reps_per_group.select(*GROUP, "reps"), GROUP).withColumn("key", _key(seed, "means", *ARM_KEYS))
    place = (value - F.col("low")) / F.col("step")
    placed = samples.groupBy(*ARM_KEYS, "value").count().join(arms, ARM_KEYS).withColumn("place", F.when(F.col("exact"), F.round(place)).otherwise(place))
    upper = F.col("place") - F.floor("place")
    shares = F.explode(F.array(F.struct(F.floor("place").alias("cell"), (1 - upper).alias("share")), F.struct((F.floor("place") + 1).alias("cell"), upper.alias("share"))))
    arm_columns = ["n", "reps", "mean", "variance", "low", "step", "key"]
    lattice = (
        placed.select(*ARM_KEYS, *arm_columns, "count", shares.alias("s")).where("s.share > 0")
        .groupBy(*ARM_KEYS, *arm_columns, F.pmod("s.cell", F.lit(cells)).alias("cell")).agg(F.sum(F.col("count") * F.col("s.share")).alias("weight"))
    )
    return dealt(lattice, ARM_KEYS).groupBy(*ARM_KEYS).applyInPandas(_mean_moments(seed, cells), "experiment string, metric string, arm int, r long, m double, v double")


def bootstrap_arm_means(samples: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """R resampled means per (experiment, metric, arm)."""
    sums = bootstrap_sums(samples, replicates, seed)
    return sums.where(F.col("sw") > 0).select(
        *ARM_KEYS, "replicate", (F.col("swx") / F.col("sw")).alias("value")
    )


def bootstrap_delta(samples: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                    arm_means: DataFrame | None = None) -> DataFrame:
    """R resampled mean(B) - mean(A) per (experiment, metric)."""
    means = bootstrap_arm_means(samples, replicates, seed) if arm_means is None else arm_means
    a = means.where(F.col("arm") == 0).select(*GROUP, "replicate", F.col("value").alias("ma"))
    b = means.where(F.col("arm") == 1).select(*GROUP, "replicate", F.col("value").alias("mb"))
    return a.join(b, [*GROUP, "replicate"]).select(*GROUP, "replicate", (F.col("mb") - F.col("ma")).alias("value"))


# ---------------------------------------------------------------- A12 bootstrap

def _blocks_per_group(counts: DataFrame, keys: list[str], target: int) -> DataFrame:
    sizes = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("__k"))
    # One row per group: bounded by the number of groups.
    return F.broadcast(sizes.select(*keys, F.greatest(F.lit(1), F.ceil(F.col("__k") / target)).cast("int").alias("n_blocks")))


def range_blocks(counts: DataFrame, keys: list[str], target: int = BLOCK_TARGET) -> DataFrame:
    """``block``: value-range index, about ``target`` distinct values per block.

    Blocks come from the exact rank of each distinct value, so they, and the
    draws that depend on them, are the same whatever the partitioning.
    """
    nb = _blocks_per_group(counts, keys, target)
    joined = counts.join(nb, keys)
    single = joined.where(F.col("n_blocks") <= 1).withColumn("block", F.lit(0))
    multi = joined.where(F.col("n_blocks") > 1)
    ranked = ranks.running_below(multi.withColumn("__one", F.lit(1)), keys, ["__one"])
    ranked = ranked.join(multi.drop("__one"), [*keys, "value"])
    block = F.floor(F.col("__one_below") * F.col("n_blocks") / F.col("__one_total")).cast("int")
    cols = [c for c in joined.columns]
    return single.unionByName(ranked.withColumn("block", block).select(*cols, "block")).drop("n_blocks")


def hash_blocks(counts: DataFrame, keys: list[str], target: int = BLOCK_TARGET) -> DataFrame:
    """``block``: a hash bucket of the value, about ``target`` distinct values per block."""
    nb = _blocks_per_group(counts, keys, target)
    return counts.join(nb, keys).withColumn(
        "block", F.pmod(F.xxhash64(F.col("value")), F.col("n_blocks")).cast("int")
    )


def _a12_partials(replicates: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        carry = np.zeros(replicates)
        sb = np.zeros(replicates)
        u = np.zeros(replicates)
        ka, kb = sampling.as_uint64(pdf["key_a"].to_numpy()), sampling.as_uint64(pdf["key_b"].to_numpy())
        ca, cb = pdf["c_a"].to_numpy(dtype=float), pdf["c_b"].to_numpy(dtype=float)
        for start in range(0, len(pdf), CHUNK):
            sl = slice(start, start + CHUNK)
            wa = sampling.poisson_weights(ka[sl], ca[sl], 1, replicates).astype(float)
            wb = sampling.poisson_weights(kb[sl], cb[sl], 1, replicates).astype(float)
            below = np.cumsum(wa, axis=0) - wa + carry
            u += (wb * (below + wa / 2.0)).sum(axis=0)
            carry += wa.sum(axis=0)
            sb += wb.sum(axis=0)
        first = pdf.iloc[0]
        return pd.DataFrame({
            "experiment": first["experiment"], "metric": first["metric"], "block": int(first["block"]),
            "replicate": np.arange(1, replicates + 1, dtype=np.int32), "sa": carry, "sb": sb, "u": u,
        })
    return run


def a12_bootstrap(samples: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                  block_target: int = A12_BLOCK) -> DataFrame:
    """R bootstrap values of A12 = P(B > A) + half the ties per (experiment, metric).

    Uses the same per-value weights as :func:`bootstrap_arm_means`.
    """
    counts = arm_value_counts(samples, seed)
    pooled = counts.groupBy(*GROUP, "value").agg(
        F.sum(F.when(F.col("arm") == 0, F.col("c"))).alias("c_a"),
        F.sum(F.when(F.col("arm") == 1, F.col("c"))).alias("c_b"),
        F.max(F.when(F.col("arm") == 0, F.col("key"))).alias("key_a"),
        F.max(F.when(F.col("arm") == 1, F.col("key"))).alias("key_b"),
    ).fillna(0, ["c_a", "c_b", "key_a", "key_b"])
    both = pooled.groupBy(*GROUP).agg(F.sum("c_a").alias("n_a"), F.sum("c_b").alias("n_b")).where(
        (F.col("n_a") > 0) & (F.col("n_b") > 0)
    ).select(*GROUP)
    blocked = range_blocks(pooled.join(both, GROUP, "left_semi"), GROUP, block_target)
    schema = "experiment string, metric string, block int, replicate int, sa double, sb double, u double"
    parts = dealt(blocked, [*GROUP, "block"]).groupBy(*GROUP, "block").applyInPandas(_a12_partials(replicates), schema)
    before = Window.partitionBy(*GROUP, "replicate").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifted = parts.withColumn("prefix_a", F.coalesce(F.sum("sa").over(before), F.lit(0.0)))
    per_rep = shifted.groupBy(*GROUP, "replicate").agg(
        F.sum(F.col("u") + F.col("sb") * F.col("prefix_a")).alias("u"),
        F.sum("sa").alias("sa"), F.sum("sb").alias("sb"),
    )
    return per_rep.where((F.col("sa") > 0) & (F.col("sb") > 0)).select(
        *GROUP, "replicate", (F.col("u") / (F.col("sa") * F.col("sb"))).alias("value")
    )


# ---------------------------------------------------------------- exact-size allocations

def _keys_schema(keys_cols: list[str]) -> str:
    return ", ".join(f"{c} {'int' if c == 'arm' else 'string'}" for c in keys_cols)


def _split_node(kind: str, seed: int, keys_cols: list[str]):
    """Split each replicate's draws of one node among its parts."""
    def run(parts: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        if parts.empty:  # a group that has draws but none of these values
            return pd.DataFrame(columns=[*keys_cols, "node", "alloc"])
        parts = parts.sort_values("node")
        first = parts.iloc[0]
        rng = sampling.generator(seed, int(first["key"]))
        draws = np.asarray(drawn.iloc[0]["alloc"], dtype=np.int64)
        return parts[[*keys_cols, "node"]].assign(alloc=list(sampling.split_draws(rng, parts["size"].to_numpy(np.int64), draws, kind == "multinomial")))
    return run


def _sum_block(kind: str, replicates: int, seed: int, keys_cols: list[str]):
    """Sum of each replicate's draws from the values of one block."""
    def run(values: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        if values.empty:
            return pd.DataFrame(columns=[*keys_cols, "replicate", "s"])
        values = values.sort_values("value")
        first = values.iloc[0]
        rng = sampling.generator(seed, int(first["bkey"]))
        draws = np.asarray(drawn.iloc[0]["alloc"], dtype=np.int64)
        sums = np.zeros(replicates)
        for value, part in zip(values["value"], sampling.split_draws(rng, values["c"].to_numpy(np.int64), draws, kind == "multinomial"), strict=True):
            sums += value * part
        out = pd.DataFrame({"replicate": np.arange(1, replicates + 1, dtype=np.int32), "s": sums})
        for name in reversed(keys_cols):
            out.insert(0, name, first[name])
        return out
    return run


def allocated_blocks(counts: DataFrame, keys_cols: list[str], draws: DataFrame, kind: str, replicates: int, seed: int,
                     purpose: str, block_target: int, blocks: Callable[..., DataFrame] = hash_blocks) -> tuple[DataFrame, DataFrame]:
    """Blocks of values, and each replicate's number of draws from every block.

    ``blocks`` deals the values, :func:`hash_blocks` or :func:`range_blocks`.

    ``draws`` holds the whole number per group in its column ``draws``; they are made
    without (hypergeometric) or with (multinomial) replacement.

    Draws go down a tree: a group's are split among up to ``FAN_OUT`` nodes, each node's among
    its parts, and so on down to blocks of values.  That is exact, and a task
    handles one node, however many blocks a group has.
    """
    keys = [F.col(c) for c in keys_cols]
    blocked = blocks(counts, keys_cols, block_target).withColumn("bkey", _key(seed, purpose + ":block", *keys, F.col("block")))
    levels, most = 0, counts.groupBy(*keys_cols).count().agg(F.max("count")).first()[0] or 0
    while FAN_OUT**levels < most / block_target:
        levels += 1
    own = [k.alias(c) for k, c in zip(keys, keys_cols, strict=True)]  # columns that are told apart from those of ``counts``
    allocs = draws.select(*own, F.lit(0).alias("node"), F.array_repeat(F.col("draws").cast("long"), replicates).alias("alloc"))
    for level in range(levels - 1, -1, -1):
        parts = blocked.groupBy(*keys_cols, F.floor(F.col("block") / FAN_OUT**level).cast("int").alias("node")).agg(F.sum("c").alias("size"))
        parts = parts.withColumn("above", F.floor(F.col("node") / FAN_OUT).cast("int")).withColumn("key", _key(seed, f"{purpose}:{level}", *keys, F.col("above")))
        allocs = parts.groupBy(*keys_cols, "above").cogroup(allocs.withColumnRenamed("node", "above").groupBy(*keys_cols, "above")).applyInPandas(
            _split_node(kind, seed, keys_cols), f"{_keys_schema(keys_cols)}, node int, alloc array<bigint>")
    return blocked, allocs.withColumnRenamed("node", "block")


def _allocated_sums(counts: DataFrame, keys_cols: list[str], draws: DataFrame, kind: str,
                    replicates: int, seed: int, purpose: str, block_target: int) -> DataFrame:
    """Per (keys, replicate): sum of the values drawn, see :func:`allocated_blocks`."""
    blocked, allocs = allocated_blocks(counts, keys_cols, draws, kind, replicates, seed, purpose, block_target)
    keys = [*keys_cols, "block"]
    sums = dealt(blocked, keys).groupBy(*keys).cogroup(dealt(allocs, keys).groupBy(*keys)).applyInPandas(
        _sum_block(kind, replicates, seed, keys_cols), f"{_keys_schema(keys_cols)}, replicate int, s double")
    return sums.groupBy(*keys_cols, "replicate").agg(F.sum("s").alias("s"))


def bootstrap_delta_multinomial(samples: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                                block_target: int = BLOCK_TARGET) -> DataFrame:
    """Bootstrap of mean(B) - mean(A) with resamples of exactly n_a and n_b users."""
    counts = samples.groupBy(*ARM_KEYS, "value").agg(F.count(F.lit(1)).alias("c"))
    sizes = counts.groupBy(*ARM_KEYS).agg(F.sum("c").alias("draws"))
    both = sizes.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("arms")).where(F.col("arms") == 2).select(*GROUP)
    counts = counts.join(both, GROUP, "left_semi")
    sums = _allocated_sums(counts, ARM_KEYS, sizes, "multinomial", replicates, seed, "multinomial", block_target)
    means = sums.join(sizes, ARM_KEYS).select(*ARM_KEYS, "replicate", (F.col("s") / F.col("draws")).alias("m"))
    a = means.where(F.col("arm") == 0).select(*GROUP, "replicate", F.col("m").alias("ma"))
    b = means.where(F.col("arm") == 1).select(*GROUP, "replicate", F.col("m").alias("mb"))
    return a.join(b, [*GROUP, "replicate"]).select(*GROUP, "replicate", (F.col("mb") - F.col("ma")).alias("value"))


def _enumerate_splits(replicates: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf["value"].to_numpy(dtype=float)
        arms = pdf["arm"].to_numpy()
        n_a, n_b = int((arms == 0).sum()), int((arms == 1).sum())
        total = vals.sum()
        first = pdf.iloc[0]
        order = np.argsort(vals, kind="stable")
        vals = vals[order]
        small, pick_a = (n_a, True) if n_a <= n_b else (n_b, False)
        sums = np.array([vals[list(c)].sum() for c in itertools.combinations(range(len(vals)), small)])
        s_a = sums if pick_a else total - sums
        delta = (total - s_a) / n_b - s_a / n_a
        return pd.DataFrame({"experiment": first["experiment"], "metric": first["metric"],
                             "replicate": np.arange(1, len(delta) + 1, dtype=np.int32), "value": delta})
    return run


def permutation_null(samples: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                     block_target: int = BLOCK_TARGET) -> DataFrame:
    """mean(B) - mean(A) under random relabelling that keeps both arm sizes.

    Columns experiment, metric, replicate, value and ``enumerated``: groups
    with C(n, n_a) <= R give every split once, the others R sampled splits.
    """
    sizes = samples.groupBy(*GROUP).agg(
        F.count_if(F.col("arm") == 0).alias("n_a"), F.count_if(F.col("arm") == 1).alias("n_b"),
        F.sum("value").alias("total"),
    ).where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    n = F.col("n_a") + F.col("n_b")
    small_side = F.least("n_a", "n_b")
    # log C(n, k) as a sum of k log terms; k > 64 already gives C(n, k) > 1e37 > R.
    log_c = F.aggregate(
        F.sequence(F.lit(1), F.least(small_side, F.lit(64)).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + F.log(n - small_side + i) - F.log(i),
    )
    sizes = sizes.withColumn(
        "enumerated", (small_side <= 64) & (log_c <= F.lit(math.log(replicates) + 1e-9))
    )
    small = samples.join(F.broadcast(sizes.where("enumerated").select(*GROUP)), GROUP, "left_semi")
    enumerated = small.groupBy(*GROUP).applyInPandas(
        _enumerate_splits(replicates), "experiment string, metric string, replicate int, value double"
    ).withColumn("enumerated", F.lit(True))
    large = samples.join(sizes.where(~F.col("enumerated")).select(*GROUP), GROUP, "left_semi")
    counts = large.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("c"))
    draws = sizes.select(*GROUP, F.col("n_b").alias("draws"))
    sums = _allocated_sums(counts, GROUP, draws, "hypergeometric", replicates, seed, "perm", block_target)
    sampled = sums.join(sizes, GROUP).select(
        *GROUP, "replicate",
        (F.col("s") / F.col("n_b") - (F.col("total") - F.col("s")) / F.col("n_a")).alias("value"),
        F.lit(False).alias("enumerated"),
    )
    return enumerated.unionByName(sampled)
