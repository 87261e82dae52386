"""The full analysis: every test on every metric of every experiment.

Experiments and metrics are group keys, never driver-side loops.  The
per-user samples are checkpointed once to the shared checkpoint folder and
every test branches from them; shared resampled distributions (bootstrap
deltas feed both the bootstrap and the permutation interval) are computed
once per :class:`Analysis`.

Tests are chosen by name from a registry; :func:`register_test` adds one,
a function from an :class:`Analysis` to rows of test results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.operators import decisions as dec
from ablift.operators import hypothesis, parametric, ranks, resampling
from ablift.operators.metrics import GROUP
from ablift.session import checkpoint_root

RESULT_COLUMNS = [
    "experiment", "metric", "test_name", "n_a", "n_b", "estimate", "statistic", "p_value",
    "ci_low", "ci_high", "n_required", "decision", "direction", "reason",
]


class Analysis:
    """Shared inputs of the tests over one table of per-user samples.

    ``compat=True`` reproduces the original computations (centred bootstrap
    p-value, t-test on bootstrap means with the control-sized power check,
    A12 read as P(A > B)); the default uses the corrected ones.
    """

    def __init__(self, samples: DataFrame, effects: DataFrame, replicates: int = resampling.REPLICATES,
                 seed: int = resampling.SEED, alpha: float = parametric.ALPHA, compat: bool = False,
                 materialize: bool = True):
        self.raw_samples = samples
        self.effects = effects
        self.replicates = replicates
        self.seed = seed
        self.alpha = alpha
        self.compat = compat
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cut lineage with a reliable checkpoint in the shared folder."""
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def samples(self) -> DataFrame:
        return self._keep(self.raw_samples)

    @cached_property
    def boot_means(self) -> DataFrame:
        return self._keep(resampling.bootstrap_arm_means(self.samples, self.replicates, self.seed))

    @cached_property
    def boot_delta(self) -> DataFrame:
        return resampling.bootstrap_delta(self.samples, arm_means=self.boot_means)

    @cached_property
    def perm_null(self) -> DataFrame:
        return self._keep(resampling.permutation_null(self.samples, self.replicates, self.seed))

    @cached_property
    def a12_boot(self) -> DataFrame:
        return self._keep(resampling.a12_bootstrap(self.samples, self.replicates, self.seed))

    @cached_property
    def mwu(self) -> DataFrame:
        return ranks.mann_whitney_u(self.samples)

    @cached_property
    def sizes(self) -> DataFrame:
        return parametric.sample_size_check(self.samples, self.effects, self.alpha)

    @cached_property
    def sizes_compat(self) -> DataFrame:
        return parametric.sample_size_check_compat(self.samples, self.effects, self.alpha)

    def replicates_table(self) -> DataFrame:
        """All resampled distributions in one long table, by ``kind``."""
        means = self.boot_means.select(
            *GROUP, F.when(F.col("arm") == 0, "mean_a").otherwise("mean_b").alias("kind"), "replicate", "value")
        delta = self.boot_delta.select(*GROUP, F.lit("delta").alias("kind"), "replicate", "value")
        perm = self.perm_null.select(*GROUP, F.lit("perm_null").alias("kind"), "replicate", "value")
        a12 = self.a12_boot.select(*GROUP, F.lit("a12").alias("kind"), "replicate", "value")
        return means.unionByName(delta).unionByName(perm).unionByName(a12)


def _bootstrap(a: Analysis) -> DataFrame:
    return hypothesis.bootstrap_test(a.samples, a.boot_delta, a.alpha, compat=a.compat)


def _t_test(a: Analysis) -> DataFrame:
    if a.compat:
        return hypothesis.t_test_compat(a.samples, a.sizes_compat, a.alpha, a.replicates, a.seed)
    return parametric.t_test(a.samples, a.sizes, alpha=a.alpha)


def _permutation(a: Analysis) -> DataFrame:
    return hypothesis.permutation_test(a.samples, a.perm_null, a.boot_delta, a.alpha)


def _mannwhitney(a: Analysis) -> DataFrame:
    return hypothesis.mann_whitney_test(a.mwu, a.a12_boot, a.alpha, compat=a.compat)


def _pooled_t(a: Analysis) -> DataFrame:
    return parametric.t_test(a.samples, a.sizes, equal_var=True, alpha=a.alpha).withColumn(
        "test_name", F.lit("t_test_pooled"))


TESTS: dict[str, Callable[[Analysis], DataFrame]] = {
    "bootstrap_test": _bootstrap,
    "t_test": _t_test,
    "permutation": _permutation,
    "mannwhitney": _mannwhitney,
}
DEFAULT_TESTS = tuple(TESTS)


def register_test(name: str, fn: Callable[[Analysis], DataFrame],
                  registry: dict[str, Callable[[Analysis], DataFrame]] | None = None):
    """A registry with test ``name`` added; ``fn`` returns result rows."""
    out = dict(TESTS if registry is None else registry)
    out[name] = fn
    return out


def run_tests(analysis: Analysis, tests: Sequence[str] = DEFAULT_TESTS,
              registry: dict[str, Callable[[Analysis], DataFrame]] | None = None) -> DataFrame:
    """Union of the chosen tests' results; an unknown test name raises KeyError."""
    reg = TESTS if registry is None else registry
    unknown = [t for t in tests if t not in reg]
    if unknown:
        raise KeyError(f"unknown tests {unknown}; known: {sorted(reg)}")
    parts = [reg[t](analysis) for t in tests]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    if "n_required" not in out.columns:
        out = out.withColumn("n_required", F.lit(None).cast("bigint"))
    extra = [c for c in ("sufficient",) if c in out.columns]
    return out.select(*RESULT_COLUMNS, *extra)


def analyze(analysis: Analysis, tests: Sequence[str] = DEFAULT_TESTS, registry=None) -> DataFrame:
    """Test results of every experiment and metric (the flagship table)."""
    return run_tests(analysis, tests, registry).drop("sufficient")


POOLED_REGISTRY = register_test("t_test_pooled", _pooled_t)


def distribution_markers(results: DataFrame) -> DataFrame:
    """Chart markers per result: ci_low, ci_high, null value and point estimate."""
    shown = results.where(F.col("test_name").isin("bootstrap_test", "permutation", "mannwhitney"))
    null = dec.null_value_of(F.col("test_name"))
    rows = shown.select(
        *GROUP, "test_name",
        F.col("ci_low").cast("double").alias("ci_low"), F.col("ci_high").cast("double").alias("ci_high"),
        null.alias("null"), F.col("estimate").cast("double").alias("point"),
    )
    return rows.unpivot([*GROUP, "test_name"], ["ci_low", "ci_high", "null", "point"], "marker", "value")
