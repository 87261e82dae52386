"""Jobs: one function per query, each taking (spark, folder) and returning a
DataFrame over the export tables found in ``folder``.

They are thin compositions of the operators; see the operator modules for
what each step computes and how it scales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.functions.files import is_redelivery
from ablift.operators import (
    assignment, breakdowns, cleaning, decisions, differences, familywise, forecast, hypothesis, influence, late_start, merge,
    metrics, parametric, quality, ranks, reconciliation, resampling, summaries, timeline,
)
from ablift.operators.metrics import GROUP
from ablift.plans.analysis import POOLED_REGISTRY, Analysis, analyze, distribution_markers, run_tests
from ablift.plans.load import Load
from ablift.session import checkpoint_root
from ablift.sources import tables

ARM_GROUP = [*GROUP, "arm"]


# ------------------------------------------------------------------ load and cleaning

def parse_flags(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).parsed


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).quarantine


def flatten_flags(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.flatten_flags(Load(spark, folder).snapshots)


def list_experiments(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).experiments


def drop_unflagged(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).flagged


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).latest


def latest_snapshot_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).latest_per_file


def dedup_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).payments_dedup


def debounce_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).payments_clean


def debounce_payments_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder, per_user_debounce=True).payments_clean


def join_messages(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return merge.join_messages(load.latest, load.messages)


def user_days(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).user_days


def user_days_compat(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).user_days_compat


def file_date(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return quality.file_dates(load.snapshots, load.messages, load.payments)


def daily_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_file_catalog(tables.landing_files(spark, folder))


def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    parsed = load.store_flags()
    load.payments_dedup = load.payments_dedup.checkpoint()  # read here and by the debounce
    return quality.data_quality(parsed, load.payments, load.payments_dedup, load.payments_clean,
                                load.experiments, load.assignments)


def redelivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What re-delivered files change in the tables that the analysis reads.

    Both runs read the same parsed payloads, and each stores the tables that its metrics are worked out from.
    """
    after = Load(spark, folder)
    checkpoint_root(spark)
    after.flagged = after.flagged.checkpoint()
    first = {name: getattr(after, name).where(~is_redelivery(F.col("file_name"))) for name in ("snapshots", "messages", "payments")}
    before = Load(spark, folder, exports=first)
    before.flagged = after.flagged.where(~is_redelivery(F.col("file_name")))
    for load in (before, after):
        load.user_days, load.assignments = load.user_days.checkpoint(), load.assignments.checkpoint()
    tables_by_key = {"user_days": ["user_id", "date"], "assignments": ["experiment", "user_id"], "user_metrics": ["experiment", "metric", "user_id"]}
    rows = [differences.compare_tables(getattr(before, name), getattr(after, name), keys, name) for name, keys in tables_by_key.items()]
    return rows[0].union(rows[1]).union(rows[2])


# ------------------------------------------------------------------ assignment and metrics

def encode_arm(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    load.store_flags()
    return assignment.encode_arm(load.latest, load.experiments)


def assignments(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).assignments


def assigned_only(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return assignment.assigned_only(load.user_days, load.assignments)


def first_day(spark: SparkSession, folder: str) -> DataFrame:
    return assignment.first_day(Load(spark, folder).latest)


def metric_arpu(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).metric_wide.select("experiment", "user_id", "arm", "arpu")


def metric_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).metric_wide.select("experiment", "user_id", "arm", "messages")


def metric_retention(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).metric_wide.select("experiment", "user_id", "arm", "user_retention")


def user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Load(spark, folder).user_metrics


def custom_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of a metric registered by name: payments per user (sum of payment_rows)."""
    registry = metrics.register("payments", lambda: F.sum("payment_rows"), 1.0)
    load = Load(spark, folder, metric_registry=registry)
    return load.user_metrics.where(F.col("metric") == "payments")


def arm_totals(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.arm_totals(Load(spark, folder).metric_wide)


def arm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.arm_summary(Load(spark, folder).user_metrics).drop("sd_pop_b")


# ------------------------------------------------------------------ parametric tests

def sample_size_check(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return parametric.sample_size_check(load.user_metrics, load.min_effects())


def sample_size_check_compat(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return parametric.sample_size_check_compat(load.user_metrics, load.min_effects())


def t_test(spark: SparkSession, folder: str) -> DataFrame:
    return run_t_test(spark, folder)


def t_test_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return run_t_test(spark, folder, equal_var=True)


def run_t_test(spark: SparkSession, folder: str, equal_var: bool = False) -> DataFrame:
    """The samples are stored first, since sizes and statistics both read them."""
    a = _analysis(spark, folder)
    return parametric.t_test(a.samples, a.sizes, equal_var=equal_var).select(*parametric.T_COLUMNS)


def t_test_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The original t-test, on bootstrap means of each arm instead of users."""
    return run_tests(_analysis(spark, folder, compat=True), ["t_test"]).drop("sufficient")


def revenue_lift_ttest(spark: SparkSession, folder: str) -> DataFrame:
    return parametric.revenue_lift(Load(spark, folder).user_metrics)


def segment_effects(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return breakdowns.segment_effects(load.user_metrics, breakdowns.user_segments(load.latest, load.snapshots))


def experiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.experiment_timeline(Load(spark, folder).user_days)


def experiment_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.experiment_interactions(Load(spark, folder).metric_wide)


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return breakdowns.revenue_by_product(load.payments_clean, load.payments, load.latest, load.assignments)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    load = Load(spark, folder)
    return breakdowns.retention_curve(load.latest, load.assignments)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment line under the step that dropped it or the arm that counts it."""
    load = Load(spark, folder)
    load.store_flags()
    load.payments_dedup = load.payments_dedup.checkpoint()  # read here and by the debounce
    return reconciliation.revenue_reconciliation(
        load.payments, load.payments_dedup, load.payments_clean, load.latest, load.assignments, load.experiments)


def late_start_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Experiments on all users they ever assigned, adjusted for activity before that."""
    checkpoint_root(spark)
    return late_start.late_start_effects(late_start.since_start(Load(spark, folder).user_days).checkpoint())


def decisive_users(spark: SparkSession, folder: str) -> DataFrame:
    return influence.decisive_users(_analysis(spark, folder).samples)


def days_to_decision(spark: SparkSession, folder: str) -> DataFrame:
    """How long until each experiment has enough users, from last week's growth."""
    load = Load(spark, folder)
    a = Analysis(load.user_metrics, load.min_effects())
    return forecast.days_to_decision(a.samples, a.sizes, forecast.recent_users(load.latest, load.assignments))


# ------------------------------------------------------------------ ranks

def mann_whitney_u(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).mwu


def a12_effect(spark: SparkSession, folder: str) -> DataFrame:
    return ranks.a12_effect(_analysis(spark, folder).mwu)


def percentile_ci(spark: SparkSession, folder: str) -> DataFrame:
    return ranks.exact_quantiles(_analysis(spark, folder).samples, ARM_GROUP, [0.06, 0.94], ["q_low", "q_high"])


def ecdf(spark: SparkSession, folder: str) -> DataFrame:
    return ranks.ecdf(_analysis(spark, folder).samples, ARM_GROUP)


# ------------------------------------------------------------------ resampling and tests

def _analysis(spark: SparkSession, folder: str, compat: bool = False) -> Analysis:
    load = Load(spark, folder)
    samples = load.user_metrics_compat if compat else load.user_metrics
    return Analysis(samples, load.min_effects(), compat=compat)


def bootstrap_arm_means(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.bootstrap_arm_means(Load(spark, folder).user_metrics)


def bootstrap_delta(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).boot_delta


def bootstrap_delta_multinomial(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.bootstrap_delta_multinomial(_analysis(spark, folder).samples)


def a12_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.a12_bootstrap(_analysis(spark, folder).samples)


def permutation_null(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.permutation_null(_analysis(spark, folder).samples).drop("enumerated")


def permutation_p_abs(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    pv = hypothesis.permutation_p_values(a.samples, a.perm_null)
    return pv.select(*GROUP, "delta", F.col("n_null").cast("bigint"), F.col("p_abs").alias("p_value"))


def familywise_test(spark: SparkSession, folder: str) -> DataFrame:
    """Permutation p-values of an experiment's metrics, corrected for there being several."""
    return familywise.familywise_test(_analysis(spark, folder).samples)


def bootstrap_test(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return hypothesis.bootstrap_test(a.samples, a.boot_delta)


def bootstrap_test_compat(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return hypothesis.bootstrap_test(a.samples, a.boot_delta, compat=True)


def permutation_test(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return hypothesis.permutation_test(a.samples, a.perm_null, a.boot_delta)


def mann_whitney_test(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return hypothesis.mann_whitney_test(a.mwu, a.a12_boot)


def mann_whitney_test_compat(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return hypothesis.mann_whitney_test(a.mwu, a.a12_boot, compat=True)


def replicates_table(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).replicates_table()


# ------------------------------------------------------------------ flagship and reports

def analyze_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Every test on every metric of every experiment, decided."""
    return analyze(_analysis(spark, folder))


def analyze_experiments_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship with the original computations (fan-out merge included)."""
    return analyze(_analysis(spark, folder, compat=True))


def custom_test(spark: SparkSession, folder: str) -> DataFrame:
    """Tests chosen by name, including one registered next to the built-ins."""
    return analyze(_analysis(spark, folder), ["t_test", "t_test_pooled", "mannwhitney"], POOLED_REGISTRY)


def test_decision(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.decide(run_tests(_analysis(spark, folder)))


def experiment_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.experiment_verdict(analyze(_analysis(spark, folder)))


def verdict_by_lowest_p(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.verdict_by_lowest_p(analyze(_analysis(spark, folder)))


def verdict_evidence(spark: SparkSession, folder: str) -> DataFrame:
    results = analyze(_analysis(spark, folder))
    return decisions.verdict_evidence(results, decisions.experiment_verdict(results))


def distribution_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    return distribution_markers(analyze(_analysis(spark, folder)))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.histogram(_analysis(spark, folder).samples, ARM_GROUP)


def kde(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.kde(_analysis(spark, folder).samples, ARM_GROUP)


def histogram_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap deltas and the permutation null on shared edges per group."""
    a = _analysis(spark, folder)
    series = a.boot_delta.select(*GROUP, F.lit("bootstrap").alias("series"), "value").unionByName(
        a.perm_null.select(*GROUP, F.lit("perm_null").alias("series"), "value"))
    return summaries.histogram(series, [*GROUP, "series"], GROUP)


def result_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram, density, ECDF and markers of every resampled distribution
    behind the bootstrap, permutation and Mann-Whitney results, in one long
    table: (experiment, metric, test_name, chart, series, idx, x, x_high, y)."""
    a = _analysis(spark, folder)
    boot = a.boot_delta.select(*GROUP, F.lit("bootstrap_test").alias("test_name"), F.lit("delta").alias("series"), "value")
    perm = a.boot_delta.select(*GROUP, F.lit("permutation").alias("test_name"), F.lit("delta").alias("series"), "value") \
        .unionByName(a.perm_null.select(*GROUP, F.lit("permutation").alias("test_name"), F.lit("perm_null").alias("series"), "value"))
    a12 = a.a12_boot.select(*GROUP, F.lit("mannwhitney").alias("test_name"), F.lit("a12").alias("series"), "value")
    dists = boot.unionByName(perm).unionByName(a12)
    keys = [*GROUP, "test_name", "series"]
    hist = summaries.histogram(dists, keys, [*GROUP, "test_name"]).select(
        *keys, F.lit("histogram").alias("chart"), F.col("bin").alias("idx"), F.col("bin_low").alias("x"),
        F.col("bin_high").alias("x_high"), F.col("density").alias("y"))
    dens = summaries.kde(dists.where(F.col("series") != "perm_null"), keys).select(
        *keys, F.lit("kde").alias("chart"), F.col("i").alias("idx"), "x", F.lit(None).cast("double").alias("x_high"),
        F.col("density").alias("y"))
    cdf = ranks.ecdf(a12, keys).select(
        *keys, F.lit("ecdf").alias("chart"), F.lit(None).cast("int").alias("idx"), F.col("value").alias("x"),
        F.lit(None).cast("double").alias("x_high"), F.col("ecdf").alias("y"))
    marks = distribution_markers(analyze(a)).select(
        *GROUP, "test_name", F.col("marker").alias("series"), F.lit("marker").alias("chart"),
        F.lit(None).cast("int").alias("idx"), F.col("value").alias("x"), F.lit(None).cast("double").alias("x_high"),
        F.lit(None).cast("double").alias("y"))
    return hist.unionByName(dens).unionByName(cdf).unionByName(marks)
