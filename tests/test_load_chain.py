"""From invented exports of five users to metrics, with every expected row worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ablift.operators import decisions, hypothesis
from ablift.plans import jobs, report
from conftest import samples_df

D5, D6 = dt.date(2025, 5, 5), dt.date(2025, 5, 6)


def at(hour, second=0, ms=0, day=5):
    return dt.datetime(2025, 5, day, hour, 0, second, ms * 1000)


def export(dataset, day=5):
    return f"{dataset}_all_2025-05-0{day}_s000.csv"


SNAPSHOTS = [
    (1, at(10), "{'exp_a': 1}", export("users"), 2),  # an older snapshot of the day
    (1, at(12), "{'exp_a': 0, 'country': 'US'}", export("users"), 3),
    (1, at(9, day=6), "{'$exp_a': '0', 'country': 'DE', '$country': 'FR', 'platform': 7}", export("users", 6), 2),
    (2, at(10), "{'exp_a': true}", export("users"), 4),
    (3, at(10), "{'exp_a': 0}", export("users"), 5),
    (3, at(10, day=6), "{'exp_a': 1}", export("users", 6), 3),
    (4, at(10), "{'exp_b': null, 'country': 'DE'}", export("users"), 6),
    (5, at(10), "{'exp_a': 1", export("users"), 7),
]
MESSAGES = [
    (1, 3, "ios", export("messages"), 2), (1, 4, "android", export("messages"), 3), (1, None, "ios", export("messages", 6), 2),
    (2, 9, "web", export("messages", 6), 3), (None, 5, "ios", export("messages"), 4),
]
PAYMENTS = [
    ("p1", 1, at(10), Decimal("1.5"), export("payments"), 2), ("p1", 1, at(10, 5), Decimal("1.5"), export("payments"), 3),
    ("p2", 1, at(11), Decimal("2.25"), export("payments"), 4), ("p3", 2, at(12), Decimal(5), export("payments"), 5),
    ("p4", 2, at(12, 0, 100), Decimal(5), export("payments"), 6),
]
GOODS = [("gems", "web"), ("gems", "web"), (None, "web"), ("gems", "app"), ("gems", "app")]
EXPECTED = {
    "join_messages": ("user_id date messages_count message_rows", [(1, D5, 7, 2), (1, D6, 0, 1), (2, D5, 0, 0), (3, D5, 0, 0), (3, D6, 0, 0)]),
    "user_days": ("user_id date messages_count message_rows price_usd payment_rows",
                  [(1, D5, 7, 2, 3.75, 2), (1, D6, 0, 1, 0, 0), (2, D5, 0, 0, 5, 1), (3, D5, 0, 0, 0, 0), (3, D6, 0, 0, 0, 0)]),
    # Two message rows and two payments of one day multiply each other.
    "user_days_compat": ("user_id date messages_count price_usd", [(1, D5, 14, 7.5), (1, D6, 0, 0), (2, D5, 0, 5), (3, D5, 0, 0), (3, D6, 0, 0)]),
    "first_day": ("user_id first_date last_date n_days", [(1, D5, D6, 2), (2, D5, D5, 1), (3, D5, D6, 2)]),
    "list_experiments": ("experiment n_rows n_flagged", [("exp_a", 6, 6), ("exp_b", 1, 0)]),
    "encode_arm": ("experiment user_id date arm",
                   [("exp_a", 1, D5, 0), ("exp_a", 1, D6, 0), ("exp_a", 2, D5, 1), ("exp_a", 3, D5, 0), ("exp_a", 3, D6, 1)]
                   + [("exp_b", u, d, -1) for u, d in ((1, D5), (1, D6), (2, D5), (3, D5), (3, D6))]),
    "assignments": ("experiment user_id status arm n_days",
                    [("exp_a", 1, "eligible", 0, 2), ("exp_a", 2, "eligible", 1, 1), ("exp_a", 3, "switched", None, 2)]),
    "assigned_only": ("experiment user_id date arm messages_count price_usd", [("exp_a", 1, D5, 0, 7, 3.75), ("exp_a", 1, D6, 0, 0, 0), ("exp_a", 2, D5, 1, 0, 5)]),
    "user_metrics": ("metric user_id arm value", [("arpu", 1, 0, 3.75), ("arpu", 2, 1, 5), ("messages", 1, 0, 7), ("messages", 2, 1, 0),
                                                 ("user_retention", 1, 0, 1), ("user_retention", 2, 1, 0)]),
    "custom_metric": ("experiment metric user_id arm value", [("exp_a", "payments", 1, 0, 2), ("exp_a", "payments", 2, 1, 1)]),
    "arm_totals": ("experiment arm users revenue messages retained", [("exp_a", 0, 1, 3.75, 7, 1), ("exp_a", 1, 1, 5, 0, 0)]),
    "arm_summary": ("metric n_a n_b mean_a mean_b delta", [("arpu", 1, 1, 3.75, 5, 1.25), ("messages", 1, 1, 7, 0, -7), ("user_retention", 1, 1, 1, 0, -1)]),
    "retention_curve": ("arm day_n users retained share", [(0, 0, 1, 1, 1), (0, 1, 1, 1, 1), (1, 0, 1, 1, 1), (1, 1, 1, 0, 0)]),
    "revenue_by_product": ("experiment arm product_sku store payments payers revenue revenue_per_user",
                           [("exp_a", 0, "gems", "web", 1, 1, 1.5, 1.5), ("exp_a", 0, None, "web", 1, 1, 2.25, 2.25), ("exp_a", 1, "gems", "app", 1, 1, 5, 5)]),
    "segment_effects": ("metric dimension segment n_a n_b mean_a mean_b delta p_value",
                        [(m, d, s, *v) for m, a, b in (("arpu", 3.75, 5), ("messages", 7, 0), ("user_retention", 1, 0))
                         for d, s, v in (("country", "FR", (1, 0, a, None, None, None)), ("country", None, (0, 1, None, b, None, None)), ("platform", None, (1, 1, a, b, b - a, None)))]),
    "data_quality": ("check experiment n_rows", [
        ("bad_payload", None, 1), ("unflagged", None, 2), ("duplicate_insert_id", None, 1), ("debounced", None, 1),
        ("switched", "exp_a", 1), ("switched", "exp_b", 0), ("partly_unassigned", "exp_a", 0), ("partly_unassigned", "exp_b", 0)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("exports"))
    lines = "file_name string, line_no long"
    for name, rows, schema in (
        ("user_snapshots", SNAPSHOTS, f"user_id long, ts timestamp_ntz, ampl_user_data string, {lines}"),
        ("user_messages", MESSAGES, f"user_id long, messages_count long, channel string, {lines}"),
        ("user_payments", [(*p, *g) for p, g in zip(PAYMENTS, GOODS, strict=True)], f"insert_id string, user_id long, ts timestamp_ntz, price_usd decimal(18,4), {lines}, product_sku string, store string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_of_the_load(spark, folder, name):
    columns, want = EXPECTED[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).select(*columns.split()).collect()]
    assert len(got) == len(want) and all(row in got for row in want)


@pytest.mark.parametrize("name", ["data_quality", "encode_arm", "revenue_reconciliation"])
def test_payloads_are_parsed_once(spark, folder, name):
    # What is left to run reads stored flags, not the payloads again.
    assert "ampl_user_data" not in getattr(jobs, name)(spark, folder)._jdf.queryExecution().toString()


def test_metric_columns(spark, folder):
    for name, values in (("metric_arpu", {1: 3.75, 2: 5}), ("metric_messages", {1: 7, 2: 0}), ("metric_retention", {1: 1, 2: 0})):
        rows = getattr(jobs, name)(spark, folder).collect()
        assert {r.user_id: r[-1] for r in rows} == values, name


def test_decisions_and_evidence(spark):
    rows = [  # experiment, metric, test, p, interval -> decision, direction
        ("up", "arpu", "bootstrap_test", .01, .5, 1.5, "ACCEPT", "+"), ("up", "arpu", "mannwhitney", .5, .4, .6, "REJECT", None),
        ("up", "messages", "mannwhitney", .12, .1, .4, "ACCEPT", "-"), ("flat", "arpu", "permutation", .121, .1, .2, "REJECT", None),
        ("open", "arpu", "permutation", .05, -.1, .2, "KEEP_RUNNING", None), ("open", "arpu", "t_test", None, None, None, "KEEP_RUNNING", None),
        ("open", "messages", "t_test", .9, -1., 1., "REJECT", None),
    ]
    results = spark.createDataFrame([r[:6] for r in rows], "experiment string, metric string, test_name string, p_value double, ci_low double, ci_high double")
    decided = decisions.decide(results)
    assert {tuple(r) for r in decided.collect()} == {r[:3] + r[6:] for r in rows}
    verdicts = decisions.experiment_verdict(decided)
    assert {r.experiment: (r.verdict, r.effect, r.needs_review) for r in verdicts.collect()} == {
        "up": ("ACCEPTED", "mixed", True), "flat": ("REJECTED", None, False), "open": ("KEEP_RUNNING", None, False)}
    lowest = decisions.verdict_by_lowest_p(decided.join(results, ["experiment", "metric", "test_name"]).unionByName(
        spark.sql("SELECT 'none' experiment, 'arpu' metric, 't_test' test_name, 'KEEP_RUNNING' decision, '+' direction, double('NaN') p_value"), allowMissingColumns=True))
    assert {tuple(r) for r in lowest.collect()} == {
        ("up", "ACCEPTED", "positive", "arpu", "bootstrap_test", .01), ("flat", "REJECTED", None, "arpu", "permutation", .121),
        ("open", "KEEP_RUNNING", None, "arpu", "permutation", .05), ("none", "KEEP_RUNNING", None, None, None, None)}
    evidence = decisions.verdict_evidence(decided.selectExpr("*", "'' AS reason"), verdicts).collect()
    assert {(r.experiment, r["rank"], r.metric, r.test_name) for r in evidence} == {
        ("up", 1, "arpu", "bootstrap_test"), ("up", 2, "messages", "mannwhitney"), ("up", 3, "arpu", "mannwhitney"),
        ("open", 1, "arpu", "permutation"), ("open", 2, "arpu", "t_test")}


def test_p_values_of_given_replicates(spark):
    samples = samples_df(spark, {("e", "m"): ([1, 1], [3, 3])})
    replicates = spark.createDataFrame([("e", "m", i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.5])], "experiment string, metric string, replicate int, value double")
    assert hypothesis.bootstrap_test(samples, replicates).first().p_value == pytest.approx(2 / 5)
    assert hypothesis.bootstrap_test(samples, replicates, compat=True).first().p_value == pytest.approx(3 / 4)
    ranks = spark.createDataFrame([("e", "m", 2, 2, 0.0, 4.0, .05)], "experiment string, metric string, n_a long, n_b long, u_a double, u_b double, p_value double")
    above = spark.createDataFrame([("e", "m", i, .9) for i in range(4)], replicates.schema)
    new, old = (hypothesis.mann_whitney_test(ranks, above, compat=c).first() for c in (False, True))
    assert (new.estimate, new.decision, new.direction) == (1, "ACCEPT", "+")
    assert (old.estimate, old.decision, old.direction) == (0, "ACCEPT", "-")


def test_absent_daily_file_fails_the_run(spark, tmp_path):
    (tmp_path / export("users")).write_text("user_id,ts,ampl_user_data,line_no\n1,2025-05-05 10:00:00,{'exp_a': 1},2\n")
    listing = spark.createDataFrame([(f"/landing/abtest/{export('users', d)}", False, 9, at(1)) for d in (5, 6)], "path string, is_dir boolean, length long, modified timestamp_ntz")
    effects = spark.createDataFrame([("arpu", .5)], "metric string, min_effect double")
    with pytest.raises(AnalysisException, match=export("users", 6)):
        report.run_from_landing(spark, str(tmp_path), listing, effects, str(tmp_path / "out"))
