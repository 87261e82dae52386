"""The timeline against one analysis per date, and tables compared between runs."""

import pytest
from pyspark.sql import functions as F

from ablift.operators import assignment, differences, metrics, parametric, timeline
from ablift.plans import jobs
from ablift.plans.load import Load


def test_timeline_equals_an_analysis_after_each_day(spark, data_dir):
    days = Load(spark, f"{data_dir}/sf0.001").user_days.checkpoint()
    got = {(r.as_of, r.experiment, r.metric): r for r in timeline.experiment_timeline(days).collect()}
    dates = sorted(r[0] for r in days.select("date").distinct().collect())
    last = {(r.experiment, r.metric) for r in metrics.arm_summary(metrics.user_metrics(days, assignment.assignments(days))).collect()}
    assert {k[1:] for k in got if k[0] == dates[-1]} == last
    for date in dates[::9] + dates[-1:]:
        known = days.where(F.col("date") <= date)
        summary = metrics.arm_summary(metrics.user_metrics(known, assignment.assignments(known)))
        expected = parametric.t_statistics(summary).collect()
        assert len(expected) == sum(k[0] == date for k in got)
        for e in expected:
            r = got[date, e.experiment, e.metric]
            assert (r.n_a, r.n_b) == (e.n_a, e.n_b)
            for column in ("mean_a", "mean_b", "delta", "p_value"):
                assert r[column] == (None if e[column] is None else pytest.approx(e[column], rel=1e-8, abs=1e-12)), column


def test_even_arms(spark, data_dir):
    r = jobs.experiment_timeline(spark, f"{data_dir}/sf0.001").where("n_a = n_b").first()
    assert r.ratio_p_value == 1


def test_compare_tables(spark):
    schema = "k string, v int, m map<string,int>"
    before = spark.createDataFrame([("same", 1, {"a": 1, "b": 2}), ("null", None, None), ("changed", 1, {"a": 1}), ("gone", 1, None), (None, 1, None)], schema)
    after = spark.createDataFrame([("same", 1, {"b": 2, "a": 1}), ("null", None, None), ("changed", 1, {"a": 2}), ("new", None, None), (None, 2, None)], schema)
    assert tuple(differences.compare_tables(before, after, ["k"], "t").first()) == ("t", 5, 5, 1, 1, 2, 2)


def test_redelivered_files(spark, data_dir):
    rows = jobs.redelivery_impact(spark, f"{data_dir}/sf0.001").collect()
    assert [r.table_name for r in rows] == ["user_days", "assignments", "user_metrics"]
    for r in rows:
        assert r.n_before == r.n_same + r.n_changed + r.n_removed and r.n_after == r.n_same + r.n_changed + r.n_added
    assert rows[0].n_changed > 0 and rows[0].n_removed == 0
