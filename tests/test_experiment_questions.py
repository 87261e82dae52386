"""Where revenue went, late starts, decisive users, days left and joint tests, each against a plain version."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from conftest import samples_df

from ablift.functions import distributions as dist
from ablift.operators import familywise, late_start
from ablift.plans import jobs
from ablift.plans.load import Load


def welch(a, b):
    """Difference of means and p-value, None where neither side varies."""
    delta = statistics.fmean(b) - statistics.fmean(a)
    if min(len(a), len(b)) < 2:
        return delta, None
    ua, ub = statistics.variance(a) / len(a), statistics.variance(b) / len(b)
    if ua + ub == 0:
        return delta, None
    df = (ua + ub) ** 2 / (ua**2 / (len(a) - 1) + ub**2 / (len(b) - 1))
    return delta, float(dist.t_two_sided_p(np.array([delta / math.sqrt(ua + ub)]), np.array([df]))[0])


def test_every_payment_has_one_outcome(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    load = Load(spark, folder)
    line = ("file_name", "line_no")
    unique = {tuple(r) for r in load.payments_dedup.select(*line).collect()}
    kept = {tuple(r) for r in load.payments_clean.select(*line).collect()}
    days = {tuple(r) for r in load.latest.select("user_id", "date").collect()}
    arms = {(r.experiment, r.user_id): r.arm for r in load.assignments.where("status = 'eligible'").collect()}
    expected = defaultdict(lambda: [0, Decimal(0)])
    experiments = [r.experiment for r in load.experiments.collect()]
    for r in load.payments.selectExpr("*", "to_date(split(file_name, '[_.]')[2]) AS date").collect():
        for e in experiments:
            key, arm = (r.file_name, r.line_no), arms.get((e, r.user_id))
            outcome = ("repeated" if key not in unique else "debounced" if key not in kept else "no_snapshot" if (r.user_id, r.date) not in days
                       else "not_analysed" if arm is None else ("control", "treatment")[arm])
            expected[e, r.date, outcome][0] += 1
            expected[e, r.date, outcome][1] += r.price_usd or 0
    got = {(r.experiment, r.date, r.outcome): [r.payments, r.revenue] for r in jobs.revenue_reconciliation(spark, folder).collect()}
    assert got == dict(expected) and {k[2] for k in got} >= {"repeated", "control", "treatment"}


def test_late_starts(spark):
    chance = random.Random(3)
    rows = []
    for user in range(60):
        start, arm, switches = chance.randrange(4), chance.random() < .5, user % 17 == 0
        for day in range(chance.randrange(1, 7)):
            flags = {"early": bool(user % 2)} if day == 0 else {}
            if day >= start:
                flags["late"] = arm != (switches and day == start + 1)
            rows.append((user, f"2025-01-0{day + 1}", flags, str(round(chance.expovariate(.2), 2)), chance.randrange(9)))
    days = spark.createDataFrame(rows, "user_id long, date string, flags map<string,boolean>, price string, messages_count long").selectExpr(
        "user_id", "to_date(date) AS date", "flags", "CAST(price AS decimal(28,4)) AS price_usd", "messages_count")
    got = {(r.experiment, r.metric): r for r in late_start.late_start_effects(late_start.since_start(days)).collect()}
    assert len(got) == 4
    for (experiment, metric), r in got.items():
        users = defaultdict(list)
        for user, date, flags, price, messages in rows:
            users[user].append((flags.get(experiment), float(price) if metric == "arpu" else messages))
        found = []
        for seen in users.values():
            if len({f for f, _ in seen if f is not None}) == 1:
                first = next(i for i, (f, _) in enumerate(seen) if f is not None)
                found.append((seen[first][0], sum(v for _, v in seen[first:]), sum(v for _, v in seen[:first]), first > 0))
        y, x = [f[1] for f in found], [f[2] for f in found]
        theta = statistics.covariance(y, x) / statistics.variance(x) if len(set(x)) > 1 else 0
        adjusted = [v - theta * (before - statistics.fmean(x)) for v, before in zip(y, x, strict=True)]
        assert r.n_earlier == sum(f[3] for f in found) and r.theta == pytest.approx(theta)
        for values, result in ((y, (r.delta, r.p_value)), (adjusted, (r.adjusted_delta, r.adjusted_p_value))):
            a, b = ([v for v, f in zip(values, found, strict=True) if f[0] == arm] for arm in (False, True))
            assert (r.n_a, r.n_b) == (len(a), len(b)) and result == pytest.approx(welch(a, b))
    assert got["early", "arpu"].adjusted_p_value == pytest.approx(got["early", "arpu"].p_value)


def test_days_to_decision(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sizes = {(r.experiment, r.metric): r for r in jobs.sample_size_check(spark, folder).collect()}
    effects = {r.metric: r.min_effect for r in Load(spark, folder).min_effects().collect()}
    rows = jobs.days_to_decision(spark, folder).collect()
    assert len(rows) == len(sizes)
    for r in rows:
        size = sizes[r.experiment, r.metric]
        assert (r.days_left == 0) == size.sufficient
        if size.effect_size is None:
            assert r.days_left is None and r.detectable_effect is None
            continue
        enough = [k for k in range(20_000) if 7 * r.n_a + k * r.new_a >= 7 * r.n_required_a and 7 * r.n_b + k * r.new_b >= 7 * r.n_required_b]
        assert r.days_left == (enough[0] if enough else None)
        assert (r.detectable_effect <= effects[r.metric]) == size.sufficient
        shown = r.detectable_effect / (effects[r.metric] / size.effect_size)
        assert dist.t_test_power(np.array([r.n_a]), np.array([r.n_b / r.n_a]), np.array([shown]), np.array([.12]))[0] == pytest.approx(.8)


def test_metrics_judged_together(spark):
    values = {"x": [3, 0, 0, 1, 7, 9, 9, 4, 2, 8], "y": [0, 1, 0, 0, 1, 1, 0, 1, 1, 1], "same": [2] * 10}
    samples = samples_df(spark, {("e", m): (v[:5], v[5:]) for m, v in values.items()}).selectExpr("experiment", "metric", "(user_id - 1) % 10 AS user_id", "arm", "value")
    lone = samples_df(spark, {("one arm", "x"): ([1, 2], [])})
    got = {r.metric: r for r in familywise.familywise_test(samples.union(lone), block_target=3).collect()}

    def statistic(values, treated):
        rest = [v for i, v in enumerate(values) if i not in treated]
        return abs(statistics.fmean(values[i] for i in treated) - statistics.fmean(rest)) / statistics.pstdev(values)

    greatest = [max(statistic(values[m], t) for m in "xy") for t in itertools.combinations(range(10), 5)]
    for m in "xy":
        seen = statistic(values[m], range(5, 10))
        assert got[m].statistic == pytest.approx(seen)
        assert got[m].p_adjusted == pytest.approx(statistics.fmean(g >= seen - 1e-9 for g in greatest), abs=.02)
        assert got[m].direction == ("+" if got[m].p_adjusted <= .12 else None)
    assert len(got) == 3 and got["same"].p_adjusted is None and got["same"].statistic is None
