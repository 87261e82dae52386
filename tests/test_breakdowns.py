import itertools
import math
import random
import statistics

import pytest

from ablift.operators import breakdowns


def test_interactions_match_brute_force(spark):
    chance = random.Random(4)
    users = {u: ({e: chance.randrange(2) for e in "abc" if chance.random() < .7}, round(chance.expovariate(1), 2)) for u in range(60)}
    users |= {100: ({"a": 0, "z": 1}, 2.0), 101: ({"y": 1}, 1.0)}
    rows = [(e, u, arm, value) for u, (arms, value) in users.items() for e, arm in arms.items()]
    wide = spark.createDataFrame(rows, "experiment string, user_id long, arm int, arpu double")
    got = {(r.experiment_1, r.experiment_2): r for r in breakdowns.experiment_interactions(wide).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "z")}
    for one, two in itertools.combinations("abc", 2):
        row = got[one, two]
        cells = {(i, j): [v for arms, v in users.values() if arms.get(one) == i and arms.get(two) == j] for i in (0, 1) for j in (0, 1)}
        mean = {k: statistics.fmean(v) for k, v in cells.items()}
        for (i, j), values in cells.items():
            assert row[f"n_{i}{j}"] == len(values) and row[f"mean_{i}{j}"] == pytest.approx(mean[i, j])
        assert row.interaction == pytest.approx(mean[1, 1] - mean[0, 1] - mean[1, 0] + mean[0, 0])
        assert row.interaction_se == pytest.approx(math.sqrt(sum(statistics.variance(v) / len(v) for v in cells.values())))
        total = sum(map(len, cells.values()))
        expected = {(i, j): sum(len(cells[i, k]) for k in (0, 1)) * sum(len(cells[k, j]) for k in (0, 1)) / total for i, j in cells}
        chi = sum((len(cells[k]) - e) ** 2 / e for k, e in expected.items())
        assert row.p_independent == pytest.approx(math.erfc(math.sqrt(chi / 2)))
    lone = got["a", "z"]
    assert (lone.n_01, lone.n_00, lone.mean_00, lone.interaction, lone.interaction_se, lone.p_independent) == (1, 0, None, None, None, None)
