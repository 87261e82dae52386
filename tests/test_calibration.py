import numpy as np
import pytest

from ablift.plans.calibration import aa_calibration
from conftest import samples_df


@pytest.mark.parametrize("block_target", [20_000, 3])
def test_same_arms_differ_as_often_as_alpha(spark, block_target):
    values = np.random.default_rng(5).integers(0, 400, 160)
    samples = samples_df(spark, {("e", "m"): (values[:70], values[70:]), ("one arm", "m"): ([1, 2], [])})
    got = {(r.experiment, r.test_name): r for r in aa_calibration(samples, splits=2000, block_target=block_target).collect()}
    assert set(got) == {("e", "t_test"), ("e", "mannwhitney")}
    assert all(r.n_splits == 2000 and abs(r.share - 0.12) < 0.03 for r in got.values())
