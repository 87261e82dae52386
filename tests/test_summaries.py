import numpy as np
import pytest
from pyspark.sql import functions as F

from ablift.operators import summaries
from conftest import samples_df


def test_histogram_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    s = samples_df(spark, {("e", "m"): (rng.normal(0, 1, 300).round(2), [3.0] * 5)})
    h = summaries.histogram(s, ["experiment", "metric", "arm"])
    tot = h.groupBy("arm").agg(F.sum(F.col("density") * (F.col("bin_high") - F.col("bin_low"))).alias("a"), F.sum("count").alias("n"))
    got = {r.arm: (r.a, r.n) for r in tot.collect()}
    assert got[0] == pytest.approx((1.0, 300)) and got[1] == pytest.approx((1.0, 5))
    const = h.where("arm = 1").first()
    assert (const.bin_low, const.bin_high) == (2.5, 3.5)


def test_kde_matches_direct_sum(spark):
    vals = np.array([0.0, 0.0, 1.0, 2.0, 4.0])
    s = samples_df(spark, {("e", "m"): (vals, [1.0])})
    k = summaries.kde(s, ["experiment", "metric", "arm"]).orderBy("i").collect()
    assert len(k) == 200
    h = vals.std(ddof=1) * len(vals) ** -0.2
    x = k[57].x
    want = np.mean(np.exp(-((x - vals) / h) ** 2 / 2)) / (h * np.sqrt(2 * np.pi))
    assert k[57].density == pytest.approx(want)
