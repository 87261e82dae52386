import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ablift.functions import distributions as dist
from ablift.functions import sampling
from ablift.operators import hypothesis, parametric, ranks, resampling
from conftest import samples_df

A = [0, 0, 1, 2, 4]
B = [1, 3, 4, 6, 8, 8]


@pytest.fixture(scope="module")
def known(spark):
    return samples_df(spark, {("e", "m"): (A, B)})


def test_required_sizes():
    got = np.ceil(dist.required_n1([0.5, 0.5, 0.16, 0.5, 0.5], [1, 1, 1, 2, 0.5], [0.05, 0.12, 0.12, 0.12, 0.12], [0.8] * 5))
    assert list(got) == [64, 47, 450, 35, 70]


def test_t_distribution():
    assert dist.t_two_sided_p([2.616309], [8.260549])[0] == pytest.approx(0.030011, abs=1e-6)
    assert dist.t_quantile([0.94], [1.0])[0] == pytest.approx(math.tan(math.pi * 0.44), rel=1e-9)


def test_welch_and_pooled(spark, known):
    eff = spark.createDataFrame([("m", 5.0)], "metric string, min_effect double")
    sizes = parametric.sample_size_check(known, eff)
    w = parametric.t_test(known, sizes).first()
    assert (w.statistic, w.df, w.p_value) == pytest.approx((2.616309, 8.260549, 0.030011), abs=1e-6)
    assert (w.ci_low, w.ci_high) == pytest.approx((1.214382, 5.985618), abs=1e-6)
    p = parametric.t_test(known, sizes, equal_var=True).first()
    assert (p.statistic, p.df, p.p_value) == pytest.approx((2.492603, 9, 0.034275), abs=1e-6)


def test_mann_whitney(spark, known):
    r = ranks.mann_whitney_u(known, blocks=3).first()
    assert (r.u_a, r.u_b, r.tie_term) == (4, 26, 24)
    assert (r.sigma, r.z, r.p_value) == pytest.approx((5.427204, 1.934698, 0.053027), abs=1e-6)
    e = ranks.a12_effect(ranks.mann_whitney_u(known)).first()
    assert (e.a12, e.a12_compat) == pytest.approx((0.866667, 0.133333), abs=1e-6)


def test_swapping_arms(spark, known):
    swapped = known.withColumn("arm", 1 - F.col("arm"))
    r1, r2 = ranks.mann_whitney_u(known).first(), ranks.mann_whitney_u(swapped).first()
    assert (r1.u_a, r1.u_b, r1.p_value) == pytest.approx((r2.u_b, r2.u_a, r2.p_value))


def test_permutation_enumerated(spark, known):
    null = resampling.permutation_null(known)
    assert null.count() == 462
    pv = hypothesis.permutation_p_values(known, null).first()
    assert pv.p_value == pytest.approx(24 / 462) and pv.p_abs == pytest.approx(24 / 463)


def test_quantiles_and_ecdf(spark, known):
    q = ranks.exact_quantiles(known, ["experiment", "metric", "arm"], [0.06, 0.94], ["lo", "hi"], blocks=2)
    got = {r.arm: (r.lo, r.hi) for r in q.collect()}
    assert got[0] == pytest.approx((np.percentile(A, 6), np.percentile(A, 94)))
    assert got[1] == pytest.approx((np.percentile(B, 6), np.percentile(B, 94)))
    e = ranks.ecdf(known, ["experiment", "metric", "arm"]).where("arm = 1").orderBy("value").collect()
    assert [r.n_le for r in e] == [1, 2, 3, 4, 6] and e[-1].ecdf == 1.0


def test_bootstrap_reproducible_and_close(spark):
    rng = np.random.default_rng(3)
    a, b = rng.exponential(3, 400).round(1), (rng.exponential(3, 300) + 0.5).round(1)
    s = samples_df(spark, {("big", "m"): (a, b)})
    d1 = resampling.bootstrap_delta(s, replicates=2000)
    d2 = resampling.bootstrap_delta(s.repartition(7), replicates=2000).withColumnRenamed("value", "v2")
    assert d1.join(d2, ["experiment", "metric", "replicate"]).where(F.abs(F.col("value") - F.col("v2")) > 1e-9).count() == 0
    se = math.sqrt(a.var() / len(a) + b.var() / len(b))
    st = d1.agg(F.avg("value"), F.stddev_pop("value")).first()
    assert abs(st[0] - (b.mean() - a.mean())) < 0.1 * se and abs(st[1] / se - 1) < 0.08


def test_multinomial_bootstrap_se(spark, known):
    st = resampling.bootstrap_delta_multinomial(known, replicates=4000).agg(F.count("*"), F.stddev_pop("value")).first()
    assert st[0] == 4000 and st[1] == pytest.approx(1.248644, rel=0.05)


def test_a12_bootstrap_centre(spark, known):
    st = resampling.a12_bootstrap(known, replicates=2000).agg(F.avg("value")).first()
    assert st[0] == pytest.approx(0.866667, abs=0.02)


def test_required_sizes_of_small_effects():
    """Power at the size found, by the non-central t's mixture of incomplete betas term by term."""
    n, ratio, effect = dist.required_n1(0.02, 1.5, 0.12, 0.8), 1.5, 0.02
    df, half = n * (1 + ratio) - 2, effect**2 * n * ratio / (1 + ratio) / 2
    c = dist.t_quantile(0.94, df)
    terms = [math.exp(-half + j * math.log(half) - math.lgamma(j + 1)) * float(dist.betainc(0.5 + j, df / 2, c * c / (c * c + df))) for j in range(60)]
    assert 1 - sum(terms) == pytest.approx(0.8, abs=1e-9)


def test_resampled_sum_by_convolution():
    chances = np.array([0.5, 0.2, 0.0, 0.3] + [0.0] * 28)
    expected = np.ones(1)
    for _ in range(7):
        expected = np.convolve(expected, chances[:4])
    assert resampling.resampled_sum(chances, 7)[:22] == pytest.approx(expected, abs=1e-14)


@pytest.mark.parametrize("cells", [1 << 18, 1 << 12])
def test_moments_of_resampled_means_agree_with_plain_resampling(spark, cells):
    rng = np.random.default_rng(4)
    a, b = rng.exponential(20, 60).round(2), rng.poisson(3, 45)
    s = samples_df(spark, {("e", "m"): (a, b)})
    reps = spark.createDataFrame([("e", "m", 1_000_000)], "experiment string, metric string, reps long")
    got = {r.arm: r for r in resampling.bootstrap_mean_moments(s, reps, cells=cells).collect()}
    for arm, values in enumerate((a, b)):
        plain = rng.choice(values, (100_000, len(values))).mean(axis=1)
        assert got[arm].r == 1_000_000
        assert got[arm].m == pytest.approx(values.mean(), abs=5 * math.sqrt(values.var() / len(values) / 1e6))
        assert got[arm].v == pytest.approx(values.var() / len(values), rel=0.01)
        assert got[arm].v == pytest.approx(plain.var(), rel=0.03)


def test_t_test_on_bootstrap_means(spark, known):
    """Its statistic is the users' z-score times the root of the number of replicates."""
    sizes = spark.createDataFrame([("e", "m", 2_000_000_000, True)], "experiment string, metric string, n_required long, sufficient boolean")
    r = hypothesis.t_test_compat(known, sizes).first()
    z = (np.mean(B) - np.mean(A)) / math.sqrt(np.var(A) / len(A) + np.var(B) / len(B))
    assert r.replicates == 2_000_000_000 and r.decision == "ACCEPT" and r.direction == "+"
    assert r.statistic == pytest.approx(z * math.sqrt(r.replicates), rel=0.001)


def test_hypergeometric_of_large_populations():
    """The way for large populations, tried on small ones, against the exact distribution."""
    rng, n = np.random.default_rng(5), 200_000
    for good, bad, draws in ((300, 700, 400), (5, 95, 50), (60, 40, 99), (7, 30, 10)):
        got = sampling.hypergeometric(rng, np.full(n, good), np.full(n, bad), np.full(n, draws), most=1)
        chances = [math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws) for k in range(max(0, draws - bad), min(good, draws) + 1)]
        seen = np.bincount(got, minlength=good + 1)[max(0, draws - bad):][:len(chances)] / n
        assert seen.sum() == pytest.approx(1) and np.abs(seen - chances).max() < 0.006
    huge = sampling.hypergeometric(rng, np.full(n, 3 * 10**9), np.full(n, 10**9), np.full(n, 10**9))
    assert huge.mean() == pytest.approx(0.75e9, abs=5 * huge.std() / math.sqrt(n))
    assert huge.std() == pytest.approx(math.sqrt(10**9 * 0.75 * 0.25 * 0.75), rel=0.01)


@pytest.mark.parametrize("block_target", [20_000, 2])
def test_sampled_permutations(spark, block_target, monkeypatch):
    """Relabelling has a known mean and variance; blocks of two values make a tree of several levels."""
    monkeypatch.setattr(resampling, "FAN_OUT", 3)
    a, b = np.arange(40) ** 1.5 // 3, np.arange(25) * 2.0
    null = resampling.permutation_null(samples_df(spark, {("e", "m"): (a, b), ("f", "m"): (b, b[:9])}), replicates=3000, block_target=block_target)
    got = {r.experiment: r for r in null.groupBy("experiment").agg(F.count("*").alias("n"), F.avg("value").alias("m"), F.stddev("value").alias("s"), F.bool_or("enumerated").alias("e")).collect()}
    for name, arms in (("e", (a, b)), ("f", (b, b[:9]))):
        pooled, r = np.concatenate(arms), got[name]
        sd = math.sqrt(pooled.var(ddof=1) * sum(1 / len(x) for x in arms))
        assert r.n == 3000 and not r.e and abs(r.m) < 5 * sd / math.sqrt(3000) and r.s == pytest.approx(sd, rel=0.07)


def test_costly_rows_go_to_several_tasks(spark):
    assert resampling.dealt(spark.range(8), ["id"]).select(F.spark_partition_id()).distinct().count() > 1


def test_a12_bootstrap_does_not_depend_on_blocks(spark, known):
    whole, cut = ({r.replicate: r.value for r in resampling.a12_bootstrap(known, 200, block_target=size).collect()} for size in (20_000, 2))
    assert len(whole) > 150 and cut == pytest.approx(whole, abs=1e-12)
