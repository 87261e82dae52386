"""Counter-based random draws for resampling inside Arrow batches.

Every draw is a pure function of a 64-bit key, computed by Spark with
``xxhash64`` from (seed, purpose, experiment, metric, arm, value), and a
replicate number.  Results therefore do not depend on partitioning, row
order or which task handles a value.

* ``uniforms``: splitmix64 of key + replicate * golden ratio, as (0, 1) doubles.
* ``poisson_weights``: exact inverse-CDF Poisson draws; the weight of a
  distinct value held by c users is the sum of their c Poisson(1) bootstrap
  weights, i.e. one Poisson(c) draw.
* ``generator``: a NumPy generator seeded from keys, for the multinomial and
  hypergeometric allocations that need a sequential sampler.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_lgamma = np.vectorize(math.lgamma, otypes=[float])


def as_uint64(keys) -> np.ndarray:
    return np.asarray(keys, dtype=np.int64).view(np.uint64)


def _mix(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
    return z ^ (z >> np.uint64(31))


def uniforms(keys: np.ndarray, first: int, count: int) -> np.ndarray:
    """(len(keys), count) doubles in (0, 1) for replicates first .. first+count-1."""
    reps = np.arange(first, first + count, dtype=np.uint64)
    with np.errstate(over="ignore"):
        z = keys[:, None] + reps[None, :] * _GOLDEN
    bits = _mix(z) >> np.uint64(11)
    return (bits.astype(np.float64) + 0.5) / float(1 << 53)


@lru_cache(maxsize=4096)
def _poisson_cdf(lam: float) -> tuple[int, np.ndarray]:
    spread = 12.0 * math.sqrt(lam)
    lo = 0 if lam < 50 else max(0, int(lam - spread - 10))
    hi = int(lam + spread + 30)
    j = np.arange(lo, hi + 1, dtype=float)
    logp = -lam + j * math.log(lam) - _lgamma(j + 1.0)
    cdf = np.cumsum(np.exp(logp - logp.max()))
    return lo, cdf / cdf[-1]


def poisson_weights(keys: np.ndarray, lam: np.ndarray, first: int, count: int) -> np.ndarray:
    """(len(keys), count) Poisson(lam) draws; lam = 0 gives 0."""
    u = uniforms(keys, first, count)
    out = np.zeros(u.shape, dtype=np.int64)
    lam = np.asarray(lam, dtype=float)
    for value in np.unique(lam):
        if value <= 0:
            continue
        rows = lam == value
        lo, cdf = _poisson_cdf(float(value))
        out[rows] = lo + np.searchsorted(cdf, u[rows], side="right")
    return out


def generator(*keys: int) -> np.random.Generator:
    """NumPy generator seeded from 64-bit keys (signed or unsigned)."""
    return np.random.default_rng([int(k) & 0xFFFFFFFFFFFFFFFF for k in keys])


def hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, draws: np.ndarray, most: int = 10**9) -> np.ndarray:
    """How many good ones are among ``draws`` taken without replacement, from populations of any size.

    NumPy's sampler takes less than ``most`` of each kind.  Beyond that everyone is taken with the same
    probability first, which gives about the right number; then the few too many are put
    back, or the few missing taken, at random.
    """
    if max(good.max(initial=0), bad.max(initial=0)) < most:
        return rng.hypergeometric(good, bad, draws)
    taken = np.zeros(draws.shape, np.int64)
    if draws.max() <= 32:
        for turn in range(draws.max()):
            chance = (good - taken) / np.maximum(good + bad - turn, 1)
            taken += (rng.random(draws.shape) < chance) & (turn < draws)
        return taken
    chance = draws / np.maximum(good + bad, 1)
    taken, others = rng.binomial(good, chance), rng.binomial(bad, chance)
    missing = draws - taken - others
    return (taken + hypergeometric(rng, good - taken, bad - others, np.maximum(missing, 0), most)
            - hypergeometric(rng, taken, others, np.maximum(-missing, 0), most))


def split_draws(rng: np.random.Generator, sizes: np.ndarray, draws: np.ndarray, replace: bool) -> Iterator[np.ndarray]:
    """Split every number of draws from a population among its parts, one part after the other."""
    left, rest = draws.copy(), int(sizes.sum())
    for size in sizes.tolist():
        rest -= size
        if not rest:
            part = left
        elif replace:
            part = rng.binomial(left, size / (size + rest))
        elif size == 1:  # most values belong to one user
            part = (rng.random(left.shape) * (1 + rest) < left).astype(np.int64)
        else:
            part = hypergeometric(rng, np.full(left.shape, size), np.full(left.shape, rest), left)
        left = left - part
        yield part
