"""ablift: A/B experiment analysis as Spark DataFrame jobs.

The package turns daily exports of user snapshots, message counts and
payments into cleaned user-day tables, per-user metric samples and decided
statistical tests (bootstrap, t-test, permutation, Mann-Whitney) for every
experiment at once.  Every operator is a function from DataFrames to a
DataFrame; nothing collects user rows to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
