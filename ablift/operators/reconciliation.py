"""Where the exported revenue went: counted in an arm, or lost at which step.

Every step of the load only ever drops whole payment lines.  What a step dropped
on a day is therefore what it read less what it kept, and no line has to be
looked up again: each step adds its totals under its own outcome and takes away those
of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ablift.functions.files import file_date
from ablift.operators.assignment import eligible

TOTALS = ("payments", "revenue")


def _totals(price: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("payments"), F.sum(F.coalesce(price.cast("decimal(28,4)"), F.lit(0))).cast("decimal(38,4)").alias("revenue")]


def _moved(totals: DataFrame, keys: list[str], source: str | None, target: str) -> DataFrame:
    """The totals as additions to ``target`` and, if named, subtractions from ``source``."""
    steps = [F.struct(F.lit(target).alias("outcome"), F.lit(1).alias("sign"))]
    if source:
        steps.append(F.struct(F.lit(source).alias("outcome"), F.lit(-1).alias("sign")))
    rows = totals.select(*keys, *TOTALS, F.explode(F.array(*steps)).alias("step"))
    return rows.select(*keys, "step.outcome", *[(F.col(c) * F.col("step.sign")).cast(totals.schema[c].dataType).alias(c) for c in TOTALS])


def revenue_reconciliation(payments: DataFrame, deduplicated: DataFrame, debounced: DataFrame, latest: DataFrame,
                           assign: DataFrame, experiments: DataFrame) -> DataFrame:
    """Payment lines and revenue per experiment, file date and outcome.

    Outcomes, the first that fits: ``repeated`` and ``debounced`` lines were dropped by the cleaning,
    ``no_snapshot`` ones belong to no flagged user-day, ``not_analysed`` ones to users
    who aren't eligible, and ``control`` and ``treatment`` are counted.  Null prices count as 0.
    """
    read = payments.groupBy(file_date(F.col("file_name")).alias("date")).agg(*_totals(F.col("price_usd")))
    unique = deduplicated.groupBy("date").agg(*_totals(F.col("price_usd")))
    per_day = debounced.groupBy("user_id", "date").agg(*_totals(F.col("price_usd")))
    known = latest.select("user_id", "date", F.lit(True).alias("known"))
    days = per_day.join(known, ["user_id", "date"], "left")
    sums = [F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")]
    kept = days.groupBy("date", "known").agg(*sums)
    shared = (
        _moved(read, ["date"], None, "repeated")
        .union(_moved(unique, ["date"], "repeated", "debounced"))
        .union(_moved(kept.where("known IS NULL"), ["date"], "debounced", "no_snapshot"))
        .union(_moved(kept.where("known"), ["date"], "debounced", "not_analysed"))
    ).groupBy("date", "outcome").agg(*sums)
    # Days times outcomes times experiments: a table of the report's own size.
    names = experiments.agg(F.collect_set("experiment").alias("names"))
    everywhere = shared.crossJoin(names).select(F.explode("names").alias("experiment"), "date", "outcome", *TOTALS)
    by_arm = days.where("known").join(eligible(assign), "user_id").groupBy("experiment", "date", "arm").agg(*sums)
    keys = ["experiment", "date"]
    counted = _moved(by_arm.where("arm = 0"), keys, "not_analysed", "control").union(
        _moved(by_arm.where("arm = 1"), keys, "not_analysed", "treatment"))
    return everywhere.union(counted).groupBy(*keys, "outcome").agg(*sums).where("payments > 0")
