"""What changed between two runs of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def compare_tables(before: DataFrame, after: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row that counts a table's keys added, removed, changed and left the same.

    ``keys`` identify a row in each run; null keys match.  All other columns of ``before`` are
    compared exactly, nulls as equal and maps by their entries.
    """
    def rows(table: DataFrame, run: str) -> DataFrame:
        values = [F.array_sort(F.map_entries(c)).alias(c) if isinstance(before.schema[c].dataType, MapType) else F.col(c) for c in before.columns if c not in keys]
        return table.select(*keys, F.lit(run).alias("run"), F.struct(F.lit(True).alias("found"), *values).alias("row"))

    both = rows(before, "before").union(rows(after, "after")).groupBy(*keys).agg(
        *[F.max(F.when(F.col("run") == run, F.col("row"))).alias(run) for run in ("before", "after")])
    old, new = F.col("before"), F.col("after")
    kept = old.isNotNull() & new.isNotNull()
    return both.agg(
        F.count("before").alias("n_before"), F.count("after").alias("n_after"),
        F.count_if(old.isNull()).alias("n_added"), F.count_if(new.isNull()).alias("n_removed"),
        F.count_if(kept & ~old.eqNullSafe(new)).alias("n_changed"), F.count_if(kept & old.eqNullSafe(new)).alias("n_same"),
    ).select(F.lit(name).alias("table_name"), "*")
