"""Joins on keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 256


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per value of ``keys``.

    Rows with one key are dealt over up to 256 tasks by a hash of ``spread_by``.  Only those
    combinations of key and part that occur get a copy of the table's row.  ``rows`` is
    read twice, so it should be a stored table.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(PARTS)))
    copies = dealt.select(*keys, "_part").distinct().join(table, keys)
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")
