"""Cleaning of the raw exports: flags, one snapshot per user-day, payments.

All row choices are aggregates (``max_by`` / ``min_by`` over an ordering
struct) rather than windows, so the partial aggregation before the shuffle
shrinks a hot key - such as a monitoring account that writes a large share
of all rows every day - to one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ablift.functions.files import file_date
from ablift.functions.flags import allow_repeated_keys, experiment_flags, payload_problem, with_flags

PAYMENT_COLUMNS = ["insert_id", "user_id", "ts", "price_usd", "date", "file_name", "line_no"]


def with_file_date(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Stamp every row with the partition date of its export file."""
    return df.withColumn("date", file_date(F.col(name_col)))


def parse_flags(snapshots: DataFrame, prefix: str = "") -> DataFrame:
    """One row per snapshot row with its parsed payload (all keys, or those that start with ``prefix``)."""
    return with_flags(snapshots.select("file_name", "line_no", "user_id", "ampl_user_data"), prefix=prefix).select(
        "file_name", "line_no", "user_id", "flags"
    )


def payload_validation(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose payload is not one JSON object, with the reason."""
    allow_repeated_keys(snapshots.sparkSession)
    return (
        snapshots.select(
            "file_name", "line_no", "user_id", "ampl_user_data",
            payload_problem(F.col("ampl_user_data")).alias("reason"),
        ).where(F.col("reason").isNotNull())
    )


def flatten_flags(snapshots: DataFrame) -> DataFrame:
    """Long form of the parsed payload: one row per (snapshot row, key)."""
    parsed = with_file_date(with_flags(snapshots.select("file_name", "line_no", "user_id", "ampl_user_data")))
    return parsed.select(
        "file_name", "line_no", "user_id", "date", F.explode("flags").alias("flag", "value")
    )


def drop_unflagged(snapshots: DataFrame, prefix: str = "exp") -> DataFrame:
    """Snapshot rows with at least one set experiment flag; the payload is dropped.

    ``flags`` keeps only the experiment entries whose value is not null.  This
    runs before choosing one snapshot per user-day, so a later unflagged
    snapshot never hides an earlier flagged one.  The flags pass through a
    generator, which the filter cannot be pushed below: each payload is parsed once.
    """
    return flagged_rows(with_flags(snapshots.select("file_name", "line_no", "user_id", "ts", "ampl_user_data"), prefix=prefix), prefix)


def flagged_rows(parsed: DataFrame, prefix: str = "exp") -> DataFrame:
    """:func:`drop_unflagged` for snapshot rows whose payload is parsed already."""
    return (
        with_file_date(parsed)
        .select("file_name", "line_no", "user_id", "ts", "date",
                F.explode(F.array(experiment_flags(F.col("flags"), prefix))).alias("flags"))
        .where(F.size("flags") > 0)
    )


def _latest_order() -> Column:
    # A null ts wins, then the greatest ts, file_name and line_no.
    return F.struct(F.col("ts").isNull(), "ts", "file_name", "line_no")


def latest_snapshot(flagged: DataFrame) -> DataFrame:
    """The latest flagged snapshot of each (user_id, date); the whole row wins."""
    winner = F.max_by(F.struct("ts", "file_name", "line_no", "flags"), _latest_order())
    return (
        flagged.groupBy("user_id", "date").agg(winner.alias("w"))
        .select("user_id", "date", "w.ts", "w.file_name", "w.line_no", "w.flags")
    )


def latest_snapshot_per_file(flagged: DataFrame) -> DataFrame:
    """The latest flagged snapshot of each (user_id, file_name).

    Two files of one date (a re-delivery) keep one row each, which doubles
    that day's activity downstream; this is the file-level variant of
    :func:`latest_snapshot`.
    """
    winner = F.max_by(F.struct("date", "ts", "line_no", "flags"), F.struct(F.col("ts").isNull(), "ts", "line_no"))
    return (
        flagged.groupBy("user_id", "file_name").agg(winner.alias("w"))
        .select("user_id", "file_name", "w.date", "w.ts", "w.line_no", "w.flags")
    )


def earliest_payment() -> Column:
    """Aggregate that picks the row of an ``insert_id`` to keep; see :func:`dedup_payments`."""
    order = F.struct(F.col("ts").isNull(), "ts", F.col("date").isNull(), "date", "file_name", "line_no")
    return F.min_by(F.struct(*PAYMENT_COLUMNS[1:]), order)


def dedup_payments(payments: DataFrame) -> DataFrame:
    """The earliest row of every ``insert_id`` across all files.

    Null ids form one group.  Smallest ts wins (null only when all are null),
    then the earliest file date, file_name and line_no.
    """
    return with_file_date(payments).groupBy("insert_id").agg(earliest_payment().alias("w")).select("insert_id", "w.*")


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970 on the clock that ``ts`` shows, whatever the session's time zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return F.unix_date(ts.cast("date")).cast("long") * 86_400_000_000 + seconds.cast("long") * 1_000_000 + (
        F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def debounce_payments(
    payments: DataFrame,
    gap_ms: int = 300,
    partition_by: Sequence[str] = (),
    bucket_ms: int = 60_000,
) -> DataFrame:
    """Drop a payment that follows the previous one by less than ``gap_ms``.

    Rows are ordered by ts (null last) then insert_id (null last); a row with
    a ts is dropped when the row just before it - kept or dropped - is less
    than ``gap_ms`` earlier.  With ``partition_by=()`` the order spans all
    users, as the original cleaning rule does; once traffic passes a few
    payments per second that drops real payments, so ``partition_by=
    ["user_id"]`` is the setting to use at scale.

    The order is never evaluated in one task: rows fall into time buckets of
    ``bucket_ms`` and the last ``gap_ms`` of every bucket is copied into the
    next one, so each row meets its predecessor in its own bucket.  An older
    predecessor can never cause a drop, which makes this exact.
    """
    if bucket_ms < gap_ms:
        raise ValueError("bucket_ms must be at least gap_ms")
    gap_us, width_us = gap_ms * 1000, bucket_ms * 1000
    cols = payments.columns
    timed = payments.where(F.col("ts").isNotNull()).withColumn("__us", wall_clock_micros(F.col("ts")))
    timed = timed.withColumn("__bucket", F.floor(F.col("__us") / F.lit(width_us)))
    home = timed.withColumn("__copy", F.lit(False))
    carried = (
        timed.where(F.col("__us") >= (F.col("__bucket") + 1) * F.lit(width_us) - F.lit(gap_us))
        .withColumn("__bucket", F.col("__bucket") + 1)
        .withColumn("__copy", F.lit(True))
    )
    window = Window.partitionBy(*partition_by, "__bucket").orderBy(
        F.col("__us").asc(), F.col("insert_id").asc_nulls_last()
    )
    prev = F.lag("__us").over(window)
    kept = (
        home.unionByName(carried)
        .withColumn("__prev", prev)
        .where(~F.col("__copy") & (F.col("__prev").isNull() | (F.col("__us") - F.col("__prev") >= gap_us)))
        .select(*cols)
    )
    return kept.unionByName(payments.where(F.col("ts").isNull()))
