"""Merge snapshots with message and payment totals into user-days.

Facts are summed per (user_id, date) before the join, so a user-day with
several message rows and several payments counts each once.  The
``*_compat`` variant reproduces a join-before-sum merge that multiplies each
side by the other side's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.operators.cleaning import with_file_date

KEYS = ["user_id", "date"]


def message_totals(messages: DataFrame) -> DataFrame:
    """Sum and row count of messages per user-day; null users are dropped."""
    return (
        with_file_date(messages.select("user_id", "messages_count", "file_name"))
        .where(F.col("user_id").isNotNull())
        .groupBy(*KEYS)
        .agg(F.sum("messages_count").alias("m_sum"), F.count(F.lit(1)).alias("message_rows"))
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Exact decimal revenue and payment count per user-day of cleaned payments."""
    return (
        payments.where(F.col("user_id").isNotNull())
        .groupBy(*KEYS)
        .agg(F.sum("price_usd").alias("p_sum"), F.count(F.lit(1)).alias("payment_rows"))
    )


def join_messages(latest: DataFrame, messages: DataFrame) -> DataFrame:
    """Each snapshot user-day with its message total (0 when none)."""
    joined = latest.select(*KEYS).join(message_totals(messages), KEYS, "left")
    return joined.select(
        *KEYS,
        F.coalesce("m_sum", F.lit(0)).cast("bigint").alias("messages_count"),
        F.coalesce("message_rows", F.lit(0)).cast("bigint").alias("message_rows"),
    )


def user_days(latest: DataFrame, messages: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """One row per flagged user-day with flags, message total and revenue.

    Both joins use the keys the snapshot aggregate is already partitioned on,
    so the snapshot side is not shuffled again; activity on days without a
    snapshot is not counted.
    """
    joined = (
        latest.select(*KEYS, "ts", "flags")
        .join(message_totals(messages), KEYS, "left")
        .join(payment_totals(clean_payments), KEYS, "left")
    )
    return joined.select(
        *KEYS, "ts", "flags",
        F.coalesce("m_sum", F.lit(0)).cast("bigint").alias("messages_count"),
        F.coalesce("message_rows", F.lit(0)).cast("bigint").alias("message_rows"),
        F.coalesce("p_sum", F.lit(0)).cast("decimal(28,4)").alias("price_usd"),
        F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
    )


def user_days_compat(latest_per_file: DataFrame, messages: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """The join-before-sum merge: each side multiplied by the other's row count."""
    joined = (
        latest_per_file.select("user_id", "file_name", "date")
        .join(message_totals(messages), KEYS, "left")
        .join(payment_totals(clean_payments), KEYS, "left")
    )
    m = F.coalesce("message_rows", F.lit(0))
    p = F.coalesce("payment_rows", F.lit(0))
    return joined.select(
        "user_id", "file_name", "date",
        (F.coalesce("m_sum", F.lit(0)) * F.greatest(p, F.lit(1))).cast("bigint").alias("messages_count"),
        (F.coalesce("p_sum", F.lit(0)).cast("decimal(28,4)") * F.greatest(m, F.lit(1)))
        .cast("decimal(38,4)").alias("price_usd"),
    )
