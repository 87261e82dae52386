"""The load job: from the raw exports to user-days, assignments and samples.

:class:`Load` builds each stage lazily, once per instance, so the jobs that
need several stages share one plan.  Nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.functions.flags import with_flags
from ablift.operators import assignment, cleaning, merge, metrics
from ablift.session import checkpoint_root
from ablift.sources import tables


class Load:
    """Stages of the load over one folder of export tables.

    ``per_user_debounce`` switches the 300 ms payment rule from the global
    order (the original behaviour) to each user's own payments.  ``exports`` gives
    the raw tables ``snapshots``, ``messages``, ``payments`` or ``effects`` where they
    don't come from ``folder``.  Any stage can be replaced by a stored copy of it
    (``load.user_days = ...``); the stages after it then read that copy.
    """

    def __init__(self, spark: SparkSession, folder: str, per_user_debounce: bool = False,
                 metric_registry: dict[str, metrics.Metric] | None = None,
                 exports: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.per_user_debounce = per_user_debounce
        self.metrics = dict(metrics.BUILTIN if metric_registry is None else metric_registry)
        for name, table in (exports or {}).items():
            setattr(self, name, table if name == "effects" else tables.spread(table))

    # raw tables
    @cached_property
    def snapshots(self) -> DataFrame:
        return tables.spread(tables.snapshots(self.spark, self.folder))

    @cached_property
    def messages(self) -> DataFrame:
        return tables.spread(tables.messages(self.spark, self.folder))

    @cached_property
    def payments(self) -> DataFrame:
        return tables.spread(tables.payments(self.spark, self.folder))

    @cached_property
    def effects(self) -> DataFrame:
        return tables.metric_effects(self.spark, self.folder)

    # snapshots
    @cached_property
    def parsed(self) -> DataFrame:
        return cleaning.parse_flags(self.snapshots)

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.payload_validation(self.snapshots)

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.drop_unflagged(self.snapshots)

    @cached_property
    def latest(self) -> DataFrame:
        # Several stages read these rows; the payloads are parsed for the first only.
        checkpoint_root(self.spark)
        return cleaning.latest_snapshot(self.flagged).checkpoint()

    @cached_property
    def latest_per_file(self) -> DataFrame:
        return cleaning.latest_snapshot_per_file(self.flagged)

    @cached_property
    def experiments(self) -> DataFrame:
        return assignment.list_experiments(cleaning.parse_flags(self.snapshots, "exp"))

    def store_flags(self) -> DataFrame:
        """Parse every payload once, for jobs that list the experiments and choose snapshots too.

        Returns the stored rows with their experiment flags; the later stages read them.
        """
        checkpoint_root(self.spark)
        rows = self.snapshots.select("file_name", "line_no", "user_id", "ts", "ampl_user_data")
        parsed = with_flags(rows, prefix="exp").drop("ampl_user_data").checkpoint()
        self.flagged = cleaning.flagged_rows(parsed)
        self.experiments = assignment.list_experiments(parsed)
        return parsed

    # payments
    @cached_property
    def payments_dedup(self) -> DataFrame:
        return cleaning.dedup_payments(self.payments)

    @cached_property
    def payments_clean(self) -> DataFrame:
        part = ["user_id"] if self.per_user_debounce else []
        return cleaning.debounce_payments(self.payments_dedup, partition_by=part)

    # merged
    @cached_property
    def user_days(self) -> DataFrame:
        return merge.user_days(self.latest, self.messages, self.payments_clean)

    @cached_property
    def user_days_compat(self) -> DataFrame:
        return merge.user_days_compat(self.latest_per_file, self.messages, self.payments_clean)

    @cached_property
    def assignments(self) -> DataFrame:
        return assignment.assignments(self.latest)

    @cached_property
    def metric_wide(self) -> DataFrame:
        return metrics.metric_wide(self.user_days, self.assignments, list(self.metrics.values()))

    @cached_property
    def user_metrics(self) -> DataFrame:
        return metrics.user_metrics(self.user_days, self.assignments, list(self.metrics.values()))

    @cached_property
    def user_metrics_compat(self) -> DataFrame:
        """Samples from the join-before-sum merge, one row per snapshot file.

        Arms come from the same snapshots, one per file; the revenue and message
        totals carry the fan-out of the compat merge.
        """
        days = self.user_days_compat.withColumnRenamed("file_name", "_file")
        return metrics.user_metrics(
            days.withColumn("payment_rows", F.lit(None).cast("bigint")),
            assignment.assignments(self.latest_per_file), [self.metrics[n] for n in ("arpu", "messages", "user_retention")],
        )

    def min_effects(self) -> DataFrame:
        """(metric, min_effect): the effects table, plus registered metrics it lacks."""
        known = self.effects.select("metric", F.col("min_effect").cast("double"))
        extra = metrics.effects_table(self.spark, list(self.metrics.values()))
        return known.unionByName(extra.join(known, "metric", "left_anti"))
