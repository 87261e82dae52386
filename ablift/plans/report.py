"""The entry-point job: load, clean, analyse and write every output table.

Outputs are Parquet tables under one run folder: cleaned snapshots and
payments, user-days, the experiment list, quarantined payloads, the
data-quality counts, assignments, per-user samples, test results, verdicts
and evidence.  Each is read back for the steps after it, so nothing is worked
out twice.  Running again into the same folder replaces the tables.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.operators import decisions, quality
from ablift.plans.analysis import Analysis, analyze
from ablift.plans.load import Load
from ablift.session import checkpoint_root
from ablift.sources import csv_ingest, tables
from ablift.sources.tables import write_table

LINE = "file_name,line_no"
# The stages of the load that are stored, in this order: table, stage and key.
STAGES = {
    "quarantine": ("quarantine", LINE),
    "snapshots": ("latest", "user_id,date"),
    "experiments": ("experiments", "experiment"),
    "payments": ("payments_clean", "insert_id"),
    "user_days": ("user_days", "user_id,date"),
    "assignments": ("assignments", "experiment,user_id"),
    "user_metrics": ("user_metrics", "experiment,metric,user_id"),
}
RAW = {"raw_users": ("users", "snapshots"), "raw_messages": ("messages", "messages"), "raw_payments": ("payments", "payments")}
KEYS = dict.fromkeys(RAW, LINE) | {name: key for name, (_, key) in STAGES.items()} | {
    "data_quality": "check,experiment",
    "test_results": "experiment,metric,test_name",
    "verdicts": "experiment",
    "evidence": "experiment,metric,test_name",
}


def write_results(load: Load, out: str, strict: bool = False) -> DataFrame:
    """Write every table from the quarantine to the evidence; returns the verdicts."""
    parsed = load.store_flags()
    load.payments_dedup = load.payments_dedup.checkpoint()
    for name, (stage, _) in STAGES.items():
        setattr(load, stage, write_table(getattr(load, stage), out, name))
        if strict and name == "quarantine" and not load.quarantine.isEmpty():
            raise ValueError("payloads could not be parsed; see the quarantine table")
    write_table(quality.data_quality(parsed, load.payments, load.payments_dedup, load.payments_clean,
                                     load.experiments, load.assignments), out, "data_quality")
    results = write_table(analyze(Analysis(load.user_metrics, load.min_effects())), out, "test_results")
    verdicts = write_table(decisions.experiment_verdict(results), out, "verdicts")
    write_table(decisions.verdict_evidence(results, verdicts), out, "evidence")
    return verdicts


def run_all_tests(spark: SparkSession, folder: str, out_dir: str | None = None,
                  strict: bool = False) -> DataFrame:
    """Write all tables of a run over Parquet exports and return the verdicts.

    ``strict=True`` fails the load when any payload is quarantined.
    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    out = out_dir or os.path.join(checkpoint_root(spark), f"run-{uuid.uuid4().hex}")
    write_table(quality.catalog_rejects(tables.landing_files(spark, folder)), out, "catalog_rejects")
    return write_results(Load(spark, folder), out, strict)


def run_from_landing(spark: SparkSession, landing: str, listing: DataFrame, effects: DataFrame, out: str,
                     strict: bool = False) -> DataFrame:
    """Write all tables of a run over the daily CSV files in the folder ``landing``.

    ``listing`` lists that folder; a daily file in it that is absent fails the job.
    ``effects`` holds the metrics' minimum effects.  Returns one row per table:
    ``table_name``, ``key_columns`` and ``n_rows``, to compare runs by.
    """
    catalog = quality.daily_file_catalog(listing)
    exports = {"effects": effects}
    for name, (dataset, stage) in RAW.items():
        rows = csv_ingest.read_by_header(spark, csv_ingest.catalog_paths(catalog, dataset, landing), dataset)
        exports[stage] = write_table(rows.drop("date"), out, name)
    write_table(quality.catalog_rejects(listing), out, "catalog_rejects")
    write_results(Load(spark, landing, exports=exports), out, strict)
    counts = [spark.read.parquet(os.path.join(out, name)).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_columns"))
              .groupBy("table_name", "key_columns").agg(F.count(F.lit(1)).alias("n_rows")) for name, key in KEYS.items()]
    return reduce(DataFrame.unionAll, counts)
