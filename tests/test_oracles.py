from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from ablift.plans import jobs
from ablift.sql import oracles

TABLES = ["user_snapshots", "user_messages", "user_payments", "landing_files"]


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_query_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = con.execute(oracles.ORACLES[name]).fetchdf()
    got = getattr(jobs, name)(spark, folder).toPandas()
    cols = list(want.columns)
    assert sorted(_rows(got, cols)) == sorted(_rows(want, cols))


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return "null"
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        return f"{float(v):.6f}"
    return str(v)


def _rows(df, cols):
    return [tuple(_value(v) for v in row) for row in df[cols].astype(object).itertuples(index=False)]
