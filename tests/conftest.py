"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from monthend import jobs
from monthend.session import build_session

jobs.DEFAULT_AS_OF = dt.date(2024, 7, 15)

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
TABLES = ("partner_order_report", "partner_order_payments", "locations", "bonus_logs", "customers", "profiles")


def sf_dir(name: str) -> str:
    return str(DATA_ROOT / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8", "spark.sql.maxMetadataStringLength": "100000"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark: {g}\nduck:  {w}"
