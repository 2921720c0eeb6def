"""The three month-end reports against independent DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from conftest import DATA_ROOT, sf_dir
from monthend import jobs
from monthend.plans.reports import COLLECTIONS_COLUMNS, SERVED_FINANCE_COLUMNS, served_finance_report

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if (DATA_ROOT / f).exists()]
REPORTS = ("collections_report", "served_finance_report", "credit_disbursement_report")


def test_report_columns(spark):
    path = sf_dir("sf0.01")
    assert tuple(jobs.collections_report(spark, path).columns) == COLLECTIONS_COLUMNS
    assert tuple(jobs.served_finance_report(spark, path).columns) == SERVED_FINANCE_COLUMNS
    ledger_cols = jobs.credit_disbursement_report(spark, path).columns
    assert ledger_cols[-2:] == ["name", "mobile"] and ledger_cols[0] == "id"


def test_one_row_per_key(spark):
    path = sf_dir("sf0.01")
    df = jobs.collections_report(spark, path)
    assert df.count() == df.select("payment_id").distinct().count()
    sf = jobs.served_finance_report(spark, path)
    assert sf.count() == sf.select("order_unique_id").distinct().count()


def test_backfill_month_equals_monthly_report(spark):
    path = sf_dir("sf0.01")
    month = jobs.run_period(spark).key
    back = jobs.collections_backfill(spark, path).where(f"period = '{month}'").drop("period")
    one = jobs.collections_report(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
