"""The month-end batch: all three reports for one run date, with a manifest.

Each report is written as its own atomically committed output named
``<prefix>_<Month>_<Year>``.  With ``resume`` a rerun keeps every output
already committed for the same month and builds only the others, so a batch
stopped part way finishes without repeating, losing or half-writing a
report.  The manifest is returned, and committed, only after all three
outputs exist; a failing report fails the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from monthend import build_fingerprint
from monthend.functions import rules as R
from monthend.functions.period import Period, previous_month
from monthend.plans import reports
from monthend.plans.export import export_report, output_name
from monthend.sources.storage import latest_commit, write_committed
from monthend.sources.tables import Tables

MANIFEST_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), False),
    T.StructField("period", T.StringType(), False),
    T.StructField("output_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _builders(t: Tables):
    return (
        ("collections", lambda p: reports.collections_report(
            t.partner_order_payments, t.partner_order_report, t.locations, p)),
        ("served_finance", lambda p: reports.served_finance_report(t.partner_order_report, t.partner_order_payments, p)),
        ("credit_disbursement", lambda p: reports.credit_disbursement_report(t.bonus_logs, t.customers, t.profiles, p)),
    )


def run_month_end_batch(spark: SparkSession, tables: Tables, out_root: str, as_of: dt.date | str | None,
                        resume: bool = False, fmt: str = "csv") -> DataFrame:
    """Write the three reports for the month before ``as_of`` under ``out_root``; return the manifest."""
    period: Period = previous_month(as_of)
    rows = []
    for report, build in _builders(tables):
        name = output_name(R.REPORT_PREFIXES[report], period.label)
        meta = {"period": period.key, "report": report, "source": tables.root, "format": fmt,
                "build": build_fingerprint()}
        done = latest_commit(spark, f"{out_root}/{name}") if resume else None
        if done is not None and all(done.meta.get(k) == v for k, v in meta.items()):
            count = int(done.meta["rows"])
        else:
            count = int(export_report(build(period), out_root, name, fmt, meta).meta["rows"])
        rows.append((report, period.key, name, count))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    write_committed(manifest, f"{out_root}/_manifest_{period.label}", {"period": period.key})
    return manifest
