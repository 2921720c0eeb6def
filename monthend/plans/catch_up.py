"""Catching up on month-end reports: find the months without a finished output and write only those.

All missing months of a report are computed and written by one distributed job, split by month.  Each month's files then
move to the output of its own name and are committed there, so a run that stops part way leaves whole months behind, and
the next run writes the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monthend.functions import rules as R
from monthend.functions.period import Period, add_months, first_of_month, hours_earlier, month_period, to_date
from monthend.operators.classify import served_finance_eligible
from monthend.plans import reports
from monthend.plans.batch import MANIFEST_SCHEMA
from monthend.plans.export import MAX_RECORDS_PER_FILE, CSV_OPTIONS, export_report, output_name
from monthend.sources.storage import commit_folder, latest_commit, list_names, new_token, side_by_side
from monthend.sources.tables import Tables

PERIOD = reports.PERIOD


def first_month(tables: Tables) -> dt.date | None:
    """The earliest month in which one of the three reports has a row."""
    orders = tables.partner_order_report
    served = served_finance_eligible(F.col("closed_date"), F.col("master_category_id"), F.col("order_media"))
    starts = (
        tables.partner_order_payments.agg(F.min("created_at")),
        orders.where(served).agg(F.min("closed_date")),
        tables.bonus_logs.agg(F.min(hours_earlier(F.col("created_at"), R.LEDGER_DAY_START_HOURS))),
    )
    found = [start for df in starts if (start := df.first()[0]) is not None]
    return first_of_month(min(found).date()) if found else None


def _rows(tables: Tables, report: str, span: Period) -> DataFrame:
    """The rows of ``report`` for every month inside ``span``, with ``period``."""
    t = tables
    if report == "collections":
        dated = t.partner_order_payments.where(span.contains(F.col("created_at")))
        return reports.collections_all_months(dated, t.partner_order_report, t.locations)
    if report == "served_finance":
        return reports.served_finance_all_months(t.partner_order_report, t.partner_order_payments, span=span)
    dated = t.bonus_logs.where(span.shifted(R.LEDGER_DAY_START_HOURS).contains(F.col("created_at")))
    return reports.credit_disbursement_all_months(dated, t.customers, t.profiles)


def write_missing(tables: Tables, out_root: str, report: str, months: list[str], fmt: str = "csv") -> None:
    """Write ``report`` for ``months`` (``yyyy-MM``, ascending) and commit each month under its own name."""
    spark = tables.spark
    span = Period(month_period(months[0]).start, month_period(months[-1]).end, month_period(months[0]).month)
    rows = _rows(tables, report, span).where(F.col(PERIOD).isin(months))
    counts = Observation(f"rows_{report}")
    # Observed behind the last shuffle: there a task that runs again is counted once.
    counted = rows.hint("rebalance", PERIOD).observe(counts, *(F.count(F.when(F.col(PERIOD) == m, 1)).alias(m) for m in months))
    options = {**(CSV_OPTIONS if fmt == "csv" else {}), "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)}
    folder = f"{out_root}/_months-{new_token()}"
    counted.write.mode("errorifexists").format(fmt).options(**options).partitionBy(PERIOD).save(folder)
    written, schema = set(list_names(spark, folder)), rows.drop(PERIOD).schema

    def finish(month: str) -> None:
        name = output_name(R.REPORT_PREFIXES[report], month_period(month).label)
        meta = {"period": month, "report": report, "source": tables.root}
        if f"{PERIOD}={month}" in written:
            info = {**meta, "schema": schema.json(), "format": fmt, "rows": int(counts.get[month])}
            commit_folder(spark, f"{folder}/{PERIOD}={month}", f"{out_root}/{name}", info)
        else:
            export_report(spark.createDataFrame([], schema), out_root, name, fmt, meta)

    side_by_side(finish, months)


def month_end_catch_up(spark: SparkSession, tables: Tables, out_root: str, as_of: dt.date | str | None = None,
                       fmt: str = "csv") -> DataFrame:
    """Write every report of every month up to the one before ``as_of`` that ``out_root`` lacks; one row per output.

    Finished outputs stay as they are, whichever job wrote them; one without its commit record counts as missing.
    """
    month, end, periods = first_month(tables), first_of_month(to_date(as_of)), []
    while month is not None and month < end:
        periods.append(month_period(f"{month:%Y-%m}"))
        month = add_months(month, 1)
    rows = []
    for report, prefix in R.REPORT_PREFIXES.items():
        names = {p.key: output_name(prefix, p.label) for p in periods}
        finished = lambda keys: dict(zip(keys, side_by_side(lambda key: latest_commit(spark, f"{out_root}/{names[key]}"), keys)))
        done = finished(names)
        missing = [key for key, found in done.items() if found is None]
        if missing:
            write_missing(tables, out_root, report, missing, fmt)
            done |= finished(missing)
        rows += [(report, key, names[key], int(done[key].meta["rows"])) for key in names]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
