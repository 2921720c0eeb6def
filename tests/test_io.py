"""Exports, lake merges, month-end batches and month-partitioned backfills: round trips and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import sf_dir
from monthend import build_fingerprint
from monthend import jobs
from monthend.functions.period import previous_month
from monthend.plans.backfill import read_months, write_months
from monthend.functions.rules import REPORT_PREFIXES
from monthend.plans.batch import run_month_end_batch
from monthend.plans.catch_up import month_end_catch_up
from monthend.plans.export import export_report, read_export
from monthend.sources import lake
from monthend.sources.lake import merge_extract, read_lake
from monthend.sources.storage import latest_commit
from monthend.sources.tables import MissingColumnsError, Tables, conform


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_round_trip_keeps_nulls_quotes_and_scale(spark, tmp_path):
    # Made-up values for the round trip: quotes, commas, edge spaces, empty text and NULLs.
    rows = [('a "q", b', Decimal("1.50"), dt.datetime(2024, 6, 1, 10, 0, 0, 5)),
            ("", Decimal("0.00"), dt.datetime(2024, 6, 1)),
            (None, None, None),
            ("  lead trail  ", Decimal("-3.10"), dt.datetime(2024, 6, 30, 23, 59, 59, 999999))]
    df = spark.createDataFrame(rows, "s string, d decimal(18,2), t timestamp_ntz")
    commit = export_report(df, str(tmp_path), "X_June_2024")
    assert commit.meta["rows"] == 4
    back = read_export(spark, str(tmp_path), "X_June_2024")
    assert back.schema == df.schema and _rows(back) == _rows(df)


def test_report_export_reads_back_the_report(spark):
    path = sf_dir("sf0.01")
    assert _rows(jobs.report_export_csv(spark, path)) == _rows(jobs.served_finance_report(spark, path))


def test_lake_merge_is_idempotent_and_upserts(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    extract = t.partner_order_payments
    root = str(tmp_path / "lake")
    merge_extract(extract, root)
    first = _rows(read_lake(spark, root))
    assert len(first) == extract.select("id").distinct().count()
    merge_extract(extract, root)
    assert _rows(read_lake(spark, root)) == first
    known = sorted(r[0] for r in first)[:5]
    price = F.lit(Decimal("1.23")).cast("decimal(18,2)")
    later = extract.where(F.col("id").isin(known)).withColumn("amount", price).unionByName(
        extract.where(F.col("id") == known[0]).withColumn("id", F.lit(10**12).cast("bigint")).withColumn("amount", price))
    merge_extract(later, root)
    after = read_lake(spark, root)
    assert after.count() == len(first) + 1
    changed = set(known) | {10**12}
    assert {r["amount"] for r in after.where(F.col("id").isin(list(changed))).collect()} == {Decimal("1.23")}


def test_lake_merge_rewrites_only_touched_parts_and_redoes_a_conflict(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    table = lambda *rows: spark.createDataFrame(rows, "id bigint, v string")
    before = merge_extract(table((1, "a"), (2, "b"), (15, "c")), root, ids_per_part=10).meta["parts"]
    after = merge_extract(table((2, "B")), root).meta["parts"]
    assert after["1"] == before["1"] and after["0"] != before["0"]

    # Another merge commits while this one runs.
    once, waiting = lake._merge_once, [table((3, "d"))]

    def overtaken(*args):
        if waiting:
            once(waiting.pop(), *args[1:])
        return once(*args)

    monkeypatch.setattr(lake, "_merge_once", overtaken)
    merge_extract(table((4, "e")), root)
    assert _rows(read_lake(spark, root)) == [(1, "a"), (15, "c"), (2, "B"), (3, "d"), (4, "e")]


def test_uncommitted_write_stays_invisible(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    root = str(tmp_path / "lake")
    merge_extract(t.bonus_logs, root)
    before = _rows(read_lake(spark, root))
    # A stopped merge: data written, commit record never published.
    t.bonus_logs.write.parquet(f"{root}/data-stopped")
    assert _rows(read_lake(spark, root)) == before


def test_batch_resume_keeps_committed_reports(spark, tmp_path):
    tables = Tables(spark, sf_dir("sf0.001"))
    as_of = jobs.DEFAULT_AS_OF
    full = run_month_end_batch(spark, tables, str(tmp_path / "full"), as_of)
    root = str(tmp_path / "resumed")
    period = previous_month(as_of)
    # A batch that stopped after its first report: only that output was committed.
    from monthend.plans import reports
    export_report(reports.collections_report(tables.partner_order_payments, tables.partner_order_report,
                                             tables.locations, period), root,
                  f"Collection_method_with_collected_by_{period.label}",
                  meta={"period": period.key, "report": "collections", "source": tables.root, "format": "csv",
                        "build": build_fingerprint()})
    kept = latest_commit(spark, f"{root}/Collection_method_with_collected_by_{period.label}")
    resumed = run_month_end_batch(spark, tables, root, as_of, resume=True)
    assert _rows(resumed) == _rows(full)
    again = latest_commit(spark, f"{root}/Collection_method_with_collected_by_{period.label}")
    assert again.token == kept.token
    names = {r["output_name"] for r in full.collect()}
    assert names == {f"Collection_method_with_collected_by_{period.label}", f"FIN_Data_{period.label}",
                     f"Platform_Credit_Disbursement_{period.label}"}


def test_backfill_rerun_replaces_one_month(spark, tmp_path):
    df = spark.createDataFrame([(1, "2024-01"), (2, "2024-01"), (3, "2024-02")], "v int, period string")
    root = str(tmp_path / "bf")
    write_months(df, root)
    write_months(spark.createDataFrame([(9, "2024-01")], "v int, period string"), root, months=["2024-01"])
    got = sorted(tuple(r) for r in read_months(spark, root, df.schema).collect())
    assert got == [(3, "2024-02"), (9, "2024-01")]
    # A month that the rerun leaves without rows is gone.
    write_months(df.limit(0), root, months=["2024-02"])
    assert [tuple(r) for r in read_months(spark, root, df.schema).collect()] == [(9, "2024-01")]


def test_jobs_with_an_output_folder_replace_and_resume(spark, tmp_path):
    spark.conf.set("spark.monthend.output", str(tmp_path / "out"))
    try:
        for job in (jobs.collections_backfill, jobs.report_export_csv, jobs.collections_stream, jobs.payments_lake_merge, jobs.customer_credit_balance_stream):
            first = _rows(job(spark, sf_dir("sf0.001")))
            assert _rows(job(spark, sf_dir("sf0.001"))) == first
    finally:
        spark.conf.unset("spark.monthend.output")


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    try:
        conform(df, "locations")
    except MissingColumnsError as e:
        assert "parent_id" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_key_ranges_cover_every_key_once():
    from monthend.sources.jdbc import key_ranges

    for low, high, parts in ((1, 100, 7), (-5, 5, 3), (10, 10, 4), (0, 3, 64)):
        ranges = key_ranges("k", low, high, parts)
        assert ranges[-1] == "k IS NULL"
        bounds = [tuple(int(x.split()[-1]) for x in r.split(" AND ")) for r in ranges[:-1]]
        covered = [k for a, b in bounds for k in range(a, b)]
        assert covered == list(range(low, high + 1))


def test_catch_up_writes_only_missing_months(spark, tmp_path):
    t, root = Tables(spark, sf_dir("sf0.001")), str(tmp_path / "archive")
    state = lambda: {str(p) for p in (tmp_path / "archive").rglob("*")}
    first = month_end_catch_up(spark, t, root, "2024-05-02")
    before = state()
    assert _rows(month_end_catch_up(spark, t, root, "2024-05-02")) == _rows(first) and state() == before

    # A stop before the commit leaves data without a record: that output is missing, all others stay.
    record = next((tmp_path / "archive" / "FIN_Data_March_2024" / "_commits").glob("*.json"))
    record.rename(record.with_suffix(".stopped"))
    again = month_end_catch_up(spark, t, root, "2024-07-15")
    assert set(_rows(first)) < set(_rows(again)) and again.count() == first.count() + 6
    assert {p.split("/archive/")[1].split("/")[0] for p in state() - before if "_months-" not in p} == {
        "FIN_Data_March_2024", *(f"{prefix}_{month}_2024" for prefix in REPORT_PREFIXES.values() for month in ("May", "June"))}
    for month in ("2024-04", "2024-07"):
        want = run_month_end_batch(spark, t, str(tmp_path / "single"), f"{month}-15")
        assert set(_rows(want)) <= set(_rows(again))
        for row in want.collect():
            assert _rows(read_export(spark, root, row["output_name"])) == _rows(read_export(spark, str(tmp_path / "single"), row["output_name"]))


def test_report_is_written_under_its_name_and_replaced(spark, tmp_path, caplog):
    spark.conf.set("spark.monthend.output", str(tmp_path))
    try:
        with caplog.at_level("INFO", "monthend.jobs"):
            rows = [_rows(jobs.credit_disbursement_report(spark, sf_dir(d))) for d in ("sf0.01", "sf0.001")]
    finally:
        spark.conf.unset("spark.monthend.output")
    name = "Platform_Credit_Disbursement_June_2024"
    assert rows[0] != rows[1] == _rows(read_export(spark, str(tmp_path / "reports"), name))
    assert [r.args[1] for r in caplog.records] == [len(x) for x in rows]
    files = (tmp_path / "reports" / name / latest_commit(spark, str(tmp_path / "reports" / name)).data_path(".")).glob("*.csv")
    assert all(f.read_text().startswith("id,user_type,user_id,type,amount") for f in files)
