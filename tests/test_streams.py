"""Streams restarted part way through equal the batch result over the same rows, with no id counted twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from monthend.plans import payments as payment_plans
from monthend.plans import reports
from monthend.sources.tables import Tables
from monthend.streaming import reports as streams
from monthend.streaming import sinks
from monthend.streaming.sinks import read_changelog, read_report_batches


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, oldest ids first, plus a file repeating some rows."""
    ranked = df.withColumn("_part", F.pmod(F.col("id"), F.lit(parts)))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    df.where(F.pmod(F.col("id"), F.lit(7)) == 0).coalesce(1).write.parquet(f"{folder}/part-{parts:03d}")


def _stream_folders(folder):
    return sorted(p for p in folder.iterdir() if p.name.startswith("part-"))


def test_collections_stream_restart_equals_backfill(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    src = tmp_path / "src"
    _split(t.partner_order_payments, str(src), 3)
    live = tmp_path / "live"
    live.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    folders = _stream_folders(src)
    for step, batch in enumerate((folders[:2], folders[2:])):
        for f in batch:
            for part in f.glob("*.parquet"):
                (live / f"{f.name}-{part.name}").write_bytes(part.read_bytes())
        stream = streams.read_stream(spark, str(live), "partner_order_payments")
        streams.collections_stream(stream, t.partner_order_report, t.locations, out, ckpt).awaitTermination()
    want = reports.collections_all_months(t.partner_order_payments, t.partner_order_report, t.locations)
    got = read_report_batches(spark, out, want.schema)
    assert got.count() == got.select("payment_id").distinct().count()
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_division_totals_stream_equals_batch(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    src = tmp_path / "src"
    _split(t.partner_order_payments, str(src), 2)
    live = tmp_path / "live"
    live.mkdir()
    for f in _stream_folders(src):
        for part in f.glob("*.parquet"):
            (live / f"{f.name}-{part.name}").write_bytes(part.read_bytes())
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = streams.read_stream(spark, str(live), "partner_order_payments", files_per_batch=1)
    streams.division_totals_stream(stream, t.partner_order_report, t.locations, out, ckpt).awaitTermination()
    got = read_changelog(spark, out, ["period", "Divisions"])
    want = payment_plans.division_monthly_collections(t.partner_order_payments, t.partner_order_report, t.locations)
    assert _rows(got.select(*want.columns)) == _rows(want)


def _feed(src_folders, live):
    import os
    import time

    for n, f in enumerate(src_folders):
        for part in f.glob("*.parquet"):
            target = live / f"{f.name}-{part.name}"
            target.write_bytes(part.read_bytes())
            stamp = time.time() - 1000 + n
            os.utime(target, (stamp, stamp))


def test_ledger_streams_restart_equal_batch(spark, tmp_path):
    from monthend.plans import ledger as ledger_plans

    t = Tables(spark, sf_dir("sf0.001"))
    src = tmp_path / "src"
    _split(t.bonus_logs, str(src), 3)
    live = tmp_path / "live"
    live.mkdir()
    folders = _stream_folders(src)
    report_out, report_ckpt = str(tmp_path / "r_out"), str(tmp_path / "r_ckpt")
    bal_out, bal_ckpt = str(tmp_path / "b_out"), str(tmp_path / "b_ckpt")
    for batch in (folders[:1], folders[1:]):
        _feed(batch, live)
        stream = streams.read_stream(spark, str(live), "bonus_logs")
        streams.credit_disbursement_stream(stream, t.customers, t.profiles, report_out, report_ckpt).awaitTermination()
        stream = streams.read_stream(spark, str(live), "bonus_logs")
        streams.customer_credit_balance_stream(stream, bal_out, bal_ckpt).awaitTermination()
    want = reports.credit_disbursement_all_months(t.bonus_logs, t.customers, t.profiles)
    got = read_report_batches(spark, report_out, want.schema)
    assert got.count() == got.select("id").distinct().count()
    assert _rows(got.select(*want.columns)) == _rows(want)
    balances = read_changelog(spark, bal_out, ["user_id"])
    e = ledger_plans.distinct_entries(t.bonus_logs)
    want_bal = e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(ledger_plans.signed_amount(F.col("type"), F.col("amount"))).cast("decimal(28,2)").alias("balance"),
        F.max("created_at").alias("last_entry_at"))
    assert _rows(balances.select(*want_bal.columns)) == _rows(want_bal)


def test_windowed_daily_totals_close_days_after_the_allowance(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    schema = "id bigint, partner_order_id bigint, amount decimal(18,2), method string, transaction_type string, " \
             "transaction_details string, created_by_name string, created_at timestamp_ntz"

    def pay(i, day, hour, amount):
        return (i, 1, Decimal(amount), "Cash On Delivery", "Debit", None, "agent", dt.datetime(2024, 6, day, hour))

    # Made-up payments arriving in five files: a copy within the allowance, a late row inside it, and,
    # after the first days have been closed and written, one row far too late.
    files = [
        [pay(1, 1, 10, "10.00"), pay(2, 1, 12, "5.00")],
        [pay(3, 2, 9, "7.00"), pay(1, 1, 10, "10.00"), pay(4, 1, 23, "1.00")],
        [pay(5, 9, 9, "2.00")],
        [pay(7, 12, 9, "3.00")],
        [pay(6, 1, 8, "100.00")],
    ]
    live = tmp_path / "live"
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(live / f"part-{n:03d}"))
    import os
    import time

    (tmp_path / "flat").mkdir()
    base = time.time() - 1000
    for n in range(len(files)):
        for part in (live / f"part-{n:03d}").glob("*.parquet"):
            target = tmp_path / "flat" / f"{n:03d}-{part.name}"
            target.write_bytes(part.read_bytes())
            # Streams read files oldest first: give each file its own arrival time.
            os.utime(target, (base + 10 * n, base + 10 * n))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = streams.read_stream(spark, str(tmp_path / "flat"), "partner_order_payments", files_per_batch=1)
    streams.daily_collections_windowed_stream(stream, out, ckpt, lateness="2 days").awaitTermination()
    got = {r["day"]: (r["payments"], r["amount_total"]) for r in spark.read.parquet(out).collect()}
    assert got[dt.date(2024, 6, 1)] == (3, Decimal("16.00"))
    assert got[dt.date(2024, 6, 2)] == (1, Decimal("7.00"))
    assert dt.date(2024, 6, 12) not in got
    stream = streams.read_stream(spark, str(tmp_path / "flat"), "partner_order_payments", files_per_batch=1)
    streams.daily_collections_running_stream(stream, f"{out}-running", f"{ckpt}-running").awaitTermination()
    every = streams.daily_collections_with_late(spark.read.parquet(out), read_changelog(spark, f"{out}-running", ["day"]))
    rows = {r["day"].day: tuple(r)[1:] for r in every.collect()}
    none = Decimal("0.00")
    assert rows[1] == (3, Decimal("16.00"), True, 1, Decimal("100.00"))
    assert rows[2] == (1, Decimal("7.00"), True, 0, none)
    assert rows[12] == (1, Decimal("3.00"), False, 0, none)


def test_merged_changelog_keeps_every_balance_once(spark, tmp_path, monkeypatch):
    root, keys = str(tmp_path / "log"), ["user_id"]
    write = sinks.changelog_writer(root, keys, merge_every=4)
    balances = lambda: dict(map(tuple, read_changelog(spark, root, keys).collect()))
    put = lambda n, *rows: write(spark.createDataFrame(rows, "user_id bigint, balance bigint"), n)
    put(0, (1, 10), (2, 20))
    put(1, (1, 11))
    put(2, (3, 30))
    assert not (tmp_path / "log" / "merged").exists()
    put(3, (2, 21))
    assert balances() == {1: 11, 2: 21, 3: 30} and len(read_changelog(spark, root, keys).inputFiles()) == 1
    assert not sinks.merge_changelog(spark, root, keys)

    # A batch that arrives during a merge, which then stops before its commit.
    put(4, (1, 12))
    commit = sinks.commit

    def stopped(*args, **options):
        put(5, (3, 31), (4, 40))
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        sinks.merge_changelog(spark, root, keys)
    assert balances() == {1: 12, 2: 21, 3: 31, 4: 40}

    # The next merge is overtaken by another one and leaves its result alone.
    def overtaken(*args, **options):
        monkeypatch.setattr(sinks, "commit", commit)
        assert sinks.merge_changelog(spark, root, keys)
        put(6, (2, 22))
        return commit(*args, **options)

    monkeypatch.setattr(sinks, "commit", overtaken)
    assert not sinks.merge_changelog(spark, root, keys)
    assert balances() == {1: 12, 2: 22, 3: 31, 4: 40}
