"""Properties of the reports and operators on generated rows, checked with hypothesis."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import sf_dir
from monthend import jobs
from monthend.functions.text import clean_strings
from monthend.operators.finance import BUCKET_NAMES, pivot_payments
from monthend.plans import reports
from monthend.sources.tables import Tables

METHODS = ["Cash On Delivery", "cash on delivery", "Bkash", "bKash", "Ssl", "Cbl", "Wallet", "Bonus",
           "PlatformPay", "Other", "Gift Card", None]
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

payment_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(METHODS),
              st.one_of(st.none(), st.integers(-5000, 500_000).map(lambda c: Decimal(c) / 100))),
    min_size=1, max_size=40)


@SETTINGS
@given(payment_rows)
def test_buckets_and_other_methods_add_up_to_all_payments(spark, rows):
    data = [(i, order, method, amount) for i, (order, method, amount) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, partner_order_id bigint, method string, amount decimal(18,2)")
    pivot = {r["partner_order_id"]: r for r in pivot_payments(df).collect()}
    listed = {m.lower() for m in ("Cash On Delivery", "Bkash", "Ssl", "Cbl", "Wallet", "Bonus", "PlatformPay")}
    for order in {r[1] for r in data}:
        mine = [r for r in data if r[1] == order]
        total = sum((r[3] for r in mine if r[3] is not None), Decimal(0))
        other = sum((r[3] for r in mine if r[3] is not None and (r[2] is None or r[2].lower() not in listed)),
                    Decimal(0))
        buckets = sum((pivot[order][b] or Decimal(0)) for b in BUCKET_NAMES)
        assert buckets + other == total


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x0A00), max_size=12), min_size=1, max_size=10))
def test_cleaning_is_idempotent_and_leaves_no_control_characters(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = clean_strings(df)
    twice = clean_strings(once)
    assert once.collect() == twice.collect()
    assert all(ch >= "\x20" for r in once.collect() for ch in (r[0] or ""))


def test_repartitioning_changes_nothing(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    period = jobs.run_period(spark)
    base = reports.served_finance_report(t.partner_order_report, t.partner_order_payments, period)
    shuffled = reports.served_finance_report(t.partner_order_report.repartition(13),
                                             t.partner_order_payments.repartition(7, "method"), period)
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_an_extra_payment_changes_no_revenue_or_share(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    period = jobs.run_period(spark)
    base = reports.served_finance_report(t.partner_order_report, t.partner_order_payments, period)
    some = base.select("order_code").first()["order_code"]
    member = t.partner_order_report.where(F.col("order_code") == some).select("id").first()["id"]
    # A made-up extra cash payment on that order.
    extra = spark.createDataFrame(
        [(10**15, member, Decimal("12.34"), "Cash On Delivery", "Debit", None, "agent", dt.datetime(2024, 6, 2))],
        t.partner_order_payments.schema)
    more = reports.served_finance_report(t.partner_order_report, t.partner_order_payments.unionByName(extra), period)
    key = ["order_unique_id", "NR", "SP_Share", "GR"]
    assert sorted(map(tuple, base.select(*key).collect()), key=str) == sorted(map(tuple, more.select(*key).collect()), key=str)
    before = base.where(F.col("order_code") == some).first()["COD"]
    after = more.where(F.col("order_code") == some).first()["COD"]
    assert after - before == Decimal("12.34")


def test_schema_check_names_the_bad_columns(spark, tmp_path):
    import shutil

    from monthend.sources.checks import SchemaMismatchError, source_schema_check

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("partner_order_report", "partner_order_payments", "bonus_logs", "customers", "profiles"):
        shutil.copy(f"{sf_dir('sf0.001')}/{name}.parquet", folder / f"{name}.parquet")
    # A made-up locations table with a missing and a mistyped column.
    spark.createDataFrame([(1, "x", "1")], "id bigint, name string, parent_id string").write.parquet(
        str(folder / "locations.parquet"))
    try:
        source_schema_check(spark, str(folder))
    except SchemaMismatchError as e:
        assert "locations.parent_id" in str(e) and "locations.publication_status" in str(e)
    else:
        raise AssertionError("expected a failure")
    rows = {(r["table_name"], r["column_name"]): r for r in source_schema_check(spark, str(folder), fail=False).collect()}
    assert rows[("locations", "parent_id")]["found_type"] == "string" and not rows[("locations", "parent_id")]["ok"]
    assert rows[("locations", "geo_informations")]["found_type"] is None
    assert rows[("profiles", "mobile")]["ok"]
