"""Rule operators on small hand-built rows, including NULLs and case variants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.functions.money import net_revenue
from monthend.functions.period import previous_month
from monthend.functions.text import clean_strings, mobile_key, stringify
from monthend.operators.classify import business_unit, channel, division, served_finance_eligible
from monthend.operators.finance import cost_base, partner_share, partner_share_rule, payment_bucket, pivot_payments

D = Decimal


def test_month_edges(spark):
    period = previous_month("2024-03-31")
    shifted = period.shifted(6)
    assert period.label == "February_2024" and period.key == "2024-02"
    assert previous_month("2024-01-15").label == "December_2023"
    cases = [
        (dt.datetime(2024, 1, 31, 23, 59, 59), False, False),
        (dt.datetime(2024, 2, 1, 0, 0, 0), True, False),
        (dt.datetime(2024, 2, 1, 6, 0, 0), True, True),
        (dt.datetime(2024, 2, 29, 23, 59, 59), True, True),
        (dt.datetime(2024, 3, 1, 0, 0, 0), False, True),
        (dt.datetime(2024, 3, 1, 5, 59, 59), False, True),
        (dt.datetime(2024, 3, 1, 6, 0, 0), False, False),
        (None, False, False),
    ]
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    df = spark.createDataFrame([(c[0],) for c in cases], schema)
    got = df.select(F.coalesce(period.contains(F.col("ts")), F.lit(False)),
                    F.coalesce(shifted.contains(F.col("ts")), F.lit(False))).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def _divisions(spark, rows):
    schema = "cat bigint, svc bigint, media string, port boolean"
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(division(F.col("cat"), F.col("svc"), F.col("media"), F.col("port"))).collect()]


def test_divisions(spark):
    rows = [
        (703, None, "B2B", False), (1, None, "b2b", False), (802, None, "E-Shop", False),
        (802, None, "App", False), (387, None, "App", False), (859, None, "App", False), (873, None, "App", False),
        (338, 834, None, False), (333, None, "X-Bondhu", False), (1, None, None, True), (1, None, None, False),
        (562, 655, None, False), (978, None, None, False), (None, None, None, False), (562, None, None, False),
        (1, None, "B2B ", False),
    ]
    assert _divisions(spark, rows) == [
        "digiGO", "sBusiness", "SP Shop", "New Business", "New Business", "New Business", "New Business",
        "Akash DTH", "Bondhu Referral", "Chittagong", "MX Exact", "Housemaid", "Unidentified", "Unidentified",
        "Platform Shop", "MX Exact",
    ]


def test_business_units(spark):
    df = spark.createDataFrame([(714,), (887,), (183,), (562,), (1010,), (None,), (9999,)], "cat bigint")
    got = [r[0] for r in df.select(business_unit(F.col("cat"))).collect()]
    assert got == ["AC Care", "Platform Laundry", "Glow by Platform", "Platform Shop", "Brand Revenue",
                   "Others", "Others"]


def test_channel_and_eligibility(spark):
    rows = [("resource-app", "WEB"), ("web", "App"), ("web", "resource-app"), ("web", "B2B"),
            (None, "bondhu-app"), ("web", None)]
    df = spark.createDataFrame(rows, "portal string, media string")
    got = df.select(channel(F.col("portal"), F.col("media")),
                    F.coalesce(served_finance_eligible(F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz"),
                                                       F.lit(1).cast("bigint"), F.col("media")), F.lit(False))).collect()
    assert [tuple(r) for r in got] == [("sPro", True), ("Web", True), ("resource-app", True), ("Web", False),
                                       ("bondhu-app", True), (None, False)]


def test_partner_share_rules(spark):
    schema = ("service_id string, sp_cost decimal(18,2), service_category_id bigint, order_code string, "
              "closed_date timestamp_ntz, gmv decimal(18,2), sp_cost_service decimal(18,2), "
              "sp_cost_additional decimal(18,2), sp_cost_delivery decimal(18,2), discount_partner decimal(18,2)")
    base = (D(100), D(10), D(5), D(2))
    t0 = dt.datetime(2024, 6, 1)
    rows = [
        ("2392", D(50), 100, "D-1-1", t0, D(1), *base),
        ("3446", D(50), 100, "D-1-1", t0, D(1), *base),
        ("2392,3446", D(0), 100, "D-1-1", t0, D(8700), *base),
        ("123920", None, 100, "D-1-1", t0, D(1000), *base),
        ("3446", D(0), 100, "D-1-1", t0, D(10250), *base),
        ("1", D(1), 100, "D-443541-154790", t0, D(1), *base),
        ("1", D(1), 100, "D-1-1", t0, D(1), D(100), D(10), None, D(2)),
        ("1", D(1), None, "D-443541-154790", t0, D(1), *base),
        ("1", D(1), 562, "D-1-1", dt.datetime(2021, 2, 1), D(36900), *base),
        ("1", D(1), 562, "D-1-1", dt.datetime(2021, 2, 1, 0, 0, 1), D(36900), *base),
    ]
    df = spark.createDataFrame(rows, schema)
    args = (F.col("service_id"), F.col("sp_cost"), F.col("service_category_id"), F.col("order_code"),
            F.col("closed_date"))
    got = df.select(partner_share_rule(*args), partner_share(*args, F.col("gmv"), cost_base())).collect()
    assert [tuple(r) for r in got] == [
        (1, D("117.00")), (2, D("117.00")), (3, D("6200.00")), (3, D("712.64")), (4, D("6800.00")),
        (5, D("117.00")), (5, None), (6, D("0.00")), (7, D("31900.00")), (8, D("117.00")),
    ]


def test_net_revenue(spark):
    df = spark.createDataFrame([(D(1050),), (D(1000),), (D(-1000),), (D("0.52"),), (D("0.53"),), (None,)],
                               "r decimal(18,2)")
    assert [r[0] for r in df.select(net_revenue(F.col("r"))).collect()] == [D(1000), D(952), D(-952), D(0), D(1), None]


def test_bucket_pivot(spark):
    rows = [(1, 10, "Cash On Delivery", D(100)), (2, 10, "bkash", D(50)), (3, 10, "Ssl", D(20)),
            (4, 10, "Cheque", D(5)), (5, 10, "Wallet", D(7)), (6, 10, "Other", D(99)),
            (7, 11, "Bkash", None), (8, None, "PlatformPay", D(3)), (9, 12, None, D(4))]
    df = spark.createDataFrame(rows, "id bigint, partner_order_id bigint, method string, amount decimal(18,2)")
    got = {r[0]: tuple(r[1:]) for r in pivot_payments(df).collect()}
    assert got[10] == (6, D(100), D(50), D(25), D(7), D(0))
    assert got[11] == (1, D(0), None, D(0), D(0), D(0))
    assert got[None] == (1, D(0), D(0), D(0), D(0), D(3))
    assert got[12] == (1, D(0), D(0), D(0), D(0), D(0))
    buckets = [r[0] for r in df.select(payment_bucket(F.col("method"))).collect()]
    assert buckets == ["COD", "bKash", "Online", "Online", "Platform_Credit", "Other", "bKash", "PlatformPay", "Other"]


def test_cleaning_and_rendering(spark):
    # Made-up text with control characters for the test.
    rows = [("a\tb\r\nc\x00", dt.datetime(2024, 6, 1, 10, 0, 0), D("1.50"), 7),
            ("x\x7fবাংলা", dt.datetime(2024, 6, 1, 10, 0, 0, 120), None, -3),
            (None, None, D("0.00"), None)]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz, d decimal(18,2), n bigint")
    cleaned = clean_strings(df)
    assert [r[0] for r in cleaned.collect()] == ["abc", "x\x7fবাংলা", None]
    assert clean_strings(cleaned).collect() == cleaned.collect()
    text = [tuple(r) for r in stringify(cleaned).collect()]
    assert text == [("abc", "2024-06-01 10:00:00", "1.50", "7"),
                    ("x\x7fবাংলা", "2024-06-01 10:00:00.000120", "None", "-3"),
                    ("None", "None", "0.00", "None")]


def test_mobile_key(spark):
    df = spark.createDataFrame([("+8801012345678",), ("010 1234 5678",), ("abc",), (None,), ("12",)], "m string")
    assert [r[0] for r in df.select(mobile_key(F.col("m"))).collect()] == [
        "01012345678", "01012345678", None, None, "12"]
