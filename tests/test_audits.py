"""Journal and data audits on hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from monthend.plans import audits, journal


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _at(text):
    return dt.datetime.fromisoformat(text)


PAYMENT = "id bigint, partner_order_id bigint, created_at timestamp_ntz, amount decimal(18,2), method string, transaction_type string"


def test_double_bookings_chain_over_days(spark):
    rows = [
        (9, 1, _at("2024-06-01 10:00"), 5, "Ssl", "Debit"), (2, 1, _at("2024-06-02 10:00"), 5, "SSL", "debit"),  # exactly 24 hours
        (3, 1, _at("2024-06-03 09:00"), 5, "ssl", "Debit"), (4, 1, _at("2024-06-04 09:00:01"), 5, "ssl", "Debit"),  # a second too late
        (5, 1, _at("2024-06-01 10:00"), 5, "ssl ", "Debit"), (6, 1, _at("2024-06-01 10:00"), 6, "ssl", "Debit"),
        (7, 2, _at("2024-06-01 00:00"), 7, None, None), (8, 2, _at("2024-06-01 00:00"), 7, None, None), (8, 2, _at("2024-06-01 00:00"), 7, None, None),
        (10, None, _at("2024-06-01 00:00"), 7, None, None), (11, None, _at("2024-06-01 00:00"), 7, None, None),
        (12, 3, None, 7, None, None), (13, 3, None, 7, None, None), (14, 3, _at("2024-06-01 00:00"), 0, None, None), (15, 3, _at("2024-06-01 00:00"), 0, None, None),
    ]
    payments = spark.createDataFrame([(*r[:3], Decimal(r[3]), *r[4:]) for r in rows], PAYMENT)
    assert _rows(audits.double_booked_payments(payments)) == [
        (7, 2, 2, _at("2024-06-01 00:00"), _at("2024-06-01 00:00"), Decimal("7.00")),
        (9, 1, 3, _at("2024-06-01 10:00"), _at("2024-06-03 09:00"), Decimal("10.00")),
    ]
    assert audits.double_booked_payments(payments.limit(0)).count() == 0


def test_restatement_finds_a_change_in_any_column(spark):
    june, july = _at("2024-06-30 23:00"), _at("2024-07-01 01:00")
    earlier = spark.createDataFrame([
        (1, 1, june, Decimal(5), "Ssl", None), (2, 1, june, Decimal(5), "Ssl", None), (3, 1, june, Decimal(5), "Ssl", "x"), (4, 1, june, None, None, None),
        (5, 1, None, Decimal(5), None, None), (6, 1, june, Decimal(5), None, None)], PAYMENT)
    present = spark.createDataFrame([
        (1, 1, june, Decimal(5), "Ssl", None), (1, 1, june, Decimal(5), "Ssl", None), (2, 1, july, Decimal(5), "Ssl", None), (3, 1, june, Decimal(5), "Sslx", ""),
        (4, 1, june, None, None, None), (5, 1, july, None, None, None)], PAYMENT)
    assert _rows(audits.restated_payments(earlier, present)) == [
        (2, "changed", "2024-06", "2024-07", Decimal(5), Decimal(5)), (3, "changed", "2024-06", "2024-06", Decimal(5), Decimal(5)),
        (5, "added", None, "2024-07", None, None), (6, "removed", "2024-06", None, Decimal(5), None)]
    assert _rows(audits.restated_months(earlier, present)) == [("2024-06", Decimal(20), Decimal(10)), ("2024-07", Decimal(0), Decimal(5))]


def test_an_unbalanced_journal_fails(spark):
    totals = spark.createDataFrame([("2024-05", "A", Decimal(1), Decimal(1)), ("2024-06", "A", Decimal(1), Decimal(0)), ("2024-06", "B", Decimal(0), Decimal(2))],
                                   "period string, account string, debit decimal(28,2), credit decimal(28,2)")
    journal.check_balance(totals.where("period = '2024-05'"))
    with pytest.raises(journal.UnbalancedJournal, match="^2024-06: debits 1.00, credits 2.00$"):
        journal.check_balance(totals)


def test_unknown_categories_and_methods(spark):
    day = _at("2024-05-31 12:00")
    orders = spark.createDataFrame([
        (9999, None, "web", None, day, Decimal(5)), (9999, None, "web", "x", None, None), (9999, None, "B2B", None, day, Decimal(1)),
        (940, None, None, None, None, None), (1, None, None, None, day, Decimal(7)), (None, None, None, None, day, Decimal(2)),
    ], "master_category_id bigint, service_category_id bigint, order_media string, location string, created_date timestamp_ntz, gmv decimal(18,2)")
    payments = spark.createDataFrame([(1, 1, day, Decimal(3), "Ssl ", None), (1, 1, day, Decimal(3), "Ssl ", None), (2, 1, None, None, "SSL ", None), (3, 1, day, Decimal(9), "SSL", None)], PAYMENT)
    locations = spark.createDataFrame([(120, "Port")], "id bigint, name string")
    assert _rows(audits.unmapped_rule_values(orders, payments, locations)) == sorted([
        ("Divisions", "9999", 2, Decimal(5), "2024-05", "2024-05"), ("Divisions", "940", 1, Decimal(0), None, None), ("Divisions", None, 1, Decimal(2), "2024-05", "2024-05"),
        ("SBU", "9999", 3, Decimal(6), "2024-05", "2024-05"), ("SBU", None, 1, Decimal(2), "2024-05", "2024-05"), ("method", "ssl ", 2, Decimal(3), "2024-05", "2024-05"),
    ], key=str)


def test_every_document_is_posted_in_balance(spark):
    order = "id bigint, service_id string, sp_cost decimal(18,2), service_category_id bigint, order_code string, closed_date timestamp_ntz, gmv decimal(18,2), billed_amount decimal(18,2)"
    costs = ", ".join(f"{c} decimal(18,2)" for c in ("sp_cost_service", "sp_cost_additional", "sp_cost_delivery", "discount_partner"))
    orders = spark.createDataFrame([(1, "7", Decimal(1), 1, "D", _at("2024-06-30 23:00"), Decimal(9), Decimal(10), Decimal(6), Decimal(1), Decimal(0), Decimal(0)),
                                    (2, "7", Decimal(1), 1, "D", None, Decimal(9), Decimal(10), Decimal(6), Decimal(1), Decimal(0), Decimal(0))], f"{order}, {costs}")
    payments = spark.createDataFrame([(5, 1, _at("2024-07-01 01:00"), Decimal(4), "wallet", None)] * 2, PAYMENT)
    ledger = spark.createDataFrame([(8, "credit", _at("2024-07-01 05:59"), Decimal(3)), (9, "Debit", _at("2024-07-01 07:00"), Decimal(3))], "id bigint, type string, created_at timestamp_ntz, amount decimal(18,2)")
    assert _rows(journal.journal_totals(journal.journal_postings(orders, payments, ledger))) == sorted([
        ("2024-06", "Receivables", Decimal(10), Decimal(0)), ("2024-06", "Partner_Payable", Decimal(0), Decimal(7)), ("2024-06", "Income", Decimal(0), Decimal(3)),
        ("2024-06", "Promotion", Decimal(3), Decimal(0)), ("2024-06", "Platform_Credit", Decimal(0), Decimal(3)),
        ("2024-07", "Platform_Credit", Decimal(4), Decimal(0)), ("2024-07", "Receivables", Decimal(0), Decimal(4)),
    ], key=str)
