"""Settlement and credit control on hand-made rows, with results worked out by hand or by a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from monthend.functions.period import previous_month
from monthend.plans import credit, gateways, settlement

JULY = dt.date(2024, 7, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _day(text):
    return dt.datetime.fromisoformat(text)


def test_gateway_replies_are_read_tolerantly(spark):
    # Made-up gateway replies: sound, incomplete, cut off, followed by other text, and no JSON at all.
    replies = [
        '{"gateway":"ssl","trx_id":"T1","status":"ok"}', ' {"status":"ok","gateway":"ssl","trx_id":"T1","more":{"gateway":"x"}} ',
        '{"gateway":"ssl","status":null,"trx_id":12.50}', '{"gateway":"ssl"', '{"gateway":"ssl"} done', '{"gateway":"ssl"}]', '[{"gateway":"ssl"}]',
        "{'gateway':'ssl'}", "null", "", "7", '{"gateway":"ssl"},{"gateway":"ssl"}', "{}",
    ]
    rows = [(i, dt.datetime(2024, 6, 1), reply, Decimal(1)) for i, reply in enumerate(replies)]
    rows += [rows[0], (50, None, replies[0], Decimal(1)), (51, dt.datetime(2024, 6, 1), None, Decimal(1)), (52, dt.datetime(2024, 5, 31), replies[0], None)]
    payments = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz, transaction_details string, amount decimal(18,2)")
    assert _rows(gateways.gateway_settlement_monthly(payments)) == sorted([
        ("2024-06", "ssl", "ok", 2, 1, Decimal(2)), ("2024-06", "ssl", None, 1, 1, Decimal(1)),
        ("2024-06", None, None, 10, 0, Decimal(10)), ("2024-05", "ssl", "ok", 1, 1, Decimal(0)),
    ], key=str)
    assert sorted(r["id"] for r in gateways.unreadable_replies(payments).collect()) == [3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_credit_spending_meets_both_ways(spark):
    ledger = spark.createDataFrame([
        (1, "Debit", "PartnerOrder", 10, Decimal(5)), (1, "Debit", "PartnerOrder", 10, Decimal(5)), (2, "debit", "partnerorder", 11, None),
        (3, "Credit", "PartnerOrder", 10, Decimal(9)), (4, "Debit", "PartnerOrder", None, Decimal(9)), (5, "Debit", None, 12, Decimal(9)),
    ], "id bigint, type string, spent_on_type string, spent_on_id bigint, amount decimal(18,2)")
    payments = spark.createDataFrame([
        (1, 10, "bonus", Decimal(2)), (2, 10, "Wallet", Decimal(3)), (3, 13, "Wallet", Decimal(4)), (4, 13, "Ssl", Decimal(4)), (5, None, "Bonus", Decimal(4)),
    ], "id bigint, partner_order_id bigint, method string, amount decimal(18,2)")
    assert _rows(credit.credit_spend_reconciliation(ledger, payments)) == [(10, 5, 5, 0), (11, 0, 0, 0), (13, 0, 4, -4)]


def test_receivables_as_they_stood_at_the_month_end(spark):
    orders = spark.createDataFrame([
        (1, 3, _day("2024-06-30 23:00"), Decimal(100)), (2, 3, _day("2024-05-31 00:00"), Decimal(50)), (3, 3, _day("2024-07-01 00:00"), Decimal(70)),
        (4, 3, _day("2024-01-01 00:00"), Decimal(10)), (5, 3, _day("2024-06-01 12:00"), None), (6, 3, _day("2024-06-01 12:00"), Decimal(8)),
    ], "id bigint, master_category_id bigint, closed_date timestamp_ntz, billed_amount decimal(18,2)")
    paid = [(1, 1, _day("2024-06-30 23:30"), Decimal(30)), (2, 1, _day("2024-07-01 00:00"), Decimal(70)), (3, 1, None, Decimal(70)), (4, 4, _day("2024-02-01"), Decimal(12))]
    payments = spark.createDataFrame(paid + paid[:1], "id bigint, partner_order_id bigint, created_at timestamp_ntz, amount decimal(18,2)")
    assert _rows(settlement.receivables_aging(orders, payments, previous_month(JULY))) == [
        ("Shifting Solution", "1-30", 2, Decimal(78)), ("Shifting Solution", "31-60", 1, Decimal(50))]


def test_partner_balance_is_carried_across_months_without_orders(spark):
    names = "id, sp_id, closed_date, collected_sp, service_id, sp_cost, service_category_id, order_code, gmv, sp_cost_service, sp_cost_additional, sp_cost_delivery, discount_partner"
    order = lambda i, partner, closed, held, cost: (i, partner, closed, held, "1", Decimal(1), 1, "D-1", Decimal(0), cost, Decimal(0), Decimal(0), Decimal(0))
    orders = spark.createDataFrame([
        order(1, 7, _day("2024-01-05"), Decimal(10), Decimal(40)), order(2, 7, _day("2024-04-05"), None, Decimal(5)), order(3, 7, _day("2024-04-06"), Decimal(50), None),
        order(4, None, _day("2024-04-06"), Decimal(1), Decimal(1)), order(5, 7, None, Decimal(1), Decimal(1)),
    ], ", ".join(f"{n} {t}" for n, t in zip(names.split(", "), ["bigint", "bigint", "timestamp_ntz", "decimal(18,2)", "string", "decimal(18,2)", "bigint", "string", *["decimal(18,2)"] * 5])))
    assert _rows(settlement.partner_settlement_statement(orders)) == sorted([
        (7, "2024-01", 1, Decimal(0), Decimal(40), Decimal(10), Decimal(30)), (7, "2024-04", 2, Decimal(30), Decimal(5), Decimal(50), Decimal(-15)),
        (None, "2024-04", 1, Decimal(0), Decimal(1), Decimal(1), Decimal(0))], key=str)


def test_extra_accounts_of_a_person_linked_through_a_profile_without_account(spark):
    profiles = spark.createDataFrame([(1, "0101", None), (2, "0101", "a@b"), (3, None, "A@b "), (4, "0109", None)], "id bigint, mobile string, email string")
    customers = spark.createDataFrame([(11, 1), (13, 3), (14, 4), (15, None), (16, 99), (17, 3)], "id bigint, profile_id bigint")
    ledger = spark.createDataFrame([
        (1, 11, "Credit", Decimal(5)), (2, 13, "credit", Decimal(7)), (2, 13, "credit", Decimal(7)), (3, 14, "Credit", Decimal(9)), (4, 15, "Credit", Decimal(9)),
        (5, 17, "Debit", Decimal(9)), (6, 11, "Credit", Decimal(1)),
    ], "id bigint, user_id bigint, type string, amount decimal(18,2)")
    assert _rows(credit.multi_account_credit(ledger, customers, profiles)) == [(1, 2, Decimal(13), Decimal(6))]


def _expired_by_loop(entries, today):
    """One unit at a time: the usable unit that expires first is spent."""
    units, start = [], dt.date(2024, 1, 1)
    out = Counter()
    for user in {e[1] for e in entries}:
        units = []
        for step in range((today - start).days):
            day = start + dt.timedelta(step)
            of_day = [e for e in entries if e[1] == user and e[4].date() == day]
            units += [e[5].date() if e[5] else dt.date.max for e in of_day if e[2] == "Credit" for _ in range(int(e[3]))]
            for _ in range(sum(int(e[3]) for e in of_day if e[2] == "Debit")):
                usable = [x for x in units if x >= day]
                if usable:
                    units.remove(min(usable))
        out.update((user, f"{x:%Y-%m}") for x in units if x < today)
    return sorted((*key, Decimal(n)) for key, n in out.items())


def test_expired_credit_equals_a_loop_over_units(spark):
    random.seed(7)
    entries = []
    for i in range(400):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=random.randrange(24 * 190))
        grant = random.random() < 0.6
        until = at + dt.timedelta(days=random.choice([0, 5, 30, 60])) if grant and random.random() < 0.95 else None
        entries.append((i, random.randrange(4), "Credit" if grant else "Debit", Decimal(random.randrange(1, 9)), at, until))
    schema = "id bigint, user_id bigint, type string, amount decimal(18,2), created_at timestamp_ntz, valid_till timestamp_ntz"
    odd = [(900, 1, "Credit", Decimal(5), None, dt.datetime(2024, 2, 1)), (901, 1, "Credit", None, entries[0][4], dt.datetime(2024, 2, 1)), (902, 1, "Gift", Decimal(5), entries[0][4], None)]
    got = credit.expired_unspent_credit(spark.createDataFrame(entries + entries[:20] + odd, schema), dt.date(2024, 7, 1))
    assert _rows(got) == _expired_by_loop(entries, dt.date(2024, 7, 1))
    assert credit.expired_unspent_credit(spark.createDataFrame([], schema), JULY).count() == 0
