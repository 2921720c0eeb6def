"""Customer credit across tables and over time: spending, expiry, and people with several accounts."""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL
from monthend.functions.text import ci_equals
from monthend.operators.finance import payment_bucket
from monthend.plans.ledger import distinct_entries, is_credit, is_debit
from monthend.plans.payments import distinct_payments
from monthend.plans.profiles import profile_identity_clusters


def credit_spend_reconciliation(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, the credit that the ledger says was spent on it against the credit payments booked on it.

    Both sides are summed per order before they meet, so an order with very many payments is one row.
    """
    spent = distinct_entries(ledger, "type", "spent_on_type", "spent_on_id", "amount").where(
        is_debit(F.col("type")) & ci_equals(F.col("spent_on_type"), "PartnerOrder") & F.col("spent_on_id").isNotNull())
    paid = distinct_payments(payments, "partner_order_id", "method", "amount").where(
        (payment_bucket(F.col("method")) == "Platform_Credit") & F.col("partner_order_id").isNotNull())
    ledger_side = spent.groupBy(F.col("spent_on_id").alias("order_id")).agg(F.sum("amount").alias("_ledger"))
    payment_side = paid.groupBy(F.col("partner_order_id").alias("order_id")).agg(F.sum("amount").alias("_paid"))
    total = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY_TOTAL)
    return ledger_side.join(payment_side, "order_id", "full").select(
        "order_id", total("_ledger").alias("ledger_total"), total("_paid").alias("paid_total"),
        (total("_ledger") - total("_paid")).cast(MONEY_TOTAL).alias("difference"))


def multi_account_credit(ledger: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """People who got credit on two or more customer accounts, and what all but the best account brought them.

    A person is a cluster of profiles that share a mobile number or an email, directly or through others.
    """
    credit = distinct_entries(ledger, "user_id", "type", "amount").where(is_credit(F.col("type")))
    per_account = credit.groupBy("user_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_credit"))
    people = profile_identity_clusters(profiles).select(F.col("id").alias("profile_id"), "cluster_id")
    accounts = customers.select(F.col("id").alias("user_id"), "profile_id").join(people, "profile_id")
    total = F.sum("_credit")
    return accounts.join(per_account, "user_id").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("accounts"), total.cast(MONEY_TOTAL).alias("credit_total"),
        (total - F.max("_credit")).cast(MONEY_TOTAL).alias("extra_credit"),
    ).where(F.col("accounts") >= 2)


# --------------------------------------------------------------------------- expiry


def expired_credit(days: Iterable[tuple[dt.date, dt.date | None, Decimal, Decimal]], today: dt.date) -> Iterator[tuple[dt.date, Decimal]]:
    """(last day of use, amount) of one user's credit that nothing was spent from in time.

    ``days`` are (day, last day of use, granted, spent) in order of days, each with its grants before its spending.
    """
    usable: list[tuple[dt.date, Decimal]] = []
    for day, until, granted, spent in days:
        if granted:
            heapq.heappush(usable, (until or dt.date.max, granted))
            continue
        while usable and usable[0][0] < day:
            yield heapq.heappop(usable)
        while spent and usable:
            last, left = heapq.heappop(usable)
            used = min(spent, left)
            spent -= used
            if left > used:
                heapq.heappush(usable, (last, left - used))
    yield from (x for x in usable if x[0] < today)


def expired_unspent_credit(ledger: DataFrame, today: dt.date) -> DataFrame:
    """Credit that reached the end of its validity unspent, per user and month of expiry, as of ``today``.

    Books are kept by day.  A day's spending uses the credit granted up to that day and still valid on it, the one that
    expires first before others; what it exceeds them by is not covered by later credit.  Credit is valid through the
    day of ``valid_till``, and for ever without one.  Entries without a date and amounts of 0 or less are left out.

    Entries are first summed per user, day and last day of use, so the rows that one user has are bounded by the
    calendar and not by the number of entries.
    """
    dated = distinct_entries(ledger, "user_id", "type", "amount", "valid_till", "created_at").where(
        F.col("created_at").isNotNull() & (F.col("amount") > 0) & (F.col("created_at") < F.lit(today.isoformat()).cast("timestamp_ntz"))
        & (is_credit(F.col("type")) | is_debit(F.col("type"))))
    granted = is_credit(F.col("type"))
    sums = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL)
    days = dated.groupBy(
        "user_id", F.to_date("created_at").alias("day"), granted.alias("is_grant"), F.when(granted, F.to_date("valid_till")).alias("until"),
    ).agg(sums(granted).alias("granted"), sums(~granted).alias("spent"))

    def allot(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        ordered = rows.sort_by([("day", "ascending"), ("is_grant", "descending")]).select(["day", "until", "granted", "spent"])
        found = list(expired_credit(zip(*(c.to_pylist() for c in ordered.columns)), today))
        rows = [{"user_id": key[0].as_py(), "period": f"{day:%Y-%m}", "amount": amount} for day, amount in found]
        return pa.Table.from_pylist(rows, pa.schema({"user_id": pa.int64(), "period": pa.string(), "amount": pa.decimal128(28, 2)}))

    expired = days.groupBy("user_id").applyInArrow(allot, "user_id bigint, period string, amount decimal(28,2)")
    return expired.groupBy("user_id", "period").agg(F.sum("amount").cast(MONEY_TOTAL).alias("expired_amount"))
