"""The month-end journal: orders, payments and granted credit as balanced bookkeeping entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import month_key
from monthend.operators.finance import payment_bucket, with_partner_share
from monthend.plans.ledger import distinct_entries, is_credit, ledger_period
from monthend.plans.payments import distinct_payments


class UnbalancedJournal(ValueError):
    """Debits and credits of a period differ."""


def _posting(account: Column | str, debit: Column | None = None, credit: Column | None = None) -> Column:
    amount = lambda side: F.coalesce(F.lit(0) if side is None else side, F.lit(0)).cast(MONEY_TOTAL)
    name = F.lit(account) if isinstance(account, str) else account
    return F.struct(name.alias("account"), amount(debit).alias("debit"), amount(credit).alias("credit"))


def _posted(documents: DataFrame, table: str, period: Column, *postings: Column) -> DataFrame:
    return documents.select(
        period.alias("period"), F.lit(table).alias("document_table"), F.col("id").alias("document_id"), F.inline(F.array(*postings)))


def journal_postings(orders: DataFrame, payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every posting with its month and the table and id of its document; each document's debits equal its credits.

    A served order is owed by the customer and shared between partner and platform, a payment settles what is owed, and
    granted credit is a promotion cost that the platform owes.  NULL amounts count as 0; negative ones keep their side.
    """
    closed = with_partner_share(orders.where(F.col("closed_date").isNotNull()))
    billed, share = (F.coalesce(F.col(c), F.lit(0)) for c in ("billed_amount", "SP_Share"))
    paid = distinct_payments(payments, "created_at", "method", "amount").where(F.col("created_at").isNotNull())
    granted = distinct_entries(ledger, "type", "created_at", "amount").where(is_credit(F.col("type")) & F.col("created_at").isNotNull())
    amount = F.col("amount")
    return _posted(
        closed, "partner_order_report", month_key(F.col("closed_date")),
        _posting("Receivables", debit=billed), _posting("Partner_Payable", credit=share), _posting("Income", credit=billed - share),
    ).unionByName(_posted(
        paid, "partner_order_payments", month_key(F.col("created_at")),
        _posting(payment_bucket(F.col("method")), debit=amount), _posting("Receivables", credit=amount),
    )).unionByName(_posted(
        granted, "bonus_logs", ledger_period(F.col("created_at")),
        _posting("Promotion", debit=amount), _posting("Platform_Credit", credit=amount),
    ))


def journal_totals(postings: DataFrame) -> DataFrame:
    """Debits and credits per month and account."""
    return postings.groupBy("period", "account").agg(
        F.sum("debit").cast(MONEY_TOTAL).alias("debit"), F.sum("credit").cast(MONEY_TOTAL).alias("credit"))


def check_balance(totals: DataFrame) -> None:
    """Raises :class:`UnbalancedJournal`, naming periods, if the debits of a period don't equal its credits."""
    periods = totals.groupBy("period").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    wrong = periods.where(~F.col("debit").eqNullSafe(F.col("credit"))).orderBy("period").take(12)
    if wrong:
        raise UnbalancedJournal("; ".join(f"{x.period}: debits {x.debit}, credits {x.credit}" for x in wrong))
