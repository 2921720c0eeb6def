"""Balances: what partners are owed month by month, and what customers owe on served orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import Period, month_key, ntz_literal
from monthend.operators.classify import business_unit
from monthend.operators.finance import with_partner_share
from monthend.plans.payments import distinct_payments

#: Last day of each age band; older debts have a band of their own.
AGE_BANDS = (30, 60, 90)


def _or_zero(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def partner_settlement_statement(orders: DataFrame) -> DataFrame:
    """Every partner's months with served orders: share earned, cash it already holds, and the balance carried on.

    A partner's balance is summed over its months, of which the calendar has few, not over its orders.
    """
    closed = with_partner_share(orders.where(F.col("closed_date").isNotNull()))
    monthly = closed.groupBy("sp_id", month_key(F.col("closed_date")).alias("period")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(_or_zero("SP_Share")).cast(MONEY_TOTAL).alias("earned"),
        F.sum(_or_zero("collected_sp")).cast(MONEY_TOTAL).alias("held"))
    so_far = Window.partitionBy("sp_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("earned") - F.col("held")).over(so_far)
    return monthly.withColumn("closing", closing.cast(MONEY_TOTAL)).select(
        "sp_id", "period", "orders", (F.col("closing") - F.col("earned") + F.col("held")).cast(MONEY_TOTAL).alias("opening"),
        "earned", "held", "closing")


def _age_band(days):
    band, first = None, 1
    for last in AGE_BANDS:
        name = F.lit(f"{first}-{last}")
        band = F.when(days <= last, name) if band is None else band.when(days <= last, name)
        first = last + 1
    return band.otherwise(F.lit(f"over {AGE_BANDS[-1]}"))


def receivables_aging(orders: DataFrame, payments: DataFrame, period: Period) -> DataFrame:
    """Money owed on served orders at the end of ``period``, per business unit and age of the debt.

    Later payments and closings are left out, so a past month gives the same result at any time.
    """
    cutoff = ntz_literal(period.end)
    closed = orders.where((F.col("closed_date") < cutoff) & F.col("billed_amount").isNotNull()).select(
        "id", "master_category_id", "closed_date", "billed_amount")
    paid = distinct_payments(payments.where(F.col("created_at") < cutoff), "partner_order_id", "amount").groupBy(
        "partner_order_id").agg(F.sum("amount").alias("_paid"))
    owed = closed.join(paid, closed["id"] == paid["partner_order_id"], "left").withColumn(
        "_owed", F.col("billed_amount") - _or_zero("_paid")).where(F.col("_owed") > 0)
    age = F.date_diff(F.to_date(cutoff), F.to_date("closed_date"))
    return owed.groupBy(business_unit(F.col("master_category_id")).alias("SBU"), _age_band(age).alias("age")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_owed").cast(MONEY_TOTAL).alias("outstanding"))
