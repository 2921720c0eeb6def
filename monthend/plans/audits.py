"""Audits of the source data: restated payments, values that the rules don't know, and payments booked twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthend.functions import rules as R
from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import month_key
from monthend.operators.classify import business_unit, division, with_port_city
from monthend.operators.finance import payment_bucket
from monthend.operators.rows import distinct_by_key
from monthend.plans.payments import distinct_payments

# --------------------------------------------------------------------------- restatement


def _digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' values; each is written with its length, so no two different rows read the same."""
    text = lambda name: F.col(f"`{name}`").cast("string")
    return F.sha2(F.concat(F.lit(""), *(F.coalesce(F.concat(F.length(text(c)), F.lit(":"), text(c)), F.lit("-")) for c in columns)), 256)


def restated_payments(earlier: DataFrame, present: DataFrame) -> DataFrame:
    """Payments that were added, removed or changed in any column between two states of the payment table.

    Undated payments are in no month's collections and are left out.  Only the columns that are reported are shuffled
    as they are; the others are compared by their digest.
    """
    others = [c for c in present.columns if c not in ("id", "created_at", "amount")]

    def state(payments: DataFrame, prefix: str) -> DataFrame:
        dated = payments.where(F.col("created_at").isNotNull())
        return distinct_by_key(dated.select(
            F.col("id").alias("payment_id"), F.struct("created_at", "amount", _digest(others).alias("others")).alias(prefix)))

    both = state(earlier, "old").join(state(present, "new"), "payment_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "payment_id", change.alias("change"),
        month_key(F.col("old.created_at")).alias("old_period"), month_key(F.col("new.created_at")).alias("new_period"),
        F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"))


def restated_months(earlier: DataFrame, present: DataFrame) -> DataFrame:
    """Every month's collections in the earlier and in the present state; 0 where a state has none."""
    def amounts(payments: DataFrame, is_present: bool) -> DataFrame:
        dated = distinct_payments(payments, "created_at", "amount").where(F.col("created_at").isNotNull())
        return dated.select(month_key(F.col("created_at")).alias("period"), F.lit(is_present).alias("is_present"), "amount")

    total = lambda wanted: F.coalesce(F.sum(F.when(F.col("is_present") == wanted, F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL)
    return amounts(earlier, False).unionByName(amounts(present, True)).groupBy("period").agg(
        total(False).alias("earlier_total"), total(True).alias("present_total"))


# --------------------------------------------------------------------------- unknown values


def unmapped_rule_values(orders: DataFrame, payments: DataFrame, locations: DataFrame) -> DataFrame:
    """Categories and payment methods outside the rule tables, with the orders or payments and the money behind them.

    An order without a division and without a business unit counts under both rules.
    """
    located = with_port_city(orders.select(
        "master_category_id", "service_category_id", "order_media", "location", "created_date", "gmv"), locations)
    label = division(F.col("master_category_id"), F.col("service_category_id"), F.col("order_media"), F.col("port_city"))
    missed = F.array_compact(F.array(
        F.when(label == R.DIVISION_DEFAULT, "Divisions"),
        F.when(business_unit(F.col("master_category_id")) == R.BUSINESS_UNIT_DEFAULT, "SBU")))
    categories = located.select(
        F.explode(missed).alias("rule"), F.col("master_category_id").cast("string").alias("value"), F.col("created_date").alias("at"), F.col("gmv").alias("money"))
    methods = distinct_payments(payments, "created_at", "method", "amount").where(payment_bucket(F.col("method")) == R.OTHER_BUCKET).select(
        F.lit("method").alias("rule"), F.lower("method").alias("value"), F.col("created_at").alias("at"), F.col("amount").alias("money"))
    return categories.unionByName(methods).groupBy("rule", "value").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
        month_key(F.min("at")).alias("first_period"), month_key(F.max("at")).alias("last_period"))


# --------------------------------------------------------------------------- double bookings


def double_booked_payments(payments: DataFrame) -> DataFrame:
    """Groups of alike payments on one order, each at most 24 hours after the one before it.

    Alike payments of one calendar day always belong together, so they are first summed per day.  What one order adds
    to a task is then bounded by the calendar, however many payments it has.
    """
    dated = distinct_payments(payments, "partner_order_id", "created_at", "amount", "method", "transaction_type").where(
        F.col("partner_order_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("amount") > 0))
    alike = ["partner_order_id", "amount", "_method", "_type"]
    days = dated.withColumns({"_method": F.lower("method"), "_type": F.lower("transaction_type")}).groupBy(
        *alike, F.to_date("created_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("payments"), F.min(F.struct("created_at", "id")).alias("first"), F.max("created_at").alias("last_at"))
    in_order = Window.partitionBy(*alike).orderBy("_day")
    joins = F.col("first.created_at") <= F.lag("last_at").over(in_order) + F.make_dt_interval(F.lit(1))
    groups = days.withColumn("_starts", F.when(joins, 0).otherwise(1)).withColumn("_group", F.sum("_starts").over(in_order))
    return groups.groupBy(*alike, "_group").agg(
        F.min("first").alias("first"), F.sum("payments").alias("payments"), F.max("last_at").alias("last_at"),
    ).where(F.col("payments") > 1).select(
        F.col("first.id").alias("first_payment_id"), "partner_order_id", "payments", F.col("first.created_at").alias("first_at"), "last_at",
        (F.col("amount") * (F.col("payments") - 1)).cast(MONEY_TOTAL).alias("excess"))
