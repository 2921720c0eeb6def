"""Payment analyses: filters, joins, pivots and monthly collection totals.

Payments arrive as overlapping extracts, so every analysis first reduces the
table to one row per payment id.  Totals per month and order are combined
before any join to the order table, which collapses an order holding a large
share of all payments into one row per month before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import Period, month_key
from monthend.functions.text import strip_control_chars
from monthend.operators.classify import division, with_port_city
from monthend.operators.finance import payment_bucket, pivot_payments
from monthend.operators.ranking import value_at_rank
from monthend.operators.rows import distinct_by_key
from monthend.plans.orders import without_payments


def distinct_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """One row per payment id with the given columns (all columns when none are given)."""
    cols = list(dict.fromkeys(["id", *columns])) if columns else payments.columns
    return distinct_by_key(payments.select(*cols))


def payments_in_period(payments: DataFrame, period: Period) -> DataFrame:
    """Distinct payments of ``period`` with their id and timestamp."""
    return distinct_payments(payments.where(period.contains(F.col("created_at"))), "created_at")


def payment_dedup(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment id with its order's code and the number of extract rows carrying it."""
    copies = payments.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("partner_order_id").alias("partner_order_id")
    )
    codes = orders.select(F.col("id").alias("_oid"), "order_code")
    joined = copies.join(codes, copies["partner_order_id"] == codes["_oid"], "left")
    return joined.select(F.col("id").alias("payment_id"), "order_code", "copies")


def payment_method_pivot(payments: DataFrame) -> DataFrame:
    """Per order, the number of distinct payments and the five bucket sums."""
    return pivot_payments(distinct_payments(payments, "partner_order_id", "method", "amount"))


def payments_with_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every distinct payment with its order's id, code and close date (NULL when there is no order)."""
    pays = distinct_payments(payments, "partner_order_id", "amount")
    o = orders.select(F.col("id").alias("order_id"), "order_code", "closed_date")
    return pays.join(o, pays["partner_order_id"] == o["order_id"], "left").select(
        F.col("id").alias("payment_id"), "partner_order_id", "amount", "order_id", "order_code", "closed_date"
    )


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with each of its distinct payments, or one NULL payment row when it has none.

    Planned as an inner join (payments on the splittable side, so an order
    holding many payments is spread over tasks) plus the orders without payments.
    """
    pays = distinct_payments(payments, "partner_order_id", "amount", "method").where(
        F.col("partner_order_id").isNotNull())
    o = orders.select(F.col("id").alias("order_id"))
    paid = pays.join(o, pays["partner_order_id"] == o["order_id"], "inner").select(
        "order_id", F.col("id").alias("payment_id"), "amount", "method")
    unpaid = without_payments(orders.select("id"), payments).select(
        F.col("id").alias("order_id"),
        F.lit(None).cast("bigint").alias("payment_id"),
        F.lit(None).cast(pays.schema["amount"].dataType).alias("amount"),
        F.lit(None).cast("string").alias("method"),
    )
    return paid.unionByName(unpaid)


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct payments whose order id is NULL or names no order."""
    pays = distinct_payments(payments, "partner_order_id", "created_at", "amount", "method")
    o = orders.select(F.col("id").alias("_oid"))
    return pays.join(o, pays["partner_order_id"] == o["_oid"], "left_anti").select(
        F.col("id").alias("payment_id"), "partner_order_id", "created_at", "amount", "method"
    )


def _month_index(ts):
    return F.year(ts) * 12 + F.month(ts)


def payments_after_close(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct payments taken in a later calendar month than their order closed."""
    pays = distinct_payments(payments, "partner_order_id", "created_at", "amount").where(
        F.col("created_at").isNotNull())
    o = orders.where(F.col("closed_date").isNotNull()).select(F.col("id").alias("order_id"), "closed_date")
    joined = pays.join(o, pays["partner_order_id"] == o["order_id"], "inner")
    late = (_month_index(F.col("created_at")) - _month_index(F.col("closed_date"))).cast("int")
    return joined.where(late >= 1).select(
        F.col("id").alias("payment_id"), "order_id",
        month_key(F.col("closed_date")).alias("close_month"),
        month_key(F.col("created_at")).alias("payment_month"),
        late.alias("months_late"), "amount",
    )


def order_collection_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order's recorded collection against the sum of its distinct payments."""
    paid = distinct_payments(payments, "partner_order_id", "amount").groupBy("partner_order_id").agg(
        F.sum("amount").alias("_paid"))
    o = orders.select("id", "collection")
    joined = o.join(paid, o["id"] == paid["partner_order_id"], "left")
    paid_total = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_TOTAL)
    difference = (F.col("collection") - paid_total).cast(MONEY_TOTAL)
    return joined.select(
        "id", "collection", paid_total.alias("paid_total"), difference.alias("difference"),
        F.coalesce(difference == F.lit(0), F.lit(False)).alias("matches"),
    )


# --------------------------------------------------------------------------- monthly totals


def order_month_totals(payments: DataFrame) -> DataFrame:
    """Distinct dated payments combined per (``period``, ``partner_order_id``): count and amount."""
    pays = distinct_payments(payments, "partner_order_id", "created_at", "amount").where(
        F.col("created_at").isNotNull())
    return pays.groupBy(month_key(F.col("created_at")).alias("period"), "partner_order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_total")
    )


def division_monthly_collections(payments: DataFrame, orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct payments and their amount per month and division of the paid order."""
    totals = order_month_totals(payments)
    o = orders.select(F.col("id").alias("_oid"), "master_category_id", "service_category_id", "order_media",
                      "location")
    joined = with_port_city(totals.join(o, totals["partner_order_id"] == o["_oid"], "left"), locations)
    divisions = division(F.col("master_category_id"), F.col("service_category_id"), F.col("order_media"),
                         F.col("port_city"))
    return joined.groupBy("period", divisions.alias("Divisions")).agg(
        F.sum("payments").alias("payments"), F.sum("amount_total").cast(MONEY_TOTAL).alias("amount_total")
    )


def division_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each (month, division) total next to the same division's total of the calendar month before."""
    prev = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), 1), "yyyy-MM").alias("_next"),
        F.col("Divisions").alias("_div"),
        F.col("amount_total").alias("prev_amount"),
    )
    joined = monthly.join(prev, (monthly["period"] == prev["_next"]) & (monthly["Divisions"] == prev["_div"]), "left")
    return joined.select(
        "period", "Divisions", "amount_total", "prev_amount",
        (F.col("amount_total") - F.col("prev_amount")).cast(MONEY_TOTAL).alias("change"),
    )


def collector_monthly_collections(payments: DataFrame) -> DataFrame:
    """Distinct payments, distinct orders and amount per month and cleaned collector name."""
    pays = distinct_payments(payments, "partner_order_id", "created_at", "amount", "created_by_name").where(
        F.col("created_at").isNotNull())
    return pays.groupBy(
        month_key(F.col("created_at")).alias("period"),
        strip_control_chars(F.col("created_by_name")).alias("collected_by"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("partner_order_id").alias("orders"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
    )


def method_monthly_totals(payments: DataFrame) -> DataFrame:
    """Distinct payments and their amount per month and payment-method bucket."""
    pays = distinct_payments(payments, "created_at", "method", "amount").where(F.col("created_at").isNotNull())
    return pays.groupBy(month_key(F.col("created_at")).alias("period"),
                        payment_bucket(F.col("method")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_total")
    )


def daily_collections_month_to_date(payments: DataFrame) -> DataFrame:
    """Distinct payments and amount per calendar day with the running total of the day's month."""
    pays = distinct_payments(payments, "created_at", "amount").where(F.col("created_at").isNotNull())
    daily = pays.groupBy(F.to_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
    )
    # One row per day: the per-month window holds at most 31 rows.
    w = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("month_to_date", F.sum("amount_total").over(w).cast(MONEY_TOTAL))


def collector_activity_span(payments: DataFrame) -> DataFrame:
    """First and last payment and number of active days of every collector name as stored."""
    pays = distinct_payments(payments, "created_at", "created_by_name").where(
        F.col("created_at").isNotNull() & F.col("created_by_name").isNotNull())
    return pays.groupBy("created_by_name").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("created_at").alias("first_payment"),
        F.max("created_at").alias("last_payment"),
        F.countDistinct(F.to_date(F.col("created_at"))).alias("active_days"),
    )


def payment_amount_outliers(payments: DataFrame, factor: int = 10) -> DataFrame:
    """Payments above ``factor`` times the lower median amount of their method bucket."""
    pays = distinct_payments(payments, "created_at", "method", "amount").where(
        F.col("created_at").isNotNull() & F.col("amount").isNotNull()
    ).withColumn("bucket", payment_bucket(F.col("method")))
    medians = value_at_rank(pays, ["bucket"], "amount", F.ceil(F.col("n") / F.lit(2))).select(
        "bucket", F.col("value").alias("median"))
    # One median per bucket: at most six rows, safe to broadcast.
    joined = pays.join(F.broadcast(medians), "bucket", "inner")
    return joined.where(F.col("amount") > F.col("median") * F.lit(factor)).select(
        F.col("id").alias("payment_id"), "bucket", "amount", "median")


def monthly_collections_forecast(monthly: DataFrame) -> DataFrame:
    """Next month's collections per division from a least-squares trend over its whole history.

    ``monthly`` holds (``period``, ``Divisions``, ``amount_total``).  The forecast is for the month after the latest
    of all divisions; with one month of history it is that month's amount.  Negative forecasts become zero.
    """
    first = F.to_date(F.concat(F.col("period"), F.lit("-01")))
    m = monthly.select("Divisions", (F.year(first) * 12 + F.month(first)).alias("_i"), F.col("amount_total").cast("double").alias("_y"))
    fit = m.groupBy("Divisions").agg(
        F.regr_slope("_y", "_i").alias("_slope"), F.regr_intercept("_y", "_i").alias("_icpt"),
        F.avg("_y").alias("_mean"), F.count(F.lit(1)).alias("history_months"), F.max("_i").alias("_last"),
    )
    # One row per division, of which the rules know about a dozen.
    target = F.max("_last").over(Window.partitionBy()) + 1
    trend = F.coalesce(F.col("_icpt") + F.col("_slope") * F.col("_target"), F.col("_mean"))
    forecast_month = F.make_date(((F.col("_target") - 1) / 12).cast("int"), (F.col("_target") - 1) % 12 + 1, F.lit(1))
    return fit.withColumn("_target", target).select(
        F.date_format(forecast_month, "yyyy-MM").alias("period"),
        "Divisions",
        F.greatest(trend, F.lit(0.0)).cast(MONEY_TOTAL).alias("forecast_amount"),
        "history_months",
    )
