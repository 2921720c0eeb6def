"""Per-order classifications and order analyses over the partner order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL, net_revenue
from monthend.functions.period import month_key
from monthend.operators.classify import (
    business_unit, channel, division, served_finance_eligible, with_port_city,
)
from monthend.operators.finance import with_partner_share
from monthend.operators.rows import rollup_lowest_member


def classify_divisions(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Every order with its four rule inputs and its division."""
    o = orders.select("id", "master_category_id", "service_category_id", "order_media", "location")
    o = with_port_city(o, locations)
    return o.select(
        "id", "master_category_id", "service_category_id", "order_media", "location",
        division(F.col("master_category_id"), F.col("service_category_id"), F.col("order_media"),
                 F.col("port_city")).alias("Divisions"),
    )


def classify_business_units(orders: DataFrame) -> DataFrame:
    """Every order's master category with its business unit."""
    return orders.select("id", "master_category_id", business_unit(F.col("master_category_id")).alias("SBU"))


def normalize_channels(orders: DataFrame) -> DataFrame:
    """Every order's raw portal and media with its reporting channel."""
    return orders.select("id", "order_portal", "order_media",
                         channel(F.col("order_portal"), F.col("order_media")).alias("channel"))


def order_net_revenue(orders: DataFrame) -> DataFrame:
    """Every order's revenue with the 5 percent removed, rounded to whole units."""
    return orders.select("id", "revenue", net_revenue(F.col("revenue")).alias("NR"))


def order_partner_share(orders: DataFrame) -> DataFrame:
    """Every order's partner-share rule number and share."""
    return with_partner_share(orders).select("id", "share_rule", "SP_Share")


def port_city_orders(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Every order flagged when its location is a port-city location by name."""
    return with_port_city(orders.select("id", "location"), locations)


def eligible_orders(orders: DataFrame) -> DataFrame:
    """Every order with its closing month and whether the served finance report may include it."""
    return orders.select(
        "id",
        month_key(F.col("closed_date")).alias("closed_month"),
        F.coalesce(served_finance_eligible(F.col("closed_date"), F.col("master_category_id"), F.col("order_media")),
                   F.lit(False)).alias("eligible"),
    )


def order_rollup(orders: DataFrame) -> DataFrame:
    """One row per ``order_unique_id`` carrying the lowest-id member's code, status, close date and revenue."""
    narrow = orders.select("id", "order_unique_id", "order_code", "status", "closed_date", "revenue")
    rolled = rollup_lowest_member(narrow, "order_unique_id", "id", count_col="partner_orders")
    return rolled.select("order_unique_id", "partner_orders", F.col("id").alias("member_id"), "order_code",
                         "status", "closed_date", "revenue")


def reassigned_orders(orders: DataFrame) -> DataFrame:
    """Customer orders served through two or more partner orders, with the final assignment."""
    groups = (
        orders.where(F.col("order_unique_id").isNotNull())
        .groupBy("order_unique_id")
        .agg(F.count(F.lit(1)).alias("partner_orders"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("partner_orders") >= 2)
    )
    last = orders.select(F.col("id").alias("_last"), "status", "closed_date")
    return groups.join(last, groups["last_id"] == last["_last"], "inner").select(
        "order_unique_id", "partner_orders", "first_id", "last_id",
        F.col("status").alias("last_status"), F.col("closed_date").isNotNull().alias("final_closed"),
    )


def division_sbu_crosstab(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Order counts per (division, business unit) pair."""
    divisions = classify_divisions(orders, locations)
    return divisions.groupBy("Divisions", business_unit(F.col("master_category_id")).alias("SBU")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def location_monthly_gmv(orders: DataFrame) -> DataFrame:
    """Served orders and gross value per closing month and stored location."""
    return (
        orders.where(F.col("closed_date").isNotNull())
        .groupBy(month_key(F.col("closed_date")).alias("period"), "location")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").cast(MONEY_TOTAL).alias("gmv_total"))
    )


def cycle_hours(start: str = "order_first_created", end: str = "closed_date"):
    """Hours from ``start`` to ``end`` as a fraction; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000.0)


def order_cycle_time(orders: DataFrame) -> DataFrame:
    """Orders, mean and maximum hours from first creation to close, per master category."""
    timed = orders.where(F.col("closed_date").isNotNull() & F.col("order_first_created").isNotNull())
    return timed.groupBy("master_category_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(cycle_hours()).alias("avg_hours"),
        F.max(cycle_hours()).alias("max_hours"),
    )


def promo_discount_monthly(orders: DataFrame) -> DataFrame:
    """Discount cost per closing month and promo code, split between partner and platform."""
    return (
        orders.where(F.col("closed_date").isNotNull() & F.col("promo").isNotNull())
        .groupBy(month_key(F.col("closed_date")).alias("period"), "promo")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("discount").cast(MONEY_TOTAL).alias("discount_total"),
            F.sum("discount_partner").cast(MONEY_TOTAL).alias("discount_partner_total"),
            F.sum("discount_platform").cast(MONEY_TOTAL).alias("discount_platform_total"),
        )
    )


def cancellation_rate_monthly(orders: DataFrame) -> DataFrame:
    """Share of partner orders cancelled per creation month and business unit."""
    cancelled = F.lower(F.col("status")) == F.lit("cancelled")
    return (
        orders.where(F.col("created_date").isNotNull())
        .groupBy(month_key(F.col("created_date")).alias("period"),
                 business_unit(F.col("master_category_id")).alias("SBU"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(cancelled, F.lit(1))).alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("orders").cast("double"))
    )


def without_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The rows of ``orders`` whose ``id`` no payment row references.

    Ids are small once compressed, so partitions merged by their size would put millions of them into one task.  A
    given number of partitions is never merged, unless it is the session's own number, which any join would use.
    """
    # Distinct referenced ids: the map-side combine collapses an order holding many payments.
    referenced = payments.select(F.col("partner_order_id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    partitions = 2 * int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return orders.repartition(partitions, "id").join(referenced, orders["id"] == referenced["_pid"], "left_anti")


def unpaid_closed_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed orders that no payment row references, whatever its date or amount."""
    closed = orders.where(F.col("closed_date").isNotNull()).select("id", "order_code", "closed_date", "billed_amount")
    return without_payments(closed, payments)
