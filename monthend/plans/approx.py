"""Approximate analyses: distinct counts, quantiles and heavy hitters from mergeable sketches.

Each estimate is one aggregate that Spark combines map-side, so no group's
rows ever meet in one task: HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles, and combined per-name counts for
heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.functions.money import MONEY
from monthend.functions.period import month_key
from monthend.operators.finance import payment_bucket
from monthend.plans.ledger import ledger_period
from monthend.plans.orders import cycle_hours
from monthend.plans.payments import distinct_payments

# Relative standard deviation of the distinct-count sketches (well inside a 5 percent bound).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_collectors_monthly(payments: DataFrame) -> DataFrame:
    """Estimated number of distinct collector names with a payment in each month."""
    p = payments.where(F.col("created_at").isNotNull() & F.col("created_by_name").isNotNull())
    return p.groupBy(month_key(F.col("created_at")).alias("period")).agg(
        F.approx_count_distinct("created_by_name", DISTINCT_RSD).cast("double").alias("collectors_estimate"))


def approx_distinct_credit_users_monthly(ledger: DataFrame) -> DataFrame:
    """Estimated number of distinct ledger users per ledger month."""
    e = ledger.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    return e.groupBy(ledger_period(F.col("created_at")).alias("period")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_estimate"))


def approx_payment_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amount per payment-method bucket."""
    p = distinct_payments(payments, "method", "amount").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return p.groupBy(payment_bucket(F.col("method")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("payments"), q.alias("_q")
    ).select("bucket", "payments", *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_cycle_time_quantiles(orders: DataFrame) -> DataFrame:
    """Orders and approximate median hours from first creation to close, per master category."""
    timed = orders.where(F.col("closed_date").isNotNull() & F.col("order_first_created").isNotNull())
    return timed.groupBy("master_category_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(cycle_hours(), 0.5, QUANTILE_ACCURACY).cast("double").alias("median_hours"),
    )


def approx_top_collectors(payments: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Collector names taking at least ``threshold`` of all distinct payments, with their shares.

    Shares are counted exactly over distinct payment ids, which is within any relative error bound.
    """
    p = payments.select("id", "created_by_name").where(F.col("created_by_name").isNotNull()).distinct()
    per_name = p.groupBy("created_by_name").agg(F.count(F.lit(1)).alias("_n"))
    total = per_name.agg(F.sum("_n")).scalar()
    shares = per_name.select("created_by_name", (F.col("_n") / total).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= F.lit(threshold))
