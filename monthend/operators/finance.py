"""Finance operators: partner share, payment-method buckets and their pivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.functions import rules as R
from monthend.functions.money import MONEY, MONEY_TOTAL, apply_ratio
from monthend.functions.period import ntz_literal
from monthend.functions.text import ci_equals, ci_in

BUCKET_NAMES = tuple(name for name, _ in R.PAYMENT_BUCKETS)


def cost_base(df: DataFrame | None = None) -> Column:
    """Partner cost: service + additional + delivery cost + partner-borne discount; NULL if any is NULL."""
    c = F.col if df is None else df.__getitem__
    return c("sp_cost_service") + c("sp_cost_additional") + c("sp_cost_delivery") + c("discount_partner")


def partner_share_rule(service_id: Column, sp_cost: Column, service_category_id: Column,
                       order_code: Column, closed_date: Column) -> Column:
    """Number (1 to 8) of the first partner-share rule that holds."""
    start, end = R.SHARE_LEGACY_WINDOW
    has_a = service_id.contains(R.SHARE_SERVICE_A)
    has_b = service_id.contains(R.SHARE_SERVICE_B)
    costed = sp_cost != F.lit(0)
    return (
        F.when(has_a & costed, 1)
        .when(has_b & costed, 2)
        .when(has_a, 3)
        .when(has_b, 4)
        .when(service_category_id != F.lit(R.SHARE_EXEMPT_SERVICE_CATEGORY), 5)
        .when(ci_equals(order_code, R.SHARE_ZERO_ORDER_CODE), 6)
        .when(closed_date.between(ntz_literal(start), ntz_literal(end)), 7)
        .otherwise(8)
        .cast("int")
    )


def partner_share(service_id: Column, sp_cost: Column, service_category_id: Column, order_code: Column,
                  closed_date: Column, gmv: Column, base: Column) -> Column:
    """Partner share by the first rule that holds, rounded half away from zero to cents.

    The same conditions as :func:`partner_share_rule`, as one ``CASE`` chain of values.
    """
    start, end = R.SHARE_LEGACY_WINDOW
    has_a = service_id.contains(R.SHARE_SERVICE_A)
    has_b = service_id.contains(R.SHARE_SERVICE_B)
    costed = sp_cost != F.lit(0)
    at_cost = F.round(base, 2).cast(MONEY)
    return (
        F.when(has_a & costed, at_cost)
        .when(has_b & costed, at_cost)
        .when(has_a, apply_ratio(gmv, R.SHARE_RATIO_A))
        .when(has_b, apply_ratio(gmv, R.SHARE_RATIO_B))
        .when(service_category_id != F.lit(R.SHARE_EXEMPT_SERVICE_CATEGORY), at_cost)
        .when(ci_equals(order_code, R.SHARE_ZERO_ORDER_CODE), F.lit(0).cast(MONEY))
        .when(closed_date.between(ntz_literal(start), ntz_literal(end)), apply_ratio(gmv, R.SHARE_LEGACY_RATIO))
        .otherwise(at_cost)
    )


def with_partner_share(orders: DataFrame, rule_col: str = "share_rule", value_col: str = "SP_Share") -> DataFrame:
    """Add the share rule number and the partner share of every order row."""
    args = (orders["service_id"], orders["sp_cost"], orders["service_category_id"], orders["order_code"],
            orders["closed_date"])
    return orders.withColumn(rule_col, partner_share_rule(*args)).withColumn(
        value_col, partner_share(*args, orders["gmv"], cost_base(orders))
    )


def payment_bucket(method: Column) -> Column:
    """Bucket of a payment method, ignoring case; ``Other`` for unlisted and NULL methods."""
    expr = None
    for name, methods in R.PAYMENT_BUCKETS:
        cond = ci_in(method, methods)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(R.OTHER_BUCKET))


def bucket_sums(method: Column, amount: Column) -> list[Column]:
    """Five conditional sums, one per bucket: a matching amount, else 0.

    NULL amounts are skipped, so a bucket is NULL only when every row matches
    it with a NULL amount; an unmatched or NULL method adds 0.
    """
    return [
        F.sum(F.when(ci_in(method, methods), amount).otherwise(F.lit(0))).cast(MONEY_TOTAL).alias(name)
        for name, methods in R.PAYMENT_BUCKETS
    ]


def pivot_payments(payments: DataFrame) -> DataFrame:
    """One row per ``partner_order_id`` with the payment count and the five bucket sums.

    ``payments`` must already hold one row per payment id.  The aggregate is
    combined map-side, so an order holding a large share of payments does not
    overload one task.
    """
    return payments.groupBy("partner_order_id").agg(
        F.count(F.lit(1)).alias("payments"), *bucket_sums(F.col("method"), F.col("amount"))
    )


def zero_if_unpaid(bucket: Column, matched: Column) -> Column:
    """A member's bucket value: 0 when no payment matched it, else the bucket sum as is."""
    return F.when(matched.isNull(), F.lit(0).cast(MONEY_TOTAL)).otherwise(bucket)
