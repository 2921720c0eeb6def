"""The reports' building blocks applied on their own to whole tables.

Each function shows one projection, predicate, aggregate or scalar function
exactly as the reports use it, over every row of the source table, so each
block can be checked and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.functions import rules as R
from monthend.functions.money import MONEY, WHOLE_MONEY_TOTAL, MONEY_TOTAL, apply_ratio, net_revenue
from monthend.functions.period import MONTH_NAMES, hours_earlier, month_key, ntz_literal
from monthend.functions.text import ci_equals
from monthend.operators.finance import cost_base
from monthend.plans.reports import PERIOD, profile_of_customers
from monthend.sources.schemas import SCHEMAS

SCAN_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("columns", T.LongType(), False),
])


def table_scan(tables) -> DataFrame:
    """Every source table read with its declared types: row and column counts per table."""
    parts = []
    for name in SCHEMAS:
        df = getattr(tables, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("long").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def project_alias(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments left-joined to orders with the collections report's selection and renames."""
    o = orders.select(F.col("id").alias("_oid"), "order_code", "sp_id", "sp_name", "order_first_created",
                      "closed_date", "payment_status")
    joined = payments.join(o, payments["partner_order_id"] == o["_oid"], "left")
    return joined.select(
        "order_code", F.col("id").alias("payment_id"), "sp_id", "sp_name", "order_first_created",
        F.col("closed_date").alias("order_close_date"), F.col("created_at").alias("payment_date"),
        F.col("created_by_name").alias("collected_by"), "payment_status", "transaction_type", "method", "amount",
    )


def project_star(ledger: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every ledger row with all its columns, then the profile's name and mobile."""
    looked_up = profile_of_customers(customers, profiles)
    joined = ledger.join(looked_up, ledger["user_id"] == looked_up["customer_id"], "left")
    return joined.select(*[ledger[f"`{c}`"] for c in ledger.columns],
                         F.col("_name").alias("name"), F.col("_mobile").alias("mobile"))


def category_allowlist(orders: DataFrame) -> DataFrame:
    """Orders whose master category is in the served finance list (NULL never is)."""
    return orders.where(F.col("master_category_id").isin(list(R.SERVED_FINANCE_CATEGORIES))).select(
        "id", "master_category_id")


def not_equal_filter(orders: DataFrame) -> DataFrame:
    """Orders whose service category is not the exempt one; NULL does not pass."""
    return orders.where(F.col("service_category_id") != F.lit(R.SHARE_EXEMPT_SERVICE_CATEGORY)).select(
        "id", "service_category_id")


def channel_exclusion(orders: DataFrame) -> DataFrame:
    """Orders whose raw channel is known and not an excluded one, ignoring case only."""
    excluded = [m.lower() for m in R.SERVED_FINANCE_EXCLUDED_MEDIA]
    return orders.where(~F.lower(F.col("order_media")).isin(excluded)).select("id", "order_media")


def substring_match(orders: DataFrame) -> DataFrame:
    """Every order with the substring tests the rules make: the two share services and the referral channel."""
    return orders.select(
        "id", "service_id", "order_media",
        F.col("service_id").contains(R.SHARE_SERVICE_A).alias("has_service_a"),
        F.col("service_id").contains(R.SHARE_SERVICE_B).alias("has_service_b"),
        F.lower(F.col("order_media")).contains("bondhu").alias("referral_channel"),
    )


def date_between(orders: DataFrame) -> DataFrame:
    """Every order flagged when it closed inside the legacy share window, both ends included."""
    start, end = R.SHARE_LEGACY_WINDOW
    return orders.select("id", "closed_date",
                         F.col("closed_date").between(ntz_literal(start), ntz_literal(end)).alias("in_window"))


def compound_predicate(orders: DataFrame) -> DataFrame:
    """Every order with the two conjunctions of the channel rule."""
    return orders.select(
        "id", "order_portal", "order_media",
        (ci_equals(F.col("order_portal"), "resource-app") & ci_equals(F.col("order_media"), "web")).alias("spro_rule"),
        (ci_equals(F.col("order_portal"), "web") & ~ci_equals(F.col("order_media"), "resource-app")).alias("web_rule"),
    )


def order_reaggregate(served_all_months: DataFrame) -> DataFrame:
    """The served finance rows grouped again by their key, summing net revenue and partner share."""
    return served_all_months.groupBy(PERIOD, "order_unique_id").agg(
        F.round(F.sum("NR")).cast(WHOLE_MONEY_TOTAL).alias("NR"),
        F.sum("SP_Share").cast(MONEY_TOTAL).alias("SP_Share"),
        F.count(F.lit(1)).alias("rows"),
    )


def report_row_count(reports: dict[str, DataFrame]) -> DataFrame:
    """The row count of each report, one aggregate per report."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
             for name, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_keys(payments: DataFrame) -> DataFrame:
    """Every payment row's ``yyyy-MM`` month."""
    return payments.select("id", "created_at", month_key(F.col("created_at")).alias("month_key"))


def previous_months(payments: DataFrame) -> DataFrame:
    """For every payment date, the calendar month before it: its first day and ``yyyy-MM``."""
    day = F.to_date(F.col("created_at"))
    start = F.trunc(F.add_months(day, -1), "month")
    return payments.select("id", "created_at", start.alias("previous_month_start"),
                           F.date_format(start, "yyyy-MM").alias("previous_month"))


def hour_shift(ledger: DataFrame) -> DataFrame:
    """Every ledger entry's timestamp moved 6 hours back, and the ledger month it falls in."""
    shifted = hours_earlier(F.col("created_at"), R.LEDGER_DAY_START_HOURS)
    return ledger.select("id", "created_at", shifted.alias("shifted_at"), month_key(shifted).alias("ledger_month"))


def period_labels(payments: DataFrame) -> DataFrame:
    """Every month holding a payment with its output label ``<Month>_<Year>``."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    months = payments.where(F.col("created_at").isNotNull()).select(
        F.year("created_at").alias("_y"), F.month("created_at").alias("_m")).distinct()
    return months.select(
        F.format_string("%04d-%02d", "_y", "_m").alias("period"),
        F.concat(F.element_at(names, F.col("_m")), F.lit("_"), F.format_string("%04d", "_y")).alias("label"),
    )


def money_arithmetic(orders: DataFrame) -> DataFrame:
    """Every order's cost base, net revenue and the three fixed share ratios of its gmv."""
    return orders.select(
        "id",
        cost_base(orders).cast(MONEY).alias("cost_base"),
        net_revenue(F.col("revenue")).alias("NR"),
        apply_ratio(F.col("gmv"), R.SHARE_RATIO_A).alias("share_a"),
        apply_ratio(F.col("gmv"), R.SHARE_RATIO_B).alias("share_b"),
        apply_ratio(F.col("gmv"), R.SHARE_LEGACY_RATIO).alias("share_legacy"),
    )
