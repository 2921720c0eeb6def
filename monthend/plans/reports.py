"""The three month-end reports, for one month or for every month at once.

* collections: payments taken in a month with the order's division, partner
  and collector, one row per payment;
* served finance: orders closed in a month with net revenue, partner share and
  payments split by method, one row per customer order (``order_unique_id``);
* credit disbursement: credit ledger entries booked in a month (months start
  at 06:00 on the 1st) with the customer's profile name and mobile.

Every function returns a lazy DataFrame.  Month filters are typed timestamp
ranges on the raw columns, so both bounds reach the Parquet scan.  Strings are
cleaned of control characters in the final projection only, so the rules see
the text as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.functions import rules as R
from monthend.functions.money import MONEY_TOTAL, net_revenue
from monthend.functions.period import Period, month_key, shifted_month_key
from monthend.functions.text import clean_strings
from monthend.operators.classify import (
    business_unit, channel, division, served_finance_eligible, with_port_city,
)
from monthend.operators.finance import (
    BUCKET_NAMES, cost_base, partner_share, pivot_payments, zero_if_unpaid,
)
from monthend.operators.rows import MEMBER_ID, distinct_by_key

PERIOD = "period"

COLLECTIONS_COLUMNS = (
    "order_code", "payment_id", "sp_id", "sp_name", "Divisions", "order_first_created",
    "order_close_date", "payment_date", "collected_by", "payment_status", "transaction_type",
    "method", "amount",
)

SERVED_FINANCE_COLUMNS = (
    "order_unique_id", "order_code", "SBU", "order_media", "master_category_id",
    "master_category_name", "service_category_name", "services", "order_first_created",
    "schedule_date", "schedule_time", "cancelled_date", "served_date", "served_month_year",
    "customer_name", "resource_id", "resource_name", "sp_name", "sp_mobile", "location", "promo",
    "gmv", "discount", "discount_platform", "discount_partner", "billed_amount", "GR", "NR",
    "status", "job_status", "collection", "due", "collected_sp", "collected_platform",
    "service_charge_percentage", "gmv_service", "gmv_material", "sp_cost", "sp_cost_service",
    "SP_Share", *BUCKET_NAMES,
)


# --------------------------------------------------------------------------- collections


def classified_payments(payments: DataFrame, orders: DataFrame, locations: DataFrame,
                        deduplicated: bool = False) -> DataFrame:
    """Distinct payments joined to their order row (left join) with the order's division.

    Columns are the collections report's, uncleaned, plus ``period`` (the
    payment's ``yyyy-MM``).  A payment without an order keeps NULL order
    columns and the default division.  ``deduplicated`` says ``payments``
    already holds one row per id (as a deduplicated stream does).
    """
    pays = payments.select("id", "partner_order_id", "created_at", "created_by_name",
                           "transaction_type", "method", "amount")
    if not deduplicated:
        pays = distinct_by_key(pays)
    order_cols = orders.select(
        F.col("id").alias("_order_id"), "order_code", "sp_id", "sp_name", "order_first_created",
        "closed_date", "payment_status", "master_category_id", "service_category_id",
        "order_media", "location",
    )
    joined = pays.join(order_cols, pays["partner_order_id"] == order_cols["_order_id"], "left")
    joined = with_port_city(joined, locations)
    return joined.select(
        "order_code",
        F.col("id").alias("payment_id"),
        "sp_id",
        "sp_name",
        division(F.col("master_category_id"), F.col("service_category_id"), F.col("order_media"),
                 F.col("port_city")).alias("Divisions"),
        "order_first_created",
        F.col("closed_date").alias("order_close_date"),
        F.col("created_at").alias("payment_date"),
        F.col("created_by_name").alias("collected_by"),
        "payment_status",
        "transaction_type",
        "method",
        "amount",
        month_key(F.col("created_at")).alias(PERIOD),
    )


def collections_report(payments: DataFrame, orders: DataFrame, locations: DataFrame,
                       period: Period) -> DataFrame:
    """Payments of ``period`` with their order's division, partner and collector; one row per payment."""
    in_month = payments.where(period.contains(F.col("created_at")))
    rows = classified_payments(in_month, orders, locations)
    return clean_strings(rows.select(*COLLECTIONS_COLUMNS))


def collections_all_months(payments: DataFrame, orders: DataFrame, locations: DataFrame) -> DataFrame:
    """The collections report of every month at once, with ``period``; NULL dates appear nowhere."""
    dated = payments.where(F.col("created_at").isNotNull())
    return clean_strings(classified_payments(dated, orders, locations).select(*COLLECTIONS_COLUMNS, PERIOD))


# --------------------------------------------------------------------------- served finance


def _served_finance(orders: DataFrame, payments: DataFrame, period: Period | None) -> DataFrame:
    eligible = served_finance_eligible(F.col("closed_date"), F.col("master_category_id"), F.col("order_media"))
    if period is not None:
        eligible = eligible & period.contains(F.col("closed_date"))
    qualifying = orders.where(eligible).withColumn(PERIOD, month_key(F.col("closed_date")))
    group = [PERIOD, "order_unique_id"]

    # Payments once per id, pivoted per order before anything is keyed by order: the map-side
    # combine collapses an order holding a large share of all payments, so no task receives
    # its raw payment rows.  Only then are the sums matched to the qualifying members.
    pays = payments.select("id", "partner_order_id", "method", "amount").where(F.col("partner_order_id").isNotNull())
    if period is not None:
        # One month's members only; Spark sends their ids to all tasks if it finds them few enough.
        members = qualifying.select(F.col("id").alias("_member"))
        pays = pays.join(members, pays["partner_order_id"] == F.col("_member"), "left_semi")
    pivot = pivot_payments(distinct_by_key(pays))

    # Narrow per-member rows: zeros where no payment matched, else the member's sums.
    narrow = qualifying.select("id", *group)
    narrow = narrow.join(pivot, narrow["id"] == pivot["partner_order_id"], "left")
    narrow = narrow.select(
        "id", *group,
        *[zero_if_unpaid(F.col(b), F.col("partner_order_id")).alias(b) for b in BUCKET_NAMES],
    )
    members = narrow.groupBy(*group).agg(
        F.min("id").alias(MEMBER_ID), *[F.sum(b).cast(MONEY_TOTAL).alias(b) for b in BUCKET_NAMES]
    )

    # The whole row of the lowest-id member, joined back on its unique id.
    o = qualifying.drop(PERIOD, "order_unique_id")
    row = o.join(members, o["id"] == members[MEMBER_ID], "inner")
    out = row.select(
        "order_unique_id", "order_code",
        business_unit(F.col("master_category_id")).alias("SBU"),
        channel(F.col("order_portal"), F.col("order_media")).alias("order_media"),
        "master_category_id", "master_category_name", "service_category_name", "services",
        "order_first_created", "schedule_date", "schedule_time", "cancelled_date",
        F.col("closed_date").alias("served_date"),
        month_key(F.col("closed_date")).alias("served_month_year"),
        "customer_name", "resource_id", "resource_name", "sp_name", "sp_mobile", "location", "promo",
        "gmv", "discount", "discount_platform", "discount_partner", "billed_amount",
        F.col("revenue").alias("GR"),
        net_revenue(F.col("revenue")).alias("NR"),
        "status", "job_status", "collection", "due", "collected_sp", "collected_platform",
        "service_charge_percentage", "gmv_service", "gmv_material", "sp_cost", "sp_cost_service",
        partner_share(F.col("service_id"), F.col("sp_cost"), F.col("service_category_id"), F.col("order_code"),
                      F.col("closed_date"), F.col("gmv"), cost_base()).alias("SP_Share"),
        *BUCKET_NAMES,
        "sp_id",
        PERIOD,
    )
    return clean_strings(out)


def served_finance_report(orders: DataFrame, payments: DataFrame, period: Period) -> DataFrame:
    """Orders closed in ``period``: one row per ``order_unique_id``, valued from its lowest-id member."""
    return _served_finance(orders, payments, period).select(*SERVED_FINANCE_COLUMNS)


def served_finance_all_months(orders: DataFrame, payments: DataFrame, with_partner: bool = False,
                              span: Period | None = None) -> DataFrame:
    """The served finance report of every month at once, one row per (``period``, ``order_unique_id``).

    ``span`` limits it to the months inside; ``with_partner`` also keeps the member row's ``sp_id``.
    """
    extra = ("sp_id",) if with_partner else ()
    return _served_finance(orders, payments, span).select(*SERVED_FINANCE_COLUMNS, *extra, PERIOD)


# --------------------------------------------------------------------------- credit disbursement


def profile_of_customers(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """``customer_id`` with the name and mobile of its profile (NULL when the profile is missing)."""
    c = customers.select(F.col("id").alias("customer_id"), "profile_id")
    p = profiles.select(F.col("id").alias("_profile_id"), F.col("name").alias("_name"),
                        F.col("mobile").alias("_mobile"))
    return c.join(p, c["profile_id"] == p["_profile_id"], "left").drop("_profile_id")


def _profile_columns(ledger: DataFrame) -> tuple[str, str]:
    existing = {c.lower() for c in ledger.columns}
    if "name" in existing or "mobile" in existing:
        return "profile_name", "profile_mobile"
    return "name", "mobile"


def credit_disbursement_rows(ledger: DataFrame, customers: DataFrame, profiles: DataFrame,
                             deduplicated: bool = False) -> DataFrame:
    """Ledger entries, once per id, with the customer's profile name and mobile (uncleaned)."""
    entries = ledger if deduplicated else distinct_by_key(ledger)
    looked_up = profile_of_customers(customers, profiles)
    joined = entries.join(looked_up, entries["user_id"] == looked_up["customer_id"], "left")
    name_col, mobile_col = _profile_columns(ledger)
    return joined.select(
        *[entries[f"`{c}`"] for c in ledger.columns],
        F.col("_name").alias(name_col),
        F.col("_mobile").alias(mobile_col),
    )


def credit_disbursement_report(ledger: DataFrame, customers: DataFrame, profiles: DataFrame,
                               period: Period) -> DataFrame:
    """Ledger entries of the 06:00-shifted ``period`` with the customer's name and mobile.

    ``period`` is the plain calendar month; both bounds move 6 hours later, and
    ``created_at`` is returned unshifted.  Extra ledger columns pass through.
    """
    shifted = period.shifted(R.LEDGER_DAY_START_HOURS)
    in_month = ledger.where(shifted.contains(F.col("created_at")))
    in_use = customers.join(in_month.select("user_id"), F.col("id") == F.col("user_id"), "left_semi")
    return clean_strings(credit_disbursement_rows(in_month, in_use, profiles))


def credit_disbursement_all_months(ledger: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """The credit disbursement report of every shifted month at once, with ``period``."""
    dated = ledger.where(F.col("created_at").isNotNull())
    out = credit_disbursement_rows(dated, customers, profiles)
    return clean_strings(out.withColumn(PERIOD, shifted_month_key(F.col("created_at"), R.LEDGER_DAY_START_HOURS)))
