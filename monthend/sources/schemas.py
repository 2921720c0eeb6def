"""Declared columns and Spark types of the six source tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
STR = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, name != "id") for name, dtype in cols])


PARTNER_ORDER_REPORT = _schema(
    ("id", LONG), ("order_unique_id", LONG), ("order_code", STR),
    ("master_category_id", LONG), ("master_category_name", STR),
    ("service_category_id", LONG), ("service_category_name", STR),
    ("services", STR), ("service_id", STR), ("order_portal", STR), ("order_media", STR),
    ("created_date", TS), ("cancelled_date", TS), ("closed_date", TS), ("order_first_created", TS),
    ("schedule_date", T.DateType()), ("schedule_time", STR), ("sp_id", LONG), ("resource_id", LONG),
    ("customer_name", STR), ("resource_name", STR), ("sp_name", STR), ("sp_mobile", STR),
    ("location", STR), ("promo", STR),
    ("discount", MONEY), ("discount_partner", MONEY), ("discount_platform", MONEY),
    ("billed_amount", MONEY), ("gmv", MONEY), ("revenue", MONEY),
    ("status", STR), ("job_status", STR),
    ("collection", MONEY), ("due", MONEY), ("collected_sp", MONEY), ("collected_platform", MONEY),
    ("service_charge_percentage", PERCENT),
    ("sp_cost", MONEY), ("sp_cost_service", MONEY), ("sp_cost_additional", MONEY),
    ("sp_cost_delivery", MONEY), ("gmv_service", MONEY), ("gmv_material", MONEY),
    ("payment_status", STR),
)

PARTNER_ORDER_PAYMENTS = _schema(
    ("id", LONG), ("partner_order_id", LONG), ("amount", MONEY), ("method", STR),
    ("transaction_type", STR), ("transaction_details", STR), ("created_by_name", STR),
    ("created_at", TS),
)

BONUS_LOGS = _schema(
    ("id", LONG), ("user_type", STR), ("user_id", LONG), ("type", STR), ("amount", MONEY),
    ("log", STR), ("valid_till", TS), ("spent_on_type", STR), ("spent_on_id", LONG),
    ("created_by_name", STR), ("created_at", TS), ("updated_at", TS),
)

CUSTOMERS = _schema(
    ("id", LONG), ("profile_id", LONG), ("referral_code", STR), ("is_blocked", T.BooleanType()),
    ("created_at", TS), ("updated_at", TS),
)

PROFILES = _schema(
    ("id", LONG), ("name", STR), ("mobile", STR), ("email", STR), ("gender", STR), ("created_at", TS),
)

LOCATIONS = _schema(
    ("id", LONG), ("name", STR), ("parent_id", LONG), ("publication_status", STR),
    ("geo_informations", STR),
)

SCHEMAS: dict[str, T.StructType] = {
    "partner_order_report": PARTNER_ORDER_REPORT,
    "partner_order_payments": PARTNER_ORDER_PAYMENTS,
    "locations": LOCATIONS,
    "bonus_logs": BONUS_LOGS,
    "customers": CUSTOMERS,
    "profiles": PROFILES,
}

# Tables whose columns beyond the declared ones are carried into reports.
PASS_THROUGH_TABLES = frozenset({"bonus_logs"})
