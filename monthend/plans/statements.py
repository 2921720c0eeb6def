"""Report plans posed as SQL text over temporary views, with bound parameters."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from monthend.functions.period import to_date


def statement(name: str) -> str:
    """The Spark SQL text of statement ``name``."""
    return resources.files("monthend.plans").joinpath("sql", f"{name}.sql").read_text()


def served_finance_report_sql(spark: SparkSession, orders: DataFrame, payments: DataFrame,
                              as_of: dt.date | str | None) -> DataFrame:
    """The served finance report from SQL text; ``as_of`` is a bound parameter, never spliced in."""
    orders.createOrReplaceTempView("partner_order_report")
    payments.createOrReplaceTempView("partner_order_payments")
    return spark.sql(statement("served_finance_report"), args={"as_of": to_date(as_of)})


def credit_disbursement_report_sql(spark: SparkSession, ledger: DataFrame, customers: DataFrame,
                                   profiles: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """The credit disbursement report from SQL text with ``as_of`` bound, then cleaned of control characters."""
    from monthend.functions.text import clean_strings

    ledger.createOrReplaceTempView("bonus_logs")
    customers.createOrReplaceTempView("customers")
    profiles.createOrReplaceTempView("profiles")
    return clean_strings(spark.sql(statement("credit_disbursement_report"), args={"as_of": to_date(as_of)}))
