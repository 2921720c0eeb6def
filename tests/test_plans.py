"""Plan shape: month bounds reach the scan, no Python UDFs, no cartesian products."""

from __future__ import annotations

from conftest import sf_dir
from pyspark.sql import functions as F

from monthend import jobs
from monthend.plans import orders, payments, reports
from monthend.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reports(spark, path):
    """The three reports before they are written."""
    t, period = Tables(spark, path), jobs.run_period(spark)
    return (reports.collections_report(t.partner_order_payments, t.partner_order_report, t.locations, period),
            reports.served_finance_report(t.partner_order_report, t.partner_order_payments, period),
            reports.credit_disbursement_report(t.bonus_logs, t.customers, t.profiles, period))


def test_month_bounds_are_pushed_to_the_scan(spark):
    for report, column in zip(_reports(spark, sf_dir("sf0.01")), ("created_at", "closed_date", "created_at")):
        plan = _plan(report)
        assert f"GreaterThanOrEqual({column}," in plan and f"LessThan({column}," in plan


def test_no_python_udf_or_cartesian_product(spark):
    path = sf_dir("sf0.001")
    names = ("division_monthly_collections", "payment_amount_outliers", "top_credit_recipients", "sbu_monthly_finance",
             "order_collection_reconciliation", "credit_spend_reconciliation", "receivables_aging", "partner_settlement_statement")
    for df in (*_reports(spark, path), *(getattr(jobs, name)(spark, path) for name in names)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_orders_without_payments_are_spread_over_tasks(spark):
    all_orders = spark.range(2000).selectExpr("id", "'D-1' AS order_code", "timestamp_ntz'2024-06-03 10:00:00' AS closed_date", "1.00BD AS billed_amount")
    paid = spark.range(500).selectExpr("id", "id * 2 AS partner_order_id", "5.00BD AS amount", "'cash' AS method")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found in (orders.unpaid_closed_orders(all_orders, paid), payments.orders_with_payments(all_orders, paid).where("payment_id IS NULL")):
            sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 1500 and len(sizes) == 16
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
