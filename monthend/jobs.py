"""Ready-to-run jobs: each takes a Spark session and the folder of source tables.

Every job reads the six source tables under ``tables_dir`` with their declared
types and returns a lazy DataFrame.  Jobs that write (exports, lake merges,
streams, batches) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Month-end jobs report on the calendar month before the run date.  The run date
is the session setting ``spark.monthend.asOf`` (``yyyy-MM-dd``) when present,
else today.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from monthend.functions.period import Period, to_date
from monthend.functions.period import previous_month as month_before
from monthend.plans import reports
from monthend.sources.tables import Tables

log = logging.getLogger(__name__)

AS_OF_SETTING = "spark.monthend.asOf"
# Run date of the packaged jobs when the session does not set one; None is today.
DEFAULT_AS_OF: dt.date | None = None


def run_date(spark: SparkSession) -> dt.date:
    """The run date: ``spark.monthend.asOf`` if set, else ``DEFAULT_AS_OF`` or today."""
    return to_date(spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF or dt.date.today())


def run_period(spark: SparkSession) -> Period:
    """The calendar month before the run date."""
    return month_before(run_date(spark))


# --------------------------------------------------------------------------- month-end reports


def collections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's payments with division, partner and collector, one row per payment; written and read back."""
    return _written_report(spark, tables_dir, "collections", _collections(spark, tables_dir))


def served_finance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's served orders with net revenue, partner share and payment split; written and read back."""
    return _written_report(spark, tables_dir, "served_finance", _served_finance(spark, tables_dir))


def credit_disbursement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's credit ledger entries with the customer's name and mobile; written and read back."""
    return _written_report(spark, tables_dir, "credit_disbursement", _credit_disbursement(spark, tables_dir))


def _collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.collections_report(t.partner_order_payments, t.partner_order_report, t.locations, run_period(spark))


def _served_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.served_finance_report(t.partner_order_report, t.partner_order_payments, run_period(spark))


def _credit_disbursement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.credit_disbursement_report(t.bonus_logs, t.customers, t.profiles, run_period(spark))


def _written_report(spark: SparkSession, tables_dir: str, report: str, rows: DataFrame, fmt: str = "csv") -> DataFrame:
    """Write ``rows`` with a header under the report's name and month, replacing an earlier run, and log their number."""
    from monthend.functions import rules as R
    from monthend.plans.export import export_report, output_name, read_export
    from monthend.session import output_dir

    root, period = output_dir(spark, "reports", tables_dir), run_period(spark)
    name = output_name(R.REPORT_PREFIXES[report], period.label)
    written = export_report(rows, root, name, fmt, {"period": period.key, "report": report, "source": tables_dir})
    log.info("%s: %d rows in %s/%s", name, written.meta["rows"], root, name)
    return read_export(spark, root, name)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --------------------------------------------------------------------------- operators on whole tables


def previous_month_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments of last month: id and timestamp."""
    from monthend.plans.payments import payments_in_period

    return payments_in_period(_tables(spark, tables_dir).partner_order_payments, run_period(spark))


def shifted_month_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger entries of last ledger month (06:00 to 06:00): id and timestamp."""
    from monthend.plans.ledger import entries_in_period

    return entries_in_period(_tables(spark, tables_dir).bonus_logs, run_period(spark))


def division_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order's division."""
    from monthend.plans.orders import classify_divisions

    t = _tables(spark, tables_dir)
    return classify_divisions(t.partner_order_report, t.locations)


def business_unit_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order's business unit."""
    from monthend.plans.orders import classify_business_units

    return classify_business_units(_tables(spark, tables_dir).partner_order_report)


def channel_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order's reporting channel."""
    from monthend.plans.orders import normalize_channels

    return normalize_channels(_tables(spark, tables_dir).partner_order_report)


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order's net revenue."""
    from monthend.plans.orders import order_net_revenue

    return order_net_revenue(_tables(spark, tables_dir).partner_order_report)


def partner_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order's partner share and the rule that gave it."""
    from monthend.plans.orders import order_partner_share

    return order_partner_share(_tables(spark, tables_dir).partner_order_report)


def location_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order flagged when its location is a port-city location."""
    from monthend.plans.orders import port_city_orders

    t = _tables(spark, tables_dir)
    return port_city_orders(t.partner_order_report, t.locations)


def served_finance_eligible_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner order flagged when the served finance report may include it."""
    from monthend.plans.orders import eligible_orders

    return eligible_orders(_tables(spark, tables_dir).partner_order_report)


def order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer order from its lowest-id partner order."""
    from monthend.plans import orders

    return orders.order_rollup(_tables(spark, tables_dir).partner_order_report)


def payment_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payment id with its order code and number of extract copies."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.payment_dedup(t.partner_order_payments, t.partner_order_report)


def payment_method_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's payments summed into the five method buckets."""
    from monthend.plans import payments

    return payments.payment_method_pivot(_tables(spark, tables_dir).partner_order_payments)


def payments_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with its order's attributes."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.payments_with_orders(t.partner_order_payments, t.partner_order_report)


def orders_with_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with each of its payments."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.orders_with_payments(t.partner_order_report, t.partner_order_payments)


def customer_profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger entry resolved to its customer's profile."""
    from monthend.plans import ledger

    t = _tables(spark, tables_dir)
    return ledger.customer_profile_lookup(t.bonus_logs, t.customers, t.profiles)


def strip_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles' names and mobiles with control characters deleted."""
    from monthend.plans.profiles import cleaned_profiles

    return cleaned_profiles(_tables(spark, tables_dir).profiles)


def stringify_export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's collections report rendered as text the way the legacy workbook showed it."""
    from monthend.functions.text import stringify

    return stringify(_collections(spark, tables_dir), null_text="None")


def source_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns of the six source tables against the stored ones; fails on a mismatch."""
    from monthend.sources.checks import source_schema_check as check

    return check(spark, tables_dir)


# --------------------------------------------------------------------------- analyses


def division_monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly collections per division over the whole payment history."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.division_monthly_collections(t.partner_order_payments, t.partner_order_report, t.locations)


def division_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each division's monthly collections against the month before."""
    from monthend.plans import payments

    return payments.division_month_over_month(division_monthly_collections(spark, tables_dir))


def monthly_collections_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's collections per division from the recent monthly trend."""
    from monthend.plans import payments

    return payments.monthly_collections_forecast(division_monthly_collections(spark, tables_dir))


def collector_monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payments, orders and amounts per collector."""
    from monthend.plans import payments

    return payments.collector_monthly_collections(_tables(spark, tables_dir).partner_order_payments)


def method_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payments and amounts per payment-method bucket."""
    from monthend.plans import payments

    return payments.method_monthly_totals(_tables(spark, tables_dir).partner_order_payments)


def order_collection_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's recorded collection against its payments."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.order_collection_reconciliation(t.partner_order_report, t.partner_order_payments)


def unpaid_closed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed orders no payment references."""
    from monthend.plans import orders

    t = _tables(spark, tables_dir)
    return orders.unpaid_closed_orders(t.partner_order_report, t.partner_order_payments)


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that reference no existing order."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.orphan_payments(t.partner_order_payments, t.partner_order_report)


def payments_after_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments taken in a later month than their order closed."""
    from monthend.plans import payments

    t = _tables(spark, tables_dir)
    return payments.payments_after_close(t.partner_order_payments, t.partner_order_report)


def daily_collections_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily collections with a running month-to-date total."""
    from monthend.plans import payments

    return payments.daily_collections_month_to_date(_tables(spark, tables_dir).partner_order_payments)


def collector_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last collection and active days per collector."""
    from monthend.plans import payments

    return payments.collector_activity_span(_tables(spark, tables_dir).partner_order_payments)


def payment_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above ten times their bucket's median amount."""
    from monthend.plans import payments

    return payments.payment_amount_outliers(_tables(spark, tables_dir).partner_order_payments)


def customer_credit_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly credit granted and spent per ledger user."""
    from monthend.plans import ledger

    return ledger.customer_credit_monthly(_tables(spark, tables_dir).bonus_logs)


def customer_credit_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running credit balance of each ledger user after every entry."""
    from monthend.plans import ledger

    return ledger.customer_credit_running_balance(_tables(spark, tables_dir).bonus_logs)


def top_credit_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users granted the most credit in each ledger month."""
    from monthend.plans import ledger

    return ledger.top_credit_recipients(_tables(spark, tables_dir).bonus_logs)


def ledger_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries whose user resolves to no profile, with the reason."""
    from monthend.plans import ledger

    t = _tables(spark, tables_dir)
    return ledger.ledger_without_profile(t.bonus_logs, t.customers, t.profiles)


def credit_liability_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding customer credit after each ledger month."""
    from monthend.plans import ledger

    return ledger.credit_liability_month_end(_tables(spark, tables_dir).bonus_logs)


def credit_cashback_by_sbu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cashback credit on orders per business unit."""
    from monthend.plans import ledger

    t = _tables(spark, tables_dir)
    return ledger.credit_cashback_by_sbu(t.bonus_logs, t.partner_order_report)


def shared_mobile_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile numbers held by more than one profile."""
    from monthend.plans import profiles

    return profiles.shared_mobile_profiles(_tables(spark, tables_dir).profiles)


def profile_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles grouped into people through shared mobiles or emails."""
    from monthend.plans import profiles

    return profiles.profile_identity_clusters(_tables(spark, tables_dir).profiles)


def location_monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly served orders and gross value per location."""
    from monthend.plans import orders

    return orders.location_monthly_gmv(_tables(spark, tables_dir).partner_order_report)


def order_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from first creation to close per master category."""
    from monthend.plans import orders

    return orders.order_cycle_time(_tables(spark, tables_dir).partner_order_report)


def reassigned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer orders served through more than one partner order."""
    from monthend.plans import orders

    return orders.reassigned_orders(_tables(spark, tables_dir).partner_order_report)


def promo_discount_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly discount cost per promo code."""
    from monthend.plans import orders

    return orders.promo_discount_monthly(_tables(spark, tables_dir).partner_order_report)


def cancellation_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of partner orders cancelled per creation month and business unit."""
    from monthend.plans import orders

    return orders.cancellation_rate_monthly(_tables(spark, tables_dir).partner_order_report)


def division_sbu_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner orders per (division, business unit) pair."""
    from monthend.plans import orders

    t = _tables(spark, tables_dir)
    return orders.division_sbu_crosstab(t.partner_order_report, t.locations)


def _served_all_months(spark: SparkSession, tables_dir: str, with_partner: bool = False) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.served_finance_all_months(t.partner_order_report, t.partner_order_payments, with_partner)


def sbu_monthly_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly served revenue, net revenue, partner share and collections per business unit."""
    from monthend.plans import finance

    return finance.sbu_monthly_finance(_served_all_months(spark, tables_dir))


def partner_monthly_payout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly partner share owed to each service partner."""
    from monthend.plans import finance

    return finance.partner_monthly_payout(_served_all_months(spark, tables_dir, with_partner=True))


def platform_margin_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net revenue minus partner share."""
    from monthend.plans import finance

    return finance.platform_margin_monthly(_served_all_months(spark, tables_dir))


def approx_distinct_collectors_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct collectors per month."""
    from monthend.plans import approx

    return approx.approx_distinct_collectors_monthly(_tables(spark, tables_dir).partner_order_payments)


def approx_distinct_credit_users_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ledger users per ledger month."""
    from monthend.plans import approx

    return approx.approx_distinct_credit_users_monthly(_tables(spark, tables_dir).bonus_logs)


def approx_payment_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payment amount percentiles per method bucket."""
    from monthend.plans import approx

    return approx.approx_payment_amount_quantiles(_tables(spark, tables_dir).partner_order_payments)


def approx_top_collectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collectors taking at least one percent of all payments."""
    from monthend.plans import approx

    return approx.approx_top_collectors(_tables(spark, tables_dir).partner_order_payments)


def approx_cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median cycle hours per master category."""
    from monthend.plans import approx

    return approx.approx_cycle_time_quantiles(_tables(spark, tables_dir).partner_order_report)


# --------------------------------------------------------------------------- settlement and credit control


def gateway_settlement_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per payment gateway and status; payments with unreadable replies go to an output of their own."""
    from monthend.plans import gateways
    from monthend.session import output_dir
    from monthend.sources.storage import write_committed

    payments = _tables(spark, tables_dir).partner_order_payments
    write_committed(gateways.unreadable_replies(payments), output_dir(spark, "unreadable_gateway_replies", tables_dir))
    return gateways.gateway_settlement_monthly(payments)


def credit_spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit spent on every order by the ledger against the credit payments booked on it."""
    from monthend.plans import credit

    t = _tables(spark, tables_dir)
    return credit.credit_spend_reconciliation(t.bonus_logs, t.partner_order_payments)


def expired_unspent_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit that ran out unspent before the run date, per user and month."""
    from monthend.plans import credit

    return credit.expired_unspent_credit(_tables(spark, tables_dir).bonus_logs, run_date(spark))


def multi_account_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who got credit on several customer accounts, and what the extra accounts brought them."""
    from monthend.plans import credit

    t = _tables(spark, tables_dir)
    return credit.multi_account_credit(t.bonus_logs, t.customers, t.profiles)


def receivables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money still owed on served orders at last month's end, by business unit and age."""
    from monthend.plans import settlement

    t = _tables(spark, tables_dir)
    return settlement.receivables_aging(t.partner_order_report, t.partner_order_payments, run_period(spark))


def partner_settlement_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner's monthly share, cash held and balance carried forward."""
    from monthend.plans import settlement

    return settlement.partner_settlement_statement(_tables(spark, tables_dir).partner_order_report)


def month_end_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits and credits per month and account; every single posting goes to an output of its own."""
    from monthend.plans import journal
    from monthend.session import output_dir
    from monthend.sources.storage import read_committed, write_committed

    t = _tables(spark, tables_dir)
    root = output_dir(spark, "journal_postings", tables_dir)
    write_committed(journal.journal_postings(t.partner_order_report, t.partner_order_payments, t.bonus_logs), root)
    totals = journal.journal_totals(read_committed(spark, root))
    journal.check_balance(totals)
    return totals


def unmapped_rule_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories and payment methods that the rule tables don't know, and the money behind them."""
    from monthend.plans import audits

    t = _tables(spark, tables_dir)
    return audits.unmapped_rule_values(t.partner_order_report, t.partner_order_payments, t.locations)


def double_booked_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that were probably booked more than once on the same order."""
    from monthend.plans import audits

    return audits.double_booked_payments(_tables(spark, tables_dir).partner_order_payments)


# --------------------------------------------------------------------------- all months at once


def collections_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections report of every month, written partitioned by month and read back."""
    t = _tables(spark, tables_dir)
    rows = reports.collections_all_months(t.partner_order_payments, t.partner_order_report, t.locations)
    return _backfill(spark, tables_dir, "collections_backfill", rows)


def served_finance_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served finance report of every month, written partitioned by served month and read back."""
    return _backfill(spark, tables_dir, "served_finance_backfill", _served_all_months(spark, tables_dir))


def credit_disbursement_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit disbursement report of every ledger month, written partitioned and read back."""
    t = _tables(spark, tables_dir)
    rows = reports.credit_disbursement_all_months(t.bonus_logs, t.customers, t.profiles)
    return _backfill(spark, tables_dir, "credit_disbursement_backfill", rows)


def _backfill(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    from monthend.plans.backfill import read_months, write_months
    from monthend.session import output_dir

    root = output_dir(spark, name, tables_dir)
    write_months(rows, root)
    return read_months(spark, root, rows.schema)


# --------------------------------------------------------------------------- exports and batches


def report_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's served finance report exported as CSV with a header, read back typed."""
    return served_finance_report(spark, tables_dir)


def report_sql_parameterized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's served finance report from SQL text with the run date bound as a parameter."""
    from monthend.plans.statements import served_finance_report_sql

    t = _tables(spark, tables_dir)
    return served_finance_report_sql(spark, t.partner_order_report, t.partner_order_payments, run_date(spark))


def month_end_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three month-end reports written for the run date, replacing earlier ones; returns the manifest."""
    from monthend.plans.batch import run_month_end_batch
    from monthend.session import output_dir

    return run_month_end_batch(spark, _tables(spark, tables_dir), output_dir(spark, "reports", tables_dir), run_date(spark))


def month_end_batch_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-end batch in its restartable form: outputs already committed for the month are kept."""
    from monthend.plans.batch import run_month_end_batch
    from monthend.session import output_dir

    root = output_dir(spark, "restartable_reports", tables_dir)
    return run_month_end_batch(spark, _tables(spark, tables_dir), root, run_date(spark), resume=True)


def month_end_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month-end report still missing up to the run date's month, written under its own month's name."""
    from monthend.plans import catch_up
    from monthend.session import output_dir

    root = output_dir(spark, "report_archive", tables_dir)
    return catch_up.month_end_catch_up(spark, _tables(spark, tables_dir), root, run_date(spark))


def payments_lake_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments extract upserted into an empty lake table keyed by payment id."""
    return _lake_merge(spark, tables_dir, "partner_order_payments", "payments_lake")


def ledger_lake_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit ledger extract upserted into an empty lake table keyed by entry id."""
    return _lake_merge(spark, tables_dir, "bonus_logs", "ledger_lake")


def _lake_merge(spark: SparkSession, tables_dir: str, table: str, name: str) -> DataFrame:
    from monthend.session import run_dir
    from monthend.sources.lake import merge_extract, read_lake

    root = run_dir(spark, name)
    merge_extract(getattr(_tables(spark, tables_dir), table), root, "id")
    return read_lake(spark, root)


# --------------------------------------------------------------------------- streams


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from monthend.session import run_dir

    root = run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _stream(spark: SparkSession, tables_dir: str, table: str):
    from monthend.sources.tables import table_path
    from monthend.streaming.reports import read_stream

    from monthend.sources.storage import is_directory

    path = table_path(tables_dir, table, spark)
    if is_directory(spark, path):
        return read_stream(spark, path, table)
    folder, pattern = path.rsplit("/", 1)
    return read_stream(spark, folder, table, file_pattern=pattern)


def collections_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collections report of every month kept current from a payment stream."""
    from monthend.streaming import reports as streams
    from monthend.streaming.sinks import read_report_batches

    t = _tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "collections_stream")
    source = _stream(spark, tables_dir, "partner_order_payments")
    streams.collections_stream(source, t.partner_order_report, t.locations, out, ckpt).awaitTermination()
    schema = reports.collections_all_months(t.partner_order_payments, t.partner_order_report, t.locations).schema
    return read_report_batches(spark, out, schema)


def division_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly collections per division maintained from a payment stream."""
    from monthend.streaming import reports as streams
    from monthend.streaming.sinks import read_changelog

    t = _tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "division_totals_stream")
    streams.division_totals_stream(_stream(spark, tables_dir, "partner_order_payments"), t.partner_order_report,
                                   t.locations, out, ckpt).awaitTermination()
    return read_changelog(spark, out, ["period", "Divisions"])


def credit_disbursement_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit disbursement report of every ledger month kept current from a ledger stream."""
    from monthend.streaming import reports as streams
    from monthend.streaming.sinks import read_report_batches

    t = _tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "credit_disbursement_stream")
    streams.credit_disbursement_stream(_stream(spark, tables_dir, "bonus_logs"), t.customers, t.profiles,
                                       out, ckpt).awaitTermination()
    schema = reports.credit_disbursement_all_months(t.bonus_logs, t.customers, t.profiles).schema
    return read_report_batches(spark, out, schema)


def customer_credit_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger user's balance maintained from a ledger stream."""
    from monthend.streaming import reports as streams
    from monthend.streaming.sinks import read_changelog

    out, ckpt = _stream_dirs(spark, "customer_credit_balance_stream")
    streams.customer_credit_balance_stream(_stream(spark, tables_dir, "bonus_logs"), out, ckpt).awaitTermination()
    return read_changelog(spark, out, ["user_id"])


def daily_collections_windowed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily collection totals from a payment stream, each day closed after a lateness allowance.

    Days still open are marked as not final; payments too late for their day are counted apart.
    """
    from monthend.streaming import reports as streams
    from monthend.streaming.sinks import read_changelog

    out, ckpt = _stream_dirs(spark, "daily_collections_windowed_stream")
    streams.daily_collections_windowed_stream(_stream(spark, tables_dir, "partner_order_payments"), out,
                                              ckpt).awaitTermination()
    # After the closed days, so that it has every payment that they count.
    streams.daily_collections_running_stream(_stream(spark, tables_dir, "partner_order_payments"), f"{out}-running",
                                             f"{ckpt}-running").awaitTermination()
    closed = spark.read.schema("day date, payments bigint, amount_total decimal(28,2)").parquet(out)
    return streams.daily_collections_with_late(closed, read_changelog(spark, f"{out}-running", ["day"]))


# --------------------------------------------------------------------------- building blocks on whole tables


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six source tables read with declared types: rows and columns per table."""
    from monthend.plans import primitives

    return primitives.table_scan(_tables(spark, tables_dir))


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's credit disbursement report from SQL text over views, the run date bound as a parameter."""
    from monthend.plans.statements import credit_disbursement_report_sql

    t = _tables(spark, tables_dir)
    return credit_disbursement_report_sql(spark, t.bonus_logs, t.customers, t.profiles, run_date(spark))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's collections report exported as Parquet, committed and read back."""
    return _written_report(spark, tables_dir, "collections", _collections(spark, tables_dir), "parquet")


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row with its order, selected and renamed as the collections report does."""
    from monthend.plans import primitives

    t = _tables(spark, tables_dir)
    return primitives.project_alias(t.partner_order_payments, t.partner_order_report)


def project_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with all its columns plus the profile's name and mobile."""
    from monthend.plans import primitives

    t = _tables(spark, tables_dir)
    return primitives.project_star(t.bonus_logs, t.customers, t.profiles)


def category_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in the served finance category list."""
    from monthend.plans import primitives

    return primitives.category_allowlist(_tables(spark, tables_dir).partner_order_report)


def not_equal_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose service category is not the exempt one."""
    from monthend.plans import primitives

    return primitives.not_equal_filter(_tables(spark, tables_dir).partner_order_report)


def channel_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose raw channel is not excluded from served finance."""
    from monthend.plans import primitives

    return primitives.channel_exclusion(_tables(spark, tables_dir).partner_order_report)


def substring_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the rules' substring tests."""
    from monthend.plans import primitives

    return primitives.substring_match(_tables(spark, tables_dir).partner_order_report)


def date_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order flagged when closed inside the legacy share window."""
    from monthend.plans import primitives

    return primitives.date_between(_tables(spark, tables_dir).partner_order_report)


def compound_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the channel rule's two conjunctions."""
    from monthend.plans import primitives

    return primitives.compound_predicate(_tables(spark, tables_dir).partner_order_report)


def order_reaggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served finance rows of every month grouped again by key, summing net revenue and partner share."""
    from monthend.plans import primitives

    return primitives.order_reaggregate(_served_all_months(spark, tables_dir))


def report_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of last month's three reports."""
    from monthend.plans import primitives

    return primitives.report_row_count({
        "collections": _collections(spark, tables_dir),
        "served_finance": _served_finance(spark, tables_dir),
        "credit_disbursement": _credit_disbursement(spark, tables_dir),
    })


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row's month."""
    from monthend.plans import primitives

    return primitives.month_keys(_tables(spark, tables_dir).partner_order_payments)


def previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every payment date, the calendar month before it."""
    from monthend.plans import primitives

    return primitives.previous_months(_tables(spark, tables_dir).partner_order_payments)


def hour_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger timestamp moved 6 hours back, with its ledger month."""
    from monthend.plans import primitives

    return primitives.hour_shift(_tables(spark, tables_dir).bonus_logs)


def period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment month with its output label."""
    from monthend.plans import primitives

    return primitives.period_labels(_tables(spark, tables_dir).partner_order_payments)


def money_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's cost base, net revenue and fixed share ratios."""
    from monthend.plans import primitives

    return primitives.money_arithmetic(_tables(spark, tables_dir).partner_order_report)


def stringify_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's served finance report rendered as text, NULL as None."""
    from monthend.functions.text import stringify

    return stringify(_served_finance(spark, tables_dir), null_text="None")
