"""Credit ledger analyses: profile lookups, monthly credit, balances and liability.

Ledger months start at 06:00 on the 1st.  The ledger holds extract copies,
so every analysis first keeps one row per entry id.  Credit and debit are
recognised ignoring case; other entry types count only where a count is asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthend.functions import rules as R
from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import Period, shifted_month_key
from monthend.functions.text import ci_equals
from monthend.operators.classify import business_unit
from monthend.operators.ranking import running_total, top_k_per_group
from monthend.operators.rows import distinct_by_key

HOURS = R.LEDGER_DAY_START_HOURS


def ledger_period(ts: Column) -> Column:
    """``yyyy-MM`` of the ledger month holding ``ts`` (months start at 06:00 on the 1st)."""
    return shifted_month_key(ts, HOURS)


def is_credit(c: Column) -> Column:
    return ci_equals(c, "Credit")


def is_debit(c: Column) -> Column:
    return ci_equals(c, "Debit")


def signed_amount(entry_type: Column, amount: Column) -> Column:
    """+amount for credits, -amount for debits, 0 for other types and NULL amounts."""
    return (
        F.when(is_credit(entry_type), F.coalesce(amount, F.lit(0)))
        .when(is_debit(entry_type), -F.coalesce(amount, F.lit(0)))
        .otherwise(F.lit(0))
        .cast(MONEY_TOTAL)
    )


def distinct_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    cols = list(dict.fromkeys(["id", *columns])) if columns else ledger.columns
    return distinct_by_key(ledger.select(*cols))


def entries_in_period(ledger: DataFrame, period: Period) -> DataFrame:
    """Distinct entries of the ledger month ``period`` (bounds at 06:00), id and unshifted timestamp."""
    shifted = period.shifted(HOURS)
    return distinct_entries(ledger.where(shifted.contains(F.col("created_at"))), "created_at")


def customer_profile_lookup(ledger: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every distinct entry with its customer's profile id, name and mobile, unchanged."""
    e = distinct_entries(ledger, "user_id")
    c = customers.select(F.col("id").alias("_cid"), "profile_id")
    p = profiles.select(F.col("id").alias("_pid"), "name", "mobile")
    joined = e.join(c, e["user_id"] == c["_cid"], "left").join(p, F.col("profile_id") == p["_pid"], "left")
    return joined.select("id", "user_id", "profile_id", "name", "mobile")


def ledger_without_profile(ledger: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct entries that reach no profile, with the reason."""
    e = distinct_entries(ledger, "user_id", "created_at")
    c = customers.select(F.col("id").alias("_cid"), "profile_id")
    p = profiles.select(F.col("id").alias("_pid"))
    joined = e.join(c, e["user_id"] == c["_cid"], "left").join(p, F.col("profile_id") == p["_pid"], "left")
    return joined.where(F.col("_pid").isNull()).select(
        "id", "user_id", "created_at",
        F.when(F.col("_cid").isNull(), F.lit("no_customer")).otherwise(F.lit("no_profile")).alias("reason"),
    )


def customer_credit_monthly(ledger: DataFrame) -> DataFrame:
    """Entries, credit and debit per ledger month and user."""
    e = distinct_entries(ledger, "user_id", "type", "amount", "created_at").where(F.col("created_at").isNotNull())
    return e.groupBy(ledger_period(F.col("created_at")).alias("period"), "user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(is_credit(F.col("type")), F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL)
        .alias("credit_total"),
        F.coalesce(F.sum(F.when(is_debit(F.col("type")), F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL)
        .alias("debit_total"),
    )


def customer_credit_running_balance(ledger: DataFrame) -> DataFrame:
    """Every dated entry with its user's balance after it, ordered by time then id."""
    e = distinct_entries(ledger, "user_id", "created_at", "type", "amount").where(F.col("created_at").isNotNull())
    out = running_total(e, "user_id", ["created_at", "id"], signed_amount(F.col("type"), F.col("amount")), "balance")
    return out.select("id", "user_id", "created_at", "type", "amount", F.col("balance").cast(MONEY_TOTAL))


def top_credit_recipients(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users granted the most credit per ledger month; ties go to the lower user id."""
    e = distinct_entries(ledger, "user_id", "type", "amount", "created_at").where(
        F.col("created_at").isNotNull() & is_credit(F.col("type")) & F.col("user_id").isNotNull())
    totals = e.groupBy(ledger_period(F.col("created_at")).alias("period"), "user_id").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("credit_total"))
    ranked = top_k_per_group(totals, ["period"], [F.col("credit_total").desc_nulls_last(), F.col("user_id")], k)
    return ranked.select("period", "rank", "user_id", "credit_total")


def credit_liability_month_end(ledger: DataFrame) -> DataFrame:
    """Credits, debits and outstanding credit after every ledger month, no month skipped."""
    e = distinct_entries(ledger, "type", "amount", "created_at").where(F.col("created_at").isNotNull())
    monthly = e.groupBy(ledger_period(F.col("created_at")).alias("period")).agg(
        F.coalesce(F.sum(F.when(is_credit(F.col("type")), F.col("amount"))), F.lit(0)).alias("_c"),
        F.coalesce(F.sum(F.when(is_debit(F.col("type")), F.col("amount"))), F.lit(0)).alias("_d"),
    )
    first_of = F.to_date(F.concat(F.col("period"), F.lit("-01")))
    span = monthly.agg(F.min(first_of).alias("_lo"), F.max(first_of).alias("_hi"))
    months = span.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(F.date_format("_m", "yyyy-MM").alias("period"))
    filled = months.join(monthly, "period", "left").select(
        "period",
        F.coalesce(F.col("_c"), F.lit(0)).cast(MONEY_TOTAL).alias("credits"),
        F.coalesce(F.col("_d"), F.lit(0)).cast(MONEY_TOTAL).alias("debits"),
    )
    # One row per month: a single ordered window over a few hundred rows at most.
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("outstanding", F.sum(F.col("credits") - F.col("debits")).over(w).cast(MONEY_TOTAL))


def credit_cashback_by_sbu(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Cashback credit on orders per ledger month and business unit of the order."""
    e = distinct_entries(ledger, "type", "spent_on_type", "spent_on_id", "amount", "created_at").where(
        F.col("created_at").isNotNull() & is_credit(F.col("type")) & ci_equals(F.col("spent_on_type"), "PartnerOrder"))
    per_order = e.groupBy(ledger_period(F.col("created_at")).alias("period"), "spent_on_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    o = orders.select(F.col("id").alias("_oid"), "master_category_id")
    joined = per_order.join(o, per_order["spent_on_id"] == o["_oid"], "left")
    sbu = F.when(F.col("_oid").isNotNull(), business_unit(F.col("master_category_id")))
    return joined.groupBy("period", sbu.alias("SBU")).agg(
        F.sum("_n").alias("entries"), F.sum("_amount").cast(MONEY_TOTAL).alias("amount_total"))
