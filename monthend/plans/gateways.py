"""Payment gateway replies: the JSON text stored with online payments, read tolerantly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import month_key
from monthend.operators.rows import distinct_by_key

MEMBERS = ("gateway", "status", "trx_id")
_CLOSING = "closing"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_members(text: Column, names: tuple[str, ...] = MEMBERS) -> Column:
    """The top-level members ``names`` of a JSON object as a struct of strings; NULL when the text is not one.

    The text is parsed as the first of two elements of an array.  The second one is found there only if nothing but
    one value stands before it, so an object with more text behind it is told apart from an object.
    """
    schema = ", ".join(f"`{name}`: string" for name in (*names, _CLOSING))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_CLOSING}":"1"}}]')), f"array<struct<{schema}>>", _STRICT)
    whole = (F.size(both) == 2) & (F.element_at(both, 2)[_CLOSING] == "1")
    return F.when(whole, F.element_at(both, 1))


def gateway_replies(payments: DataFrame) -> DataFrame:
    """Every payment row with a date and a gateway reply, with ``reply``: its members, or NULL when unreadable."""
    stored = payments.where(F.col("created_at").isNotNull() & F.col("transaction_details").isNotNull())
    return stored.withColumn("reply", json_members(F.col("transaction_details")))


def unreadable_replies(payments: DataFrame) -> DataFrame:
    """The distinct payments whose gateway reply is not a JSON object, as stored."""
    return distinct_by_key(gateway_replies(payments).where(F.col("reply").isNull()).drop("reply"))


def gateway_settlement_monthly(payments: DataFrame) -> DataFrame:
    """Payments, gateway transactions and amount per month, gateway and status.

    Payments with an unreadable reply count under no gateway and no status.  The long replies are dropped before the
    extract copies are removed.
    """
    read = gateway_replies(payments).select(
        "id", month_key(F.col("created_at")).alias("period"), *(F.col(f"reply.{m}").alias(m) for m in MEMBERS), "amount")
    return distinct_by_key(read).groupBy("period", "gateway", "status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("trx_id").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
    )
