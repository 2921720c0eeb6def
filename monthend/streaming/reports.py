"""Streaming month-end reports and running totals.

Sources are folders of Parquet files read as streams, oldest file first.
Extract copies are removed with streaming deduplication on the entry id,
whose state lives in the checkpoint, so an id arriving again, however late,
never adds a row; events are assigned to the month of their own timestamp, so
late arrivals land in old months.  Report streams write through
``foreachBatch``: each micro-batch joins only the orders or customers it
references (a count-checked broadcast filter) and commits its rows as one
version of its batch folder, so a retried batch replaces its own rows.

For very large id sets, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so dedup state spills to
local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthend.functions import rules as R
from monthend.functions.money import MONEY_TOTAL
from monthend.functions.period import shifted_month_key
from monthend.functions.text import clean_strings
from monthend.plans.ledger import signed_amount
from monthend.plans.reports import (
    COLLECTIONS_COLUMNS, PERIOD, classified_payments, credit_disbursement_rows,
)
from monthend.sources.tables import conform
from monthend.streaming.sinks import changelog_writer, report_batch_writer


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally those matching ``file_pattern``) as ``table``.

    ``files_per_batch`` caps the files of one micro-batch; by default a batch
    takes every file that has arrived, so catching up on a backlog re-reads the
    static tables once rather than once per file.
    """
    reader = spark.read
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stored = reader.parquet(folder).schema
    stream = spark.readStream.schema(stored)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        stream = stream.option("pathGlobFilter", file_pattern)
    return conform(stream.parquet(folder), table)


def _start(df: DataFrame, checkpoint: str, once: bool, **kwargs):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for key, value in kwargs.items():
        writer = getattr(writer, key)(*value) if isinstance(value, tuple) else getattr(writer, key)(value)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer


def _only_referenced(table: DataFrame, key: str, batch: DataFrame, ref: str) -> DataFrame:
    """Rows of a static ``table`` whose ``key`` the micro-batch references in ``ref``."""
    keys = batch.select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return table.join(keys, table[key] == F.col("_ref"), "left_semi")


def collections_rows(batch: DataFrame, orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Collections report rows with ``period`` for a micro-batch of distinct dated payments."""
    o = _only_referenced(orders, "id", batch, "partner_order_id")
    return clean_strings(classified_payments(batch, o, locations, deduplicated=True)
                         .select(*COLLECTIONS_COLUMNS, PERIOD))


def collections_stream(payments: DataFrame, orders: DataFrame, locations: DataFrame, out: str,
                       checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the collections report of every month current: each micro-batch adds its rows."""
    unique = payments.where(F.col("created_at").isNotNull()).dropDuplicates(["id"])
    writer = _start(unique, checkpoint, once, outputMode="append")
    return writer.foreachBatch(report_batch_writer(lambda b: collections_rows(b, orders, locations), out)).start()


def credit_disbursement_rows_for(batch: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Credit disbursement rows with ``period`` for a micro-batch of distinct dated ledger entries."""
    c = _only_referenced(customers, "id", batch, "user_id")
    rows = credit_disbursement_rows(batch, c, profiles, deduplicated=True)
    return clean_strings(rows.withColumn(PERIOD, shifted_month_key(F.col("created_at"), R.LEDGER_DAY_START_HOURS)))


def credit_disbursement_stream(ledger: DataFrame, customers: DataFrame, profiles: DataFrame, out: str,
                               checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the credit disbursement report of every ledger month current: each micro-batch adds its rows."""
    unique = ledger.where(F.col("created_at").isNotNull()).dropDuplicates(["id"])
    writer = _start(unique, checkpoint, once, outputMode="append")
    return writer.foreachBatch(
        report_batch_writer(lambda b: credit_disbursement_rows_for(b, customers, profiles), out)).start()


def division_totals_stream(payments: DataFrame, orders: DataFrame, locations: DataFrame, out: str,
                           checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain payments and amount per (month, division); updated totals go to a changelog."""
    unique = payments.where(F.col("created_at").isNotNull()).dropDuplicates(["id"])
    rows = classified_payments(unique, orders, locations, deduplicated=True)
    totals = rows.groupBy(PERIOD, "Divisions").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"))
    writer = _start(totals, checkpoint, once, outputMode="update")
    return writer.foreachBatch(changelog_writer(out, [PERIOD, "Divisions"])).start()


def customer_credit_balance_stream(ledger: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain every ledger user's entry count, balance and latest entry time; updates go to a changelog."""
    unique = ledger.dropDuplicates(["id"])
    balances = unique.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(signed_amount(F.col("type"), F.col("amount"))).cast(MONEY_TOTAL).alias("balance"),
        F.max("created_at").alias("last_entry_at"),
    )
    writer = _start(balances, checkpoint, once, outputMode="update")
    return writer.foreachBatch(changelog_writer(out, ["user_id"])).start()


def event_time(ts: str) -> F.Column:
    """A zoned event time equal to the wall-clock timestamp read as UTC, for watermarks and windows."""
    c = F.col(ts)
    seconds = F.second(c) + F.date_format(c, "SSSSSS").cast("decimal(8,0)") / F.lit(1_000_000)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds.cast("decimal(16,6)"), F.lit("UTC"))


def daily_collections_windowed_stream(payments: DataFrame, out: str, checkpoint: str, lateness: str = "3 days",
                                      once: bool = True) -> StreamingQuery:
    """Daily payment totals, each day closed and appended once the watermark passes it by ``lateness``.

    Payments arriving after the allowance are not in these totals, which never
    change once written; ``daily_collections_running_stream`` counts them.
    Copies within the allowance count once.
    """
    dated = payments.where(F.col("created_at").isNotNull()).withColumn("_event", event_time("created_at"))
    unique = dated.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["id"])
    daily = unique.groupBy(F.window("_event", "1 day")).agg(
        F.min(F.to_date(F.col("created_at"))).alias("day"),
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
    ).select("day", "payments", "amount_total")
    writer = _start(daily, checkpoint, once, outputMode="append", format="parquet")
    return writer.start(out)


def daily_collections_running_stream(payments: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain the totals of every day over all its payments, however late; updates go to a changelog."""
    unique = payments.where(F.col("created_at").isNotNull()).dropDuplicates(["id"])
    totals = unique.groupBy(F.to_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"))
    writer = _start(totals, checkpoint, once, outputMode="update")
    return writer.foreachBatch(changelog_writer(out, ["day"])).start()


def daily_collections_with_late(closed: DataFrame, running: DataFrame) -> DataFrame:
    """Every day's totals, whether they are final, and what arrived too late for them.

    ``closed`` are the totals written when days closed, ``running`` those over
    all payments, read later.  Days close in order, so a day before the last
    closed one is closed too, even if all its payments were late.
    """
    last = closed.agg(F.max("day").alias("_last"))
    at_close = closed.select("day", F.col("payments").alias("_payments"), F.col("amount_total").alias("_amount"))
    final = F.coalesce(F.col("day") <= F.col("_last"), F.lit(False))
    on_time = lambda total, kept: F.when(final, F.coalesce(F.col(kept), F.lit(0))).otherwise(F.col(total))
    return running.join(at_close, "day", "left").crossJoin(F.broadcast(last)).select(
        "day", on_time("payments", "_payments").alias("payments"),
        on_time("amount_total", "_amount").cast(MONEY_TOTAL).alias("amount_total"), final.alias("final"),
        (F.col("payments") - on_time("payments", "_payments")).alias("late_payments"),
        (F.col("amount_total") - on_time("amount_total", "_amount")).cast(MONEY_TOTAL).alias("late_amount"))
