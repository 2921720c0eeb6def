"""Month-partitioned report tables covering all history at once.

Rows are written partitioned by ``period`` in one distributed job into a
fresh run folder, then one commit record names the months that run wrote.
Readers take each month from the latest commit naming it, so rerunning some
months replaces only those months, rerunning all replaces everything, and a
run that stops before its commit changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.sources.storage import commit, commits, list_names, new_token

PERIOD = "period"


def write_months(rows: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    """Write ``rows`` by month under ``root`` and commit the months; returns those with rows.

    ``months`` restricts the write to those months (a rerun of some months); one of them without rows ends up empty.
    Spark gathers each month in few tasks and splits those that would grow too large.
    """
    spark = rows.sparkSession
    if months is not None:
        months = list(months)
        rows = rows.where(F.col(PERIOD).isin(months))
    rows = rows.hint("rebalance", PERIOD)
    token = new_token()
    staging = f"{root}/data-{token}"
    rows.write.mode("errorifexists").partitionBy(PERIOD).parquet(staging)
    written = sorted(n.split("=", 1)[1] for n in list_names(spark, staging) if n.startswith(f"{PERIOD}="))
    commit(spark, root, token, {"months": written, "emptied": sorted(set(months or ()) - set(written)), "all": months is None})
    return written


def current_months(spark: SparkSession, root: str) -> dict[str, str]:
    """Month -> run token holding its current rows."""
    owner: dict[str, str] = {}
    for c in commits(spark, root):
        if c.meta.get("all"):
            owner.clear()
        for month in c.meta.get("months", []):
            owner[month] = c.token
        for month in c.meta.get("emptied", []):
            owner.pop(month, None)
    return owner


def read_months(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of every committed month, with ``period``, typed by ``schema``; no rows without any."""
    by_run: dict[str, list[str]] = {}
    for month, token in current_months(spark, root).items():
        by_run.setdefault(token, []).append(f"{root}/data-{token}/{PERIOD}={month}")
    out = None
    for token, paths in sorted(by_run.items()):
        part = spark.read.schema(schema).option("basePath", f"{root}/data-{token}").parquet(*paths)
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out.select(*schema.fieldNames())
