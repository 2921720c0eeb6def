"""Report export: distributed, atomically committed CSV or Parquet outputs.

CSV options make a round trip exact: quotes are escaped by doubling, white
space is kept, timestamps carry all six fractional digits, the empty string
is ``""`` and NULL is the single character U+0001.  Reports are cleaned of
U+0000 to U+001F before export, so that marker never collides with a value.  Reading back with the
report's schema restores types, including decimal scales.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.sources.storage import Commit, commit, latest_commit, new_token, read_committed, write_committed

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "mode": "FAILFAST",
}
# Rows per output file: bounds file size so downstream readers can split work.
MAX_RECORDS_PER_FILE = 1_000_000


def output_name(prefix: str, label: str) -> str:
    """``<prefix>_<Month>_<Year>``."""
    return f"{prefix}_{label}"


def export_report(df: DataFrame, out_root: str, name: str, fmt: str = "csv", meta: dict | None = None) -> Commit:
    """Write ``df`` as output ``name`` under ``out_root`` and commit it with its row count.

    The count is observed while the rows are written, not by a second pass.
    """
    rows = Observation(f"rows_{name}")
    observed = df.observe(rows, F.count(F.lit(1)).alias("rows"))
    options = {**(CSV_OPTIONS if fmt == "csv" else {}), "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)}
    root = f"{out_root}/{name}"
    token = new_token()
    observed.write.mode("errorifexists").format(fmt).options(**options).save(f"{root}/data-{token}")
    info = {**(meta or {}), "schema": df.schema.json(), "format": fmt, "rows": int(rows.get["rows"])}
    return commit(df.sparkSession, root, token, info)


def read_export(spark: SparkSession, out_root: str, name: str) -> DataFrame | None:
    """The committed output ``name``, typed as it was written; None when absent."""
    root = f"{out_root}/{name}"
    last = latest_commit(spark, root)
    if last is None:
        return None
    fmt = last.meta.get("format", "parquet")
    if fmt != "csv":
        return read_committed(spark, root, fmt=fmt)
    schema = T.StructType.fromJson(json.loads(last.meta["schema"]))
    return read_committed(spark, root, fmt=fmt, schema=schema, options=CSV_OPTIONS)


def write_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> Commit:
    """Write ``df`` as Parquet under ``root``, optionally partitioned, and commit it."""
    return write_committed(df, root, {}, partition_by=partition_by)
