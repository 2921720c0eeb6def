"""Schema checks of the source tables against their declared columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from monthend.sources.schemas import SCHEMAS
from monthend.sources.tables import table_path

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("expected_type", T.StringType(), False),
    T.StructField("found_type", T.StringType(), True),
    T.StructField("ok", T.BooleanType(), False),
])


class SchemaMismatchError(ValueError):
    """Source tables lack declared columns or store them with other types."""


def schema_rows(found: T.StructType, table: str) -> list[tuple]:
    """One check row per declared column of ``table`` against the stored schema ``found``."""
    stored = {f.name.lower(): f.dataType.simpleString() for f in found.fields}
    rows = []
    for field in SCHEMAS[table].fields:
        expected = field.dataType.simpleString()
        got = stored.get(field.name.lower())
        rows.append((table, field.name, expected, got, got == expected))
    return rows


def source_schema_check(spark: SparkSession, tables_dir: str, fail: bool = True) -> DataFrame:
    """Check all six source tables; with ``fail``, raise naming every missing or mistyped column.

    Only the table footers are read, never the rows.
    """
    rows = []
    for table in SCHEMAS:
        stored = spark.read.parquet(table_path(tables_dir, table, spark)).schema
        rows.extend(schema_rows(stored, table))
    bad = [f"{t}.{c} (expected {e}, found {g or 'nothing'})" for t, c, e, g, ok in rows if not ok]
    if fail and bad:
        raise SchemaMismatchError("source columns missing or mistyped: " + "; ".join(bad))
    return spark.createDataFrame(rows, CHECK_SCHEMA)
