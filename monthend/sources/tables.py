"""Loading the source tables with their declared column types.

A table is read from ``<root>/<name>.parquet`` (a file or a folder of part
files) or ``<root>/<name>``.  Declared columns are matched ignoring case,
renamed to their declared spelling and cast only when the stored type
differs, so filters on untouched columns still reach the Parquet scan.
Missing declared columns fail the load, naming every missing column.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.sources.schemas import PASS_THROUGH_TABLES, SCHEMAS


class MissingColumnsError(ValueError):
    """A source table lacks declared columns."""


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Where table ``name`` lives under ``root``: ``<name>.parquet`` if present, else ``<name>``.

    With a session, existence is checked on the cluster file system (HDFS,
    object stores); without one, on the local disk.
    """
    candidates = (f"{root}/{name}.parquet", f"{root}/{name}")
    for candidate in candidates:
        if spark is not None:
            from monthend.sources.storage import path_exists

            if path_exists(spark, candidate):
                return candidate
        elif os.path.exists(candidate):
            return candidate
    return candidates[0]


def conform(df: DataFrame, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Rename and cast ``df`` to the declared schema of table ``name``.

    ``columns`` limits the check to the columns a caller needs; by default every
    declared column is required.  Extra columns are kept for tables whose rows
    pass through to reports, and dropped otherwise.
    """
    declared = SCHEMAS[name]
    required = set(c.lower() for c in (columns or declared.fieldNames()))
    found = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name.lower() in required and f.name.lower() not in found]
    if missing:
        raise MissingColumnsError(f"table {name} lacks declared columns: {', '.join(missing)}")
    out = []
    declared_names = set()
    for field in declared.fields:
        key = field.name.lower()
        declared_names.add(key)
        if key not in found:
            continue
        stored = found[key]
        c = F.col(f"`{stored.name}`")
        if stored.dataType != field.dataType:
            c = c.cast(field.dataType)
        out.append(c.alias(field.name) if (stored.name != field.name or stored.dataType != field.dataType) else c)
    if name in PASS_THROUGH_TABLES:
        out.extend(F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in declared_names)
    return df.select(*out)


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read source table ``name`` from ``root`` with its declared column types."""
    return conform(spark.read.parquet(table_path(root, name, spark)), name, columns)


class Tables:
    """The six source tables under one root folder, loaded on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """Table ``name`` as stored, without any cast."""
        return self.spark.read.parquet(table_path(self.root, name, self.spark))
