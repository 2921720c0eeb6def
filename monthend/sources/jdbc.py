"""Copying source tables from a relational database into lake tables.

Each table is read over JDBC in parallel, half-open ranges of its first
column, plus one range for NULL keys, so no row is lost or read twice at a
range edge.  The copy is committed only when the rows written equal the rows
the source held at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.sources.storage import commit, new_token

EXTRACT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


class ExtractCountMismatch(RuntimeError):
    """A lake copy holds a different number of rows than its source."""


def key_ranges(column: str, low: int, high: int, parts: int) -> list[str]:
    """``parts`` half-open ranges covering ``[low, high]`` of an integer key, and the NULL range."""
    parts = max(1, min(parts, high - low + 1))
    step = (high - low + 1) / parts
    edges = [low + round(i * step) for i in range(parts)] + [high + 1]
    ranges = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:]) if b > a]
    return ranges + [f"{column} IS NULL"]


def read_in_ranges(spark: SparkSession, url: str, table: str, key: str, parts: int,
                   properties: dict) -> tuple[DataFrame, int]:
    """Table ``table`` as one JDBC read per key range, and its row count at read time."""
    stats = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}) AS key_stats",
        properties=properties,
    ).first()
    if stats["lo"] is None:
        predicates = [f"{key} IS NULL"]
    else:
        predicates = key_ranges(key, int(stats["lo"]), int(stats["hi"]), parts)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties), int(stats["n"])


def extract_tables(spark: SparkSession, url: str, tables: dict[str, str], lake_root: str, parts: int = 64,
                   properties: dict | None = None) -> DataFrame:
    """Copy each ``{table: key column}`` into ``<lake_root>/<table>``; one summary row per table.

    Fails, without committing that table, when the rows written differ from the rows read.
    """
    rows = []
    for table, key in tables.items():
        df, source_rows = read_in_ranges(spark, url, table, key, parts, properties or {})
        written = Observation(f"extract_{table}")
        token = new_token()
        root = f"{lake_root}/{table}"
        df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{root}/data-{token}")
        count = int(written.get["n"])
        if count != source_rows:
            raise ExtractCountMismatch(f"{table}: read {source_rows} rows, wrote {count}")
        commit(spark, root, token, {"rows": count})
        rows.append((table, source_rows, count))
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)
