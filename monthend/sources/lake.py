"""Lake tables kept by idempotent upserts of source extracts.

A table is stored in parts, one for each range of ids.  A merge rewrites only
the parts whose ids the extract touches and commits, in one record, which run
holds each part.  Merging the same extract again yields the same rows; a merge
stopped at any point leaves the previous version current; of two merges at
once, the later one starts again from the other's result.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.sources.storage import Commit, CommitConflict, commit, latest_commit, new_token

PART = "_part"
# Ids in one part: a few GB of rows, so a table of 100 billion rows has some thousand parts.
IDS_PER_PART = 20_000_000


def _read_parts(spark: SparkSession, root: str, version: Commit, parts: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(version.meta["schema"]))
    paths = [f"{root}/data-{version.meta['parts'][p]}/{PART}={p}" for p in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_lake(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of the lake table at ``root``, or None before the first merge."""
    version = latest_commit(spark, root)
    return None if version is None else _read_parts(spark, root, version, sorted(version.meta["parts"]))


def merge_extract(extract: DataFrame, root: str, key: str = "id", ids_per_part: int = IDS_PER_PART) -> Commit:
    """Upsert ``extract`` into the lake table at ``root`` keyed by the integer column ``key``.

    Extract rows sharing a key must be identical copies; they are stored once.  Keys must not be NULL.  The first merge
    fixes ``ids_per_part``.
    """
    while True:
        try:
            return _merge_once(extract, root, key, ids_per_part, latest_commit(extract.sparkSession, root))
        except CommitConflict:
            continue


def _merge_once(extract: DataFrame, root: str, key: str, ids_per_part: int, current: Commit | None) -> Commit:
    """One attempt to merge into the version ``current``."""
    spark = extract.sparkSession
    merged, parts = extract.distinct(), {}
    if current is not None:
        parts, ids_per_part = dict(current.meta["parts"]), current.meta["ids_per_part"]
    part = F.floor(F.col(key) / F.lit(ids_per_part)).cast("long")
    touched = [str(r[0]) for r in extract.select(part).distinct().collect()]  # part numbers, not rows
    if current is not None:
        stored = _read_parts(spark, root, current, [p for p in touched if p in parts])
        merged = stored.join(extract.select(key), key, "left_anti").unionByName(merged, allowMissingColumns=True)
    token = new_token()
    placed = merged.withColumn(PART, part).hint("rebalance", PART)
    placed.write.mode("errorifexists").partitionBy(PART).parquet(f"{root}/data-{token}")
    meta = {"key": key, "ids_per_part": ids_per_part, "schema": merged.schema.json(), "parts": {**parts, **dict.fromkeys(touched, token)}}
    return commit(spark, root, token, meta, after=current.sequence if current else 0)
