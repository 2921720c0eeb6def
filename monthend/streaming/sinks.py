"""Stream sinks with restart-safe, exactly-once visible results.

Every micro-batch writes its rows as one committed version under
``batch=<id>``; a restarted batch writes a new version of the same batch, which
readers take instead.  Reports are all batches together.  Running totals and
balances are a changelog: readers take each key's row from its latest batch.

Old batches of a changelog are merged now and then into one table under
``merged``, whose commit record says up to which batch it reaches.  Readers open
that table and the batches after it, so a read stays as fast as the number of
keys allows, however many batches there have been.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.sources.storage import Commit, CommitConflict, commit, latest_commit, list_names, new_token, side_by_side, write_committed

BATCH = "_batch"
MERGED = "merged"
#: Batches after which a changelog's writer merges them.
MERGE_EVERY = 100


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def changelog_writer(root: str, keys: Sequence[str], merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` function writing each micro-batch's rows, one per key, as a committed version.

    A changelog belongs to the checkpoint of its stream: batch numbers must not start again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_folder(root, batch_id), {"batch": batch_id})
        if (batch_id + 1) % merge_every == 0:
            merge_changelog(batch.sparkSession, root, keys)

    return write


def _batches(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """The folder with the current rows of each micro-batch behind number ``after``."""
    numbers = [int(name.split("=", 1)[1]) for name in list_names(spark, root) if name.startswith("batch=")]
    numbers = [n for n in numbers if n > after]
    last = zip(numbers, side_by_side(lambda n: latest_commit(spark, batch_folder(root, n)), numbers))
    return {n: found.data_path(batch_folder(root, n)) for n, found in last if found is not None}


def _changelog(spark: SparkSession, root: str) -> tuple[Commit | None, dict[int, str]]:
    """The merged table and the batches behind it."""
    merged = latest_commit(spark, f"{root}/{MERGED}")
    return merged, _batches(spark, root, merged.meta["through"] if merged else -1)


def _latest_rows(spark: SparkSession, root: str, merged: Commit | None, batches: dict[int, str], keys: Sequence[str]) -> DataFrame:
    """Each key's row from its latest batch, whose number is in ``_batch``."""
    rows = spark.read.parquet(*([merged.data_path(f"{root}/{MERGED}")] if merged else []), *batches.values())
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in rows.columns if c not in keys)), BATCH).alias("_row"))
    return latest.select(*keys, "_row.*").select(*rows.columns)


def merge_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> bool:
    """Merge all batches committed so far into one table; False when there was nothing new.

    Batches that arrive meanwhile stay behind the merged ones.  Until the commit readers see the old state, which holds
    the same rows, and a merge that stops part way changes nothing.  Of two merges at once, one is enough.
    """
    merged, batches = _changelog(spark, root)
    if not batches:
        return False
    token = new_token()
    _latest_rows(spark, root, merged, batches, keys).write.mode("errorifexists").parquet(f"{root}/{MERGED}/data-{token}")
    try:
        commit(spark, f"{root}/{MERGED}", token, {"through": max(batches)}, after=merged.sequence if merged else 0)
    except CommitConflict:
        return False
    return True


def read_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The current row of every key: the one from the latest committed batch."""
    merged, batches = _changelog(spark, root)
    return _latest_rows(spark, root, merged, batches, keys).drop(BATCH) if merged or batches else None


def report_batch_writer(rows_for_batch, root: str):
    """A ``foreachBatch`` function committing each micro-batch's report rows under ``batch=<id>``.

    ``rows_for_batch`` turns the micro-batch into report rows.  The batch is
    persisted while it is used, and a retried batch commits a new version of
    its own folder, which readers take instead of the earlier one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_committed(rows_for_batch(batch), batch_folder(root, batch_id), {"batch": batch_id})
        finally:
            batch.unpersist()

    return write


def read_report_batches(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """Every micro-batch's current report rows, typed by ``schema``."""
    paths = _batches(spark, root)
    return spark.read.schema(schema).parquet(*paths.values()) if paths else None
