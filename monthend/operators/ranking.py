"""Distributed ranking operators: top-k per group, exact rank selection, running totals.

None of them sends a whole group to one task: Spark keeps the best k of each
group before the shuffle, and running totals, from which ranks are read, are
computed per range partition and then offset by the totals of earlier
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (which must be a total order), numbered 1..k."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def value_at_rank(df: DataFrame, group: Sequence[str], value: str, rank: Column) -> DataFrame:
    """Per group, the exact value at 1-based position ``rank`` of its ascending values.

    ``rank`` is an expression over the group's row count ``n`` (e.g. ``ceil(n / 2)``).  Group keys must not be NULL.
    Rows are first counted per distinct value, so ``df`` is read once.
    Returns the ``group`` columns, ``n`` and ``value``.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, group, [value], F.col("_c"), "_upto")
    sizes = ranked.groupBy(*group).agg(F.max("_upto").alias("n")).withColumn("_k", rank.cast("long"))
    at_rank = (F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k"))
    return ranked.join(sizes, list(group)).where(at_rank).select(*group, "n", F.col(value).alias("value"))


def running_total(df: DataFrame, key: str | Sequence[str], order: Sequence[str], amount: Column, out_col: str,
                  partitions: int | None = None, how: str = "sum") -> DataFrame:
    """Add ``out_col``: the running sum (or, with ``how="max"``, running maximum) of ``amount``
    over the same ``key``'s rows up to and including this one.  NULL is a key like any other.

    ``order`` must order each key's rows totally.  Rows are range-partitioned
    on ``(key, *order)``, so a key with very many rows spans several
    partitions; each partition aggregates locally and combines with the
    aggregate of the key's earlier partitions.  The partitioned rows are
    checkpointed to the shared checkpoint folder once, so both uses see the
    same partition numbers.
    """
    from monthend.session import ensure_checkpoint_dir

    agg = {"sum": F.sum, "max": F.max}[how]
    keys, order = [key] if isinstance(key, str) else list(key), list(order)
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.withColumn("_amount", amount)
        .repartitionByRange(n, *keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parted.withColumn("_local", agg("_amount").over(local_w))
    part_totals = parted.groupBy(*keys, "_part").agg(agg("_amount").alias("_ptotal"))
    earlier_w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.withColumn("_offset", agg("_ptotal").over(earlier_w))
    offsets = offsets.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_part").alias("_of_part"), "_offset")
    same = F.col("_part") == F.col("_of_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    joined = local.join(offsets, same)
    if how == "sum":
        combined = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))
    else:
        combined = F.coalesce(F.greatest(F.col("_local"), F.col("_offset")), F.col("_local"))
    return joined.withColumn(out_col, combined).select(*df.columns, out_col)
