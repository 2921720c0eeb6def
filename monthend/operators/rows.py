"""Row-level operators: extract-copy removal and lowest-member rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_ID = "member_id"


def distinct_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``.

    Rows sharing a key are identical extract copies, so removing repeated whole
    rows is exact.  That plans as a hash aggregate keyed on the row, with a
    map-side partial step, where ``dropDuplicates([key])`` would need a sort
    aggregate to carry string columns.
    """
    return df.distinct()


def lowest_members(df: DataFrame, group_key: str | list[str], order_key: str = "id",
                   count_col: str | None = None) -> DataFrame:
    """Per group, the key of its member with the lowest ``order_key`` (and the group size).

    NULL group keys form one group, as in SQL ``GROUP BY``.  Only narrow
    columns are shuffled; callers join the whole member row back on
    ``order_key``, so carried columns always come from that one row.
    """
    keys = [group_key] if isinstance(group_key, str) else list(group_key)
    aggs = [F.min(order_key).alias(MEMBER_ID)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def rollup_lowest_member(df: DataFrame, group_key: str, order_key: str = "id",
                         count_col: str = "members") -> DataFrame:
    """Collapse ``df`` to one whole row per ``group_key``: the row with the lowest ``order_key``.

    ``order_key`` must be unique.  Adds the group size as ``count_col``.
    """
    members = lowest_members(df, group_key, order_key, count_col).drop(group_key)
    return df.join(members, df[order_key] == members[MEMBER_ID], "inner").drop(MEMBER_ID)
