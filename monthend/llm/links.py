"""Shared steps of the duplicate operators: components of links, and a filter for keys that another table holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of a key filter; its size is the same for any number of keys.
FILTER_BITS = 1 << 26


def components(links: DataFrame) -> DataFrame:
    """(id, label) of every id in `links` (a, b): the smallest id that it is connected with.

    Links are rewired towards smaller ids in alternating steps until each points at its component's smallest id. Every
    step groups by id with partial sums, so an id with very many links is no large task.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        stars = smaller.select("x.a", "x.b").where("a != b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
        state = now


def key_place(hashed: Column) -> Column:
    """Where a hashed key stands in a key filter."""
    return hashed.bitwiseAND(F.lit(FILTER_BITS - 1).cast("long"))


def key_filter(keys: DataFrame, hashed: Column) -> np.ndarray:
    """A bitmap of fixed size that holds all keys and, the fuller it is, ever more others.

    It spares a shuffle most rows without a partner; a join must still follow.
    """
    place = key_place(hashed)
    words = keys.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63).cast("long")).cast("int").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def in_filter(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    places = places.astype(np.uint64)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
