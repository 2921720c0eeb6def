"""How corpus filters interact: what each of them removes, in every order in which they can run.

Which filters a document fails does not depend on their order. So each document gets one bit for each filter, documents
are counted by their combination of bits, and all orders are worked out from these few counts.

Later copies of a text fail a filter of their own. They are found by joining the corpus with itself: a document is one if
a text with the same hash, the very same characters and a smaller id exists.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthend.llm.links import in_filter, key_filter, key_place
from monthend.session import ensure_checkpoint_dir

_GAPS = r"[\x20\x09-\x0D]+"


def text_filters() -> dict[str, Column]:
    """Failure conditions on `text`, by letter: too short, repetitive, shouting, markup characters."""
    words = F.array_remove(F.split("text", _GAPS), "")
    number, capitals = F.size(words).cast("long"), F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long")
    return {
        "A": number < 50,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * number,
        "C": 100 * capitals > 5 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of `texts` (doc_id, digest, text, ...) whose text a row with a smaller doc_id has too, without the text.

    Only texts whose hash occurs under several ids are compared. Each text is joined with its smallest id alone, so copies
    never meet pairwise. As that side is written before the join, Spark can split the rows of a text that very many
    documents have.
    """
    several = texts.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = texts.sparkSession.sparkContext.broadcast(key_filter(several, F.col("digest")))

    @F.pandas_udf("boolean")
    def may_repeat(place: pd.Series) -> pd.Series:
        return pd.Series(in_filter(shared.value, place.to_numpy()))

    rows = texts.where(may_repeat(key_place(F.col("digest"))))
    first = rows.groupBy("digest", "text").agg(F.min("doc_id").alias("first")).withColumnsRenamed({"digest": "digest_", "text": "text_"}).checkpoint()
    same = (F.col("digest") == F.col("digest_")) & (F.col("text") == F.col("text_")) & (F.col("first") < F.col("doc_id"))
    return rows.join(first, same, "left_semi").drop("text")


def failures(documents: DataFrame, filters: dict[str, Column], copies: str) -> DataFrame:
    """(part, doc_id, fails, n): the letters of the filters that n rows fail, each row counted once.

    `filters` are conditions on `text`, in which null is empty; `copies` is the letter of later copies. A part is a
    source, null the empty one. Rows without an id are no copies and have none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    bits = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    own = texts.select("part", "doc_id", "digest", bits.alias("bits"), F.lit(1).alias("n"))
    marked = later_copies(texts).select("part", "doc_id", "digest", F.lit(1 << len(filters)).alias("bits"), F.lit(0).alias("n"))
    # Rows with the same id, text and part fail the same filters.
    rows = own.unionByName(marked).groupBy("part", "doc_id", "digest").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    letters = [F.when(F.col("bits").bitwiseAND(1 << i) != 0, letter).otherwise("") for i, letter in enumerate([*filters, copies])]
    return rows.select("part", "doc_id", F.concat(*letters).alias("fails"), "n")


def audit(documents: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """What each filter does in every order: one row for each part, filter_order and step, whose filter is that letter.

    Counts documents of the part: kept after the step; removed by it; redundant, failing its filter but gone before;
    unique_fails, failing no other filter; good_lost and toxic_lost, removed with that label (quality or toxic 1 in
    `labels`); shapley, removed by this filter in all orders together. Documents without a label are neither good nor
    toxic. No documents give no rows.
    """
    filters = text_filters() if filters is None else filters
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    labelled = failures(documents, filters, copies).join(marks, "doc_id", "left")
    total = lambda flag: F.coalesce(F.sum(F.col("n") * F.col(flag)), F.lit(0)).alias(flag)
    counts = labelled.groupBy("part", "fails").agg(F.sum("n").alias("n"), total("good"), total("toxic"))

    letters = [*filters, copies]
    orders = F.explode(F.lit(["".join(x) for x in permutations(letters)])).alias("filter_order")
    steps = counts.select("*", orders).select("*", F.explode(F.lit(list(range(1, len(letters) + 1)))).alias("step"))
    steps = steps.withColumns({"letter": F.expr("substr(filter_order, step, 1)"), "before": F.expr("substr(filter_order, 1, step - 1)")})
    here, still = F.expr("contains(fails, letter)"), F.expr("translate(before, fails, '') = before")
    count = lambda condition, name, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(name)
    summed = steps.groupBy("part", "filter_order", "step", "letter").agg(
        count(still & ~here, "kept"), count(still & here, "removed"), count(~still & here, "redundant"),
        count(F.col("fails") == F.col("letter"), "unique_fails"),
        count(still & here, "good_lost", "good"), count(still & here, "toxic_lost", "toxic"),
    )
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of the text filters over all documents."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
