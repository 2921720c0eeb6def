"""The corpus pipeline: from raw documents to sampled SentencePiece encodings of clean, distinct ones."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm import benchmark_leaks, near_duplicates, repeated_passages, sampled_pieces, toxicity
from monthend.llm.links import in_filter, key_filter, key_place
from monthend.session import shared_dir

#: Row ids from here on are new numbers.
NEW_IDS = 1 << 62


def with_row_ids(docs: DataFrame) -> DataFrame:
    """`docs` with row_id, which is never null and differs between all rows.

    It is doc_id where only one row has that, and a new, higher number for rows without an id or with a repeated one
    (and for a few others, as repeated ids are told by a filter). Write the result before using it: new numbers can
    change when the rows are computed again.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(repeated, F.xxhash64("doc_id")))

    @F.arrow_udf("boolean")
    def may_repeat(place: pa.Array) -> pa.Array:
        return pa.array(in_filter(shared.value, place.to_numpy(zero_copy_only=False)))

    own = F.col("doc_id").isNotNull() & (F.col("doc_id") < NEW_IDS) & ~may_repeat(key_place(F.xxhash64("doc_id")))
    return docs.withColumn("row_id", F.when(own, F.col("doc_id")).otherwise(F.monotonically_increasing_id() + NEW_IDS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject, with a row_id for the stages that compare documents."""
    scored = toxicity.score(docs, toxicity.corpus_model(spark, sf_dir), score_col="toxicity_score")
    # Numbered after they are scored, so that Spark does both in one Python process of each task.
    return with_row_ids(scored).where(F.col("toxicity_score") < toxicity.THRESHOLD).select(*docs.columns, "row_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest row_id, of each class of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs, "row_id")
    first = classes.where("component_id = doc_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(first, "row_id", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the later copies of passages; a character that a cut splits goes too."""
    cut = repeated_passages.remove_repeats(docs, id_col="row_id")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    changed = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which benchmark passages cover less than the limit."""
    found = benchmark_leaks.judged(benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return found.where("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled encodings of what is left."""
    return sampled_pieces.encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written to the shared folder and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
