"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, word beginnings, word pairs and pairs with one word between them, hashed to
`BUCKETS` places. Beginnings of `STEM` bytes let inflected forms of a word count together.
Training goes over the labelled texts one by one with a learning rate for each place; L1 regularisation leaves most
weights at exactly zero, so the model that all tasks get is a short list whose size `BUCKETS` bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.words import PUNCTUATION, blocks, find_words, mix, range_hashes

BUCKETS = 1 << 20
MAX_TRAINING_ROWS = 12_000
THRESHOLD = 0.7
STEM = 5
_KINDS = np.array([0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature) pairs of a string column, block by block; a feature may repeat within a text."""
    for block in blocks(column):
        words = find_words(block, PUNCTUATION)
        row, h = words.row() + block.first, words.hash
        stems = range_hashes(words.sums, words.start, np.minimum(words.end, words.start + STEM))
        rows, found = [row, row], [mix(h + _KINDS[0]), mix(stems + _KINDS[3])]
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            rows.append(row[gap:][same])
            found.append(mix(h[:-gap][same] * _KINDS[gap] + h[gap:][same]))
        yield np.concatenate(rows), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 15.0, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """The places with a weight, their weights, and the intercept. Both labels count alike in total."""
    rows: list[tuple[int, np.ndarray]] = []
    for row, feature in features(texts):
        pairs = np.unique(row * BUCKETS + feature)
        cuts = np.flatnonzero(np.diff(pairs // BUCKETS)) + 1
        rows += [(int(part[0] // BUCKETS), (part % BUCKETS).astype(np.int32)) for part in np.split(pairs, cuts) if len(part)]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            row, places = rows[k]
            places = np.append(places, BUCKETS)  # the last place is the intercept
            weights = _weights(z[places], n[places], alpha, beta, l1, l2)
            label = labels[row]
            gradient = (_sigmoid(weights.sum()) - label) * (0.5 / share if label else 0.5 / (1 - share))
            rate = (np.sqrt(n[places] + gradient**2) - np.sqrt(n[places])) / alpha
            z[places] += gradient - rate * weights
            n[places] += gradient**2
    weights = _weights(z, n, alpha, beta, l1, l2)
    kept = np.flatnonzero(weights[:-1])
    return kept, weights[kept], float(weights[-1])


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights learnt from at most `max_rows` rows of (id, text, label), the same ones on every run.

    Rows with a null label are left out; a null text is empty. One task trains, on this bounded sample.
    """
    known = labelled.where("label is not null").select(F.xxhash64("id").alias("at"), "id", "text", "label")
    sample = known.orderBy("at", "id").limit(max_rows).select("text", F.col("label").cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        texts, labels = table["text"].combine_chunks(), table["label"].to_numpy()
        del table  # else all texts are there twice
        places, weights, intercept = train(texts, labels)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(places, BUCKETS)), pa.array(np.append(weights, intercept))], names=["place", "weight"])

    model = sample.coalesce(1).mapInArrow(run, "place long, weight double").toPandas()
    rest = model.place < BUCKETS
    return model.place[rest].to_numpy(), model.weight[rest].to_numpy(), float(model.weight[~rest].sum())


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`documents` with the likelihood of label 1, from the whole text; empty and null texts get the intercept's.

    Only the texts go to Python, and a task needs one Python process for this and other Arrow functions of the same rows.
    """
    places, weights, intercept = model
    table = np.zeros(BUCKETS, np.float32)
    table[places] = weights
    shared = documents.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("double")
    def likelihood(texts: pa.Array) -> pa.Array:
        table, total = shared.value, np.full(len(texts), intercept)
        for row, feature in features(texts):
            weighed = table[feature] != 0
            pairs = np.unique(row[weighed] * BUCKETS + feature[weighed])
            np.add.at(total, pairs // BUCKETS, table[pairs % BUCKETS])
        return pa.array(_sigmoid(total))

    return documents.withColumn(score_col, likelihood(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """Rows kept from training, to measure the model on: a third, by the id's checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def corpus_model(spark: SparkSession, sf_dir: str) -> tuple[np.ndarray, np.ndarray, float]:
    """The model of a corpus folder, from the toxic marks in `labels` that are not held out."""
    marks = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out() & F.col("toxic").isNotNull())
    marks = marks.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fit(documents.join(F.broadcast(marks), "doc_id").select(F.col("doc_id").alias("id"), "text", "label"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and decision for every document, marked where the document was held out from training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score(documents, corpus_model(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
