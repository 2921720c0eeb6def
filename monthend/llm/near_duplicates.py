"""Near duplicates by an exact Jaccard join on word shingles, with grouped prefixes.

Two sets that are similar enough share several of their first shingles in any fixed order, so only these prefixes are
matched. Rare shingles come first in that order. Documents with the same prefix and size form one group, and the join
finds pairs of groups; their members are then compared in full.

Large classes of copies never become all their pairs. First each group is compared with one leader for the shingles
that it shares; what this links is one component. Only prefixes that still meet in different components are then
joined pair by pair, which finds every remaining link between components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.links import FILTER_BITS, components, in_filter, key_filter, key_place
from monthend.llm.words import WHITE_SPACE, blocks, find_words, mix
from monthend.session import ensure_checkpoint_dir

SHINGLE = 5
PERCENT = 75
#: Similar prefixes must share one shingle, and one more for each so many in the smaller set, up to SHARED. Prefixes are
#: longer by those, which small sets could only fill with frequent shingles.
SIZE_FOR_MORE = 24
SHARED = 3
#: At most so many frequent shingles are told apart by their frequency; the others tie and go by hash.
RANKED_SHINGLES = 500_000
_COUNTED_AT_ONCE = 2_000_000


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes; a text of fewer words has one of all its words."""
    weights = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    for block in blocks(column):
        words = find_words(block, WHITE_SPACE)
        h = words.hash
        windows = max(0, len(h) - SHINGLE + 1)
        shingles = mix(sum((h[k : k + windows] * weights[k] for k in range(SHINGLE)), np.zeros(windows, np.uint64)))
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - start >= SHINGLE:
                yield np.unique(shingles[start : end - SHINGLE + 1])
            else:
                yield mix(np.array([(h[start:end] * weights[: end - start]).sum() + np.uint64(end - start)], np.uint64)) if end > start else h[:0]


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, sorted, and about how many texts have them.

    Counts leave out shingles that are single in a block of some thousand texts. They decide the order of prefixes, not
    what is found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate([*waiting, np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                waiting.append(shingles)
                size += len(shingles)
                if size >= _COUNTED_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    counts = texts.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 4").checkpoint()
    levels = counts.groupBy(F.floor(F.log2("n") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    ranked, least = 0, None
    for level, n in levels:
        ranked += n
        if ranked > RANKED_SHINGLES:
            break
        least = level
    found = counts.where(F.floor(F.log2("n") * 4) >= F.lit(least)).toArrow()
    shingles, n = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _prefix(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first shingles of a set, so many that a similar set has enough of them in common."""
    n = len(shingles)
    length = min(n, n - (n * PERCENT + 99) // 100 + min(SHARED, 1 + n // SIZE_FOR_MORE))
    known, counts = frequent
    if not len(known):
        return shingles[:length]
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    rank = np.where(known[at] == shingles, counts[at], 0)
    return shingles[np.argsort(rank, kind="stable")[:length]]


def _each_set(documents: DataFrame, schema: str, rows: Callable, *shared) -> DataFrame:
    """What `rows(ids, sets, *shared values)` makes of each batch, as columns."""
    sent = [documents.sparkSession.sparkContext.broadcast(x) for x in shared]
    names = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows(batch, *(x.value for x in sent))], names=names)

    return documents.mapInArrow(run, schema)


def _hash(*parts: bytes) -> int:
    return xxhash.xxh3_64_intdigest(b"".join(parts)) - (1 << 63)


def _signatures(batch: pa.RecordBatch, frequent) -> list:
    """Of each document: size, its set's hash and its group's."""
    sets = list(shingle_sets(batch.column(1)))
    groups = [_hash(len(x).to_bytes(8, "little"), _prefix(x, frequent).tobytes()) for x in sets]
    return [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([_hash(x.tobytes()) for x in sets], pa.int64()), pa.array(groups, pa.int64())]


def _postings(batch: pa.RecordBatch, frequent, repeated=None) -> list:
    """The prefixes' shingles, each with group, size and place; with a key filter, only those that it may hold."""
    columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    for shingles in shingle_sets(batch.column(1)):
        prefix = _prefix(shingles, frequent)
        group, n = _hash(len(shingles).to_bytes(8, "little"), prefix.tobytes()), len(shingles)
        place = np.arange(len(prefix))
        if repeated is not None:
            place = np.flatnonzero(in_filter(repeated, prefix & np.uint64(FILTER_BITS - 1)))
        for column, x in zip(columns, (prefix[place].view(np.int64), np.full(len(place), group), np.full(len(place), n), place), strict=True):
            column.append(x)
    return [np.concatenate(x) for x in columns]


def verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The (a, b) of `pairs` whose whole texts are similar; `documents` has doc_id and text.

    Most pairs already fail on the low halves of the hashes, which can only make sets look more alike than they are.
    """
    return _similar(documents, _similar(documents, pairs, "<u4").checkpoint(), "<u8")


def _similar(documents: DataFrame, pairs: DataFrame, kind: str) -> DataFrame:
    """The pairs whose sets are similar by hashes of the given width."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = key_filter(ids, F.xxhash64("doc_id"))

    def rows(batch: pa.RecordBatch, wanted: np.ndarray) -> list:
        chosen = batch.filter(pa.array(in_filter(wanted, batch.column(2).to_numpy())))
        return [chosen.column(0), pa.array([x.astype(kind).tobytes() for x in shingle_sets(chosen.column(1))], pa.binary())]

    sets = _each_set(documents.select("doc_id", "text", key_place(F.xxhash64("doc_id")).alias("place")), "doc_id long, shingles binary", rows, wanted)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), kind) for v in (x, y))
                both = min(int(np.isin(x, y).sum()), len(y))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set")
    return joined.mapInArrow(similar, "a long, b long")


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the smallest id reachable over links between similar texts.

    Null, empty and blank texts have no shingles and are linked with nothing, not even each other. Equal texts are one
    class. Ids should be distinct; rows that share one get a result each. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    frequent = frequent_shingles(texts.select("text"))
    members = _each_set(texts, "doc_id long, n long, set long, group long", _signatures, frequent).checkpoint()
    # One document stands for all with the same set.
    sets = members.where("n > 0").groupBy("set", "n").agg(F.min("doc_id").alias("doc"), F.min("group").alias("group")).checkpoint()
    leaders = sets.groupBy("group").agg(F.min("doc").alias("leader"))

    schema = "shingle long, group long, n long, place long"
    met = _each_set(texts, schema, _postings, frequent).groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y")
    repeated = key_filter(met, F.col("shingle"))
    postings = _each_set(texts, schema, _postings, frequent, repeated).distinct().checkpoint()

    # Each group and the leader that it shares most shingles with, among groups of about its size. Leaders are those of
    # whose prefix most is shared: an original rather than its edited copies, which are less like each other.
    span = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT))).alias("span")
    known = postings.groupBy("group").agg((F.count("*") / F.first("n")).alias("known"))
    sized = postings.select("shingle", "group", span).join(known, "group")
    heads = sized.groupBy("shingle", "span").agg(F.max_by("group", F.struct("known", "group")).alias("head"))
    shared = sized.join(heads, ["shingle", "span"]).where("group != head").groupBy("group", "head").count()
    nearest = shared.groupBy("group").agg(F.max_by("head", F.struct("count", "head")).alias("head"))
    head_docs = leaders.select(F.col("group").alias("head"), F.col("leader").alias("b"))
    between = nearest.join(leaders, "group").join(head_docs, "head").select(F.col("leader").alias("a"), "b")
    within = sets.join(leaders, "group").where("doc != leader").select(F.col("doc").alias("a"), F.col("leader").alias("b"))
    links = verified(texts, between.unionByName(within).checkpoint()).checkpoint()

    links = links.unionByName(verified(texts, _open_pairs(postings, sets, components(links)).checkpoint())).checkpoint()
    labels = components(links).withColumnRenamed("id", "doc")
    classes = sets.join(labels, "doc", "left").select("set", "n", F.coalesce("label", "doc").alias("class"))
    return members.join(classes, ["set", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class", "doc_id").alias("component_id")
    )


def _open_pairs(postings: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, b) of all documents that might be similar and are in different components so far."""
    placed = sets.join(labels.withColumnRenamed("id", "doc"), "doc", "left").withColumn("label", F.coalesce("label", "doc")).select("doc", "n", "group", "label")
    groups = placed.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    spread = postings.join(groups, "group")
    lists = spread.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h").select("shingle")
    rest = spread.join(lists, "shingle").checkpoint()
    side = lambda k: rest.select("shingle", *(F.col(name).alias(name + k) for name in ("group", "n", "place", "low", "high")))
    apart = (F.col("low1") != F.col("high1")) | (F.col("low2") != F.col("high2")) | (F.col("low1") != F.col("low2"))
    # What two sets of these sizes must share, and how much of it must stand in how short prefixes.
    overlap = F.ceil((F.col("n1") + F.col("n2")) * PERCENT / (100 + PERCENT))
    needed = F.least(F.lit(SHARED), F.floor(F.least("n1", "n2") / SIZE_FOR_MORE) + 1)
    early = (F.col("place1") < F.col("n1") - overlap + needed) & (F.col("place2") < F.col("n2") - overlap + needed)
    fits = (F.col("n1") * 100 >= F.col("n2") * PERCENT) & (F.col("n2") * 100 >= F.col("n1") * PERCENT)
    met = side("1").join(side("2"), "shingle").where((F.col("group1") < F.col("group2")) & fits & early & apart)
    pairs = met.groupBy("group1", "group2", "n1", "n2").count().where(F.col("count") >= needed).select("group1", "group2")
    split = groups.where("low != high").select(F.col("group").alias("group1"), F.col("group").alias("group2"))
    member = lambda k, name: placed.select(F.col("group").alias("group" + k), F.col("doc").alias(name), F.col("label").alias("label" + k))
    return pairs.unionByName(split).join(member("1", "a"), "group1").join(member("2", "b"), "group2").where("label1 != label2 and (group1 != group2 or a < b)").select("a", "b").distinct()


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
