"""A Merkle manifest: one hash for a whole dataset, and for every document a proof that it belongs to it.

Documents are the leaves of one tree for each source, and the roots of these trees are the leaves of a top tree. Up to
FANOUT consecutive nodes are one run: conditional aggregates spread them over as many slot columns. All slots together
make the run's hash; all but a node's own are its siblings. A later state of the dataset is checked document by document:
its hash and the siblings on the way up must give the root again.

A manifest is a folder with the leaves, the runs of each level, and the trees. Levels are written one after the other,
so a lost executor costs part of one level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.session import ensure_checkpoint_dir

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """A row's hash. Each value has its length before it, so that no two rows give the same bytes; null is `-`."""
    value = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value(x)), F.lit(":"), value(x)), F.lit("-")) for x in fields)), 256)


def _key(name: str) -> Column:
    """A column as text that is never null and keeps null before all other values."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """`rows` with `name`, their number from 0 on in each group by `order`, and `size`, the group's number of rows.

    Group columns must not be null. The rows are sorted across partitions, each of which counts its own, so a group of
    any size is spread over many tasks.
    """
    ordered = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ordered = ordered.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    parts = ordered.groupBy(*group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy(*group)
    before = F.sum("_n").over(every.orderBy("_part")) - F.col("_n")
    parts = parts.select(*group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("size"))
    return ordered.join(parts, [*group, "_part"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name), "size")


def _hashed(documents: DataFrame, fields: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    """(doc_id, id, tree, digest, copy) of every row; `copy` numbers the rows that share an id."""
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("doc_id"), _key(id_col).alias("id"), _key(group_col).alias("tree"), leaf_hash(fields).alias("digest"))
    return numbered(rows.checkpoint(), ["id"], ["digest"], "copy").drop("size")


def _runs(nodes: DataFrame, value: Column) -> DataFrame:
    """`value` of the nodes (tree, place, size) of each run in its slot columns."""
    spread = [F.max(F.when(F.col("place") % FANOUT == i, value)).alias(name) for i, name in enumerate(_SLOTS)]
    return nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(F.max("size").alias("size"), *spread)


def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Writes the runs of every level above `nodes` (tree, place, size, digest) and returns each tree's root.

    A tree's only node is its root and stays as it is.
    """
    size, level = nodes.agg(F.max("size")).first()[0] or 0, 0
    while True:
        digest = F.when(F.col("size") == 1, F.col(_SLOTS[0])).otherwise(F.sha2(F.concat_ws("", *_SLOTS), 256))
        _runs(nodes, F.col("digest")).withColumn("digest", digest).write.parquet(f"{folder}/level={level}")
        size, level = -(-size // FANOUT), level + 1
        nodes = nodes.sparkSession.read.parquet(f"{folder}/level={level - 1}").select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), "digest")
        if size <= 1:
            return nodes


def write_manifest(documents: DataFrame, folder: str, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "source") -> None:
    """Writes the manifest of all rows of `documents` to the new folder `folder`.

    A leaf is the hash of a row's `fields`; other columns are ignored. The leaves of a source (null is one) ascend by id,
    null first, then by hash, so repeated rows and rows that share an id each have a leaf. No rows make no root.
    """
    spark = documents.sparkSession
    numbered(_hashed(documents, fields, id_col, group_col), ["tree"], ["doc_id", "digest", "copy"], "place").write.parquet(f"{folder}/leaves")
    roots = _grow(spark.read.parquet(f"{folder}/leaves"), f"{folder}/runs")
    numbered(roots.select("tree", "digest"), [], ["tree"], "place").write.parquet(f"{folder}/trees")
    _grow(spark.read.parquet(f"{folder}/trees").withColumn("tree", F.lit("")), f"{folder}/top")


def _steps(runs: DataFrame, *carried: str) -> DataFrame:
    """Every node of the runs: its digest, and `proof`, the siblings before and after it on each level up to the root."""
    slots = [
        F.struct((F.col("place") * FANOUT + i).alias("place"), F.col(name).alias("digest"),
                 F.struct(F.concat_ws("", F.lit(""), *_SLOTS[:i]).alias("left"), F.concat_ws("", F.lit(""), *_SLOTS[i + 1:]).alias("right")).alias("step"),
                 *(F.col(f"row.{name}").alias("row") for _ in [0] if "row" in runs.columns))
        for i, name in enumerate(_SLOTS)
    ]
    proof = F.when(F.col("size") == 1, F.col("proof")).otherwise(F.concat(F.array("node.step"), "proof"))
    nodes = runs.select("*", F.explode(F.array(*slots)).alias("node")).where("node.digest is not null")
    return nodes.select("tree", "node.place", "node.digest", proof.alias("proof"), *carried, *(["node.row"] if "row" in runs.columns else []))


def _lowest_runs(spark: SparkSession, folder: str, roots: DataFrame, *carried: str) -> DataFrame:
    """The runs of the lowest level with the proof of each, from `roots` (tree, proof, carried columns) downwards."""
    level = spark.read.parquet(folder).agg(F.max("level")).first()[0] or 0
    above = roots.withColumn("place", F.lit(0).cast("long"))
    while True:
        runs = spark.read.parquet(f"{folder}/level={level}").drop("digest").join(above.select("tree", "place", "proof", *carried), ["tree", "place"])
        if not level:
            return runs
        above, level = _steps(runs, *carried), level - 1


def check_documents(documents: DataFrame, folder: str, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Checks every document of the manifest in `folder` against its present state in `documents`.

    Returns doc_id, the manifest's leaf, subroot (of the source) and root, the proof, folded_root, which present hash and
    proof give, and verified, whether that is the root. A document that is gone has no folded_root; one that the manifest
    lacks has only its doc_id. Neither is verified. Rows that share an id are paired in the order of their hashes.
    """
    spark = documents.sparkSession
    now = _hashed(documents, fields, id_col, group_col).select("id", "copy", F.col("doc_id").alias("_now"), F.col("digest").alias("present"))
    leaves = spark.read.parquet(f"{folder}/leaves").join(now, ["id", "copy"], "full").checkpoint()

    top = spark.read.parquet(f"{folder}/top")
    last = top.where(F.col("level") == (top.agg(F.max("level")).first()[0] or 0))
    whole = last.select("tree", F.col("digest").alias("root"), F.expr("array()").cast("array<struct<left:string,right:string>>").alias("proof"))
    subroots = _steps(_lowest_runs(spark, f"{folder}/top", whole, "root"), "root").select("place", F.col("digest").alias("subroot"), "root", "proof")
    roots = spark.read.parquet(f"{folder}/trees").select("tree", "place").join(subroots, "place").drop("place")

    # The ids and present hashes join their run as columns, so proofs are made only after the last shuffle.
    rows = _runs(leaves.where("tree is not null"), F.struct("doc_id", "present")).select("tree", "place", F.struct(*_SLOTS).alias("row"))
    runs = _lowest_runs(spark, f"{folder}/runs", roots, "subroot", "root").join(rows, ["tree", "place"])
    proven = _steps(runs, "subroot", "root").select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "row.present")
    folded = F.aggregate("proof", F.col("present"), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
    checked = proven.withColumn("folded_root", folded).drop("present")
    added = leaves.where("tree is null").select(F.col("_now").alias("doc_id"))
    return checked.unionByName(added, allowMissingColumns=True).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
