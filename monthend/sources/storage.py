"""Atomically committed outputs on any Hadoop-compatible file system.

An output folder holds complete data folders ``data-<token>`` and a commit
log ``_commits/<sequence>.json``.  A data folder becomes visible only
when its commit record appears, and a record is one small file moved into
place in a single rename, so readers never see a partly written output.  A
sequence number is taken once: of two writers, the later one notices.  A run
that stops before committing leaves an unreferenced data folder that readers
ignore.  Nothing is ever deleted: superseded versions stay until an operator
removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class CommitConflict(RuntimeError):
    """Another writer committed first."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _publish(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Write ``text`` to a fresh temporary file, then rename it to ``folder/name``; False if taken."""
    fs, target = _hadoop(spark, f"{folder}/{name}")
    _, tmp = _hadoop(spark, f"{folder}/.tmp-{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # Unlike FileSystem.rename, this one never replaces an existing file.
    sc = spark.sparkContext
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
            return False
        raise
    return True


@dataclass(frozen=True)
class Commit:
    sequence: int
    token: str
    meta: dict

    def data_path(self, root: str) -> str:
        return f"{root}/data-{self.token}"


def _sequences(spark: SparkSession, root: str) -> list[int]:
    names = list_names(spark, f"{root}/{COMMITS}")
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and not name.startswith("."))


def _read_commit(spark: SparkSession, root: str, sequence: int) -> Commit:
    meta = json.loads(read_text(spark, f"{root}/{COMMITS}/{sequence:010d}.json"))
    return Commit(sequence, meta["token"], meta)


def commits(spark: SparkSession, root: str) -> list[Commit]:
    return [_read_commit(spark, root, n) for n in _sequences(spark, root)]


def latest_commit(spark: SparkSession, root: str) -> Commit | None:
    found = _sequences(spark, root)
    return _read_commit(spark, root, found[-1]) if found else None


def side_by_side(task: Callable, items: Iterable) -> list:
    """``task`` of every item, for many small steps that mostly wait for the file system."""
    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(task, items))


def new_token() -> str:
    return uuid.uuid4().hex


def commit(spark: SparkSession, root: str, token: str, meta: dict, after: int | None = None) -> Commit:
    """Make ``data-<token>`` the current version of ``root``.

    With ``after``, only if the commit of that sequence number (0: none) is still the latest; else CommitConflict.
    """
    while True:
        seq = (max(_sequences(spark, root), default=0) if after is None else after) + 1
        if _publish(spark, f"{root}/{COMMITS}", f"{seq:010d}.json", json.dumps({**meta, "token": token})):
            return Commit(seq, token, meta)
        if after is not None:
            raise CommitConflict(f"{root}: commit {seq} exists already")


def write_committed(df: DataFrame, root: str, meta: dict | None = None, fmt: str = "parquet",
                    options: dict | None = None, partition_by: list[str] | None = None) -> Commit:
    """Write ``df`` as a new version of ``root`` and commit it; returns the commit."""
    spark = df.sparkSession
    token = new_token()
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root}/data-{token}")
    return commit(spark, root, token, meta or {})


def commit_folder(spark: SparkSession, folder: str, root: str, meta: dict | None = None) -> Commit:
    """Move ``folder``, which the caller has just written, into ``root`` as its new version and commit it.

    One job can so write many outputs at once, each of which is then committed on its own.
    """
    token = new_token()
    fs, source = _hadoop(spark, folder)
    _, target = _hadoop(spark, f"{root}/data-{token}")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"{folder} could not be moved to {root}")
    return commit(spark, root, token, meta or {})


def read_committed(spark: SparkSession, root: str, fmt: str = "parquet", schema=None,
                   options: dict | None = None) -> DataFrame | None:
    """The current version of ``root``, or None when nothing was committed."""
    last = latest_commit(spark, root)
    if last is None:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(last.data_path(root))
