"""Session settings and shared storage locations.

Jobs that write (exports, lake tables, stream sinks, lineage cuts) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution (runtime broadcast of
# small join sides, partition coalescing, skew-join splitting) and map-side
# combining stay on; a zoneless session time zone keeps month bounds exact.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str = "local[*]", app_name: str = "monthend", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder, which is also set
    as its checkpoint folder.  A cluster session without it is an error: a
    folder on one machine is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="monthend-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """The folder in which the stream or merge ``name`` keeps what it has.

    Under the folder that ``spark.monthend.output`` names it is the same on every run, which goes on from there.
    Without that setting each run starts anew in its own folder.
    """
    output = spark.conf.get("spark.monthend.output", None)
    if output:
        return f"{output.rstrip('/')}/{name}"
    return f"{shared_dir(spark)}/monthend/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of the outputs ``name`` made from the tables in ``tables_dir``: a rerun finds and replaces them.

    It lies under ``spark.monthend.output`` if that is set, else under the shared folder, apart for each ``tables_dir``.
    """
    output = spark.conf.get("spark.monthend.output", None)
    if output:
        return f"{output.rstrip('/')}/{name}"
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/monthend/outputs/{source}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, and return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/monthend/checkpoints")
    return sc.getCheckpointDir()
