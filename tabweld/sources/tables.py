"""Readers for the service's tables and session helpers shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabweld.session import ship_package

TABLES = (
    "extract_files",
    "dictionaries",
    "dictionary_terms",
    "queue_jobs",
    "run_logs",
    "load_requests",
    "dictionary_searches",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def extract_files(spark: SparkSession, base_dir: str, with_content: bool = True) -> DataFrame:
    """Uploaded files; leave out ``content`` when only names and metadata are needed."""
    df = read_table(spark, base_dir, "extract_files")
    return df if with_content else df.drop("content")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it.  Where the setting is
    missing, a folder on the session's default file system takes its place.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/checkpoints/{sc.applicationId}")
        root = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(spark: SparkSession, df: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from there.

    Used for the small, much-reused intermediate tables of a run (block
    catalogue, header mapping, column plans).  It cuts the lineage, so
    query plans stay short and a lost executor resumes from the saved table
    instead of re-parsing files; the saved files also give the planner real
    sizes for its broadcast decisions.  One job computes and writes.
    """
    path = scratch_dir(spark, "table")
    df.write.parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


def remove_made(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this process created below the checkpoint root (and nothing else)."""
    root = checkpoint_root(spark)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while paths:
        path = paths.pop()
        if not path.startswith(root + "/"):
            continue
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
