"""A table keyed by batch holding the state of its newest request, merged increment by increment.

Without a transactional table format, a merge writes a new *version*:

* ``status/version=N``  one row per batch (job_id, state, formato, enqueued_at
  of its newest request, n_requests), fully rewritten by each merge,
* ``seen/version=N``    the request ids first seen by merge N (append-only).

A version counts once its ``status`` folder is complete; a merge that died
half-way is simply redone over the last complete version.  Merging rows
that were merged before changes nothing: they are recognised by ``job_id``
and neither win (their key is not larger) nor count again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS_COLUMNS = ("batch_id", "job_id", "state", "formato", "enqueued_at", "n_requests")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        match = re.fullmatch(r"version=(\d+)", status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(match.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, table_dir: str) -> int:
    versions = _versions(spark, f"{table_dir}/status")
    return versions[-1] if versions else 0


def read_status(spark: SparkSession, table_dir: str) -> DataFrame:
    version = current_version(spark, table_dir)
    if version == 0:
        raise FileNotFoundError(f"no merged version below {table_dir}")
    return spark.read.parquet(f"{table_dir}/status/version={version:012d}")


def merge_requests(spark: SparkSession, increment: DataFrame, table_dir: str) -> int:
    """Merge request rows (queue_jobs columns) into the table; returns the new version."""
    version = current_version(spark, table_dir)
    new_version = version + 1
    rows = increment.select(
        "job_id", "batch_id", "state", F.lower("formato").alias("formato"), "enqueued_at"
    ).dropDuplicates(["job_id"])
    if version:
        seen = spark.read.parquet(f"{table_dir}/seen").filter(F.col("version") <= version).select("job_id")
        previous = spark.read.parquet(f"{table_dir}/status/version={version:012d}")
    else:
        seen = None
        previous = None
    fresh = rows if seen is None else rows.join(seen, "job_id", "left_anti")
    fresh_counts = fresh.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_new"))
    candidates = fresh.select("batch_id", "job_id", "state", "formato", "enqueued_at")
    if previous is not None:
        candidates = candidates.unionByName(previous.select("batch_id", "job_id", "state", "formato", "enqueued_at"))
    # Newest per batch by (enqueued_at, job_id): a grouped max, combined map-side.
    winners = candidates.groupBy("batch_id").agg(
        F.max_by(F.struct("job_id", "state", "formato", "enqueued_at"), F.struct("enqueued_at", "job_id")).alias("_w")
    ).select("batch_id", "_w.*")
    counts = fresh_counts if previous is None else (
        previous.select("batch_id", F.col("n_requests").alias("_old"))
        .join(fresh_counts, "batch_id", "full_outer")
        .select("batch_id", (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("_new"))
    )
    status = winners.join(counts, "batch_id").select(
        "batch_id", "job_id", "state", "formato", "enqueued_at", F.col("_new").cast("bigint").alias("n_requests")
    )
    fresh.select("job_id", "batch_id").write.mode("overwrite").parquet(f"{table_dir}/seen/version={new_version:012d}")
    status.write.mode("overwrite").parquet(f"{table_dir}/status/version={new_version:012d}")
    return new_version
