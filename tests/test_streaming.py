"""Streams and merges fed in increments, restarted between them, equal their batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabweld.operators import queue as Q
from tabweld.plans import status_table
from tabweld.plans.run import ConsolidationRun
from tabweld.sources.tables import read_table
from tabweld.streaming import streams


def _land_in_parts(spark, table, order_col, parts):
    """Split a table into ``parts`` slices by rank of ``order_col`` (test input)."""
    ranked = table.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.filter(F.col("_slice") == i + 1).drop("_slice") for i in range(parts)]


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_queue_wait_stream_matches_batch(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    jobs = read_table(spark, base, "queue_jobs")
    root = tempfile.mkdtemp(prefix="tw-stream-")
    for part in _land_in_parts(spark, jobs, "processed_on", 3):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        streams.queue_wait_windows(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out").awaitTermination()
    got = streams.read_latest(spark, f"{root}/out")
    want = (
        Q.queue_wait(jobs).join(jobs.select("job_id", "enqueued_at"), "job_id")
        .groupBy(F.window("enqueued_at", "10 minutes").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("wait_ms").alias("avg_wait_ms"),
             F.max("wait_ms").alias("max_wait_ms"))
    )
    cols = ["window_start", "n", "avg_wait_ms", "max_wait_ms"]
    assert _collect(got, cols) == _collect(want, cols)


def test_landing_consolidation_matches_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    files = read_table(spark, base, "extract_files")
    dictionaries = read_table(spark, base, "dictionaries")
    terms = read_table(spark, base, "dictionary_terms")
    root = tempfile.mkdtemp(prefix="tw-landing-")
    for part in _land_in_parts(spark, files, "uploaded_at", 3):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        streams.consolidate_landing(
            spark, f"{root}/landing", dictionaries, terms, f"{root}/ckpt", f"{root}/out", files.schema
        ).awaitTermination()
    got = streams.read_consolidated(spark, f"{root}/out")
    want = ConsolidationRun(spark, files, dictionaries, terms).long()
    cols = ["batch_id", "_archivo_origen", "record_no", "column_name", "value"]
    assert _collect(got, cols) == _collect(want, cols)


def test_status_merge_is_order_free_and_idempotent(spark, data_dir):
    jobs = read_table(spark, f"{data_dir}/sf0.1", "queue_jobs")
    parts = _land_in_parts(spark, jobs, "job_id", 3)
    root = tempfile.mkdtemp(prefix="tw-status-")
    for part in [parts[1], parts[2], parts[0], parts[2]]:
        status_table.merge_requests(spark, part, root)
    got = status_table.read_status(spark, root)
    rows = jobs.select("batch_id", "job_id", "state", F.lower("formato").alias("formato"), "enqueued_at").collect()
    want = {}
    counts = {}
    for r in rows:
        counts[r.batch_id] = counts.get(r.batch_id, 0) + 1
        best = want.get(r.batch_id)
        if best is None or (r.enqueued_at, r.job_id) > (best.enqueued_at, best.job_id):
            want[r.batch_id] = r
    expected = sorted(
        (b, r.job_id, r.state, r.formato, r.enqueued_at, counts[b]) for b, r in want.items()
    )
    assert _collect(got, list(status_table.STATUS_COLUMNS)) == expected
