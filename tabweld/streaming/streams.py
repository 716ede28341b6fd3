"""Structured Streaming jobs over landing folders of the service's tables.

Each job reads a folder of Parquet files as a stream, keeps its progress
in a checkpoint folder, and publishes its result table below an output
folder.  Running a job again with the same checkpoint resumes where it
stopped: files already processed are not read again, so nothing is counted
twice, and results of an interrupted micro-batch are rewritten on replay.

* :func:`run_log_errors_by_hour`  error lines of run logs per UTC hour;
  repeated deliveries of a run count once however late they come.
* :func:`queue_wait_windows`      wait statistics per 10-minute window of
  enqueue time, late rows included.
* :func:`consolidate_landing`     consolidation of extract files as they
  land; every batch touched by a micro-batch is recomputed as a whole from
  all its files seen so far, and its output partitions are replaced.

Aggregated results are small (one row per hour or window) and are
published in complete mode, each micro-batch to its own version folder;
:func:`read_latest` reads the newest complete version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabweld.operators import run_reports as R
from tabweld.operators.mapping import LINEAGE
from tabweld.operators.queue import wait_ms
from tabweld.operators.runlog import tagged_messages
from tabweld.session import ship_package
from tabweld.sources import extracts
from tabweld.sources.sinks import replace_batches

DIVISIONS = 64  # parts of the landing history, by a hash of the batch

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("stderr", T.StringType()),
    ]
)

QUEUE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("formato", T.StringType()),
        T.StructField("tipo", T.StringType()),
        T.StructField("dict_tipo", T.StringType()),
        T.StructField("dict_nombre", T.StringType()),
        T.StructField("separador", T.StringType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("processed_on", T.TimestampType()),
        T.StructField("finished_on", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)


def _publish_versions(out_dir: str):
    def publish(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/version={epoch:012d}")

    return publish


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version published by an aggregating stream."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(conf)
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        match = re.fullmatch(r"version=(\d+)", name)
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(name)
    if not versions:
        raise FileNotFoundError(f"no complete version below {out_dir}")
    return spark.read.parquet(f"{out_dir}/{max(versions)}")


def _start(df: DataFrame, checkpoint: str, out_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_versions(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_log_errors_by_hour(
    spark: SparkSession, source: str, checkpoint: str, out_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the hourly error-count stream over run-log files in ``source``.

    Deduplication by ``run_id`` keeps one key per run in the state store
    (no watermark: a repeated delivery is ignored however late it arrives).
    """
    ship_package(spark)
    reader = spark.readStream.schema(RUN_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    logs = reader.parquet(source)
    runs = logs.dropDuplicates(["run_id"]).select(
        F.window("started_at", "1 hour").start.alias("hour"),
        F.size(tagged_messages(F.col("stderr"), "[ERROR]")).alias("n_errors"),
    )
    hourly = runs.groupBy("hour").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("n_errors") > 0).alias("runs_with_errors"),
        F.sum("n_errors").cast("bigint").alias("error_lines"),
    )
    return _start(hourly, checkpoint, out_dir, available_now)


def queue_wait_windows(
    spark: SparkSession, source: str, checkpoint: str, out_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the 10-minute queue-wait statistics stream over queue files in ``source``."""
    ship_package(spark)
    reader = spark.readStream.schema(QUEUE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jobs = reader.parquet(source).filter(F.col("processed_on").isNotNull())
    waits = jobs.select(
        F.window("enqueued_at", "10 minutes").start.alias("window_start"),
        wait_ms(F.col("processed_on"), F.col("enqueued_at")).alias("wait_ms"),
    )
    stats = waits.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("wait_ms").alias("avg_wait_ms"),
        F.max("wait_ms").cast("bigint").alias("max_wait_ms"),
    )
    return _start(stats, checkpoint, out_dir, available_now)


def consolidate_landing(
    spark: SparkSession, source: str, dictionaries: DataFrame, terms: DataFrame,
    checkpoint: str, out_dir: str, files_schema: T.StructType,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start continuous consolidation of extract files landing in ``source``.

    Each micro-batch (1) records its file rows under ``seen/`` and their
    parsed blocks under ``catalogue/``, keyed by epoch so that a replay rewrites
    the same folders, (2) takes every batch it touches, (3) recomputes those
    batches from all their files and blocks seen so far (files are parsed
    once for the catalogue; records of a touched batch are read again) and
    (4) replaces all that ``records/``, ``columns/`` (the names of the records' values)
    and ``metadata/`` hold of them.

    Both histories are divided by a hash of the batch, so a micro-batch reads
    only the divisions that it touches.  A file delivered twice counts once;
    that is decided on ids, without moving file contents.
    """
    from tabweld.plans.run import ConsolidationRun

    ship_package(spark)
    reader = spark.readStream.schema(files_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landing = reader.parquet(source)

    def process(increment: DataFrame, epoch: int) -> None:
        session = increment.sparkSession
        division = F.pmod(F.xxhash64("batch_id"), F.lit(DIVISIONS)).cast("int")

        def record(df: DataFrame, table: str) -> None:
            divided = df.withColumn("division", division)
            divided.write.mode("overwrite").partitionBy("division").parquet(f"{out_dir}/{table}/epoch={epoch:012d}")

        record(increment.withColumn("row_id", F.monotonically_increasing_id()), "seen")
        # A file's blocks never change once it has landed: parse each new file once for the
        # catalogue (extension is the only admission rule that needs no other file).
        name = F.col("file_name")
        landed = session.read.schema(files_schema).parquet(f"{out_dir}/seen/epoch={epoch:012d}")
        record(extracts.catalogue(session, landed.filter(name.endswith(".csv") | name.endswith(".zip"))), "catalogue")
        touched = landed.select("batch_id").distinct()
        divisions = [r[0] for r in touched.select(division).distinct().collect()]

        def history(table: str) -> DataFrame:
            rows = session.read.parquet(f"{out_dir}/{table}").where(F.col("division").isin(divisions))
            return rows.join(touched, "batch_id", "left_semi")

        seen = history("seen")
        first = seen.groupBy("file_id").agg(F.min(F.struct("epoch", "row_id")).alias("f")).select("file_id", "f.*")
        files = seen.join(first, ["file_id", "epoch", "row_id"], "left_semi").select(*files_schema.fieldNames())
        blocks = history("catalogue").drop("epoch", "division").dropDuplicates(["file_id", "origin"])
        run = ConsolidationRun(session, files, dictionaries, terms, catalogue=blocks)
        # Metadata and table both come from the saved records, so they are parsed once.
        records = run.saved_wide.select("batch_id", F.col("origin").alias(LINEAGE), "record_no", "values")
        replace_batches(records, f"{out_dir}/records", touched)
        replace_batches(run.value_columns().repartition("batch_id"), f"{out_dir}/columns", touched)
        replace_batches(R.run_metadata(run).repartition("batch_id"), f"{out_dir}/metadata", touched)
        run.release()

    writer = (
        landing.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_consolidated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The long-form table published by :func:`consolidate_landing`."""
    records, columns = spark.read.parquet(f"{out_dir}/records"), spark.read.parquet(f"{out_dir}/columns")
    cells = F.arrays_zip(F.col("columns").alias("column_name"), F.col("values").alias("value"))
    return records.join(columns, "batch_id").select(F.col("batch_id").cast("bigint"), LINEAGE, "record_no", F.inline(cells))
