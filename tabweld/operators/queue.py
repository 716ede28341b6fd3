"""Job-queue analytics: waits, limits, concurrency peaks, history and latest state.

Requests (``queue_jobs``) are enqueued, picked up (``processed_on``) and
finished (``finished_on``).  The service limits are 300 s of run time,
15 minutes of waiting, and 8 concurrent runs in total, 8 CSV and 4 workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweld.functions.dates import utc_date
from tabweld.sources.tables import materialize

RUN_LIMIT_S = 300.0
WAIT_LIMIT_S = 900.0
# Concurrency limits per output format ('all' = any format).
SPAN_SECONDS = 600
CONCURRENCY_LIMITS = {"csv": 8, "xlsx": 4, "all": 8}


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def wait_ms(processed_on: Column, enqueued_at: Column) -> Column:
    """Whole milliseconds waited, truncated; clock skew never gives a negative wait."""
    micros = _micros_between(processed_on, enqueued_at)
    return F.greatest(F.lit(0).cast("long"), (micros / 1000).cast("long"))


def queue_wait(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("processed_on").isNotNull()).select(
        "job_id", wait_ms(F.col("processed_on"), F.col("enqueued_at")).cast("bigint").alias("wait_ms")
    )


def queue_timeouts(jobs: DataFrame) -> DataFrame:
    start = F.coalesce("processed_on", "enqueued_at")
    run_s = F.when(F.col("finished_on").isNotNull(), _micros_between(F.col("finished_on"), start) / 1e6)
    wait_s = F.when(
        F.col("processed_on").isNotNull(),
        F.greatest(F.lit(0.0), _micros_between(F.col("processed_on"), F.col("enqueued_at")) / 1e6),
    )
    return (
        jobs.select("job_id", run_s.alias("run_s"), wait_s.alias("wait_s"))
        .withColumn("run_limit", F.coalesce(F.col("run_s") > RUN_LIMIT_S, F.lit(False)))
        .withColumn("wait_limit", F.coalesce(F.col("wait_s") > WAIT_LIMIT_S, F.lit(False)))
        .filter(F.col("run_limit") | F.col("wait_limit"))
    )


def queue_concurrency_peak(jobs: DataFrame) -> DataFrame:
    """Peak simultaneous runs per UTC day (of run start) and format, against the limits.

    A sweep over start (+1) and end (-1) events; those of one instant count
    together because runs occupy ``[processed_on, finished_on)``.  Each short span
    of time is swept by itself.  Its peak then adds to what the spans before it left
    running, so no task sees all requests of a day.
    """
    runs = jobs.filter(
        F.col("processed_on").isNotNull()
        & F.col("finished_on").isNotNull()
        & (F.col("finished_on") > F.col("processed_on"))
    ).select(
        utc_date(F.col("processed_on")).alias("day"),
        F.lower("formato").alias("fmt"),
        "processed_on",
        "finished_on",
    )
    runs = runs.unionByName(runs.withColumn("fmt", F.lit("all")))
    events = runs.select(
        "day", "fmt",
        F.explode(
            F.array(
                F.struct(F.col("processed_on").alias("t"), F.lit(1).alias("delta")),
                F.struct(F.col("finished_on").alias("t"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("day", "fmt", "e.t", "e.delta")
    instants = events.groupBy("day", "fmt", "t").agg(F.sum("delta").alias("delta"))
    instants = instants.withColumn("span", F.floor(F.unix_seconds("t") / SPAN_SECONDS))
    inside = F.sum("delta").over(Window.partitionBy("day", "fmt", "span").orderBy("t"))
    spans = instants.withColumn("running", inside).groupBy("day", "fmt", "span").agg(
        F.sum("delta").alias("change"), F.max("running").alias("top")
    )
    before = F.sum("change").over(Window.partitionBy("day", "fmt").orderBy("span")) - F.col("change")
    peaks = (
        spans.withColumn("running", before + F.col("top"))
        .groupBy("day", "fmt")
        .agg(F.max("running").cast("int").alias("peak"))
    )
    limits = F.array(*[F.struct(F.lit(k).alias("fmt"), F.lit(v).alias("limit")) for k, v in CONCURRENCY_LIMITS.items()])
    days = runs.select("day").distinct().select("day", F.inline(limits))
    return (
        days.join(peaks, ["day", "fmt"], "left")
        .select(
            "day", "fmt",
            F.coalesce("peak", F.lit(0)).cast("int").alias("peak"),
            (F.coalesce("peak", F.lit(0)) > F.col("limit")).alias("over"),
        )
    )


def rank_within(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ...) within each ``key`` by ``order``, without a window per key.

    Rows are range-partitioned on (key, order), so one key with a large
    share of all rows spreads over many partitions.  Each partition numbers
    its rows in sorted order; a small table of row counts per (key,
    partition) gives each partition's offset within its key.  ``order``
    must make rows unique within a key.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sort_cols = [F.col(key), *order]
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Range boundaries come from a sample, so both uses below must see the same run of it.
    numbered = materialize(df.sparkSession, numbered)
    pieces = numbered.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        numbered.join(offsets.select(key, "_part", "_offset", "_first"), [key, "_part"])
        .withColumn("rank", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_row", "_offset", "_first")
    )


def run_history(jobs: DataFrame) -> DataFrame:
    """Requests of each batch newest first (ties: larger job_id first), flagging the latest.

    A batch requested very often is ranked across many tasks (see
    :func:`rank_within`), not sorted in one.
    """
    ranked = rank_within(
        jobs.select("job_id", "batch_id", "enqueued_at"),
        "batch_id",
        [F.col("enqueued_at").desc(), F.col("job_id").desc()],
    )
    return ranked.select("job_id", "batch_id", F.col("rank").alias("seq"), (F.col("rank") == 1).alias("latest"))


# Reference SQL (DuckDB) for whole milliseconds waited per picked-up request.
QUEUE_WAIT_SQL = """
SELECT job_id, greatest(0, (epoch_us(processed_on) - epoch_us(enqueued_at)) // 1000) AS wait_ms
FROM queue_jobs WHERE processed_on IS NOT NULL
"""

# Reference SQL (DuckDB) for requests over the run or wait limit.
QUEUE_TIMEOUTS_SQL = """
SELECT job_id, run_s, wait_s, coalesce(run_s > 300, false) AS run_limit, coalesce(wait_s > 900, false) AS wait_limit
FROM (
  SELECT job_id,
         CASE WHEN finished_on IS NOT NULL
              THEN (epoch_us(finished_on) - epoch_us(coalesce(processed_on, enqueued_at))) / 1e6 END AS run_s,
         CASE WHEN processed_on IS NOT NULL
              THEN greatest(0.0, (epoch_us(processed_on) - epoch_us(enqueued_at)) / 1e6) END AS wait_s
  FROM queue_jobs
) WHERE coalesce(run_s > 300, false) OR coalesce(wait_s > 900, false)
"""

# Reference SQL (DuckDB) for each batch's requests numbered newest first.
RUN_HISTORY_SQL = """
SELECT job_id, batch_id, seq, seq = 1 AS latest FROM (
  SELECT job_id, batch_id,
         CAST(row_number() OVER (PARTITION BY batch_id ORDER BY enqueued_at DESC, job_id DESC) AS INTEGER) AS seq
  FROM queue_jobs)
"""

# Reference SQL (DuckDB) for peak simultaneous runs per start day and format.
QUEUE_CONCURRENCY_PEAK_SQL = """
WITH runs AS (
  SELECT CAST(processed_on AS DATE) AS day, lower(formato) AS fmt, processed_on, finished_on
  FROM queue_jobs
  WHERE processed_on IS NOT NULL AND finished_on IS NOT NULL AND finished_on > processed_on
), tagged AS (
  SELECT day, fmt, processed_on, finished_on FROM runs
  UNION ALL SELECT day, 'all', processed_on, finished_on FROM runs
), events AS (
  SELECT day, fmt, processed_on AS t, 1 AS delta FROM tagged
  UNION ALL SELECT day, fmt, finished_on AS t, -1 AS delta FROM tagged
), sweep AS (
  SELECT day, fmt, sum(delta) OVER (PARTITION BY day, fmt ORDER BY t, delta
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM events
), peaks AS (SELECT day, fmt, max(running) AS peak FROM sweep GROUP BY day, fmt),
limits AS (SELECT * FROM (VALUES ('csv', 8), ('xlsx', 4), ('all', 8)) AS l(fmt, lim)),
days AS (SELECT DISTINCT day FROM runs)
SELECT d.day, l.fmt, CAST(coalesce(p.peak, 0) AS INTEGER) AS peak, coalesce(p.peak, 0) > l.lim AS over
FROM days d CROSS JOIN limits l LEFT JOIN peaks p ON p.day = d.day AND p.fmt = l.fmt
"""
