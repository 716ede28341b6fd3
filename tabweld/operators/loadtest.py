"""Load-test statistics per test and concurrency level.

Percentiles follow the index rule of the load script: sort the n
latencies and take element ``floor(p/100 * n)`` (0-based), capped at
``n - 1``; 0 when there are none.  They are exact for groups of any size:
latencies are counted by value, the counts show which range of values holds the
wanted element, and only that range is looked at value by value.  Across all
tests, percentiles can also be estimated with ``percentile_approx``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000
RANGE = 1024  # values in one range of the first, coarse count
FIRST_FAILURES = 4


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null being equal to null, and keep the keys once."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(other, same, how).drop(*[f"_{k}" for k in keys])


def index_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, float]) -> DataFrame:
    """Exact percentiles of the whole numbers ``value`` per ``keys``, by the index rule.

    ``percents`` names a result column for each percentile.  No group is sorted
    or gathered: a task sees the counts of a group's ranges, then those of
    the values in one range.  Null values don't count; groups without values
    are left out.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    counted = counted.withColumn("range", F.floor(F.col(value) / RANGE))
    ranges = counted.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    ranges = ranges.withColumn("before", F.sum("n").over(group.orderBy("range")) - F.col("n")).withColumn("total", F.sum("n").over(group))
    wanted = F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.least(F.floor(F.lit(p / 100) * F.col("total")), F.col("total") - 1).alias("index"))
        for name, p in percents.items()
    ]))
    places = ranges.select("*", wanted).where("index >= before and index < before + n")
    places = places.select(*keys, "range", "name", (F.col("index") - F.col("before")).alias("index"))
    reached = F.sum("n").over(Window.partitionBy(*keys, "name").orderBy(value))
    found = _join(counted, places, [*keys, "range"]).withColumn("reached", reached).where("reached > index")
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])


def load_test_summary(requests: DataFrame) -> DataFrame:
    keys = ["test_id", "concurrency"]
    rows = requests.distinct()
    summary = rows.groupBy(*keys).agg(
        F.count_if(F.col("ok")).alias("ok_n"),
        F.count_if(~F.col("ok")).alias("fail_n"),
        F.max("ms").alias("max_ms"),
        F.min("started_at").alias("started"),
    )
    failed = rows.where(~F.col("ok") & F.col("user_no").isNotNull())
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("user_no"))
    first = failed.select(*keys, "user_no", place.alias("place")).where(F.col("place") <= FIRST_FAILURES)
    first = first.groupBy(*keys).agg(F.array_sort(F.collect_list("user_no")).alias("first_failures"))
    percentiles = index_percentiles(rows, keys, "ms", {"p50": 50, "p95": 95})
    summary = _join(_join(summary, percentiles, keys, "left"), first, keys, "left")
    total = F.col("ok_n") + F.col("fail_n")
    return summary.select(
        *keys, "ok_n", "fail_n",
        F.when(total > 0, F.round(F.lit(100.0) * F.col("ok_n") / total, 1)).alias("success_pct"),
        F.coalesce("p50", F.lit(0)).cast("bigint").alias("p50"),
        F.coalesce("p95", F.lit(0)).cast("bigint").alias("p95"),
        F.col("max_ms").cast("bigint").alias("max_ms"),
        F.coalesce("first_failures", F.array()).cast("array<int>").alias("first_failures"),
        "started",
    )


def latency_percentiles_approx(requests: DataFrame) -> DataFrame:
    rows = requests.distinct()
    est = F.percentile_approx("ms", [0.5, 0.95, 0.99], APPROX_ACCURACY)
    return rows.groupBy("concurrency").agg(F.count(F.lit(1)).alias("n"), est.alias("_p")).select(
        "concurrency", "n",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p95"),
        F.col("_p")[2].cast("bigint").alias("p99"),
    )


# Reference SQL (DuckDB) for the per-test, per-level load summary with index percentiles.
LOAD_TEST_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_requests),
g AS (
  SELECT test_id, concurrency,
         count(*) FILTER (WHERE ok) AS ok_n,
         count(*) FILTER (WHERE NOT ok) AS fail_n,
         list_sort(list(ms)) AS s,
         max(ms) AS max_ms,
         coalesce(list_sort(list(user_no) FILTER (WHERE NOT ok)), []) AS fails,
         min(started_at) AS started
  FROM d GROUP BY test_id, concurrency
)
SELECT test_id, concurrency, ok_n, fail_n,
       round(100.0 * ok_n / (ok_n + fail_n), 1) AS success_pct,
       s[CAST(least(floor(0.5 * len(s)), len(s) - 1) AS BIGINT) + 1] AS p50,
       s[CAST(least(floor(0.95 * len(s)), len(s) - 1) AS BIGINT) + 1] AS p95,
       max_ms, fails[1:4] AS first_failures, started
FROM g
"""
