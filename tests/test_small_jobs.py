"""Jobs over small tables built in the test, checked against hand-computed answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from tabweld.operators import dictionary as D
from tabweld.operators import loadtest as L
from tabweld.operators import queue as Q
from tabweld.operators.admission import batch_admit

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def _files(spark, rows):
    cols = "file_id long, batch_id long, file_name string, uploaded_at timestamp, upload_pos int, " \
           "modified_at timestamp, size_bytes long, selected boolean, content binary"
    return spark.createDataFrame(rows, cols)


def test_batch_admit_rules(spark):
    rows = [
        (1, 10, "a.csv", T0, 0, T0, 5, True, b"x"),
        (2, 10, "a.csv", T0, 1, T0, 5, True, b"x"),  # same name, later position
        (3, 10, "a.zip", T0, 2, T0, 5, True, b"x"),  # copy of a kept csv
        (4, 10, "b.CSV", T0, 3, T0, 5, True, b"x"),  # extension is case-sensitive
        (5, 11, "c.zip", T0, 0, T0, 5, True, b"x"),
        (6, 11, "d.csv", T0, 1, T0, 5, False, b"x"),  # deselected csv does not block the zip
    ]
    got = {r.file_id: r.reason for r in batch_admit(_files(spark, rows)).collect()}
    assert got == {1: None, 2: "duplicate_name", 3: "zip_with_csv", 4: "extension", 5: None, 6: "not_selected"}


def test_dictionary_search_scores(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("rm atenciones a01", "rm atenciones a01"), ("rm atenciones a01", "rm aten"),
         ("rm atenciones a01", "atenciones"), ("rm atenciones a01", "a01 rm"),
         ("rm atenciones a01", "a01 zz"), ("rm atenciones a01", "rtnc"),
         ("rm atenciones a01", ""), ("rm atenciones a01", "zzz")],
        "n string, q string",
    )
    got = [r.s for r in df.select(D.search_score(F.col("q"), F.col("n")).alias("s")).collect()]
    # exact, prefix, substring at 3, all words (a01 at 14, rm at 0), some words, subsequence, empty, none
    assert got == [1200, 990, 877, 600 + (140 - 14) + 140, 320 + 126, 220 - 11, 1, 0]


def test_index_percentiles(spark):
    rows = [(1, 1, u, T0, ms, 200, True, None, None, None) for u, ms in enumerate(range(1, 11), 1)]
    rows += [(1, 2, 1, T0, 7, 500, False, None, None, "x")]
    rows += [(1, 1, 1, T0, 1, 200, True, None, None, None)]  # repeated delivery
    df = spark.createDataFrame(
        rows,
        "test_id long, concurrency int, user_no int, started_at timestamp, ms long, status int, ok boolean, "
        "filas long, columnas int, detail string",
    )
    got = {r.concurrency: r for r in L.load_test_summary(df).collect()}
    assert (got[1].p50, got[1].p95, got[1].max_ms, got[1].ok_n) == (6, 10, 10, 10)
    assert (got[2].p50, got[2].success_pct, got[2].first_failures) == (7, 0.0, [1])


def test_queue_wait_and_peak(spark):
    rows = [
        (1, 5, T0, T0 + dt.timedelta(milliseconds=1500), T0 + dt.timedelta(seconds=10), "csv"),
        (2, 5, T0, T0 - dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=5), "xlsx"),  # clock skew
        (3, 6, T0, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20), "CSV"),  # starts as 1 ends
        (4, 6, T0, None, None, "csv"),
    ]
    jobs = spark.createDataFrame(rows, "job_id long, batch_id long, enqueued_at timestamp, processed_on timestamp, "
                                       "finished_on timestamp, formato string")
    waits = {r.job_id: r.wait_ms for r in Q.queue_wait(jobs).collect()}
    assert waits == {1: 1500, 2: 0, 3: 10000}
    peaks = {(r.fmt): r.peak for r in Q.queue_concurrency_peak(jobs).collect()}
    assert peaks == {"csv": 1, "xlsx": 1, "all": 2}


def test_rank_within_spreads_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # One key holds most rows; a few keys hold one or two (made-up rows for the test).
    rows = [(1, i, i % 7) for i in range(500)] + [(2, 1, 0), (3, 5, 1), (3, 6, 1)]
    df = spark.createDataFrame(rows, "k long, id long, t long")
    got = Q.rank_within(df, "k", [F.col("t").desc(), F.col("id").desc()], partitions=16)
    want = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("id").desc()))
    )
    assert sorted(map(tuple, got.select("k", "id", "rank").collect())) == sorted(
        map(tuple, want.select("k", "id", "rank").collect())
    )


def test_dates_are_utc_whatever_the_session_zone(spark, data_dir):
    from tabweld.plans import jobs

    base = f"{data_dir}/sf0.1"
    wanted = {name: sorted(map(tuple, fn(spark, base).collect()))
              for name, fn in (("peak", jobs.queue_concurrency_peak), ("trend", jobs.metadata_drift_trend))}
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        got = {name: sorted(map(tuple, fn(spark, base).collect()))
               for name, fn in (("peak", jobs.queue_concurrency_peak), ("trend", jobs.metadata_drift_trend))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == wanted


def test_remove_made_only_touches_its_own_folders(spark):
    import os
    import tempfile

    from tabweld.sources.tables import materialize, remove_made

    made: list[str] = []
    materialize(spark, spark.range(3), made)
    outside = tempfile.mkdtemp(prefix="tw-keep-")
    paths = list(made) + [outside]
    remove_made(spark, paths)
    assert not os.path.exists(made[0].replace("file:", ""))
    assert os.path.isdir(outside)


def test_percentiles_of_large_groups(spark):
    """One group holds most rows, one repeats a single value, one has no key and negative values."""
    rng = random.Random(5)
    groups = {"a": [int(rng.lognormvariate(7, 2)) for _ in range(6000)], "b": [4096] * 500, None: [rng.randrange(-5000, 5000) for _ in range(301)], "c": [3], "d": []}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("d", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    percents = {"p0": 0.0, "p50": 50.0, "p95": 95.0, "p100": 100.0}
    got = {r.g: tuple(r)[1:] for r in L.index_percentiles(df, ["g"], "v", percents).collect()}
    wanted = {g: tuple(sorted(v)[min(math.floor(p / 100 * len(v)), len(v) - 1)] for p in percents.values()) for g, v in groups.items() if v}
    assert got == wanted
