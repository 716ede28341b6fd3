"""Files that a run writes, read back cell by cell, and what a second run leaves of them."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabweld.operators import run_reports as R
from tabweld.plans import run as plan
from tabweld.plans.run import ConsolidationRun

FILES = (
    "batch_id long, file_id long, file_name string, uploaded_at timestamp, upload_pos int, "
    "modified_at timestamp, size_bytes long, selected boolean, content binary"
)
WHEN = datetime(2025, 3, 4, 5, 6, 7)


def files_table(spark, files: dict[tuple[int, str], bytes]):
    rows = [(b, i, n, WHEN, i, WHEN, len(c), True, c) for i, ((b, n), c) in enumerate(files.items())]
    return spark.createDataFrame(rows, FILES)


def catalogue(spark, extras: bool = True, fill: bool = True):
    """A made-up dictionary with two core columns, and the one without rules."""
    dictionaries = spark.createDataFrame(
        [("Prueba", "rm", "prueba", "", True, 0.5, extras, fill), ("default", "rm", "default", "", True, 0.0, True, True)],
        "nombre string, tipo string, dict_id string, descripcion string, implemented boolean, "
        "min_required_match double, allow_extra_columns boolean, create_missing_columns boolean",
    )
    terms = [("prueba", k, i, t, None) for k in ("core", "order") for i, t in enumerate(["Codigo", "Fecha"])]
    return dictionaries, spark.createDataFrame(terms, "dict_id string, kind string, pos int, term string, target string")


def run_of(spark, files, dict_id="default", **flags) -> ConsolidationRun:
    table = files_table(spark, files)
    chosen = table.select("batch_id").distinct().withColumn("dict_id", F.lit(dict_id))
    return ConsolidationRun(spark, table, *catalogue(spark, **flags), batch_dict=chosen)


def csv_cells(folder: str) -> list[list[str]]:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    data = b"".join(open(f"{folder}/{f}", "rb").read() for f in parts)
    assert data.startswith(b"\xef\xbb\xbf") and data.count(b"\xef\xbb\xbf") == 1
    return list(csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""), delimiter=";"))


def test_a_large_batch_is_parsed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(plan, "TASK_BYTES", 100)
    files = {(7, f"{i}.csv"): b"A;A.1;B\n" + b";x;1\n" * 10 for i in range(40)} | {(8, f"{i}.csv"): b"A\n1\n" for i in range(9)}
    run = run_of(spark, files)
    run.files = run.files.coalesce(1)
    tasks = run.dealt.select("batch_id", F.spark_partition_id().alias("task")).distinct().groupBy("batch_id").count()
    found = {r["batch_id"]: r["count"] for r in tasks.collect()}
    assert found[7] > 4 and found[8] == 1
    values = run.long().where("batch_id = 7").groupBy("column_name", "value").count().collect()
    assert sorted(map(tuple, values)) == [("A", "x", 400), ("B", "1", 400)]


@pytest.mark.parametrize("extras, fill", [(True, True), (False, True), (True, False), (False, False)])
def test_dictionary_flags(spark, extras, fill):
    run = run_of(spark, {(1, "a.csv"): b"Codigo;Otra;Mas\n1;2;3\n"}, "prueba", extras=extras, fill=fill)
    wanted = {"Codigo": "1"} | ({"Otra": "2", "Mas": "3"} if extras else {}) | ({"Fecha": ""} if fill else {})
    assert {r.column_name: r.value for r in run.long().collect()} == wanted
    meta = R.run_metadata(run).first()
    assert (meta.columnas, meta.columnas_sacadas, meta.columnas_extras) == (len(wanted) + 1, 0 if extras else 2, 2)


def test_corrections_and_equal_contents(spark):
    files = {(1, "a.csv"): b"Prevision;B\n1;2\n", (2, "b.csv"): b"Prevision;B\n1;2\n", (3, "c.csv"): b"Prevision;B\n1;3\n"}
    run = run_of(spark, files)
    renamed = {(r.batch_id, r.position): r.column_name for r in R.apply_column_corrections(run, {"B": "Bee", "Z": "Y"}).collect()}
    assert renamed == {(b, i): c for b in (1, 2, 3) for i, c in enumerate(["_archivo_origen", "Prevision", "Bee"])}
    equal = sorted(tuple(r) for r in R.duplicate_file_content(run).collect())
    assert equal == [(1, "a.csv", 2, 1, "a.csv"), (2, "b.csv", 2, 1, "a.csv")]
