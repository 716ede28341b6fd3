"""Consolidate one folder of extracts, as the command-line run does.

    consolidate_folder(spark, "/landing/batch-17", dictionaries, terms, "/out/batch-17")

reads the folder (see :mod:`tabweld.sources.folder`), picks the dictionary
from the file names (or takes ``dict_id``), consolidates, writes the wide
tables, reports and metadata below ``out_dir``, removes the run's own
intermediate tables and returns the written metadata record.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweld.operators import consolidate as C
from tabweld.plans.run import ConsolidationRun
from tabweld.sources import pieces
from tabweld.sources.folder import read_extract_folder
from tabweld.sources.sinks import write_run


class FolderRun(ConsolidationRun):
    """A run over files in a folder, which are read piece by piece where they lie."""

    @cached_property
    def planned(self) -> DataFrame:
        return self.keep(pieces.plan(self.admitted))

    @cached_property
    def blocks(self) -> DataFrame:
        return pieces.catalogue(self.planned)

    @cached_property
    def records(self) -> DataFrame:
        return pieces.records(self.planned)

    def first_records(self, n: int) -> DataFrame:
        return C.wide_records(pieces.records(self.planned, first=n), self.plans)


def consolidate_folder(
    spark: SparkSession, input_dir: str, dictionaries: DataFrame, terms: DataFrame, out_dir: str,
    dict_id: str | None = None, sep: str | None = None, batch_id: int = 0,
) -> DataFrame:
    files = read_extract_folder(spark, input_dir, batch_id=batch_id)
    if sep:
        files = files.withColumn("sep_override", F.lit(sep))
    override = None
    if dict_id:
        override = spark.createDataFrame([(batch_id, dict_id)], "batch_id bigint, dict_id string")
    run = FolderRun(spark, files, dictionaries, terms, batch_dict=override)
    write_run(run, out_dir)
    run.release()
    return spark.read.parquet(f"{out_dir}/metadata")
