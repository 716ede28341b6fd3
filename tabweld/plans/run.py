"""A consolidation run over many batches, built lazily from the service's tables.

``ConsolidationRun`` wires the steps together:

    extract_files ─ admit ─ open containers + sniff + parse (catalogue)
                  ─ dictionary per batch ─ header mapping per signature
                  ─ core gate ─ per-signature and per-batch column lists
                  ─ block plans ⋈ records ─ consolidated long / wide table

Each step is a DataFrame; nothing runs until a result is asked for, except
that a few small, much-reused intermediate tables (block catalogue, mapped
blocks, first-pass mapping, fuzzy matches, column lists) are saved to the
checkpoint folder when first needed: they hold Python steps that should not
run twice, and saving them keeps query plans short.  Data records are
produced once, by the final join with the per-block plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweld.operators import consolidate as C
from tabweld.operators import mapping as M
from tabweld.operators.admission import admit_files, admitted_files
from tabweld.operators.mapping import LINEAGE
from tabweld.operators.dictionary import (
    batch_dictionary,
    dictionary_rules,
    terms_with_norms,
)
from tabweld.session import ship_package
from tabweld.sources import extracts
from tabweld.sources.tables import materialize, read_table, remove_made, scratch_dir

PERCAPITA_DICT = "percapita_fonasa"
TASK_BYTES = 16 << 20  # text that a task parses, about


class ConsolidationRun:
    """All intermediate results of one run; see the module docstring.

    ``batch_dict`` overrides the dictionary choice (``batch_id, dict_id``);
    ``csv_only`` keeps only admitted ``.csv`` files, and ``batches`` limits
    the run to the listed batch ids (a DataFrame with ``batch_id``).  Per-file
    options may come as columns of ``files``: ``csv_only`` (boolean) drops
    that batch's ``.zip`` files after admission, ``sep_override`` fixes the
    separator instead of sniffing it.  ``catalogue`` may pass block rows
    already parsed (see :func:`tabweld.sources.extracts.catalogue`) for any
    superset of the files; only admitted files' blocks are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: DataFrame,
        dictionaries: DataFrame,
        terms: DataFrame,
        batch_dict: DataFrame | None = None,
        csv_only: bool = False,
        batches: DataFrame | None = None,
        catalogue: DataFrame | None = None,
    ) -> None:
        ship_package(spark)
        self.spark = spark
        self.files = files if batches is None else files.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
        self.dictionaries = dictionaries
        self.raw_terms = terms
        self._batch_dict = batch_dict
        self.csv_only = csv_only
        self._made: list[str] = []
        self._catalogue = catalogue

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **kwargs) -> ConsolidationRun:
        return cls(
            spark,
            read_table(spark, base_dir, "extract_files"),
            read_table(spark, base_dir, "dictionaries"),
            read_table(spark, base_dir, "dictionary_terms"),
            **kwargs,
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Save a small, much-reused intermediate table (see :func:`materialize`)."""
        return materialize(self.spark, df, self._made)

    def release(self) -> None:
        """Delete the intermediate tables this run saved; its DataFrames are unusable afterwards."""
        remove_made(self.spark, self._made)

    # -- inputs -------------------------------------------------------------

    @cached_property
    def decisions(self) -> DataFrame:
        """Admission decision of every file (metadata only, one row per file), computed once."""
        return self.keep(admit_files(self.files))

    @cached_property
    def n_batches(self) -> int:
        return self.files.select("batch_id").distinct().count()

    @cached_property
    def admitted(self) -> DataFrame:
        admitted = admitted_files(self.files, self.decisions)
        if self.csv_only:
            admitted = admitted.filter(F.col("file_name").endswith(".csv"))
        if "csv_only" in self.files.columns:
            admitted = admitted.filter(~(F.col("csv_only") & F.col("file_name").endswith(".zip")))
        return admitted

    @cached_property
    def terms(self) -> DataFrame:
        return terms_with_norms(self.raw_terms)

    @cached_property
    def rules(self) -> DataFrame:
        return dictionary_rules(self.dictionaries, self.raw_terms)

    @cached_property
    def batch_dict(self) -> DataFrame:
        if self._batch_dict is not None:
            return self._batch_dict
        return batch_dictionary(self.files, self.dictionaries, self.decisions)

    # -- catalogue ------------------------------------------------------------

    @cached_property
    def blocks(self) -> DataFrame:
        """Every block of every admitted file (corrupt and empty ones included)."""
        if self._catalogue is not None:
            admitted_ids = self.admitted.select("file_id", "batch_id")
            return self.keep(self._catalogue.join(admitted_ids, ["file_id", "batch_id"], "left_semi"))
        return self.keep(extracts.catalogue(self.spark, self.admitted))

    @cached_property
    def usable(self) -> DataFrame:
        return extracts.usable_blocks(self.blocks)

    # -- mapping ----------------------------------------------------------------

    @cached_property
    def mapping(self) -> M.HeaderMapping:
        return M.map_headers(self.usable, self.batch_dict, self.rules, self.terms, keep=self.keep)

    @cached_property
    def sig_cols(self) -> DataFrame:
        return self.keep(C.signature_columns(self.mapping))

    @cached_property
    def batch_cols(self) -> DataFrame:
        return self.keep(C.batch_columns(self.mapping, self.sig_cols))

    @cached_property
    def plans(self) -> DataFrame:
        return self.keep(C.block_plans(self.mapping, self.sig_cols, self.batch_cols))

    # -- records ---------------------------------------------------------------

    @cached_property
    def dealt(self) -> DataFrame:
        """The admitted files, dealt to tasks by how much text they hold.

        A table of files is well compressed, so it has few splits, and these hold very
        unequal work.  Small batches stay whole, so output written by batch has few files.
        """
        sizes = self.keep(self.usable.groupBy("batch_id").agg(F.sum("n_bytes").alias("bytes")))
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        shares = sizes.select("batch_id", F.ceil(F.col("bytes") / TASK_BYTES).alias("_shares"))
        tasks = max(total // TASK_BYTES + 1, 2 * self.spark.sparkContext.defaultParallelism)
        share = F.pmod(F.xxhash64("file_id"), F.coalesce("_shares", F.lit(1)))
        return self.admitted.join(F.broadcast(shares), "batch_id", "left").repartition(tasks, "batch_id", share).drop("_shares")

    @cached_property
    def records(self) -> DataFrame:
        return extracts.records(self.spark, self.dealt)

    def cells(self, columns: list[str]) -> DataFrame:
        """Long form of a few output columns, from the saved records if the run has built them."""
        if "saved_wide" in self.__dict__:
            return self.saved_long().filter(F.col("column_name").isin(columns))
        return C.long_records(self.records, C.only_columns(self.plans, columns))

    def first_records(self, n: int) -> DataFrame:
        """The first ``n`` records of every block, wide; no block is read further."""
        return C.wide_records(extracts.records(self.spark, self.admitted, first=n), self.plans)

    def long(self) -> DataFrame:
        """Consolidated table in long form (batch_id, _archivo_origen, record_no, column_name, value)."""
        return C.long_records(self.records, self.plans)

    def wide(self) -> DataFrame:
        """Consolidated records with their values in output order (one row per record)."""
        return C.wide_records(self.records, self.plans)

    @cached_property
    def saved_wide(self) -> DataFrame:
        """The wide records without their column names, built once and saved by batch.

        Writers that need each batch on its own read only that batch's folder.
        """
        path = scratch_dir(self.spark, "wide-records")
        self.wide().drop("columns", "file_id").write.partitionBy("batch_id").parquet(path)
        self._made.append(path)
        schema = "file_name string, origin string, record_no bigint, values array<string>, batch_id bigint"
        return self.spark.read.schema(schema).parquet(path)

    def value_columns(self) -> DataFrame:
        """``columns`` of each batch, the names of the wide records' values."""
        return self.batch_cols.filter(F.col("column_name") != LINEAGE).groupBy("batch_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"]).alias("columns")
        )

    def saved_long(self) -> DataFrame:
        """The long form read from the saved wide records, without parsing again."""
        cells = F.arrays_zip(F.col("columns").alias("column_name"), F.col("values").alias("value"))
        joined = self.saved_wide.join(self.value_columns(), "batch_id")
        return joined.select("batch_id", F.col("origin").alias(LINEAGE), "record_no", F.inline(cells))

    def accepted_blocks(self) -> DataFrame:
        return self.mapping.accepted_blocks()


def percapita_batch_dict(jobs: DataFrame) -> DataFrame:
    """Batches requested at least once as enrolment rosters, all on the roster dictionary."""
    return (
        jobs.filter(F.lower("tipo") == "percapita")
        .select("batch_id")
        .distinct()
        .withColumn("dict_id", F.lit(PERCAPITA_DICT))
    )
