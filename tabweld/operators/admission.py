"""Which uploaded files enter a batch's consolidation run, and why not.

Rules, first failing one wins:

1. ``extension``: only names ending in ``.csv`` or ``.zip`` (case-sensitive).
2. ``duplicate_name``: an earlier upload of the batch (by ``uploaded_at``,
   ``upload_pos``, ``file_id``) already carries exactly this name.
3. ``not_selected``: the user deselected the file.
4. ``zip_with_csv``: a ``.zip`` is a compressed copy when its batch keeps a
   ``.csv`` after the rules above.

Only file metadata is touched (never ``content``).  The per-batch CSV check
is a grouped aggregate joined back, so a batch holding a large share of
all files is pre-aggregated map-side instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADMIT_COLUMNS = ("file_id", "batch_id", "file_name", "uploaded_at", "upload_pos",
                 "modified_at", "size_bytes", "selected")


def admit_files(files: DataFrame) -> DataFrame:
    """Every file with ``admitted`` and ``reason`` (null when admitted), plus its metadata."""
    meta = files.select(*ADMIT_COLUMNS)
    name = F.col("file_name")
    ext_ok = name.endswith(".csv") | name.endswith(".zip")
    first_upload = Window.partitionBy("batch_id", "file_name").orderBy(
        "uploaded_at", "upload_pos", "file_id"
    )
    staged = (
        meta.withColumn("_ext_ok", ext_ok)
        .withColumn("_dup_rank", F.row_number().over(first_upload))
        .withColumn(
            "_reason",
            F.when(~F.col("_ext_ok"), F.lit("extension"))
            .when(F.col("_dup_rank") > 1, F.lit("duplicate_name"))
            .when(~F.col("selected"), F.lit("not_selected")),
        )
    )
    keeps_csv = (
        staged.filter(F.col("_reason").isNull() & name.endswith(".csv"))
        .groupBy("batch_id")
        .agg(F.lit(True).alias("_keeps_csv"))
    )
    return (
        staged.join(keeps_csv, "batch_id", "left")
        .withColumn(
            "reason",
            F.coalesce(
                F.col("_reason"),
                F.when(name.endswith(".zip") & F.col("_keeps_csv"), F.lit("zip_with_csv")),
            ),
        )
        .withColumn("admitted", F.col("reason").isNull())
        .drop("_ext_ok", "_dup_rank", "_reason", "_keeps_csv")
    )


def admitted_files(files: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Admitted files with their content, ready to open.

    Row-local rules (extension, selection) filter the content scan
    directly.  The two cross-row rules are reduced to small sets taken from
    metadata only: file ids that lose to an earlier upload of the same name,
    and batches that keep a ``.csv``.  Joining those onto the content lets
    adaptive execution broadcast them while they are small and fall back to
    a shuffle join beyond that, so file bytes are not shuffled by default.
    ``decided`` may pass decisions already computed by :func:`admit_files`.
    """
    decided = admit_files(files) if decided is None else decided
    losers = decided.filter(F.col("reason") == "duplicate_name").select("file_id")
    csv_batches = (
        decided.filter(F.col("admitted") & F.col("file_name").endswith(".csv"))
        .groupBy("batch_id")
        .agg(F.lit(True).alias("_keeps_csv"))
    )
    name = F.col("file_name")
    return (
        files.filter((name.endswith(".csv") | name.endswith(".zip")) & F.col("selected"))
        .join(losers, "file_id", "left_anti")
        .join(csv_batches, "batch_id", "left")
        .filter(~(name.endswith(".zip") & F.coalesce(F.col("_keeps_csv"), F.lit(False))))
        .drop("_keeps_csv")
    )


def batch_admit(files: DataFrame) -> DataFrame:
    return admit_files(files).select("file_id", "batch_id", "file_name", "admitted", "reason")


def batch_size(files: DataFrame) -> DataFrame:
    """Per batch: uploaded, selected and admitted file counts and bytes (0 when none)."""
    decided = admit_files(files)
    sel = F.col("selected")
    adm = F.col("admitted")
    return decided.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(sel).alias("n_selected"),
        F.coalesce(F.sum(F.when(sel, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("selected_bytes"),
        F.count_if(adm).alias("n_admitted"),
        F.coalesce(F.sum(F.when(adm, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("admitted_bytes"),
    )


# Reference SQL (DuckDB, tables as views) for the admission decision of every file.
ADMISSION_DECISIONS_SQL = """
WITH ranked AS (
  SELECT *,
         ends_with(file_name, '.csv') OR ends_with(file_name, '.zip') AS ext_ok,
         row_number() OVER (PARTITION BY batch_id, file_name ORDER BY uploaded_at, upload_pos, file_id) AS rk
  FROM extract_files
), first_pass AS (
  SELECT *, CASE WHEN NOT ext_ok THEN 'extension'
                 WHEN rk > 1 THEN 'duplicate_name'
                 WHEN NOT selected THEN 'not_selected' END AS r0
  FROM ranked
), keeps_csv AS (
  SELECT DISTINCT batch_id FROM first_pass WHERE r0 IS NULL AND ends_with(file_name, '.csv')
), decided AS (
  SELECT p.*, coalesce(r0, CASE WHEN ends_with(file_name, '.zip') AND k.batch_id IS NOT NULL
                                THEN 'zip_with_csv' END) AS reason
  FROM first_pass p LEFT JOIN keeps_csv k USING (batch_id)
)
"""

BATCH_ADMIT_SQL = ADMISSION_DECISIONS_SQL + """
SELECT file_id, batch_id, file_name, reason IS NULL AS admitted, reason FROM decided
"""

BATCH_SIZE_SQL = ADMISSION_DECISIONS_SQL + """
SELECT batch_id,
       count(*) AS n_files,
       count(*) FILTER (WHERE selected) AS n_selected,
       coalesce(sum(size_bytes) FILTER (WHERE selected), 0) AS selected_bytes,
       count(*) FILTER (WHERE reason IS NULL) AS n_admitted,
       coalesce(sum(size_bytes) FILTER (WHERE reason IS NULL), 0) AS admitted_bytes
FROM decided GROUP BY batch_id
"""
