"""Read a folder of extract files into the shape of the ``extract_files`` table.

The command-line use case: one folder is one batch.  Spark's ``binaryFile``
source lists the folder; names, sizes and modification times come with it.  No
bytes are read: :mod:`tabweld.sources.pieces` opens the files at their ``path``.
Every file counts as selected.  ``path`` from this source is not
URL-encoded, so the file name is its last segment as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweld.session import ship_package


def read_extract_folder(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Files directly inside ``path`` as extract rows (``batch_id`` defaults to a hash of the folder)."""
    ship_package(spark)
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(path)
    )
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    folder = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    batch = F.lit(batch_id).cast("bigint") if batch_id is not None else F.xxhash64(folder)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        batch.alias("batch_id"),
        name.alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.lit(0).alias("upload_pos"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.lit(True).alias("selected"),
        "path",
    )
