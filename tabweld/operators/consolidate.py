"""Merge equivalent columns, fix each batch's output schema and union its records.

Within a block, mapped names sharing a non-empty norm form one column named
after the first of them (by position) without its ``.<digits>`` suffix; an
empty norm never merges.  Core terms the block lacks are added after its
columns, filled with ``''``.  Across the blocks of a batch (block order:
``.zip`` files before ``.csv``, then by name and origin) columns are united
by exact name in first-seen order, and names sharing a non-empty norm merge
again under the first.  The output starts with ``_archivo_origen``, then
the dictionary's order terms present, then the rest in first-seen order.

All of this is computed on per-signature and per-batch column lists, which
are small.  Records meet the result once, through a join with one plan row
per (batch, header), small enough to broadcast, and values are picked in the
JVM by their places: after parsing, no record is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweld.functions.names import norm_name, strip_suffix
from tabweld.operators.mapping import LINEAGE, HeaderMapping, dropped_extras

CORE_FILL_OFFSET = 1_000_000


def block_order(file_name: Column, origin: Column) -> Column:
    """Sort key of a block inside its batch: ``.zip`` files first, then by name and origin."""
    return F.struct(file_name.endswith(".csv").alias("is_csv"), file_name.alias("name"), origin.alias("origin"))


def _merge_key(name: Column) -> Column:
    n = norm_name(name)
    return F.when(n != "", F.concat(F.lit("n:"), n)).otherwise(F.concat(F.lit("x:"), name))


def signature_columns(m: HeaderMapping) -> DataFrame:
    """Per accepted signature, its block-level columns after the within-block merge.

    Columns: sig, col_name, col_idx (first position; core fills come after
    all positions), positions (sorted), fill ('' for added core terms).  A
    dictionary can forbid extra columns, which are then left out, and the
    adding of core terms.
    """
    accepted = m.gate.filter("accepted").select("sig", "core")
    merged = (
        m.positions.join(accepted.select("sig"), "sig", "left_semi")
        .join(dropped_extras(m).withColumnRenamed("ColumnaExtra", "final"), ["sig", "final"], "left_anti")
        .withColumn("_mkey", _merge_key(F.col("final")))
        .groupBy("sig", "_mkey")
        .agg(
            F.min_by("final", "pos").alias("_first"),
            F.min("pos").alias("col_idx"),
            F.array_sort(F.collect_list("pos")).alias("positions"),
        )
        .withColumn(
            "col_name",
            F.when(F.col("_mkey").startswith("n:"), strip_suffix("_first")).otherwise(F.col("_first")),
        )
        .select("sig", "col_name", "col_idx", "positions", F.lit(None).cast("string").alias("fill"))
    )
    names = merged.groupBy("sig").agg(F.collect_set("col_name").alias("_names"))
    filled = F.broadcast(m.rules.filter("create_missing_columns").select("dict_id"))
    fills = (
        accepted.join(m.sigs.join(filled, "dict_id", "left_semi").select("sig"), "sig", "left_semi")
        .select("sig", F.posexplode("core").alias("_core_pos", "col_name"))
        .join(names, "sig", "left")
        .filter(~F.coalesce(F.array_contains("_names", F.col("col_name")), F.lit(False)))
        .select(
            "sig",
            "col_name",
            (F.lit(CORE_FILL_OFFSET) + F.col("_core_pos")).alias("col_idx"),
            F.array().cast("array<int>").alias("positions"),
            F.lit("").alias("fill"),
        )
    )
    return merged.unionByName(fills)


def batch_columns(m: HeaderMapping, sig_cols: DataFrame) -> DataFrame:
    """Per batch, every output column with its merged members and position.

    Columns: batch_id, dict_id, column_name, position, n_sources, members
    (the block-level names merged into it).
    """
    # Only the earliest block of each (batch, signature) can make a column first seen there.
    blocks = (
        m.blocks.select(
            "batch_id", "dict_id", "sig", block_order(F.col("file_name"), F.col("origin")).alias("_order")
        )
        .groupBy("batch_id", "dict_id", "sig")
        .agg(F.min("_order").alias("_order"))
    )
    seen = (
        blocks.join(sig_cols.select("sig", "col_name", "col_idx"), "sig")
        .groupBy("batch_id", "dict_id", "col_name")
        .agg(F.min(F.struct("_order", "col_idx")).alias("_first_seen"))
    )
    united = (
        seen.withColumn("_mkey", _merge_key(F.col("col_name")))
        .groupBy("batch_id", "dict_id", "_mkey")
        .agg(
            F.min_by("col_name", "_first_seen").alias("column_name"),
            F.min("_first_seen").alias("_first_seen"),
            F.collect_set("col_name").alias("members"),
        )
        .drop("_mkey")
    )
    rules = F.broadcast(m.rules.select("dict_id", "order_terms"))
    ranked = (
        united.join(rules, "dict_id", "left")
        .withColumn("_is_lineage", F.col("column_name") == LINEAGE)
        .withColumn(
            "_order_pos",
            F.coalesce(F.array_position(F.col("order_terms"), F.col("column_name")), F.lit(0)),
        )
    )
    accepted = m.gate.filter("accepted").select("sig")
    lineage = (
        m.blocks.join(accepted, "sig", "left_semi").select("batch_id", "dict_id").distinct()
        .join(ranked.filter("_is_lineage").select("batch_id", "members"), "batch_id", "left")
        .select(
            "batch_id", "dict_id",
            F.lit(LINEAGE).alias("column_name"),
            F.lit(0).alias("position"),
            F.greatest(F.lit(1), F.coalesce(F.size("members"), F.lit(0))).alias("n_sources"),
            F.coalesce("members", F.array().cast("array<string>")).alias("members"),
        )
    )
    order_w = Window.partitionBy("batch_id").orderBy(
        F.when(F.col("_order_pos") > 0, 0).otherwise(1),
        F.col("_order_pos"),
        F.col("_first_seen"),
    )
    rest = (
        ranked.filter(~F.col("_is_lineage"))
        .withColumn("position", F.row_number().over(order_w))
        .select(
            "batch_id", "dict_id", "column_name", "position",
            F.size("members").alias("n_sources"), "members",
        )
    )
    return lineage.unionByName(rest)


def batch_output_schema(batch_cols: DataFrame) -> DataFrame:
    return batch_cols.select(
        "batch_id", F.col("position").cast("int"), "column_name", F.col("n_sources").cast("int")
    )


def block_plans(m: HeaderMapping, sig_cols: DataFrame, batch_cols: DataFrame) -> DataFrame:
    """One row per batch and accepted header: how to build each output column from record fields.

    A plan depends only on the batch's output columns and the header's
    mapping, so it is keyed by ``(batch_id, header_key)``: a batch of
    thousands of files exported from one report has a handful of plans.
    ``plan`` is an array, in output order (lineage column excluded), of
    ``struct(column_name, positions, fill)``: the value is the first
    non-null field among ``positions``, else ``fill`` when the block has no
    position for the column ('' for an added core term, null otherwise).
    """
    members = batch_cols.filter(F.col("column_name") != LINEAGE).select(
        "batch_id", "column_name", "position", F.explode("members").alias("col_name")
    )
    accepted = m.gate.filter("accepted").select("sig")
    headers = (
        m.blocks.join(accepted, "sig", "left_semi")
        .select("batch_id", "header_key", "sig")
        .dropDuplicates(["batch_id", "header_key"])
    )
    header_cols = (
        headers.join(sig_cols, "sig")
        .join(members, ["batch_id", "col_name"])
        .groupBy("batch_id", "header_key", "column_name")
        .agg(
            F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions"),
            F.max("fill").alias("fill"),
        )
    )
    out_cols = batch_cols.filter(F.col("column_name") != LINEAGE).select("batch_id", "column_name", "position")
    return (
        headers.join(out_cols, "batch_id")
        .join(header_cols, ["batch_id", "header_key", "column_name"], "left")
        .groupBy("batch_id", "header_key")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "column_name", "positions", "fill"))),
                lambda s: F.struct(
                    s["column_name"].alias("column_name"),
                    F.coalesce(s["positions"], F.array().cast("array<int>")).alias("positions"),
                    s["fill"].alias("fill"),
                ),
            ).alias("plan")
        )
    )


def _located(plans: DataFrame) -> DataFrame:
    """Plans as the ``columns`` and the ``places`` of their values in what :func:`_cells` lists.

    ``several`` holds the positions of every column that comes from more than one field.
    """
    several = F.filter(F.transform("plan", lambda c: c["positions"]), lambda own: F.size(own) > 1)

    def place(c: Column) -> Column:
        own = c["positions"]
        return (
            F.when(F.size(own) == 1, F.get(own, F.lit(0)) + F.size("several") + 1)
            .when(F.size(own) > 1, F.array_position("several", own).cast("int"))
            .when(c["fill"].isNotNull(), F.lit(0))
        )

    return plans.withColumn("several", several).select(
        "batch_id", "header_key", "several", F.transform("plan", lambda c: c["column_name"]).alias("columns"), F.transform("plan", place).alias("places")
    )


def _cells() -> Column:
    """What a record's columns choose from: the fill of added columns, merged values, then all fields."""

    def first(own: Column) -> Column:
        values = F.transform(own, lambda p: F.get(F.col("fields"), p))
        return F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0))

    return F.concat(F.array(F.lit("")), F.transform("several", first), F.col("fields"))


def only_columns(plans: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only the named output columns in each block plan (fewer cells to build)."""
    names = F.array(*[F.lit(c) for c in columns])
    return plans.withColumn("plan", F.filter("plan", lambda c: F.array_contains(names, c["column_name"])))


def wide_records(records: DataFrame, plans: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted record with ``values``: its output values in batch output order.

    ``carried`` names further columns of ``records`` to keep.
    """
    # The list of one keeps the cells from being built again for every value.
    values = F.transform(F.array(_cells()), lambda cells: F.transform("places", lambda p: F.get(cells, p)))
    return records.join(_located(plans), ["batch_id", "header_key"]).select(
        "batch_id", "file_id", "file_name", "origin", "record_no", F.get(values, F.lit(0)).alias("values"), "columns", *carried
    )


def long_records(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Consolidated records in long form: one row per record and output column."""
    joined = records.join(_located(plans), ["batch_id", "header_key"])
    columns = F.arrays_zip(F.col("columns").alias("column_name"), F.col("places").alias("place"))
    chosen = joined.select("batch_id", F.col("origin").alias(LINEAGE), "record_no", _cells().alias("cells"), F.inline(columns))
    return chosen.select("batch_id", LINEAGE, "record_no", "column_name", F.get("cells", F.col("place")).alias("value"))
