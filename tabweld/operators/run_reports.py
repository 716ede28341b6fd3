"""Results derived from a consolidation run: catalogue views, quarantine,
metadata, centre and file name, previews, quality and drift profiles.

Every function takes a :class:`tabweld.plans.run.ConsolidationRun` and
returns a DataFrame.  Aggregations are grouped by batch, block or column
name and rely on map-side partial aggregation, so a batch holding a large
share of all files does not funnel its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweld.functions.dates import utc_month
from tabweld.functions.names import norm_name, safe_part, strip_suffix, trim_ws, usable
from tabweld.operators import consolidate as C
from tabweld.operators import mapping as M
from tabweld.operators.dictionary import DEFAULT_DICT
from tabweld.operators.mapping import LINEAGE

CENTRE_COLUMNS = ("NombreEstablecimiento", "NombreLocal", "HOSP_Code")
PREVIEW_ITEMS = 8
PREVIEW_ROWS = 7
# Correction map applied to output column names when requested.
COLUMN_CORRECTIONS = {"Prevision": "PrevisionSalud", "NombreLocal": "Local"}
DEFAULT_CENTRE = "Centro"


def batch_items(m: M.HeaderMapping, items: DataFrame, name: str) -> DataFrame:
    """Per batch, the set of ``_item`` values of its distinct accepted signatures.

    Drift items (renamed pairs, missing terms, extras) depend on the
    signature only, so sets are built over (batch, signature) pairs rather
    than over every block.
    """
    accepted_sigs = m.gate.filter("accepted").select("sig")
    batch_sigs = m.blocks.join(accepted_sigs, "sig", "left_semi").select("batch_id", "sig").distinct()
    return batch_sigs.join(items.distinct(), "sig").groupBy("batch_id").agg(F.collect_set("_item").alias(name))


# -- catalogue views ---------------------------------------------------------


def extract_blocks(run) -> DataFrame:
    return run.blocks.select("batch_id", "file_id", "origin", "container", "n_bytes")


def catalogue_blocks(run) -> DataFrame:
    return run.blocks.filter(F.col("status") != "corrupt").select(
        "batch_id", "origin", "encoding", "sep", "header", "n_records", "status"
    )


def parse_extract_records(run) -> DataFrame:
    """One row per data record and header position, values as text."""
    # Distinct headers are few: this join is a broadcast, records are not shuffled.
    headers = run.usable.select("header_key", "header").dropDuplicates(["header_key"])
    cells = F.arrays_zip(
        F.sequence(F.lit(0), F.size("header") - 1).alias("pos"),
        F.col("header").alias("header_name"),
        F.col("fields").alias("value"),
    )
    return (
        run.records.join(headers, "header_key")
        .select("batch_id", "origin", "record_no", F.inline(cells))
        .filter(F.col("header_name") != LINEAGE)
        .select("batch_id", "origin", "record_no", F.col("pos").cast("int"), "header_name", "value")
    )


def header_signatures(run) -> DataFrame:
    return run.usable.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.sum("n_records").cast("bigint").alias("n_records"),
    )


def normalize_header_names(run) -> DataFrame:
    raw = run.usable.select(F.explode("header").alias("raw")).distinct()
    return raw.select("raw", strip_suffix("raw").alias("base"), norm_name("raw").alias("norm"))


def safe_name_part(dictionaries: DataFrame, files: DataFrame) -> DataFrame:
    raw = (
        dictionaries.select(F.col("nombre").alias("raw"))
        .unionByName(files.select(F.col("file_name").alias("raw")))
        .distinct()
    )
    return raw.withColumn("safe", safe_part("raw"))


def format_mix(run) -> DataFrame:
    corrupt = F.col("container") == "corrupt"
    return (
        run.blocks.select(
            "container",
            F.when(~corrupt, F.col("encoding")).alias("encoding"),
            F.when(~corrupt, F.col("sep")).alias("sep"),
            F.when(corrupt, F.lit("corrupt")).otherwise(F.col("status")).alias("status"),
            F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
            F.coalesce("n_records", F.lit(0)).alias("n_records"),
        )
        .groupBy("container", "encoding", "sep", "status")
        .agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.sum("n_bytes").cast("bigint").alias("n_bytes"),
            F.sum("n_records").cast("bigint").alias("n_records"),
        )
    )


def duplicate_file_content(run) -> DataFrame:
    """Blocks whose decompressed bytes equal another block's, with the earliest copy as keeper."""
    blocks = run.blocks.filter((F.col("container") != "corrupt") & (F.col("n_bytes") > 0)).select(
        "batch_id", "origin", "file_id", "uploaded_at", "digest"
    )
    groups = (
        blocks.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min_by(F.struct("batch_id", "origin"), F.struct("uploaded_at", "file_id", "origin")).alias("_keeper"),
        )
        .filter(F.col("group_size") >= 2)
    )
    return blocks.join(groups, "digest").select(
        "batch_id",
        "origin",
        "group_size",
        F.col("_keeper.batch_id").alias("keeper_batch_id"),
        F.col("_keeper.origin").alias("keeper_origin"),
    )


# -- gate and quarantine --------------------------------------------------------


def quarantine_bad_files(run) -> DataFrame:
    """Files or blocks a run cannot use: corrupt container, no data records, or too few core columns."""
    bad = run.blocks.filter(F.col("status").isin("corrupt", "empty")).select(
        "batch_id", "origin", F.col("status").alias("reason")
    )
    rejected = M.core_gate(run.mapping).filter(~F.col("accepted")).select(
        "batch_id", "origin", F.lit("low_core_match").alias("reason")
    )
    return bad.unionByName(rejected)


def block_counts(run) -> DataFrame:
    accepted = run.accepted_blocks().select("batch_id", "origin", "n_records")
    per_batch = accepted.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_blocks"), F.sum("n_records").cast("bigint").alias("batch_records")
    )
    return accepted.join(per_batch, "batch_id").select(
        "batch_id", "origin", F.col("n_records").cast("bigint"), "batch_blocks", "batch_records"
    )


def best_dictionary_by_header(run) -> DataFrame:
    """For every usable block, the implemented dictionary whose core its header covers best.

    Alias and normalised matching only.  Computed per distinct header and
    dictionary (three to a handful of dictionaries), then joined to blocks.
    """
    # The implemented dictionaries form a fixed, small catalogue: their ids become a literal list.
    with_core = sorted(r.dict_id for r in run.rules.filter(F.size("core") > 0).select("dict_id").collect())
    headers = run.usable.select("header").distinct()
    sigs = (
        headers.withColumn("dict_id", F.explode(F.array(*[F.lit(d) for d in with_core])))
        .withColumn("sig", F.sha2(F.to_json(F.struct("dict_id", "header")), 256))
    )
    finals = M.first_pass(sigs, run.terms).groupBy("sig").agg(F.collect_set("final0").alias("_finals"))
    rules = F.broadcast(run.rules.select("dict_id", "core", "min_required_match"))
    scored = (
        sigs.join(rules, "dict_id")
        .join(finals, "sig", "left")
        .withColumn("_finals", F.coalesce("_finals", F.array().cast("array<string>")))
        .withColumn(
            "ratio",
            F.size(F.filter("core", lambda t: F.array_contains(F.col("_finals"), t))) / F.size("core"),
        )
    )
    best = scored.groupBy("header").agg(
        F.min_by(
            F.struct("dict_id", "ratio", "min_required_match"), F.struct(-F.col("ratio"), F.col("dict_id"))
        ).alias("_best")
    )
    return run.usable.join(best, "header").select(
        "batch_id",
        "origin",
        F.col("_best.dict_id").alias("best_dict_id"),
        F.col("_best.ratio").alias("best_ratio"),
        (F.col("_best.ratio") >= F.col("_best.min_required_match")).alias("passes"),
    )


def mapping_reason_mix(run) -> DataFrame:
    """Per dictionary column, how accepted blocks deliver it: exact, alias, normalized, fuzzy or absent."""
    m = run.mapping
    accepted = m.gate.filter("accepted").select("sig").join(m.sigs.select("sig", "dict_id"), "sig")
    terms = run.rules.select(
        "dict_id", F.explode(F.array_union("core", "recommended")).alias("term")
    )
    delivered = (
        m.positions.groupBy("sig", F.col("final").alias("term"))
        .agg(
            F.max((F.col("original") == F.col("final")).cast("int")).alias("_exact"),
            F.min_by("reason", "pos").alias("_reason"),
        )
    )
    per_sig = (
        accepted.join(F.broadcast(terms), "dict_id")
        .join(delivered, ["sig", "term"], "left")
        .withColumn(
            "outcome",
            F.when(F.col("_exact") == 1, "exact")
            .when(F.col("_reason").startswith("fuzzy"), "fuzzy")
            .when(F.col("_reason").isNotNull(), F.col("_reason"))
            .otherwise("absent"),
        )
    )
    block_n = m.blocks.groupBy("sig").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_sig.join(block_n, "sig")
        .groupBy("dict_id", "term", "outcome")
        .agg(F.sum("_n").cast("bigint").alias("n_blocks"))
    )


def drift_by_month(run) -> DataFrame:
    m = run.mapping
    renamed = m.positions.filter(F.col("final") != F.col("original")).select("sig").distinct()
    missing = (
        m.gate.select("sig", F.explode("core").alias("term"))
        .join(m.positions.select("sig", F.col("final").alias("term")), ["sig", "term"], "left_anti")
        .select("sig").distinct()
    )
    extras = M.sig_extras(m).select("sig").distinct()
    flags = (
        m.gate.select("sig", "accepted")
        .join(renamed.withColumn("_r", F.lit(True)), "sig", "left")
        .join(missing.withColumn("_m", F.lit(True)), "sig", "left")
        .join(extras.withColumn("_e", F.lit(True)), "sig", "left")
    )
    acc = F.col("accepted")
    return (
        m.blocks.select("sig", "dict_id", utc_month(F.col("uploaded_at")).alias("month"))
        .join(flags, "sig")
        .groupBy("dict_id", "month")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.count_if(~acc).alias("rejected"),
            F.count_if(acc & F.col("_r").isNotNull()).alias("with_renames"),
            F.count_if(acc & F.col("_m").isNotNull()).alias("with_missing"),
            F.count_if(acc & F.col("_e").isNotNull()).alias("with_extras"),
        )
    )


def distinct_header_names_approx(run, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised header names per dictionary and upload month (HyperLogLog++).

    Names are normalised once per distinct raw name; the sketch runs over
    (signature, norm) pairs joined to the blocks of each month.
    """
    m = run.mapping
    blocks = m.blocks.select("sig", "dict_id", utc_month(F.col("uploaded_at")).alias("month"))
    raw = m.sigs.select("sig", F.explode("header").alias("raw")).distinct()
    norms = raw.select("raw").distinct().withColumn("norm", norm_name("raw"))
    sig_norms = raw.join(norms, "raw").filter(F.col("norm") != "").select("sig", "norm").distinct()
    counts = blocks.groupBy("dict_id", "month").agg(F.count(F.lit(1)).alias("n_blocks"))
    approx = (
        blocks.select("sig", "dict_id", "month").distinct()
        .join(sig_norms, "sig")
        .groupBy("dict_id", "month")
        .agg(F.approx_count_distinct("norm", rsd).alias("approx_names"))
    )
    return counts.join(approx, ["dict_id", "month"], "left").select(
        "dict_id", "month", "n_blocks",
        F.greatest(F.lit(1), F.coalesce("approx_names", F.lit(0))).cast("bigint").alias("approx_names"),
    )


def frequent_extras_approx(run, support: float = 0.005) -> DataFrame:
    """Extra column names present in at least ``support`` of all (block, extra) occurrences.

    Counts are exact: a grouped count with map-side combining is already
    the scalable way to count names, so no sketch error is added.
    """
    m = run.mapping
    accepted_blocks = m.blocks.join(m.gate.filter("accepted").select("sig"), "sig", "left_semi")
    blocks_per_sig = accepted_blocks.groupBy("sig").agg(F.count(F.lit(1)).alias("_n"))
    # One occurrence per (block, extra): a signature's extras occur once in each of its blocks.
    occ = M.sig_extras(m).join(blocks_per_sig, "sig")
    counts = occ.groupBy("ColumnaExtra").agg(F.sum("_n").cast("bigint").alias("est_count"))
    # One number: the total count of occurrences.
    total = occ.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    return counts.filter(F.col("est_count") >= F.lit(support * total)).select("ColumnaExtra", "est_count")


# -- consolidated table views -----------------------------------------------------


def consolidate_without_extras(run) -> DataFrame:
    """Consolidation keeping only dictionary columns, plus a ``#dropped`` count per batch."""
    known = run.rules.select(
        "dict_id", F.array_union(F.array_union("core", "recommended"), "order_terms").alias("_known")
    )
    batches = run.batch_cols.select("batch_id", "dict_id").distinct().join(F.broadcast(known), "dict_id")
    keeps_any = batches.filter(F.size(F.array_remove("_known", LINEAGE)) > 0)
    plans = run.plans.join(keeps_any.select("batch_id", "_known"), "batch_id").withColumn(
        "plan", F.filter("plan", lambda c: F.array_contains(F.col("_known"), c["column_name"]))
    ).drop("_known")
    data = C.long_records(run.records, plans)
    dropped = batch_items(
        run.mapping, M.sig_extras(run.mapping).select("sig", F.col("ColumnaExtra").alias("_item")), "_set"
    ).select("batch_id", F.size("_set").alias("_n"))
    dropped = (
        keeps_any.select("batch_id")
        .join(dropped, "batch_id", "left")
        .select(
            "batch_id",
            F.lit("").alias(LINEAGE),
            F.lit(0).cast("bigint").alias("record_no"),
            F.lit("#dropped").alias("column_name"),
            F.coalesce("_n", F.lit(0)).cast("string").alias("value"),
        )
    )
    return data.unionByName(dropped)


def _centre_candidate(file_name: Column) -> Column:
    stem = F.regexp_replace(file_name, r"(?<=.)\.[^.]*$", "")
    ceco = F.regexp_extract(stem, r"(?i)(CECO[_ -].+)$", 1)
    first = trim_ws(F.split(stem, "[_-]+").getItem(0))
    return F.when(ceco != "", trim_ws(F.translate(ceco, "_", " "))).when(F.length(first) >= 3, first)


def centre_from_file_names(run) -> DataFrame:
    admitted = run.decisions.filter("admitted").select("batch_id", "file_name")
    return admitted.groupBy("batch_id").agg(
        F.min_by(
            _centre_candidate(F.col("file_name")),
            F.when(
                _centre_candidate(F.col("file_name")).isNotNull(),
                F.struct(F.col("file_name").endswith(".csv").alias("is_csv"), F.col("file_name")),
            ),
        ).alias("centre")
    )


def dominant_centre(run) -> DataFrame:
    """Most frequent usable facility value per batch, by column priority, else from file names."""
    priority = F.create_map(*[x for i, c in enumerate(CENTRE_COLUMNS) for x in (F.lit(c), F.lit(i))])
    cells = run.cells(list(CENTRE_COLUMNS))
    counted = (
        cells.filter(usable("value"))
        .groupBy("batch_id", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counted.groupBy("batch_id").agg(
        F.min_by(
            F.struct("value", "column_name"),
            F.struct(priority[F.col("column_name")], -F.col("_n"), F.col("value")),
        ).alias("_best")
    )
    batches = run.batch_cols.select("batch_id").distinct()
    return (
        batches.join(best, "batch_id", "left")
        .join(centre_from_file_names(run).withColumnRenamed("centre", "_file_centre"), "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce(F.col("_best.value"), F.col("_file_centre")).alias("centre"),
            F.coalesce(F.col("_best.column_name"), F.lit("file_name")).alias("source"),
        )
    )


def output_file_name(run) -> DataFrame:
    names = run.rules.select("dict_id", F.col("nombre").alias("_dict_name"))
    centre = dominant_centre(run).join(run.batch_dict.select("batch_id", "dict_id"), "batch_id", "left")
    safe_centre = safe_part(F.coalesce("centre", F.lit("")))
    dict_part = F.when(
        F.coalesce(F.col("dict_id"), F.lit(DEFAULT_DICT)) == DEFAULT_DICT, F.lit("AUTO")
    ).otherwise(F.col("_dict_name"))
    return centre.join(F.broadcast(names), "dict_id", "left").select(
        "batch_id",
        F.concat(
            F.lit("Consolidado_"),
            F.when(safe_centre == "", F.lit(DEFAULT_CENTRE)).otherwise(safe_centre),
            F.lit("_"),
            safe_part(dict_part),
            F.lit(".csv"),
        ).alias("nombre"),
    )


def _preview(items: Column) -> Column:
    ordered = F.array_sort(items)
    head = F.array_join(F.slice(ordered, 1, PREVIEW_ITEMS), "; ")
    return F.when(F.size(ordered) > PREVIEW_ITEMS, F.concat(head, F.lit(" ..."))).otherwise(head)


def run_metadata(run) -> DataFrame:
    """The run metadata record per batch (sizes, output name, drift counts and previews)."""
    m = run.mapping
    acc = run.accepted_blocks()
    sizes = acc.groupBy("batch_id").agg(
        F.sum("n_records").cast("int").alias("filas"), F.count(F.lit(1)).cast("int").alias("archivos")
    )
    cols = run.batch_cols.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("columnas"),
        F.sum(F.when(F.col("column_name") != LINEAGE, F.col("n_sources") - 1)).cast("int").alias("columnas_unidas"),
    )
    sig_renamed = m.positions.filter(F.col("final") != F.col("original")).select(
        "sig", F.concat_ws(" -> ", "original", "final").alias("_item")
    )
    present = m.positions.select("sig", F.col("final").alias("_item")).distinct()
    sig_missing = (
        m.gate.select("sig", F.explode("core").alias("_item"))
        .join(present, ["sig", "_item"], "left_anti")
    )
    sig_extras = M.sig_extras(m).select("sig", F.col("ColumnaExtra").alias("_item"))
    renamed = batch_items(m, sig_renamed, "_ren")
    missing = batch_items(m, sig_missing, "_mis")
    extras = batch_items(m, sig_extras, "_ext")
    dropped = batch_items(m, M.dropped_extras(m).select("sig", F.col("ColumnaExtra").alias("_item")), "_out")
    empty = F.array().cast("array<string>")
    return (
        sizes.join(cols, "batch_id")
        .join(output_file_name(run), "batch_id", "left")
        .join(renamed, "batch_id", "left")
        .join(missing, "batch_id", "left")
        .join(extras, "batch_id", "left")
        .join(dropped, "batch_id", "left")
        .select(
            "batch_id", "filas", "columnas", "archivos", "nombre",
            F.coalesce("columnas_unidas", F.lit(0)).cast("int").alias("columnas_unidas"),
            F.size(F.coalesce("_ren", empty)).cast("int").alias("columnas_renombradas"),
            F.size(F.coalesce("_mis", empty)).cast("int").alias("columnas_faltantes"),
            F.size(F.coalesce("_ext", empty)).cast("int").alias("columnas_extras"),
            F.size(F.coalesce("_out", empty)).cast("int").alias("columnas_sacadas"),
            _preview(F.coalesce("_ren", empty)).alias("preview_renombradas"),
            _preview(F.coalesce("_mis", empty)).alias("preview_faltantes"),
            _preview(F.coalesce("_ext", empty)).alias("preview_extras"),
        )
    )


def metadata_json_lines(meta: DataFrame) -> DataFrame:
    """The metadata record of each batch as one JSON line (``METADATA::{...}``)."""
    fields = [c for c in meta.columns if c != "batch_id"]
    return meta.select("batch_id", F.concat(F.lit("METADATA::"), F.to_json(F.struct(*fields))).alias("line"))


def result_preview(run) -> DataFrame:
    """First seven consolidated records of each batch in output order, values trimmed.

    A batch's first seven records are among the first seven of each of its
    blocks, so reading a block ends after its seventh; the ``row_number() <= 7`` filter then lets Spark apply
    the limit per batch inside each map task before the shuffle.
    """
    ranked = (
        run.first_records(PREVIEW_ROWS)
        .withColumn("_order", C.block_order(F.col("file_name"), F.col("origin")))
        .withColumn("row_no", F.row_number().over(Window.partitionBy("batch_id").orderBy("_order", "record_no")))
        .filter(F.col("row_no") <= PREVIEW_ROWS)
    )
    cells = F.arrays_zip(F.col("columns").alias("column_name"), F.col("values").alias("value"))
    return ranked.select("batch_id", F.col("row_no").cast("int"), F.inline(cells)).select(
        "batch_id", "row_no", "column_name", trim_ws("value").alias("value")
    )


def apply_column_corrections(run, corrections: dict[str, str] | None = None) -> DataFrame:
    mapping = corrections if corrections is not None else COLUMN_CORRECTIONS
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    schema = C.batch_output_schema(run.batch_cols)
    return schema.select(
        "batch_id", "position", F.coalesce(lookup[F.col("column_name")], F.col("column_name")).alias("column_name")
    )


def duplicate_records_in_batch(run) -> DataFrame:
    """Records repeating another record of the same batch in every output column (null equals null)."""
    tuples = (
        run.wide()
        .groupBy("batch_id", F.sha2(F.to_json("values"), 256).alias("digest"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("origin").alias("_origins"))
    )
    return tuples.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.coalesce(F.sum(F.when(F.col("_origins") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_cross_file"),
    )


def column_fill_rates(run) -> DataFrame:
    """How many values of each output column are usable.

    Records that lack the same values are counted together first, so the
    shuffle carries a few patterns per batch and not every cell.
    """
    filled = F.transform("values", lambda v: usable(trim_ws(v)))
    patterns = run.wide().select("batch_id", filled.alias("filled")).groupBy("batch_id", "filled").agg(F.count("*").alias("n"))
    cells = F.inline(F.arrays_zip(F.col("columns").alias("column_name"), F.col("filled").alias("good")))
    counted = patterns.join(run.value_columns(), "batch_id").select("batch_id", "n", cells)
    totals = counted.groupBy("batch_id", "column_name").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("usable")
    )
    return totals.withColumn("fill_rate", F.col("usable") / F.col("n"))


def records_per_centre(run) -> DataFrame:
    cells = run.cells(["HOSP_Code"])
    return (
        cells.filter(usable("value"))
        .groupBy(F.col("value").alias("hosp_code"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("batch_id").alias("n_batches"))
    )


def draft_dictionary(blocks: DataFrame) -> DataFrame:
    """Column proposals per report from the headers of its blocks (``report, file_id, origin, header``).

    Columns that most blocks carry come first.  ``term`` is the most frequent
    spelling of a column, ``share`` the part of the report's blocks that have it.
    """
    # Blocks with equal headers count together, so each header is taken apart once.
    headers = blocks.groupBy("report", "header").agg(F.count("*").alias("n"))
    names = headers.withColumn("_header", F.xxhash64("header")).select("report", "_header", "n", F.explode("header").alias("raw")).filter(F.col("raw") != LINEAGE)
    known = names.withColumn("term", strip_suffix("raw")).withColumn("norm", norm_name("raw")).filter(F.col("norm") != "")
    spelled = known.groupBy("report", "norm", "term", "_header").agg(F.first("n").alias("n"))
    best = spelled.groupBy("report", "norm", "term").agg(F.sum("n").alias("n")).groupBy("report", "norm").agg(
        F.min_by("term", F.struct(-F.col("n"), F.col("term"))).alias("term")
    )
    counts = known.groupBy("report", "norm", "_header").agg(F.first("n").alias("n")).groupBy("report", "norm").agg(F.sum("n").alias("n_blocks"))
    totals = headers.groupBy("report").agg(F.sum("n").alias("total"))
    place = Window.partitionBy("report").orderBy(F.desc("n_blocks"), "norm")
    return counts.join(best, ["report", "norm"]).join(totals, "report").select(
        "report", (F.row_number().over(place) - 1).cast("int").alias("pos"), "term", "norm", "n_blocks", (F.col("n_blocks") / F.col("total")).alias("share")
    )
