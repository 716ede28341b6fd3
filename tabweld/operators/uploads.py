"""What changes from one upload to the next, what skipped uploads would lose, and why blocks are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweld.functions.names import norm_name
from tabweld.operators import dictionary as D
from tabweld.operators import mapping as M
from tabweld.operators.mapping import LINEAGE
from tabweld.operators.queue import rank_within
from tabweld.sources import extracts

COPIES = ("duplicate_name", "zip_with_csv")


def _fingerprints(run, files: DataFrame) -> DataFrame:
    """``batch_id, file_id, fingerprint, n`` of all records: equal for equal names and values in equal order."""
    headers = extracts.catalogue(run.spark, files).where("status = 'ok'").select("header_key", "header").dropDuplicates(["header_key"])
    cells = F.filter(F.arrays_zip("header", F.col("fields").alias("value")), lambda c: c["header"] != LINEAGE)
    records = extracts.records(run.spark, files).join(run.keep(headers), "header_key")
    # As JSON, nulls and borders between cells count.
    return records.groupBy("batch_id", "file_id", F.md5(F.to_json(cells)).alias("fingerprint")).agg(F.count("*").alias("n"))


def skipped_upload_losses(run) -> DataFrame:
    """Per file left out as a copy: how many records it holds, and how many no admitted file of its batch has.

    Equal records of a file are counted before they meet the admitted ones, and only batches
    with skipped copies are read.
    """
    skipped = run.keep(run.decisions.where(F.col("reason").isin(*COPIES)).select("file_id", "batch_id", "reason"))
    copies = run.files.join(skipped.select("file_id"), "file_id", "left_semi")
    kept = run.admitted.join(skipped.select("batch_id").distinct(), "batch_id", "left_semi")
    held = _fingerprints(run, kept).select("batch_id", "fingerprint").distinct()
    own = run.keep(_fingerprints(run, copies))
    lost = own.join(held, ["batch_id", "fingerprint"], "left_anti").groupBy("file_id").agg(F.sum("n").alias("n_lost"))
    sizes = own.groupBy("file_id").agg(F.sum("n").alias("n_records"))
    corrupt = extracts.catalogue(run.spark, copies).where("status = 'corrupt'").select("file_id", F.lit(False).alias("readable"))

    def count(n: str) -> Column:
        return F.when(F.col("readable"), F.coalesce(n, F.lit(0))).cast("bigint").alias(n)

    told = skipped.join(corrupt, "file_id", "left").join(sizes, "file_id", "left").join(lost, "file_id", "left")
    return told.withColumn("readable", F.coalesce("readable", F.lit(True))).select(
        "file_id", "batch_id", "reason", "readable", count("n_records"), count("n_lost")
    )


def schema_drift_between_uploads(run) -> DataFrame:
    """Columns that appear or vanish from one upload of a report to the next in the same batch.

    ``run`` consolidates by report (:class:`tabweld.plans.by_report.ReportRun`).  Uploads are
    compared by a key of their column set, so only those that differ list their columns.
    """
    m = run.mapping
    names = m.positions.select("sig", norm_name("final").alias("column_name")).where("column_name <> ''").distinct()
    files = D.with_lenient_token(run.base.usable.select("file_id", "file_name").distinct(), run.base.dictionaries)
    reports = files.select("file_id", F.coalesce(F.lower("token"), F.lit("")).alias("report"))
    real = run.groups.select(F.col("key").alias("group"), F.col("batch_id").alias("batch"))
    blocks = m.blocks.withColumnRenamed("batch_id", "group").join(real, "group").join(reports, "file_id")
    upload = [F.col("batch").alias("batch_id"), "report", "uploaded_at"]
    # A set of headers decides the columns; there are few such sets.
    uploads = blocks.groupBy(*upload).agg(F.array_sort(F.collect_set("sig")).alias("sigs"))
    uploads = run.keep(uploads.withColumn("headers", F.md5(F.array_join("sigs", ""))))
    sets = uploads.groupBy("headers").agg(F.first("sigs").alias("sigs")).select("headers", F.explode("sigs").alias("sig")).join(names, "sig")
    sets = run.keep(sets.groupBy("headers").agg(F.array_sort(F.collect_set("column_name")).alias("columns")))

    owned = uploads.select(F.struct("batch_id", "report").alias("owner"), "uploaded_at", "headers")
    ranked = run.keep(rank_within(owned, "owner", [F.col("uploaded_at")]))
    before = ranked.select("owner", (F.col("rank") + 1).alias("rank"), F.col("uploaded_at").alias("previous_at"), F.col("headers").alias("earlier"))
    changed = ranked.join(before, ["owner", "rank"]).where("headers <> earlier")
    both = changed.join(sets, "headers", "left").join(sets.select(F.col("headers").alias("earlier"), F.col("columns").alias("old")), "earlier", "left")
    none = F.array().cast("array<string>")
    new, old = F.coalesce("columns", none), F.coalesce("old", none)

    def only(these: Column, those: Column, change: str) -> Column:
        return F.transform(F.array_except(these, those), lambda c: F.struct(c.alias("column_name"), F.lit(change).alias("change")))

    changes = F.concat(only(new, old, "added"), only(old, new, "removed"))
    return both.select("owner.*", "uploaded_at", "previous_at", F.inline(changes)).select(
        "batch_id", "report", "uploaded_at", "column_name", "change", "previous_at"
    )


def rejected_blocks_report(run) -> DataFrame:
    """Per rejected block, the core columns it lacks and the other dictionary that would fit its header best.

    Each distinct rejected header is mapped under every other dictionary, fuzzy matches included.
    """
    m = run.mapping
    finals = m.positions.groupBy("sig").agg(F.collect_set("final").alias("finals"))
    lacks = F.filter("core", lambda t: ~F.array_contains(F.coalesce("finals", F.array().cast("array<string>")), t))
    rejected = m.gate.where("not accepted").join(finals, "sig", "left").join(m.sigs, "sig")
    rejected = run.keep(rejected.select("sig", "dict_id", "header", lacks.alias("missing")))

    rules = F.broadcast(run.rules.where(F.size("core") > 0).select(F.col("dict_id").alias("other"), "min_required_match"))
    tried = rejected.join(rules, F.col("other") != F.col("dict_id")).select(
        F.sha2(F.to_json(F.struct("other", "header")), 256).alias("tried"), "sig", "other", "header", "min_required_match"
    )
    tried = run.keep(tried)
    sigs = tried.select(F.col("tried").alias("sig"), F.col("other").alias("dict_id"), "header").dropDuplicates(["sig"])
    fits = M.map_signatures(m.blocks, sigs, run.rules, run.terms, run.keep).gate
    scored = tried.join(fits.select(F.col("sig").alias("tried"), (F.col("matched") / F.col("total")).alias("ratio")), "tried").where("ratio > 0")
    best = scored.groupBy("sig").agg(F.min_by(F.struct("other", "ratio", "min_required_match"), F.struct(-F.col("ratio"), "other")).alias("best"))
    reached = F.coalesce(F.col("best.ratio") >= F.col("best.min_required_match"), F.lit(False))
    told = rejected.join(best, "sig", "left").select(
        "sig", "missing", F.col("best.other").alias("best_dict_id"), F.coalesce("best.ratio", F.lit(0.0)).alias("best_ratio"),
        F.when(reached, "wrong_dictionary").otherwise("broken_export").alias("cause"),
    )
    return m.blocks.select("sig", "batch_id", "origin", "dict_id").join(told, "sig").drop("sig")
