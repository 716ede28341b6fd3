"""Ready-to-run jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs (``<base_dir>/<table>.parquet``) and returns
the result as a DataFrame.  Small tables that the result needs several times
(block catalogue, header mapping, column plans) are computed and saved while
the plan is built.  Jobs that write files take an output folder; without one
they write below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweld.operators import activity as V
from tabweld.operators import admission as A
from tabweld.operators import consolidate as C
from tabweld.operators import dictionary as D
from tabweld.operators import loadtest as L
from tabweld.operators import mapping as M
from tabweld.operators import queue as Q
from tabweld.operators import run_reports as R
from tabweld.operators import runlog as G
from tabweld.operators import uploads as U
from tabweld.plans.by_report import ReportRun
from tabweld.plans.run import ConsolidationRun, percapita_batch_dict
from tabweld.sources import sinks
from tabweld.sources.tables import materialize, read_table, scratch_dir


def _run(spark: SparkSession, base_dir: str, **kwargs) -> ConsolidationRun:
    return ConsolidationRun.from_dir(spark, base_dir, **kwargs)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "extract_files")


def _dicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dictionaries")


# -- admission and catalogue --------------------------------------------------


def batch_admit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.batch_admit(_files(spark, base_dir))


def batch_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.batch_size(_files(spark, base_dir))


def extract_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.extract_blocks(_run(spark, base_dir))


def catalogue_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.catalogue_blocks(_run(spark, base_dir))


def parse_extract_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.parse_extract_records(_run(spark, base_dir))


def header_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.header_signatures(_run(spark, base_dir))


def normalize_header_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.normalize_header_names(_run(spark, base_dir))


def safe_name_part(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.safe_name_part(_dicts(spark, base_dir), _files(spark, base_dir))


def format_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.format_mix(_run(spark, base_dir))


def duplicate_file_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.duplicate_file_content(_run(spark, base_dir))


# -- dictionaries ----------------------------------------------------------------


def batch_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.batch_dictionary(_files(spark, base_dir), _dicts(spark, base_dir))


def infer_dictionary_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.infer_dictionary_lenient(_files(spark, base_dir), _dicts(spark, base_dir))


def mixed_batch_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.mixed_batch_check(_files(spark, base_dir), _dicts(spark, base_dir))


def incompatible_request_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.incompatible_request_check(
        read_table(spark, base_dir, "queue_jobs"), _files(spark, base_dir), _dicts(spark, base_dir)
    )


def dictionary_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dictionary_lookup(read_table(spark, base_dir, "queue_jobs"), _dicts(spark, base_dir))


def dictionary_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dictionary_demand(_files(spark, base_dir), _dicts(spark, base_dir))


def search_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.search_normalize(read_table(spark, base_dir, "dictionary_searches"), _dicts(spark, base_dir))


def dictionary_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dictionary_search(read_table(spark, base_dir, "dictionary_searches"), _dicts(spark, base_dir))


# -- header mapping and reports -------------------------------------------------------


def header_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.header_mapping(_run(spark, base_dir).mapping)


def fuzzy_header_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fuzzy_header_match(_run(spark, base_dir).mapping)


def core_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.core_gate(_run(spark, base_dir).mapping)


def missing_core_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.missing_core_report(_run(spark, base_dir).mapping)


def extras_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.extras_report(_run(spark, base_dir).mapping)


def renamed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.renamed_report(_run(spark, base_dir).mapping)


def detected_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.detected_report(_run(spark, base_dir).mapping)


def near_miss_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.near_miss_headers(_run(spark, base_dir).mapping)


def quarantine_bad_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table, with the id of each file that holds the bytes, and list its blocks."""
    target = out_dir or scratch_dir(spark, "quarantine")
    sinks.write_quarantine(_run(spark, base_dir), target)
    schema = "batch_id bigint, origin string, reason string"
    return spark.read.schema(schema).parquet(f"{target}/quarantine").select("batch_id", "origin", "reason")


def best_dictionary_by_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_dictionary_by_header(_run(spark, base_dir))


def mapping_reason_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.mapping_reason_mix(_run(spark, base_dir))


def drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.drift_by_month(_run(spark, base_dir))


def distinct_header_names_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.distinct_header_names_approx(_run(spark, base_dir))


def frequent_extras_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.frequent_extras_approx(_run(spark, base_dir))


def rejected_blocks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.rejected_blocks_report(_run(spark, base_dir))


def skipped_upload_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.skipped_upload_losses(_run(spark, base_dir))


# -- consolidation -------------------------------------------------------------------


def batch_output_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.batch_output_schema(_run(spark, base_dir).batch_cols)


def consolidate_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidate every batch, write its tables, reports and metadata, and return all records in long form."""
    run = _run(spark, base_dir)
    sinks.write_run(run, out_dir or scratch_dir(spark, "run"))
    return run.saved_long()


def consolidate_percapita(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrolment-roster run: batches requested as ``percapita``, CSV files only, roster dictionary."""
    roster = percapita_batch_dict(read_table(spark, base_dir, "queue_jobs"))
    run = _run(spark, base_dir, batch_dict=roster, batches=roster, csv_only=True)
    target = out_dir or scratch_dir(spark, "roster-run")
    sinks.write_wide(run, target)
    sinks.write_metadata(run, target)
    return run.saved_long()


def consolidate_without_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.consolidate_without_extras(_run(spark, base_dir))


def run_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the metadata record of every batch, as a table and as JSON lines, and return it."""
    return sinks.write_metadata(_run(spark, base_dir), out_dir or scratch_dir(spark, "metadata"))


def dominant_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.dominant_centre(_run(spark, base_dir))


def centre_from_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.centre_from_file_names(_run(spark, base_dir))


def output_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.output_file_name(_run(spark, base_dir))


def result_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.result_preview(_run(spark, base_dir))


def block_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.block_counts(_run(spark, base_dir))


def apply_column_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.apply_column_corrections(_run(spark, base_dir))


def duplicate_records_in_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.duplicate_records_in_batch(_run(spark, base_dir))


def column_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.column_fill_rates(_run(spark, base_dir))


def records_per_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.records_per_centre(_run(spark, base_dir))


# -- run logs, queue and load tests -------------------------------------------------------


def log_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.log_metadata(read_table(spark, base_dir, "run_logs"))


def log_error_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.log_error_lines(read_table(spark, base_dir, "run_logs"))


def log_info_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.log_info_lines(read_table(spark, base_dir, "run_logs"))


def error_message_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.error_message_frequency(read_table(spark, base_dir, "run_logs"))


def metadata_drift_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.metadata_drift_trend(read_table(spark, base_dir, "run_logs"))


def queue_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.queue_wait(read_table(spark, base_dir, "queue_jobs"))


def queue_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.queue_timeouts(read_table(spark, base_dir, "queue_jobs"))


def queue_concurrency_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.queue_concurrency_peak(read_table(spark, base_dir, "queue_jobs"))


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.run_history(read_table(spark, base_dir, "queue_jobs"))


def load_test_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.load_test_summary(read_table(spark, base_dir, "load_requests"))


def latency_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.latency_percentiles_approx(read_table(spark, base_dir, "load_requests"))


# -- writers ----------------------------------------------------------------------------


def consolidate_wide_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every batch wide as Parquet and ``;`` CSV; returns rows written per batch and format."""
    target = out_dir or scratch_dir(spark, "wide")
    run = _run(spark, base_dir)
    sinks.write_wide(run, target)
    return sinks.written_rows(run, f"{target}/wide_parquet", "parquet").unionByName(
        sinks.written_rows(run, f"{target}/wide_csv", "csv")
    )


def export_bom_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every batch as ``;`` CSV with a byte-order mark; returns rows written per batch."""
    target = out_dir or scratch_dir(spark, "export")
    run = _run(spark, base_dir)
    sinks.write_csv(run, f"{target}/export_csv")
    return sinks.written_rows(run, f"{target}/export_csv", "csv")


def _requests(spark: SparkSession, base_dir: str):
    from tabweld.plans import requests

    asked, files, dictionaries = read_table(spark, base_dir, "queue_jobs"), _files(spark, base_dir), _dicts(spark, base_dir)
    options = materialize(spark, requests.request_options(asked, files, dictionaries))
    run = requests.request_run(spark, options, files, dictionaries, read_table(spark, base_dir, "dictionary_terms"))
    return requests, asked, options, run


def consolidate_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consolidated table of every distinct option set that requests ask for, in long form.

    ``run_key`` names the option set and ``job_id`` the first request that asks
    for it; equal requests share one table.
    """
    _, _, options, run = _requests(spark, base_dir)
    first = options.groupBy("run_key", "batch_id").agg(F.min("job_id").alias("job_id"))
    long = run.long().withColumnRenamed("batch_id", "run_key")
    return long.join(first, "run_key").select("run_key", "job_id", "batch_id", "_archivo_origen", "record_no", "column_name", "value")


def request_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every request with its own options, keep its table, and list what it delivers under which name."""
    requests, asked, options, run = _requests(spark, base_dir)
    requests.save_request_tables(run, options, out_dir or scratch_dir(spark, "requests"))
    return requests.request_results(run, asked, options)


# Columns that all reports share, with the names some of them use instead.
COMMON_COLUMNS = ("HOSP_Code", "NombreEstablecimiento", "NombreLocal", "NumeroEpisodio", "Prevision", "PlanSalud")
COMMON_ALIASES = {
    "NroEpisodio": "NumeroEpisodio",
    "NumerodeEpisodio": "NumeroEpisodio",
    "PrevisionEpisodio": "Prevision",
    "PlanSaludEpisodio": "PlanSalud",
}


def consolidate_custom_dictionary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidate all batches to the columns that every report has, without extras or added columns."""
    name = "comun"
    dictionary = spark.createDataFrame(
        [(name, "rm", name, "", True, 0.6, False, False)],
        "nombre string, tipo string, dict_id string, descripcion string, implemented boolean, "
        "min_required_match double, allow_extra_columns boolean, create_missing_columns boolean",
    )
    rows = [(name, kind, i, c, None) for kind in ("core", "order") for i, c in enumerate(COMMON_COLUMNS)]
    rows += [(name, "alias", i, a, c) for i, (a, c) in enumerate(COMMON_ALIASES.items())]
    terms = spark.createDataFrame(rows, "dict_id string, kind string, pos int, term string, target string")
    files = _files(spark, base_dir)
    chosen = files.select("batch_id").distinct().withColumn("dict_id", F.lit(name))
    run = ConsolidationRun(spark, files, dictionary, terms, batch_dict=chosen)
    sinks.write_metadata(run, out_dir or scratch_dir(spark, "custom-run"))
    return run.long()


# -- reports of mixed batches, and what care activity follows from them ---------------


def _report_run(spark: SparkSession, base_dir: str) -> ReportRun:
    return ReportRun(_run(spark, base_dir))


def consolidate_by_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidate each file under the dictionary of its own report and write a table per batch and dictionary.

    ``groups`` below the output folder tells the batch and dictionary of each
    written table's key.
    """
    run, target = _report_run(spark, base_dir), out_dir or scratch_dir(spark, "by-report")
    sinks.write_run(run, target)
    run.groups.write.mode("overwrite").parquet(f"{target}/groups")
    return run.named_long()


def _order_terms(run: ConsolidationRun) -> DataFrame:
    return run.rules.select("dict_id", F.array_remove("order_terms", "_archivo_origen").alias("terms"))


def master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record of every dictionary once, with how often and when it was sent."""
    return V.master_table(_report_run(spark, base_dir).dictionary_fields())


def monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Care given per centre and month, each record counted once."""
    run = _report_run(spark, base_dir)
    return V.monthly_activity(V.master_table(run.dictionary_fields()), _order_terms(run))


def missing_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months for which a centre has sent no records of a report."""
    return V.missing_deliveries(monthly_activity(spark, base_dir), _files(spark, base_dir))


def care_by_profession(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appointments per centre, profession, month, age group and sex, with the patient's data from attendances."""
    run = _report_run(spark, base_dir)
    return V.care_by_profession(materialize(spark, V.master_table(run.dictionary_fields())), _order_terms(run))


def patient_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients with all numbers under which centres know them."""
    run = _report_run(spark, base_dir)
    return V.patient_index(V.master_table(run.dictionary_fields()), _order_terms(run))


def typed_attendances(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attendance records with typed values; those with problems are also stored with their original text."""
    run = _report_run(spark, base_dir)
    terms = _order_terms(run).filter(F.col("dict_id") == V.ATTENDANCES).first()
    records = run.dictionary_fields().filter(F.col("dict_id") == V.ATTENDANCES)
    typed = materialize(spark, V.typed_attendances(records, terms["terms"] if terms else []))
    target = out_dir or scratch_dir(spark, "attendances")
    typed.filter(F.size("problems") > 0).write.mode("overwrite").parquet(f"{target}/problems")
    return typed.select("batch_id", "_archivo_origen", "record_no", "hosp_code", "id_atencion", "rut", "born", "attended", "age", "problems")


def schema_drift_between_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that appear or vanish from one upload of a report to the next."""
    return U.schema_drift_between_uploads(_report_run(spark, base_dir))


def request_outcome_vs_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the rows that each request's newest log reports with the rows its consolidation gives."""
    requests, asked, options, run = _requests(spark, base_dir)
    given = requests.request_results(run, asked, options).select("job_id", F.col("filas").alias("consolidated_rows"))
    return G.request_outcomes(asked, read_table(spark, base_dir, "run_logs"), given)


def draft_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Propose the columns of a dictionary for every report that uploads name but none covers."""
    run = _run(spark, base_dir)
    names = D.implemented(run.dictionaries).select(F.lower("nombre").alias("report"))
    files = D.with_lenient_token(run.usable.select("file_id", "file_name").distinct(), run.dictionaries)
    reports = files.select("file_id", F.lower("token").alias("report")).filter(F.col("report").isNotNull())
    return R.draft_dictionary(run.usable.join(reports.join(F.broadcast(names), "report", "left_anti"), "file_id"))
