"""Target-schema dictionaries: terms, choice per batch, lookups and search.

A dictionary is a catalogue row (``dictionaries``) plus its terms as rows
(``dictionary_terms``: kinds ``core``, ``recommended``, ``pattern``,
``alias``, ``order``).  Both tables have a fixed, small size, so they are
broadcast into joins.  Batches choose a dictionary from the tokens in their
file names; requests name one explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweld.functions.names import norm_name, search_norm_udf
from tabweld.operators.admission import admit_files

DEFAULT_DICT = "default"
KIND_RANK = {"core": 0, "recommended": 1, "order": 2}

# Dictionary token in a file name as the command-line run reads it: 'RM-' and the
# shortest run without '.' or '_' that ends before '_', '.csv', '.zip' or the end.
STRICT_TOKEN = r"(?i)(RM-[^._]+?)(?:_|\.(?:csv|zip)|$)"
# Token as the upload screen reads it: 'RM-' and the longest run without '.' or '_'.
LENIENT_TOKEN = r"(?i)(RM-[^._]+)"
# Prefixes removed from catalogue names before looking for them inside a file name.
CATALOGUE_PREFIX = r"(?i)^(RM-|Percapita-)"


def terms_with_norms(terms: DataFrame) -> DataFrame:
    """Dictionary terms (duplicates collapsed) with the norm of each term."""
    base = terms.dropDuplicates(["dict_id", "kind", "pos"])
    return base.withColumn("term_norm", norm_name("term"))


def implemented(dictionaries: DataFrame) -> DataFrame:
    return dictionaries.filter(F.col("implemented") & F.col("dict_id").isNotNull())


def dictionary_rules(dictionaries: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per implemented dictionary: threshold, flags and its term lists in order.

    Columns: dict_id, nombre, tipo, min_required_match, allow_extra_columns,
    create_missing_columns, core, recommended, order_terms, patterns (arrays of strings).
    """
    def listed(kind: str) -> Column:
        return F.transform(
            F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("pos", "term")))),
            lambda s: s["term"],
        )

    lists = terms.dropDuplicates(["dict_id", "kind", "pos"]).groupBy("dict_id").agg(
        listed("core").alias("core"),
        listed("recommended").alias("recommended"),
        listed("order").alias("order_terms"),
        listed("pattern").alias("patterns"),
    )
    empty = F.array().cast("array<string>")
    return (
        implemented(dictionaries)
        .join(lists, "dict_id", "left")
        .select(
            "dict_id", "nombre", "tipo",
            F.coalesce(F.col("min_required_match"), F.lit(0.6)).alias("min_required_match"),
            F.coalesce(F.col("allow_extra_columns"), F.lit(True)).alias("allow_extra_columns"),
            F.coalesce(F.col("create_missing_columns"), F.lit(True)).alias("create_missing_columns"),
            *[F.coalesce(F.col(c), empty).alias(c) for c in ("core", "recommended", "order_terms", "patterns")],
        )
    )


def strict_token(file_name: Column) -> Column:
    token = F.regexp_extract(file_name, STRICT_TOKEN, 1)
    return F.when(token != "", token)


def lenient_regex_token(file_name: Column) -> Column:
    token = F.regexp_extract(file_name, LENIENT_TOKEN, 1)
    return F.when(token != "", token)


def batch_dictionary(files: DataFrame, dictionaries: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Dictionary of each batch with an admitted file, from the tokens in its file names.

    Exactly one distinct token (case-sensitive) that names an implemented
    ``rm`` dictionary, ignoring case, selects it; anything else selects
    ``default``.  ``decided`` may pass decisions already computed by
    :func:`tabweld.operators.admission.admit_files`.
    """
    admitted = (admit_files(files) if decided is None else decided).filter("admitted")
    per_batch = admitted.groupBy("batch_id").agg(
        F.count_distinct(strict_token(F.col("file_name"))).cast("int").alias("n_tokens"),
        F.min(strict_token(F.col("file_name"))).alias("_token"),
    )
    rm = implemented(dictionaries).filter(F.col("tipo") == "rm").select(
        F.lower("nombre").alias("_lname"), F.col("dict_id").alias("_match")
    )
    return (
        per_batch.join(
            F.broadcast(rm),
            (F.col("n_tokens") == 1) & (F.lower(F.col("_token")) == F.col("_lname")),
            "left",
        )
        .select("batch_id", "n_tokens", F.coalesce("_match", F.lit(DEFAULT_DICT)).alias("dict_id"))
    )


def _catalogue_names(dictionaries: DataFrame) -> Column:
    """Every catalogue name, longest first (ties by name), with its searchable remainder.

    The catalogue is a fixed table of about a hundred rows, so it becomes a
    literal array carried by the expression rather than a joined table.
    """
    rows = dictionaries.select(
        "nombre", F.lower(F.regexp_replace("nombre", CATALOGUE_PREFIX, "")).alias("rest")
    ).distinct().collect()
    ordered = sorted(rows, key=lambda r: (-len(r["nombre"]), r["nombre"]))
    return F.array(*[F.struct(F.lit(r["nombre"]).alias("nombre"), F.lit(r["rest"]).alias("rest")) for r in ordered])


def with_lenient_token(files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add ``token``: the 'RM-' token of the name, else the longest catalogue name found inside it."""
    lowered = F.lower(F.col("file_name"))
    fallback = F.try_element_at(
        F.filter(_catalogue_names(dictionaries), lambda e: F.instr(lowered, e["rest"]) > 0), F.lit(1)
    )["nombre"]
    return files.withColumn("token", F.coalesce(lenient_regex_token(F.col("file_name")), fallback))


def infer_dictionary_lenient(files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    return with_lenient_token(files.select("file_id", "file_name"), dictionaries).select("file_id", "token")


def _admitted_tokens(files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    admitted = admit_files(files).filter("admitted").select("file_id", "batch_id", "file_name")
    return with_lenient_token(admitted, dictionaries)


def mixed_batch_check(files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Batches whose admitted files name more than one dictionary."""
    tokens = _admitted_tokens(files, dictionaries).groupBy("batch_id").agg(
        F.array_sort(F.collect_set("token")).alias("tokens")
    )
    return tokens.withColumn("mixed", F.size("tokens") > 1)


def incompatible_request_check(jobs: DataFrame, files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Requests whose chosen dictionary differs (by norm) from a dictionary named by the batch's files."""
    requests = jobs.filter(F.col("dict_nombre").isNotNull() & (F.col("dict_nombre") != "")).select(
        "job_id", "batch_id", norm_name("dict_nombre").alias("chosen")
    )
    file_tokens = (
        _admitted_tokens(files, dictionaries)
        .filter(F.col("token").isNotNull())
        .select("batch_id", norm_name("token").alias("token_norm"))
        .groupBy("batch_id", "token_norm")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    return (
        requests.join(file_tokens, "batch_id", "left")
        .groupBy("job_id")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("token_norm") != F.col("chosen"), F.col("n_files"))), F.lit(0)
            ).cast("bigint").alias("n_conflicting")
        )
        .withColumn("incompatible", F.col("n_conflicting") > 0)
        .select("job_id", "incompatible", "n_conflicting")
    )


def dictionary_demand(files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Which catalogue names admitted uploads ask for, implemented or not."""
    catalogue = dictionaries.select(
        F.lower("nombre").alias("_lname"), F.col("nombre").alias("_nombre"), F.col("implemented").alias("_impl")
    )
    tokens = _admitted_tokens(files, dictionaries).filter(F.col("token").isNotNull())
    return (
        tokens.join(F.broadcast(catalogue), F.lower(F.col("token")) == F.col("_lname"), "left")
        .withColumn("nombre", F.coalesce("_nombre", "token"))
        .groupBy("nombre")
        .agg(
            F.max("_impl").alias("implemented"),
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
    )


def dictionary_lookup(jobs: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Dictionary each request resolves to; unknown or partial requests get ``default``."""
    explicit = (
        F.col("dict_tipo").isNotNull() & (F.col("dict_tipo") != "")
        & F.col("dict_nombre").isNotNull() & (F.col("dict_nombre") != "")
    )
    lowered_tipo = F.lower("tipo")
    effective = F.when(explicit, F.lower("dict_tipo")).otherwise(
        F.when(lowered_tipo == "auto", F.lit("rm")).otherwise(lowered_tipo)
    )
    known = implemented(dictionaries).select(
        F.col("tipo").alias("_tipo"), F.col("nombre").alias("_nombre"), F.col("dict_id").alias("_dict_id")
    )
    return (
        jobs.withColumn("effective_tipo", effective)
        .withColumn("_explicit", explicit)
        .join(
            F.broadcast(known),
            F.col("_explicit") & (F.col("_tipo") == F.lower("dict_tipo")) & (F.col("_nombre") == F.col("dict_nombre")),
            "left",
        )
        .select("job_id", "effective_tipo", F.coalesce("_dict_id", F.lit(DEFAULT_DICT)).alias("dict_id"))
    )


def search_normalize(searches: DataFrame, dictionaries: DataFrame) -> DataFrame:
    raw = (
        searches.filter(F.col("query").isNotNull()).select(F.col("query").alias("raw"))
        .unionByName(dictionaries.select(F.col("nombre").alias("raw")))
        .distinct()
    )
    return raw.withColumn("norm", search_norm_udf("raw"))


def _is_subsequence(q: Column, n: Column) -> Column:
    """True when the characters of ``q`` appear in ``n`` in order."""
    chars = F.split(q, "")
    # Walk n keeping the index of the next character of q still to find.
    found = F.aggregate(
        F.split(n, ""),
        F.lit(1),
        lambda acc, ch: F.when(
            (acc <= F.size(chars)) & (ch == F.element_at(chars, acc)), acc + 1
        ).otherwise(acc),
    )
    return found > F.size(chars)


def search_score(q: Column, n: Column) -> Column:
    """Ranking score of catalogue name ``n`` for normalised query ``q`` (0 = no match)."""
    words = F.filter(F.split(q, " "), lambda w: w != "")
    word_pos = F.transform(words, lambda w: F.instr(n, w) - 1)
    found_pos = F.filter(word_pos, lambda p: p >= 0)
    token_score = F.aggregate(
        found_pos, F.lit(0), lambda acc, p: acc + (F.lit(140) - F.least(p, F.lit(120)))
    )
    compact_q = F.regexp_replace(q, r"\s+", "")
    compact_n = F.regexp_replace(n, r"\s+", "")
    return (
        F.when(q == "", 1)
        .when(n == "", 0)
        .when(n == q, 1200)
        .when(n.startswith(q), 1000 - (F.length(n) - F.length(q)))
        .when(F.instr(n, q) > 0, 880 - (F.instr(n, q) - 1))
        .when((F.size(found_pos) == F.size(words)) & (F.size(words) > 0), 600 + token_score)
        .when(F.size(found_pos) > 0, 320 + token_score)
        .when(
            (F.length(compact_q) >= 3) & _is_subsequence(compact_q, compact_n),
            220 - F.greatest(F.lit(0), F.length(compact_n) - F.length(compact_q)),
        )
        .otherwise(0)
        .cast("int")
    )


def dictionary_search(searches: DataFrame, dictionaries: DataFrame, top: int = 10) -> DataFrame:
    """Top catalogue names per typed search: implemented first, score desc, name asc.

    Users type the same few texts over and over, so every distinct text is
    scored once against the catalogue names of its type (a fixed, broadcast
    table of about a hundred rows) and its short list is joined back.
    """
    catalogue = dictionaries.select(
        F.col("tipo").alias("_tipo"), "nombre", "implemented", search_norm_udf("nombre").alias("_n")
    )
    typed = searches.filter(F.col("query").isNotNull()).select("search_id", "tipo", "query")
    queries = typed.select("tipo", "query").distinct().withColumn("_q", search_norm_udf("query"))
    scored = queries.join(F.broadcast(catalogue), F.col("tipo") == F.col("_tipo")).withColumn(
        "score", search_score(F.col("_q"), F.col("_n"))
    )
    order = F.struct((~F.col("implemented")).alias("later"), (-F.col("score")).alias("less"), "nombre", "implemented", "score")
    found = scored.filter(F.col("score") > 0).groupBy("tipo", "query").agg(
        F.slice(F.array_sort(F.collect_list(order)), 1, top).alias("names")
    )
    return (
        typed.join(found, ["tipo", "query"])
        .select("search_id", F.posexplode("names").alias("place", "hit"))
        .select("search_id", (F.col("place") + 1).alias("rank"), "hit.nombre", "hit.score", "hit.implemented")
    )


# Reference SQL (DuckDB) for the dictionary each request resolves to.
DICTIONARY_LOOKUP_SQL = """
SELECT j.job_id,
       CASE WHEN coalesce(j.dict_tipo, '') <> '' AND coalesce(j.dict_nombre, '') <> '' THEN lower(j.dict_tipo)
            WHEN lower(j.tipo) = 'auto' THEN 'rm' ELSE lower(j.tipo) END AS effective_tipo,
       coalesce(d.dict_id, 'default') AS dict_id
FROM queue_jobs j
LEFT JOIN dictionaries d
  ON coalesce(j.dict_tipo, '') <> '' AND coalesce(j.dict_nombre, '') <> ''
 AND d.implemented AND d.dict_id IS NOT NULL
 AND d.tipo = lower(j.dict_tipo) AND d.nombre = j.dict_nombre
"""

# Reference SQL (DuckDB) for each batch's dictionary chosen from file-name tokens.
BATCH_DICTIONARY_SQL = """
WITH ranked AS (
  SELECT *, ends_with(file_name, '.csv') OR ends_with(file_name, '.zip') AS ext_ok,
         row_number() OVER (PARTITION BY batch_id, file_name ORDER BY uploaded_at, upload_pos, file_id) AS rk
  FROM extract_files
), first_pass AS (
  SELECT *, CASE WHEN NOT ext_ok THEN 'extension' WHEN rk > 1 THEN 'duplicate_name'
                 WHEN NOT selected THEN 'not_selected' END AS r0
  FROM ranked
), keeps_csv AS (
  SELECT DISTINCT batch_id FROM first_pass WHERE r0 IS NULL AND ends_with(file_name, '.csv')
), admitted AS (
  SELECT p.batch_id, p.file_name FROM first_pass p LEFT JOIN keeps_csv k USING (batch_id)
  WHERE p.r0 IS NULL AND NOT (ends_with(p.file_name, '.zip') AND k.batch_id IS NOT NULL)
), tokens AS (
  SELECT batch_id,
         nullif(regexp_extract(file_name, '(?i)(RM-[^._]+?)(?:_|\\.(?:csv|zip)|$)', 1), '') AS token
  FROM admitted
), per_batch AS (
  SELECT batch_id, CAST(count(DISTINCT token) AS INTEGER) AS n_tokens, min(token) AS token
  FROM tokens GROUP BY batch_id
)
SELECT b.batch_id, b.n_tokens, coalesce(d.dict_id, 'default') AS dict_id
FROM per_batch b
LEFT JOIN dictionaries d
  ON b.n_tokens = 1 AND d.implemented AND d.dict_id IS NOT NULL AND d.tipo = 'rm'
 AND lower(d.nombre) = lower(b.token)
"""
