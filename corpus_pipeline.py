"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept.  Stages are written as Parquet in the checkpoint
folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweld.llm import bpe, minhash, mixing, quality, repeats
from tabweld.sources.tables import materialize, read_table

LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}
PASSAGE_WORDS = 51


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``__row``, a number that no other row has.

    That is the id, unless ids are missing or repeated; then rows are numbered and saved.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("__row", F.col("doc_id"))
    return materialize(spark, docs.withColumn("__row", F.monotonically_increasing_id()))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that their text and site show to be poor or toxic."""
    numbered = _numbered(spark, docs)
    rated = quality.rate_documents(numbered, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"), carried=["__row"])
    return numbered.join(rated.where(~F.col("accepted")).select("__row"), "__row", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    numbered = _numbered(spark, docs)
    copies = minhash.near_copies(numbered.select(F.col("__row").alias("doc_id"), "text"))
    surplus = copies.where(~F.col("kept")).select(F.col("doc_id").alias("__row"))
    return numbered.join(surplus, "__row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur twice; documents with nothing left go."""
    cut = repeats.remove_passages(docs, PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    left = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return left.where("n_removed = 0 or trim(text) <> ''").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of languages that are short of their target share; none is lost."""
    labelled = docs.join(read_table(spark, tables_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    rates = mixing.fit_rates(docs, labelled.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS, least=1.0)
    return mixing.mix(docs, rates)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text into token ids."""
    return bpe.encode(docs).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
