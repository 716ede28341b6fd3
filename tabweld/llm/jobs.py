"""Ready-to-run jobs over stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweld.llm import ann, bpe, cap_filters, minhash, mixing, quality, repeats, suffix_tree_lm, token_store, toxicity
from tabweld.sources.tables import read_table, scratch_dir


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def store_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as seekable token files and describe what the files hold."""
    folder = scratch_dir(spark, "token-files")
    token_store.store(read_table(spark, tables_dir, "documents"), folder)
    return token_store.read_digests(spark, folder).select("doc_id", "start", "digest.n_tokens", "digest.ids_crc32")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-copies among all documents and mark the one to keep of each group."""
    return minhash.near_copies(read_table(spark, tables_dir, "documents"), percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_equal_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link near-equal vectors of the same label and mark the one to keep of each group."""
    return cap_filters.near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every 400-byte string that occurs twice; describes and gives what is left of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, length=400).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = suffix_tree_lm.score(docs, ~held_out)
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def rate_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by their text and by the other documents of their source and language section."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.rate_documents(docs, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))

LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def fit_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit how often to use each document so that languages reach their target shares of tokens.

    The labelled documents train the language classifier; every document keeps
    a rate of at least one, so no document is lost.
    """
    docs = read_table(spark, tables_dir, "documents")
    labelled = docs.join(read_table(spark, tables_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    rates = mixing.fit_rates(docs, labelled.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS, least=1.0)
    return rates.withColumn("uses", mixing.copies(F.col("rate"), F.col("doc_id")))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labelled = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, labelled)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )
