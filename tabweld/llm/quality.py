"""Document quality from text and site, by hierarchical empirical Bayes.

A text classifier gives each document its own evidence.  The evidence of a
host's documents gives the host's rate of good documents, that of a section of
the host (its path) the section's rate.  A section with few documents is pulled
towards its host, a host with few towards all documents; how strongly is
estimated from how much the rates really differ.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.llm import text_classifier
from tabweld.llm.arrow import with_batch_columns
from tabweld.sources.tables import materialize

GOOD, POOR, TOXIC = 0, 1, 2


def _strength(groups: DataFrame, total: str, n: str, mean: Column) -> float:
    """How many documents a group's prior counts for, by the method of moments."""
    rate = F.col(total) / F.col(n)
    row = groups.where(F.col(n) > 0).agg(
        F.sum(F.col(n) * (rate - mean) ** 2).alias("spread"),
        F.sum(mean * (1 - mean)).alias("noise"),
        F.sum(n).alias("n"),
        F.sum(F.col(n) * mean * (1 - mean)).alias("level"),
    ).first()
    if not row["n"]:
        return 1.0
    between = max(row["spread"] - row["noise"], 0.0) / row["n"]
    return float(np.clip(row["level"] / row["n"] / max(between, 1e-9), 1.0, 1e6))


def rate_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5, carried: Sequence[str] = ()) -> DataFrame:
    """Judge every document: ``doc_id``, ``text_posterior``, ``toxic_posterior``, ``site_rate``, ``posterior``, ``accepted``.

    ``labels`` has ``doc_id, quality, toxic`` (0 or 1) for some documents; a
    document is good when its quality is 1 and it is not toxic.  ``posterior``
    combines text and site; documents below ``least`` are not accepted.  Columns of ``docs``
    named in ``carried`` follow, to tell rows apart whose ids are missing or repeated.

    A document never counts as evidence for its own site.  Null hosts use the rate
    of all documents, null paths that of their host.  Null and empty texts hold
    no evidence, so they get what the classifier gives texts without words.
    Repeated rows are judged one by one.  Without labels everything is accepted.
    """
    spark = docs.sparkSession
    label = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    model = text_classifier.fit(docs, labels.select("doc_id", label.alias("label")), 3)
    shared = spark.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> list[pa.Array]:
        found = shared.value.posteriors(texts)
        return [pa.array(found[:, GOOD]), pa.array(found[:, TOXIC])]

    added = [T.StructField("text_posterior", T.DoubleType()), T.StructField("toxic_posterior", T.DoubleType())]
    rows = docs.select("doc_id", *carried, "text", host.cast("string").alias("host"), path.cast("string").alias("path"))
    judged = materialize(spark, with_batch_columns(rows, ["text"], added, judge).drop("text"))

    mean = F.lit(float(judged.agg(F.avg("text_posterior")).first()[0] or 0.5))
    paths = judged.where("host is not null").groupBy("host", "path").agg(F.sum("text_posterior").alias("path_good"), F.count("*").alias("path_n"))
    paths = materialize(spark, paths)
    hosts = paths.groupBy("host").agg(F.sum("path_good").alias("host_good"), F.sum("path_n").alias("host_n"))
    host_weight = _strength(hosts, "host_good", "host_n", mean)
    sites = paths.join(hosts, "host")
    of_host = (F.col("host_good") + host_weight * mean) / (F.col("host_n") + host_weight)
    path_weight = _strength(sites.where("path is not null"), "path_good", "path_n", of_host)

    own = F.col("text_posterior")
    host_rate = (F.col("host_good") - own + host_weight * mean) / (F.col("host_n") - 1 + host_weight)
    path_rate = (F.col("path_good") - own + path_weight * F.col("host_rate")) / (F.col("path_n") - 1 + path_weight)
    keyed = judged.join(sites.withColumnRenamed("host", "h").withColumnRenamed("path", "p"), F.expr("host = h and path <=> p"), "left")
    rated = keyed.withColumn("host_rate", F.coalesce(host_rate, mean)).withColumn(
        "site_rate", F.when(F.col("path").isNull(), F.col("host_rate")).otherwise(F.coalesce(path_rate, F.col("host_rate")))
    )

    def log_odds(p: Column) -> Column:
        inside = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.log(inside / (1 - inside))

    combined = log_odds(own) + log_odds(F.col("site_rate")) - log_odds(mean)
    posterior = 1 / (1 + F.exp(-combined))
    return rated.select(
        "doc_id", "text_posterior", "toxic_posterior", "site_rate", posterior.alias("posterior"), (posterior >= least).alias("accepted"), *carried
    )
