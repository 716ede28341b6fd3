"""Connected components of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweld.sources.tables import materialize, remove_made


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links (a, b)`` the smallest node that it can reach.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of edges never grows, and a node with very many neighbours is
    pre-aggregated, so no task gathers them.  Edges are joined by merging
    shuffled parts, never by a broadcast, so the driver holds none of them.
    Every step is written to the checkpoint folder; lost executors cost one
    step at most.

    Returns ``(node, component)``; nulls and self-links are left out.
    """
    spark = links.sparkSession
    made: list[str] = []
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = materialize(spark, edges, made), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        old = made[:]
        edges = materialize(spark, small.union(least).distinct(), made)
        remove_made(spark, old)
        made = made[len(old) :]
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
