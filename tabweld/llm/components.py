"""Dividing large groups into pair tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_tasks(members: DataFrame, group: list[str], node: str, block_rows: int) -> DataFrame:
    """Deal the members of each group to tasks so that every two of them meet in a task.

    A group of up to ``block_rows`` rows is one task.  A larger one is cut
    into blocks by a hash of ``node``, with one task for every two blocks, so a
    group that holds much of the table is never gathered whole.  Adds ``task``, a
    key, and ``half``, which tells the first block of a task (0) from the second.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks"))
    dealt = members.join(sizes.where("n_blocks > 1"), group, "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(node), F.col("n_blocks")).cast("int")
    return (
        dealt.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("half", (F.col("own") > F.col("other")).cast("int"))
        .withColumn("task", F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("n_blocks", "own", "other")
    )
