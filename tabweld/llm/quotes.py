"""Conversations from messages that quote each other.

Replies in mail and forums repeat what they answer as lines marked ``>``, with
one more mark for each level of quotation.  The marks tell how deep a passage is
nested, and the passage itself tells which message it came from.  This module
finds those messages, orders replies below them and drops the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweld.sources.tables import materialize, remove_made

_MARKS = r"^[ \t]*>[> \t]*"
_PASSAGE, _LEVEL = "\x01", "\x02"


def quote_lines(text: Column) -> Column:
    """The lines of a text as ``array<struct<level, body>>``; level 0 is not quoted."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n")
    return F.transform(
        lines,
        lambda x: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(x, _MARKS, "").alias("body"),
        ),
    )


def passages(lines: Column) -> Column:
    """Paragraphs of one quote level as ``array<struct<level, key>>``.

    The key is a digest of the paragraph in lower case with white space
    collapsed, so that line breaks moved by a mail program do not matter.
    """

    def piece(x: Column, i: Column) -> Column:
        previous = F.get(lines, i - 1)
        body = F.translate(x["body"], _PASSAGE + _LEVEL, "  ")
        starts = (i == 0) | (previous["level"] != x["level"]) | (F.trim(previous["body"]) == "")
        return F.concat(F.when(starts, F.concat(F.lit(_PASSAGE), x["level"].cast("string"), F.lit(_LEVEL))).otherwise(" "), body)

    parts = F.split(F.array_join(F.transform(lines, piece), ""), _PASSAGE)
    cut = F.transform(parts, lambda p: F.split(p, _LEVEL))
    tidy = F.transform(
        F.filter(cut, lambda p: F.size(p) == 2),
        lambda p: F.struct(
            F.get(p, F.lit(0)).cast("int").alias("level"),
            F.trim(F.regexp_replace(F.lower(F.get(p, F.lit(1))), r"\s+", " ")).alias("words"),
        ),
    )
    return F.transform(F.filter(tidy, lambda p: p["words"] != ""), lambda p: F.struct(p["level"], F.md5(p["words"]).alias("key")))


def own_text(lines: Column) -> Column:
    """What the sender wrote: the lines that are not quoted."""
    kept = F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["body"]), "\n")
    return F.regexp_replace(F.regexp_replace(kept, r"^\s+|\s+$", ""), r"\n{3,}", "\n\n")


def link_replies(messages: DataFrame) -> DataFrame:
    """Order messages below the ones that they quote and drop the quotes.

    ``messages`` has ``conv_id``, ``turn`` (order of arrival), ``text`` and any
    other columns.  Returns every row with its quotes cut from ``text``, and

    * ``reply_to``: turn of the message that the outermost known quote comes
      from (the latest of several, and the first message with that passage);
    * ``thread``: turn of the first message that the chain of replies leads to;
    * ``depth``: number of replies up to there.

    Rows in the order ``conv_id, thread, turn`` form conversations in which each
    reply follows its original.  Existing columns with these names are replaced.
    A message without known quotes starts a thread.  Null texts count as empty.
    Rows without a conversation or turn link with nothing and have no thread.
    Repeated rows get the same answers.

    Passages are counted per conversation and digest before they are joined,
    so a passage that very many messages share meets each of them once.
    """
    spark = messages.sparkSession
    kept = [c for c in messages.columns if c.lower() not in {"reply_to", "thread", "depth"}]
    split = messages.select(*kept).withColumn("__lines", quote_lines(F.col("text")))
    parts = split.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.explode(passages(F.col("__lines"))).alias("p"))
    parts = materialize(spark, parts.select("conv_id", "turn", "p.level", "p.key"))

    originals = parts.where("level = 0").groupBy("conv_id", "key").agg(F.min("turn").alias("origin"))
    quoted = parts.where("level > 0").join(originals, ["conv_id", "key"]).where("origin < turn")
    best = F.min(F.struct("level", (-F.col("origin")).alias("newest")))
    replies = quoted.groupBy("conv_id", "turn").agg(best.alias("b")).select("conv_id", "turn", (-F.col("b.newest")).alias("reply_to"))
    chains = _first_messages(replies)

    answers = chains.select(F.col("conv_id").alias("__c"), F.col("turn").alias("__t"), "reply_to", "thread", "depth")
    joined = split.join(answers, (F.col("conv_id") == F.col("__c")) & (F.col("turn") == F.col("__t")), "left")
    return joined.select(
        *[own_text(F.col("__lines")).alias(c) if c == "text" else c for c in kept],
        "reply_to",
        F.when(F.col("conv_id").isNotNull(), F.coalesce("thread", "turn")).alias("thread"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
    )


def _first_messages(replies: DataFrame) -> DataFrame:
    """Follow each reply to the first message of its chain, doubling the distance at every step."""
    spark = replies.sparkSession
    made: list[str] = []
    now = materialize(spark, replies.withColumn("thread", F.col("reply_to")).withColumn("depth", F.lit(1).cast("long")), made)
    while True:
        up = now.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        if now.join(up, ["conv_id", "thread"], "left_semi").isEmpty():
            return now
        further = now.join(up, ["conv_id", "thread"], "left").select(
            "conv_id",
            "turn",
            "reply_to",
            F.coalesce("next", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )
        old = made[:]
        now = materialize(spark, further, made)
        remove_made(spark, old)
        made = made[len(old) :]
