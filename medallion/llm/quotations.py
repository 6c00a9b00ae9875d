"""Conversations in reply order, rebuilt from the passages that messages quote.

Mail and forum messages repeat what they answer behind ``>`` signs, a sign more for
each level.  A quoted line is looked up among the lines that earlier messages of the
conversation wrote themselves, which tells what a message replies to.  Lines quoted
together come from one message, so a line that was written again later misleads only
where all of them were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.llm.graph import Steps

_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _passage(line: Column) -> Column:
    """A hash of a line, whatever its case, spaces and punctuation."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.trim(plain) != "", F.xxhash64(F.trim(plain)))


def link_quotations(messages: DataFrame, template: str = "<|%s|>\n%s") -> DataFrame:
    """Find what each message replies to, and take the quotes out.

    ``messages`` has conv_id, turn, role and text.  Returns conv_id, turn, role,
    message (without quoted lines), quote_levels (the deepest nesting), reply_to (turn
    of the latest message quoted at the first level, or else at the first deeper level
    where one is found; null if none is), thread (turn of the message that the chain of
    replies starts from) and formatted (role and message by ``template``).  Ordered by conv_id, thread and turn, every reply
    follows what it answers.

    A line that several messages wrote belongs to the latest of them before the quote.
    Every input row gives a row.  A null text counts as empty; rows without conv_id or turn are kept
    and reply to nothing.
    """
    steps = Steps(messages.sparkSession, "quotations")
    # Each line of the message's own starts a block, which the quoted lines after it belong to.
    blocks = F.split(F.coalesce("text", F.lit("")), r"\r?\n(?![ \t]*>)")
    lines = F.flatten(F.transform(blocks, lambda block, number: F.transform(F.split(block, "\r?\n"), lambda line: F.struct(
        number.alias("block"),
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("line"),
    ))))
    parsed = steps.save(messages.select("conv_id", "turn", "role", lines.alias("lines")))
    each = parsed.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.inline("lines"))
    block = F.when(F.col("level") > 0, F.col("block")).alias("block")
    passages = each.select("conv_id", "turn", block, "level", _passage(F.col("line")).alias("passage")).where("passage is not null").distinct()
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    credited = passages.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
    # The message quoted wrote all lines of the block, so it is none after the earliest of their writers.
    sources = credited.where("level > 0 and source is not null").groupBy("conv_id", "turn", "block", "level").agg(F.min("source").alias("source"))
    nearest = F.max(F.struct((-F.col("level")).alias("nearness"), "source"))
    replies = steps.save(sources.groupBy("conv_id", "turn").agg(nearest["source"].alias("reply_to")))
    # Each round doubles how far up the chain of replies a message looks.
    threads = replies.withColumnRenamed("reply_to", "thread")
    while True:
        above = threads.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"))
        moved = steps.save(threads.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("above", "thread").alias("thread"), F.col("above").isNotNull().alias("moved")
        ))
        threads = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    own = F.array_join(F.transform(F.filter("lines", lambda one: one["level"] == 0), lambda one: one["line"]), "\n")
    joined = parsed.join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
    message = F.regexp_replace(own, r"^\s+|\s+$", "")
    return joined.select(
        "conv_id", "turn", "role", message.alias("message"), F.array_max("lines.level").alias("quote_levels"),
        "reply_to", F.coalesce("thread", "turn").alias("thread"),
    ).withColumn("formatted", F.format_string(template, F.coalesce("role", F.lit("unknown")), "message"))
