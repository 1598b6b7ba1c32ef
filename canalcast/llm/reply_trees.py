"""Formats conversations from reply trees: ranks the branches and writes each chosen one.

Paths from root to leaf are found by joining the messages with themselves: after n joins
every message knows the ancestor 2 ** n steps above it, and each leaf has gathered all
ancestors up to there. So the number of joins follows the logarithm of the longest thread.
Everything is built-in expressions; texts are joined only to the chosen paths.

A turn is written as ``<turn role="...">text</turn>`` and a line end. Backslashes, ``<``
and ``"`` inside roles and texts are escaped, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canalcast.session import checkpoint_root

BRANCHES_PER_TREE = 1
_ESCAPES = [("\\", "\\b"), ("<", "\\l"), ('"', "\\q")]


def escape(text: Column) -> Column:
    """``text`` without the characters that mark turns; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _thread_members(messages: DataFrame) -> DataFrame:
    """(leaf, message_id, above) for every message on the way from each leaf to its root."""
    known = messages.select(F.col("message_id").alias("parent_id")).distinct()
    links = messages.where("parent_id is not null and parent_id != message_id").join(known, "parent_id")
    up = links.select("message_id", F.col("parent_id").alias("ancestor")).checkpoint()
    leaves = messages.select("message_id").join(links.select(F.col("parent_id").alias("message_id")).distinct(), "message_id", "left_anti")
    members = leaves.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("above"))
    reach = 1
    while not up.isEmpty():
        higher = members.join(up, "message_id").select("leaf", F.col("ancestor").alias("message_id"), (F.col("above") + reach).alias("above"))
        members = members.union(higher).checkpoint()
        onward = up.toDF("ancestor", "next")
        up = up.join(onward, "ancestor").select("message_id", F.col("next").alias("ancestor")).checkpoint()
        reach *= 2
    return members


def format_reply_trees(messages: DataFrame, branches: int = BRANCHES_PER_TREE) -> DataFrame:
    """One formatted conversation for each of the best ``branches`` of every tree.

    ``messages``: tree_id, message_id (unique), parent_id (null or unknown for a root), role,
    text and score. Branches rank by their mean score, ties by the smallest leaf; a null
    score counts as 0. Returns tree_id, leaf, branch_rank, formatted, and loss_spans: start
    (from 1) and length, in ``formatted``, of each assistant's text. Null roles and texts are
    written as empty ones. Parents must not form a circle. No messages give no rows.
    """
    checkpoint_root(messages.sparkSession)
    members = _thread_members(messages)
    scored = members.join(messages.select("message_id", "tree_id", F.coalesce("score", F.lit(0.0)).alias("score")), "message_id")
    paths = scored.groupBy("tree_id", "leaf").agg(F.avg("score").alias("mean_score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean_score"), "leaf")
    chosen = paths.withColumn("branch_rank", F.row_number().over(best)).where(F.col("branch_rank") <= branches)
    turns = members.join(chosen, "leaf").join(messages.select("message_id", "role", "text"), "message_id")
    written = turns.select(
        "tree_id", "leaf", "branch_rank", (-F.col("above")).alias("place"), F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"),
        F.concat(F.lit('<turn role="'), escape(F.col("role")), F.lit('">')).alias("head"), escape(F.col("text")).alias("body"),
    )
    turns = written.groupBy("tree_id", "leaf", "branch_rank").agg(F.sort_array(F.collect_list(F.struct("place", "loss", "head", "body"))).alias("turns"))
    close = "</turn>\n"
    spans = F.expr(
        f"""aggregate(turns, struct(1 as at, cast(array() as array<struct<start:int,length:int>>) as spans), (a, t) -> struct(
            a.at + length(t.head) + length(t.body) + {len(close)} as at,
            if(t.loss, array_append(a.spans, struct(a.at + length(t.head) as start, length(t.body) as length)), a.spans) as spans)).spans"""
    )
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(close))), "")
    return turns.select("tree_id", "leaf", "branch_rank", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, "</turn>\n"), lambda x: x != "")
    return F.transform(
        parts,
        lambda x: F.struct(
            unescape(F.regexp_extract(x, r'(?s)^<turn role="([^"]*)">(.*)$', 1)).alias("role"),
            unescape(F.regexp_extract(x, r'(?s)^<turn role="([^"]*)">(.*)$', 2)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss covers, unescaped and without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as messages that each reply to the turn before.

    Rows of equal turn follow by role and text, null first; rows of a null conv_id are one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    rows = conversations.withColumn("place", place)
    return rows.select(
        F.col("conv_id").alias("tree_id"), F.concat_ws(":", name, "place").alias("message_id"),
        F.when(F.col("place") > 1, F.concat_ws(":", name, F.col("place") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats each conversation and digests what can be read back from the result."""
    formatted = format_reply_trees(conversation_messages(conversations))
    back = formatted.select(
        F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").alias("chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"), F.col("chars").cast("long").alias("formatted_chars"),
    )
