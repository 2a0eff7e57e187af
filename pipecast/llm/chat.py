"""Format conversations as training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply counts for the loss. Control strings inside texts
are escaped, so an example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD_END, CLOSE = "<|role:", "|>", "<|end|>\n"


def escape(text: Column) -> Column:
    r"""Put a backslash before ``\``, ``<`` and ``|``, so that no text contains a control string."""
    return F.regexp_replace(text, r"([\\<|])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, ``example`` (0-based), ``text`` (the formatted turns up to the
    reply), ``loss_start`` and ``loss_end`` (code points of ``text`` that the loss
    covers, still escaped) and ``is_last``.

    Turns are ordered by turn, then role and text, nulls first, so repeated turn
    numbers keep a fixed order and repeated rows stay. A null role or text is an
    empty one; rows with a null conv_id are one conversation. Turns after the last
    reply (or a conversation without replies) form one more example whose loss span
    is empty. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(HEAD_END)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("reply")))
    size = lambda p: (F.length(p["head"]) + F.length(p["body"]) + len(CLOSE)).cast("long")
    whole = whole.select("conv_id", parts.alias("parts")).select(
        "conv_id", "parts",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("whole"))
    # One row per turn; a running sum over the turns of a conversation gives where each ends.
    ends = F.aggregate("parts", F.array(F.lit(0).cast("long")),
                       lambda done, p: F.concat(done, F.array(F.element_at(done, -1) + size(p))))
    examples = F.filter(
        F.transform("parts", lambda p, i: F.struct(
            i.alias("turn"), p["reply"].alias("reply"), F.length(p["head"]).alias("head"), F.length(p["body"]).alias("body"))),
        lambda e: e["reply"] | (e["turn"] == F.size("parts") - 1))
    rows = whole.select("conv_id", "whole", ends.alias("ends"), F.size(examples).alias("n"),
                        F.posexplode(examples).alias("example", "e"))
    start = F.element_at("ends", F.col("e.turn") + 1) + F.col("e.head")
    return rows.select(
        "conv_id", "example",
        F.substring("whole", F.lit(1), F.element_at("ends", F.col("e.turn") + 2).cast("int")).alias("text"),
        start.alias("loss_start"),
        (start + F.when(F.col("e.reply"), F.col("e.body")).otherwise(0)).alias("loss_end"),
        (F.col("example") == F.col("n") - 1).alias("is_last"))


def read_back(examples: DataFrame) -> DataFrame:
    """Parse formatted examples into turns again.

    Returns per conversation: ``turns`` (array of role and text, from its longest
    example), ``replies`` (what the loss covers, in order) and ``formatted_chars``.
    """
    turns = F.transform(
        F.filter(F.split("whole", r"<\|end\|>\n", -1), lambda t: t != ""),
        lambda t: F.struct(
            unescape(F.regexp_extract(t, r"(?s)^<\|role:(.*?)(?<!\\)\|>", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^<\|role:.*?(?<!\\)\|>", "")).alias("text")))
    covered = F.substring("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    per = examples.select(
        "conv_id", F.length("text").cast("long").alias("n"), F.when(F.col("is_last"), F.col("text")).alias("whole"),
        F.struct("example", unescape(covered).alias("reply")).alias("reply"))
    per = per.groupBy("conv_id").agg(
        F.sum("n").alias("formatted_chars"), F.max("whole").alias("whole"), F.sort_array(F.collect_list("reply")).alias("replies"))
    return per.select("conv_id", turns.alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")
