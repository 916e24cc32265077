"""Training examples from conversations: one for each reply, with all that was said before it.

A turn is written as ``<turn>role<says>text</turn>``. Where a text or role holds one
of these marks itself, a backslash goes in after its ``<`` (and one more where
there are backslashes already), so a mark in the output is always a real
one and the text can be restored exactly. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, END = "<turn>", "<says>", "</turn>"
MARK = r"(?:/?turn|says)>"


def escape(text: Column) -> Column:
    """``text`` with no mark in it; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"<(\\*{MARK})", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"<\\(\\*{MARK})", r"<$1")


def reply_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end)`` from ``turns(conv_id, turn, role, text)``.

    Each turn of ``trained_role`` gives an example: the turns before it and
    itself, with only its own words trainable. They lie between ``loss_start``
    and ``loss_end`` (code points from 0, end exclusive). ``example`` is the turn's
    position, from 1. Turns after the last reply form one more example
    without a trainable part, so no turn is lost.

    Turns are ordered by ``turn`` (null first), then role, then text. Null roles
    and texts count as empty, repeated rows as repeated turns, and rows without
    a ``conv_id`` as one conversation. Other columns are ignored. An empty table
    gives no example. A conversation must fit into one row, as its last example does.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    said = turns.select("conv_id", F.struct("turn", *filled).alias("said"))
    talks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    parts = F.transform("said", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(SAYS)).alias("head"), escape(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained")
    ))
    talks = talks.select("conv_id", parts.alias("parts"))
    written = F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END)))
    chosen = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda i: F.get("parts", i - 1)["trained"] | (i == F.size("parts")))
    each = talks.select("conv_id", "parts", written.alias("written"), F.explode(chosen).alias("example"))
    each = each.select(
        "conv_id", "example", F.array_join(F.slice("written", F.lit(1), F.col("example") - 1), "").alias("before"),
        F.get("written", F.col("example") - 1).alias("own"), F.get("parts", F.col("example") - 1).alias("part"),
    )
    start = F.when(F.col("part.trained"), F.length("before") + F.length("part.head"))
    return each.select(
        "conv_id", "example", F.concat("before", "own").alias("text"),
        start.alias("loss_start"), (start + F.length("part.body")).alias("loss_end"),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the output of ``reply_examples`` says when read back, one row for each conversation.

    ``n_turns`` and ``turns_sha256`` (of role, newline, text, newline for each
    turn) come from the longest example, ``loss_chars`` and ``loss_sha256``
    from the trainable parts in order. ``formatted_chars`` counts all examples.
    """
    trainable = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    talks = examples.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", trainable.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    replies = F.array_join(F.col("replies.reply"), "")
    plain = F.col("whole")
    for mark, instead in ((START, ""), (SAYS, "\n"), (END, "\n")):
        plain = F.replace(plain, F.lit(mark), F.lit(instead))
    return talks.select(
        "conv_id",
        F.regexp_count("whole", F.lit(END)).cast("long").alias("n_turns"),
        F.sha2(unescape(plain), 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars",
    )
