"""Format conversations for training, in Spark expressions only.

A conversation becomes one string. Turns of one role in a row share a block:

    <|turn|>user<|text|>first<|next|>second<|end|>
    <|turn|>assistant<|text|>answer<|end|>

Texts that hold such a marker get a backslash after its ``<``, one more than
they had, so that reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """(conversation, segments, formatted): one row per conversation.

    ``segments`` are the pieces of the string in order, each with ``loss``:
    whether training learns it. Only texts of the learned role are. Rows are
    ordered by turn, then role, then text, so ties give one result; repeated
    rows are turns of their own. Null turns come first, null roles and texts
    count as empty, and rows without a conversation id form one conversation.
    Other columns are left out.
    """
    one = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    turns = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def pieces(this: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1).role != this.role)
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1).role != this.role)
        head = F.when(opens, F.concat(F.lit(TURN), escape(this.role), F.lit(TEXT))).otherwise(NEXT)
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(this.text).alias("text"), (this.role == learned_role).alias("loss")),
            F.struct(F.when(closes, END).otherwise("").alias("text"), F.lit(False).alias("loss")),
        )

    segments = turns.select(conversation, F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, as they were before merging."""
    blocks = F.split(formatted, r"<\|end\|>\n", -1)

    def turns(block: Column) -> Column:
        parts = F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>", -1)
        role = F.substring_index(F.substring_index(block, TEXT, 1), TURN, -1)
        return F.transform(parts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
