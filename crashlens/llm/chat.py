"""Chat logs folded into final messages and rendered for training.

A log holds events: a ``message`` starts a message, ``delta`` appends to it, ``edit`` and
``regenerate`` replace what it said so far.  Events of one message are folded first, each
message by itself; then the messages of a conversation are put in order and rendered.

Rendered turns look like ``<|turn|>role<|text|>words<|end|>``.  Control strings inside roles
and texts, those of other common templates included, get a backslash after their first
character, and one more if they have some already, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
_CONTROL = r"(?=\||/?s>|<SYS|</SYS|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): one row per message that the log leaves.

    ``events`` has conv_id, message_id, seq, kind, role and text.  A message stands where its
    first event stands; its role is the first one given.  Null texts are empty, and events
    without a seq come last.  Events of one seq are taken in text order.
    """
    seq = F.coalesce(F.col("seq").cast("long"), F.lit((1 << 63) - 1))
    restart = F.when(F.col("kind") != "delta", seq)
    said = F.struct(seq.alias("seq"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min(seq).alias("place"),
        F.min(F.when(F.col("role").isNotNull(), F.struct(seq.alias("seq"), "role")))["role"].alias("role"),
        F.coalesce(F.max(restart), F.min(seq)).alias("restart"),
        F.sort_array(F.collect_list(said)).alias("said"),
    )
    last = F.filter("said", lambda s: s["seq"] >= F.col("restart"))
    text = F.array_join(F.transform(last, lambda s: s["text"]), "")
    return folded.select("conv_id", "place", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def rendered(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conv_id, segments): the conversation as pieces of text, each with its place in the loss mask.

    The pieces joined are the formatted conversation.  ``learned`` is true for what the role
    ``learn`` says.  Messages that share a place are ordered by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("place", "role", "text")))

    def pieces(turn: Column) -> Column:
        def piece(text: Column, learned: Column) -> Column:
            return F.struct(text.alias("text"), learned.alias("learned"))

        head = F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))
        return F.array(
            piece(head, F.lit(False)), piece(escaped(turn["text"]), turn["role"] == learn), piece(F.lit(END), F.lit(False))
        )

    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")
    )


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def read_back(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.split(text, r"<\|end\|>\n", -1)

    def turn(t: Column) -> Column:
        parts = F.split(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), r"<\|text\|>", -1)
        return F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)
