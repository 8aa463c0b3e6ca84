"""Formatting conversations for training, rebuilt from a log of events.

Chat systems log what happens, not what is finally said: an answer arrives in
streamed parts, is edited, or is generated again.  The log is partitioned by
conversation and message, sorted by sequence number and folded into final
messages, which are then rendered with a template.

The template marks turns with control strings.  Where a text itself holds a
control string, a backslash is put after its first character; where backslashes
stand there already, one more is added.  Removing one restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other common chat templates, without their first character.
CONTROL = r"(\|[A-Za-z0-9_]+\||/?s>|/?INST\]|</?SYS>>)"
#: The role whose texts the model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings in ``text`` (see the module's text)."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def fold_messages(events: DataFrame) -> DataFrame:
    """Fold a log into final messages: ``conv_id``, ``position``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and
    ``text``.  Kinds: ``message`` and ``regenerate`` start a text from nothing,
    ``edit`` replaces it, and each of them carries the new text or its first
    part; ``delta`` appends a part.  Deltas before the last such start are
    dropped; a message with deltas only is made of all of them.  A message
    stands where its first event does, and has the role of its first event with
    one.  Null texts are empty.  Events with an equal ``seq`` are taken in the
    order of their texts.  Events with a null or unknown kind count as deltas.
    """
    message = ["conv_id", "message_id"]
    restart = F.when(F.col("kind").isin("message", "regenerate", "edit"), F.col("seq"))
    # Deltas are many, restarts are few: both groupings combine rows before they are shuffled.
    starts = events.groupBy(*message).agg(
        F.max(restart).alias("restart"),
        F.min("seq").alias("position"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    starts = starts.withColumnsRenamed({"conv_id": "in_conversation", "message_id": "in_message"})
    same = F.col("conv_id").eqNullSafe(F.col("in_conversation")) & F.col("message_id").eqNullSafe(F.col("in_message"))
    parts = events.select("conv_id", "message_id", "seq", "text").join(starts, same)
    parts = parts.where(F.col("restart").isNull() | (F.col("seq") >= F.col("restart")))
    part = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(part))
    return parts.groupBy(*message, "position", "role").agg(ordered.alias("parts")).select(
        "conv_id", "position", "role", F.array_join("parts.text", "").alias("text")
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``conv_id``, ``position``, ``role`` and ``text``; equal
    positions are ordered by role and text, nulls first, and a null role or text
    is an empty one.  ``loss_spans`` are the places (``start``, ``length``, in
    code points) of the assistant's texts, which a loss mask covers.  A
    formatted conversation is one value, so it has to fit into memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "position",
        role.alias("role"),
        F.concat(F.lit(START), escape(role), F.lit(TEXT)).alias("head"),
        escape(text).alias("body"),
    )
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))

    # Walk over the turns with the length so far, noting where learned texts stand.
    nothing = F.array().cast("array<struct<start:long,length:long>>")
    initial = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        head, body = F.length(turn["head"]), F.length(turn["body"])
        span = F.struct((state["at"] + head).alias("start"), body.cast("long").alias("length"))
        learned = F.when(turn["role"] == LEARNED_ROLE, F.array(span)).otherwise(nothing)
        return F.struct(
            (state["at"] + head + body + len(END)).alias("at"), F.concat(state["spans"], learned).alias("spans")
        )

    spans = F.aggregate("turns", initial, step, lambda state: state["spans"])
    return turns.select("conv_id", F.array_join(blocks, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)
    return F.transform(
        blocks,
        lambda block: F.struct(
            unescape(F.substring_index(F.substring(block, len(START) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
            unescape(F.substring_index(block, TEXT, -1)).alias("text"),
        ),
    )


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))),
        ),
        "",
    )
