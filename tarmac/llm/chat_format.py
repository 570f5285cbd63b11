"""Conversations as training text, by Spark expressions only.

Turns that follow each other in the same role share one heading::

    ### user: first text</turn>second text</turn>
    ### assistant: answer</turn>

``###`` and ``</turn>`` never occur inside a text: a backslash breaks them up, and stands before
every backslash of the text itself. So the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADING, NAME_END, TURN_END = "###", ": ", "</turn>"


def escaped(text: Column, *marks: str) -> Column:
    """``text`` with a backslash inside each control string, so that none is left."""
    for plain in ("\\", "##", TURN_END, *marks):
        text = F.replace(text, F.lit(plain), F.lit(f"{plain[0]}\\{plain[1:]}" if plain != "\\" else "\\\\"))
    return text


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _piece(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def format_conversations(conversations: DataFrame, learnt: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``pieces``, an array of ``text`` and ``loss``.

    The pieces' texts joined are the training text; a model learns to write those with ``loss``,
    which are the texts of the role ``learnt``. Rows are ordered by turn, nulls first, and equal
    turns by role and text; repeated rows stay. A null role or text is empty, and rows without a
    ``conv_id`` are one conversation. Other columns are ignored, and an empty table gives no rows.
    A conversation is one row, so it must fit into memory as a whole.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # A block is a run of turns in one role; it goes from its first turn to the next block's.
    opens = lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])
    first = turns.withColumn("first", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens))
    texts = lambda i, k: F.slice("turns", i + 1, F.coalesce(F.get("first", k + 1), F.size("turns")) - i)["text"]
    blocks = first.select("conv_id", F.transform("first", lambda i, k: F.struct(F.get("turns", i)["role"].alias("role"), texts(i, k).alias("texts"))).alias("blocks"))

    def pieces(block: Column) -> Column:
        heading = F.concat(F.lit(f"{HEADING} "), escaped(block["role"], NAME_END), F.lit(NAME_END))
        said = F.transform(block["texts"], lambda t: F.array(_piece(escaped(t), block["role"] == learnt), _piece(F.lit(TURN_END), False)))
        return F.concat(F.array(_piece(heading, False)), F.flatten(said), F.array(_piece(F.lit("\n"), False)))

    return blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))


def training_text(pieces: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(pieces["text"], "")


def learnt_text(pieces: Column) -> Column:
    """All text under the loss mask, as the conversation had it."""
    return unescaped(F.array_join(F.filter(pieces, lambda p: p["loss"])["text"], ""))


def turns_of(text: Column) -> Column:
    """The turns that a training text holds, as an array of ``role`` and ``text``."""

    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, NAME_END, 1)
        body = F.split(F.substring(block, F.char_length(role) + len(NAME_END) + 1, F.char_length(block)), TURN_END)
        said = F.slice(body, 1, F.size(body) - 1)  # the last part is the line's end
        return F.transform(said, lambda t: F.struct(unescaped(F.substring(role, 2, F.char_length(role))).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(text, HEADING)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of formatted conversations, read back from their pieces: ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    read = formatted.select("conv_id", training_text(F.col("pieces")).alias("text"), learnt_text(F.col("pieces")).alias("learnt"))
    read = read.withColumn("turns", turns_of(F.col("text")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
