"""Formatting conversations for training, with a mask of the text that bears loss.

A conversation becomes one string of messages::

    <|im_start|>role<|im_sep|>text<|im_part|>text<|im_end|>

Adjacent turns of one role are one message, whose texts stay apart by a mark.
In roles and texts, ``<|`` is written ``<\\|``, and every further backslash
between the two characters adds one, so marks cannot be forged and the
texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkq.llm.arrays import running_starts

START, SEPARATOR, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_part|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """The text with no mark in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss, the (start, length) of the texts that bear loss.

    ``turns`` needs conv_id, turn, role and text; others are ignored.  Rows are
    taken by turn, ties by role and text, null turns first; a repeated row
    is a turn of its own.  Null roles and texts are empty, and rows with a null
    conv_id are one conversation.  Starts count code points from 0.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    size = F.size("turns")
    changed = F.filter(
        F.sequence(F.lit(1), size),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", F.greatest(i - 2, F.lit(0)))["role"]),
    )
    messages = ordered.withColumn("first", changed).select(
        "conv_id",
        F.transform(
            "first",
            lambda at, i: F.struct(
                F.get("turns", at - 1)["role"].alias("role"),
                F.slice("turns", at, F.coalesce(F.get("first", i + 1), size + 1) - at).alias("turns"),
            ),
        ).alias("messages"),
    )

    def written(message: Column) -> Column:
        """The texts of a message, each with the marks before and after it."""
        last = F.size(message["turns"]) - 1
        head = F.concat(F.lit(START), escape(message["role"]), F.lit(SEPARATOR))
        return F.transform(
            message["turns"],
            lambda t, i: F.struct(
                F.when(i == 0, head).otherwise(F.lit(PART)).alias("before"),
                escape(t["text"]).alias("text"),
                F.when(i == last, F.lit(END)).otherwise(F.lit("")).alias("after"),
                (message["role"] == loss_role).alias("bears_loss"),
            ),
        )

    pieces = messages.select("conv_id", F.flatten(F.transform("messages", written)).alias("pieces"))
    lengths = F.transform("pieces", lambda p: F.length(F.concat(p["before"], p["text"], p["after"])).cast("long"))
    placed = pieces.withColumn("lengths", lengths).withColumn("starts", running_starts(F.col("lengths")))
    spans = F.zip_with(
        "pieces",
        "starts",
        lambda p, start: F.struct(
            (start + F.length(p["before"])).alias("start"),
            F.length(p["text"]).cast("long").alias("length"),
            p["bears_loss"].alias("bears_loss"),
        ),
    )
    return placed.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["bears_loss"]), lambda s: F.struct(s["start"], s["length"])).alias("loss"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add turns, the (role, text) of every turn, and loss_text, all text under the mask, to formatted conversations."""
    messages = F.filter(F.split("formatted", r"<\|im_end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        role, texts = (F.get(F.split(message, r"<\|im_sep\|>"), F.lit(i)) for i in (0, 1))
        name = unescape(F.substr(role, F.lit(len(START) + 1)))
        return F.transform(F.split(texts, r"<\|im_part\|>"), lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    # Four bytes for every character, so that each span is found at once.
    wide = F.encode("formatted", "UTF-32")

    def under(text: Column) -> Column:
        """The texts under the mask; ``text`` is a variable, so it is made once and not for every span."""
        return F.transform(
            "loss", lambda s: unescape(F.decode(F.substr(text, (s["start"] * 4 + 1).cast("int"), (s["length"] * 4).cast("int")), "UTF-32"))
        )

    return formatted.withColumns({"turns": F.flatten(F.transform(messages, turns)), "loss_text": F.array_join(F.flatten(F.transform(F.array(wide), under)), "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and state digests of what was read."""
    read = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
