"""Chat conversations as training examples with one trainable reply each.

A turn is written as ``### role: text</turn>`` and a line feed. Prefix-target
expansion makes one example per assistant turn: all turns before it as context,
then that reply, whose text alone is under the loss mask. Turns after the last reply
would be in no example, so a conversation that does not end with a reply also
gets an example of all its turns with an empty mask.

Control strings inside a text are broken up by a backslash, which is undone
exactly by :func:`unescape`; a text can hold the template's own marks.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash after every backslash, and inside every ``</turn>`` and ``### ``."""
    return F.regexp_replace(text, r"\\|<(?=/turn>)|#(?=## )", r"$0\\")


def escape_role(role: Column) -> Column:
    """As :func:`escape`, for the role, which ends at the first colon without a backslash."""
    return F.regexp_replace(role, r"[\\:/#]", r"\\$0")


def unescape(text: Column) -> Column:
    """The text before :func:`escape` or :func:`escape_role`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conversation, example, text, loss_start, loss_length)``, examples numbered from 0.

    ``loss_start`` (from 0) and ``loss_length`` count characters of ``text``; they
    span exactly the escaped reply. Turns are ordered by turn number, then role and text; NULL
    turn numbers come first. A NULL role or text is written as empty, and rows with a
    NULL conversation form one conversation. Repeated rows are turns of their own. Other columns
    are ignored, and an empty table gives no examples.
    """
    named = turns.select(
        F.col(f"`{conversation_col}`").alias("conversation"),
        F.col(f"`{turn_col}`").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    written = named.select(
        "conversation",
        F.struct("turn", "role", F.concat(F.lit("### "), escape_role(F.col("role")), F.lit(": ")).alias("head"), escape(F.col("text")).alias("body")).alias("part"),
    )
    whole = written.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    whole = whole.select(
        "conversation", "parts", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))).alias("lines")
    )
    last = F.size("parts")
    targets = F.filter(F.sequence(F.lit(1), last), lambda k: (F.element_at("parts", k)["role"] == TARGET_ROLE) | (k == last))
    each = whole.select("conversation", "parts", "lines", F.posexplode(targets).alias("example", "upto"))
    target = F.element_at("parts", F.col("upto"))
    text = F.array_join(F.slice("lines", F.lit(1), F.col("upto")), "")
    each = each.select("conversation", "example", text.alias("text"), target["role"].alias("role"), F.length(target["body"]).alias("body"))
    trained = F.col("role") == TARGET_ROLE
    return each.select(
        "conversation",
        "example",
        "text",
        (F.length("text") - len(END) - F.col("body")).alias("loss_start"),
        F.when(trained, F.col("body")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of ``(role, text)`` without escapes."""
    pieces = F.split(text, END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.regexp_extract(p, r"(?s)^### ((?:[^\\:]|\\.)*): ", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"(?s)^### (?:[^\\:]|\\.)*: ", "")).alias("text"),
        ),
    )


def read_loss(text: Column, start: Column, length: Column) -> Column:
    """The text under an example's loss mask, without escapes."""
    return unescape(F.substring(text, start + 1, length))
