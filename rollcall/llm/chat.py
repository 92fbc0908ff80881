r"""Conversations rendered as training text, with the assistant's words as the loss mask.

A conversation becomes one string.  Adjacent turns of one role share a block::

    <turn>ROLE<text>first text<more>next text of the same role</turn>

Control marks all start with ``<``.  Inside roles and texts ``\`` is written
``\b`` and ``<`` is written ``\l``, so no text can open or close a turn and
:func:`read_turns` gives back every turn exactly.  ``loss`` lists the spans
(start and length in code points) that a model is trained on.

Turns are ordered by turn number, then role and text; NULL turn numbers come
first.  NULL roles and texts are empty, repeated rows are turns of their own,
rows with a NULL conversation id form one conversation, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, TEXT, MORE, CLOSE = "<turn>", "<text>", "<more>", "</turn>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss`` with one row per conversation.

    Each turn is turned into its piece of the string, knowing the roles
    before and after it, and the pieces are joined in order.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)  # repeated rows are told apart
    begins = ~F.col("role").eqNullSafe(F.lag("role").over(order))
    ends = ~F.col("role").eqNullSafe(F.lead("role").over(order))
    pieces = (rows.withColumn("position", F.row_number().over(order))
              .withColumn("head", F.when(begins, F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(TEXT)))
                          .otherwise(F.lit(MORE)))
              .withColumn("body", escaped(F.col("text")))
              .withColumn("tail", F.when(ends, F.lit(CLOSE)).otherwise(F.lit("")))
              .withColumn("size", F.length("head") + F.length("body") + F.length("tail"))
              .withColumn("start", F.sum("size").over(so_far) - F.length("body") - F.length("tail")))
    span = F.when(F.col("role") == loss_role, F.struct(F.col("start"), F.length("body").cast("long").alias("length")))
    ordered = F.array_sort(F.collect_list(F.struct(
        "position", F.concat("head", "body", "tail").alias("piece"), span.alias("span"))))
    return pieces.groupBy("conv_id").agg(ordered.alias("pieces")).select(
        "conv_id", F.array_join("pieces.piece", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` array of a formatted conversation."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, 2**31 - 1), TEXT, 1)
        texts = F.substring(block, F.length(role) + len(OPEN) + len(TEXT) + 1, F.length(block))
        return F.transform(F.split(texts, MORE), lambda t: F.struct(unescaped(role).alias("role"),
                                                                    unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn counts and digests read back from formatted conversations, to check an export against its source."""
    turns = read_turns(F.col("formatted"))
    loss_text = read_loss_text(F.col("formatted"), F.col("loss"))
    return formatted.select("conv_id", turns.alias("turns"), loss_text.alias("loss_text"), "formatted").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
