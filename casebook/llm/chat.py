"""Rendering conversations for training, once from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"


def escape_marks(text: Column) -> Column:
    """``text`` with a backslash inside every ``<|``, so it can never open or close a turn.

    Marks that were escaped before get one more, so removing one backslash
    from each restores the text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        speaker_column: str = "role", text_column: str = "text",
                        narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant.

    One row for each turn and perspective: ``conv_id``, ``perspective`` (the
    participant who speaks as the assistant), ``turn``, ``header`` and
    ``content`` (the rendered text is both, in order of ``turn``) and
    ``trained``, true where the loss counts: the assistant's own content and
    its end mark.  Other speakers appear as users under their names;
    ``narrators`` such as a system prompt keep their role and take no
    perspective of their own.  Marks of the format inside texts and names are
    escaped, see :func:`escape_marks`, and line breaks in names become spaces.

    Turns stay separate rows, so a conversation of any length is never
    gathered in one task; a training job reads them sorted by
    ``(conv_id, perspective, turn)``.  Turns without a conversation or a
    speaker are left out, a NULL text is empty, exact repeats of a turn count
    once, and turns with equal numbers keep their order by speaker and text.
    A conversation of narrators only has no rows.
    """
    said = turns.select(
        F.col(conversation_column).alias("conv_id"), F.col(turn_column).alias("turn"),
        F.col(speaker_column).alias("speaker"), F.coalesce(text_column, F.lit("")).alias("text"),
    ).filter(F.col("conv_id").isNotNull() & F.col("speaker").isNotNull()).distinct()
    participants = said.filter(~F.col("speaker").isin(*narrators)).select(
        "conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    name = F.regexp_replace(escape_marks(F.col("speaker")), r"[\r\n]", " ")
    role = F.when(own, F.lit("assistant")).when(
        F.col("speaker").isin(*narrators), name).otherwise(F.concat(F.lit("user name="), name))
    return said.join(participants, "conv_id").select(
        "conv_id", "perspective", "turn", "speaker",
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(escape_marks(F.col("text")), F.lit(END), F.lit("\n")).alias("content"),
        own.alias("trained"),
    )
