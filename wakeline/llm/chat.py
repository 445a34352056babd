"""Chat formatting with every participant's view of a dialogue.

A dialogue of three people is three training examples: in each, one of them is
the assistant, whose words the model learns, and the others are named users.
The result has one row for each message and view, so a dialogue of any length
stays spread over many rows; joined in order, a view's rows are its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import read

OPEN, CLOSE = "<|start|>", "<|end|>"
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a marker: ``<|`` becomes ``< |``."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
           speaker: str = "role", text: str = "text") -> DataFrame:
    """Render every dialogue once for each participant.

    Returns one row per message and view: ``conv_id``, ``view`` (who is the
    assistant), ``position`` (from 0), ``turn``, ``role`` (system, assistant or user),
    ``name`` (of a user), ``rendered``, and ``begin``, ``end`` (its place in the view's
    whole text) with ``learn_from``, ``learn_to``: the characters that count for the loss, which are the
    assistant's words and their end marker (null elsewhere).

    A message of the speaker ``system`` is an instruction in every view and has no view of its
    own, so a dialogue of instructions only has no rows.  A null speaker takes part as
    ``unknown``; a null text is empty.  Equal turns are ordered by speaker and text, null turns come last; repeated
    rows are repeated messages.  Messages without conversation form one dialogue.
    """
    rows = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                           F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
                           _plain(F.col(text)).alias("text"))
    views = (rows.filter(F.col("speaker") != SYSTEM)
             .select(F.col("conv_id").alias("conv"), F.col("speaker").alias("view")).distinct())
    seen = rows.join(views, rows["conv_id"].eqNullSafe(views["conv"]))
    learned = F.col("speaker") == F.col("view")
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(learned, "assistant").otherwise("user")
    name = F.when((F.col("speaker") != SYSTEM) & ~learned, _plain(F.col("speaker")))
    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    order = Window.partitionBy("conv_id", "view").orderBy(F.col("turn").asc_nulls_last(), "speaker", "text")
    end = F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    begin = F.col("end") - F.length("rendered")
    return (seen.withColumns({"role": role, "name": name, "rendered": F.concat(head, "text", F.lit(f"{CLOSE}\n")),
                              "head": F.length(head)})
            .withColumns({"position": F.row_number().over(order) - 1, "end": end})
            .select("conv_id", "view", "position", "turn", "role", "name", "rendered", begin.alias("begin"), "end",
                    F.when(learned, begin + F.col("head")).alias("learn_from"),
                    F.when(learned, F.col("end") - 1).alias("learn_to")))


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every participant's view of every dialogue in ``conversations``."""
    return rotate(read(spark, root, "conversations"))
