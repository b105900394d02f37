"""Render logged conversations as training text, without logs that only repeat the start of a longer one.

A chat service logs a conversation again after every turn, so most logs are the
beginning of a later one. Each turn gets a rolling hash of the conversation up to
it. A log whose full hash is the hash of a shorter part of another log is
dropped by an anti-join, and of equal logs one remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def format_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    opening: str = "<|",
    closing: str = "|>",
) -> DataFrame:
    """One row per conversation that no other one continues: ``<conv_col>, n_turns, chat``.

    Turns are ordered by number, null first, then by role and text; rows that
    repeat exactly count once. Each turn is rendered as its role between the
    marks, a line end and its text. Marks inside a text are broken by a space, so
    that a text can't pose as a turn; marks inside a role likewise. A null role reads
    ``unknown`` and a null text is empty. Of equal conversations the one with the
    smallest id stays, null last. Nothing tells which turns without an id belong
    together, so each is a conversation of its own.
    """
    given = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).distinct()
    given = given.withColumn("lone", F.when(F.col("conv").isNull(), F.xxhash64("turn", F.struct("role"), F.struct("text"))))
    order = Window.partitionBy("conv", "lone").orderBy("turn", "role", "text")
    numbered = given.withColumn("at", F.row_number().over(order))
    # Each turn's hash depends on its place, so their exclusive-or stands for the sequence; two seeds make 128 bits.
    for seed in (1, 2):
        own = F.xxhash64(F.lit(seed), "at", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
        numbered = numbered.withColumn(f"h{seed}", own)
    rolled = numbered.select(
        "conv", "lone", "at", "role", "text", *[F.bit_xor(f"h{s}").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"h{s}") for s in (1, 2)],
        F.lead("at").over(order).isNotNull().alias("goes_on"),
    )
    key = ["at", "h1", "h2"]

    def unmarked(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit(opening), F.lit(" ".join(opening))), F.lit(closing), F.lit(" ".join(closing)))

    text = F.replace(F.coalesce("text", F.lit("")), F.lit(opening), F.lit(" ".join(opening)))
    said = F.concat(F.lit(opening), unmarked(F.coalesce("role", F.lit("unknown"))), F.lit(closing + "\n"), text)
    whole = rolled.groupBy("conv", "lone").agg(
        F.max(F.struct(*key)).alias("end"), F.sort_array(F.collect_list(F.struct("at", said.alias("said")))).alias("turns")
    )
    unique = whole.groupBy("end.at", "end.h1", "end.h2").agg(F.min(F.struct(F.col("conv").isNull().alias("nameless"), "conv", "turns")).alias("first"))
    continued = rolled.where("goes_on").select(*key).distinct()
    return unique.join(continued, key, "left_anti").select(
        F.col("first.conv").alias(conv_col), F.col("at").alias("n_turns"), F.array_join("first.turns.said", "\n").alias("chat")
    )
