"""Render multi-party dialogues for training, once from every participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import column
from viewrank.operators.ordering import number_in_order
from viewrank.sources.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# Turns rendered in one row; a longer dialogue continues in further parts, so
# no row grows with the dialogue.
PART_TURNS = 512


def rotate_perspectives(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Each dialogue as seen by each participant: that speaker is the assistant, the others are named users.

    Returns ``(id, speaker, first_turn, part, n_turns, text, mask)``.  Turns
    are rendered in order as ``<|im_start|>ROLE\\n...<|im_end|>\\n``, where ROLE
    is ``assistant``, ``user name=...`` or, for system turns, ``system``.
    ``mask`` lists the ``start`` and ``end`` of the characters to learn from:
    what the assistant says, with its end mark.

    A dialogue of over 512 turns has several rows for each speaker, numbered by
    ``part``; ``first_turn`` is the number of the first turn in it.  Turns sort by number (null first), speaker and text;
    a turn that is repeated exactly is rendered once.  A null text is empty and
    a null speaker is called ``unknown``; turns without ``id`` form one
    dialogue.  Marks inside texts are broken up with a space, so no text can
    open or close a turn.  A dialogue of system turns alone has no participant
    and no rows.  Other columns are ignored.
    """
    rows = turns.select(
        column(id).alias("id"),
        column(turn).cast("long").alias("turn"),
        _plain(F.coalesce(column(speaker).cast("string"), F.lit("unknown"))).alias("speaker"),
        _plain(F.coalesce(column(text).cast("string"), F.lit(""))).alias("text"),
    ).distinct()
    parts = (
        in_parts(rows)
        .groupBy("id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    )
    speakers = rows.filter(F.col("speaker") != SYSTEM).select(F.col("id").alias("of"), F.col("speaker").alias("me")).distinct()
    seen = parts.join(speakers, F.col("id").eqNullSafe(F.col("of")))
    seen = seen.withColumn("said", F.transform("turns", lambda t: _rendered(t, F.col("me"))))
    seen = seen.withColumn("lengths", F.transform("said", lambda s: F.length(s["head"]) + F.length(s["body"])))
    return seen.select(
        F.col("id").alias(id),
        F.col("me").alias("speaker"),
        F.col("turns")[0]["turn"].alias("first_turn"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("said", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
        F.array_compact(F.transform("said", _span)).alias("mask"),
    )


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``part``, which goes up after every ``PART_TURNS`` turns of a dialogue, however they are numbered."""
    long = rows.groupBy("id").agg(F.count("*").alias("n")).filter(F.col("n") > PART_TURNS).select(F.col("id").alias("of"))
    long = stored(long, "long-dialogues")
    if long.isEmpty():
        return rows.withColumn("part", F.lit(0))
    same = F.col("id").eqNullSafe(F.col("of"))
    order = [F.asc_nulls_first("id"), F.asc_nulls_first("turn"), F.col("speaker"), F.col("text")]
    placed = number_in_order(rows.join(long, same, "left_semi"), order, "n")
    first = placed.groupBy(F.col("id").alias("of")).agg(F.min("n").alias("first"))
    part = F.floor((F.col("n") - F.col("first")) / PART_TURNS).cast("int")
    cut = placed.join(first, same).select("id", "turn", "speaker", "text", part.alias("part"))
    return rows.join(long, same, "left_anti").withColumn("part", F.lit(0)).unionByName(cut)


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _rendered(turn: Column, me: Column) -> Column:
    """One turn's opening and what follows it, and whether it is learned from."""
    name = F.translate(turn["speaker"], "\r\n", "  ")
    role = (
        F.when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
        .when(turn["speaker"] == me, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit(END + "\n")).alias("body"),
        (turn["speaker"] == me).alias("learned"),
    )


def _span(said: Column, i: Column) -> Column:
    """Where the body of the assistant's turn ``i`` lies in the rendered text; null for others."""
    before = F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0), lambda total, n: total + n)
    start = before + F.length(said["head"])
    return F.when(
        said["learned"], F.struct(start.alias("start"), (start + F.length(said["body"]) - 1).alias("end"))
    )
