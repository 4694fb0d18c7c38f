"""Format preference pairs for training.

A chosen and a rejected conversation that share their first turns become one
prompt, rendered once, and two completions. Each completion carries a mask that
tells which of its characters the model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Roles whose turns are trained on.
TRAINED = ("assistant",)


def render(turn: Column) -> Column:
    """A turn as text: its role in a header, its content, and an end mark."""
    return F.concat(header(turn), turn["text"], F.lit("<|end|>\n"))


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render), "")


def mask(turns: Column) -> Column:
    """Character spans ``(start, end)`` of the rendered ``turns`` that are trained on: contents and end marks of trained roles."""
    step = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans")),
        lambda acc, turn: F.struct(
            (acc["at"] + F.length(render(turn))).cast("int").alias("at"),
            F.when(turn["role"].isin(*TRAINED), F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(header(turn))).cast("int").alias("start"),
                # The line break after the end mark is not trained on.
                (acc["at"] + F.length(render(turn)) - 1).cast("int").alias("end"),
            )))).otherwise(acc["spans"]).alias("spans"),
        ),
    )
    return step["spans"]


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the rows of each conversation as an array of ``role`` and ``text`` in order of ``turn``.

    Turns without a number come last, equal numbers in order of role and text,
    and rows that repeat wholly count once. Rows without a ``conv_id`` belong to
    no conversation and are left out.
    """
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(row)).alias("turns")) \
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Prompt and masked completions of preference pairs.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of turns with ``role`` and
    ``text``. Added columns: ``shared_turns`` (the longest common prefix in
    turns), ``prompt``, and for each side its completion and the character spans
    of it that are trained on. Null roles and texts count as empty, a null
    conversation as one without turns. If both sides are equal, all turns are
    the prompt and both completions are empty. Columns named like the added ones
    are replaced; all others and all rows are kept.
    """
    def turns(side: str) -> Column:
        clean = F.transform(side, lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
        return F.coalesce(clean, F.array().cast("array<struct<role: string, text: string>>"))

    own = pairs.withColumns({"chosen": turns("chosen"), "rejected": turns("rejected")})
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.array_position(F.transform(
        F.slice(F.arrays_zip("chosen", "rejected"), 1, shorter), lambda t: t["chosen"] != t["rejected"]), True)
    own = own.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))

    return own.withColumns({
        "prompt": rendered(F.slice("chosen", 1, F.col("shared_turns"))),
        "chosen_completion": rendered(rest("chosen")),
        "chosen_trained": mask(rest("chosen")),
        "rejected_completion": rendered(rest("rejected")),
        "rejected_trained": mask(rest("rejected")),
    })
