"""Training rows from pairs of conversations, one of which people preferred.

The turns that both conversations begin with are rendered once, as the prompt. What
follows is the completion of each side, in segments that say whether a model is
trained on them: on what the assistant says, not on role headers or other turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("\n<|end|>\n"))


def _segments(turns: Column) -> Column:
    """Rendered turns as (text, trained)."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), (t["role"] == "assistant").alias("trained")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair of ``turns`` (pair_id, side: 'chosen' or 'rejected', turn, role, text).

    Returns pair_id, n_prompt_turns, prompt, and chosen and rejected as arrays of (text, trained);
    their joined texts follow the prompt. Turns are ordered by number, and turns with the same
    number by role and text. Repeated rows count once; a null role or text is empty. Rows with
    a null pair or another side belong to no pair and are left out. A pair with one side has
    no prompt, and a pair of equal conversations nothing but the prompt. A pair becomes one
    row, so its turns have to fit into one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    said = lambda t: F.struct(t["role"], t["text"])
    pairs = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        side("chosen"), side("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.filter(F.transform("chosen", lambda t, i: F.when(
        (i >= shorter) | (said(t) != said(F.get("rejected", i))), i)), lambda i: i.isNotNull())
    shared = pairs.withColumn("n_prompt_turns", F.coalesce(F.get(differs, F.lit(0)), shorter))
    rest = lambda name: F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))
    return shared.select(
        "pair_id", "n_prompt_turns",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("n_prompt_turns")), lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
