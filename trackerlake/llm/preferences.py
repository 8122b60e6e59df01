"""Preference pairs as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How one turn is written; the mask covers the text of the turn and its end mark.
TURN_START, AFTER_ROLE, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Length of the longest common prefix of two arrays of turns."""
    pairs = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    first_other = F.array_position(pairs, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(pairs)).cast("int")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(AFTER_ROLE))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def learnt_spans(turns: Column, role: str) -> Column:
    """(start, end) in characters of what ``role`` says in the rendered ``turns``."""
    span = "array<struct<start:int,end:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(_head(turn))
        end = start + F.length(_body(turn))
        said = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(span)
        spans = F.when(turn["role"].eqNullSafe(F.lit(role)), F.concat(so_far["spans"], said)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, begin, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per pair: pair_id, prompt, and a completion with learnt spans for either side.

    ``pairs`` has pair_id, chosen and rejected; the last two are arrays of
    (role, text) turns. The prompt holds the turns that both share from the
    start; each completion holds the rest of its side, and its spans say which
    characters count in the loss. Null arrays read as empty, null turns are
    left out, and a null role or text is written as nothing. Equal sides give
    two empty completions; sides without a common start give an empty prompt.
    """
    turns = "array<struct<role:string,text:string>>"
    clean = lambda side: F.filter(F.coalesce(F.col(side).cast(turns), F.array().cast(turns)), lambda t: t.isNotNull())
    both = pairs.select("pair_id", clean("chosen").alias("chosen"), clean("rejected").alias("rejected"))
    split = both.withColumn("shared", shared_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(F.col(side), F.col("shared") + 1, F.size(side))
    split = split.select("pair_id", "shared", F.slice("chosen", F.lit(1), F.col("shared")).alias("prompt"),
                         rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return split.select("pair_id", F.col("shared").alias("prompt_turns"), render(F.col("prompt")).alias("prompt"),
                        render(F.col("chosen")).alias("chosen"), learnt_spans(F.col("chosen"), role).alias("chosen_learnt"),
                        render(F.col("rejected")).alias("rejected"), learnt_spans(F.col("rejected"), role).alias("rejected_learnt"))
