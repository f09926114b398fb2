"""Preference examples for chat training: one prompt, and a chosen and a rejected completion.

Two conversations that start alike are compared turn by turn. Their longest common start
is rendered once, as the prompt. What follows is rendered for each, with the character
ranges that count in training: the assistant's words and its end marks, nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "array<struct<role: string, text: string>>"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _trained(turns: Column) -> Column:
    """Character ranges (start, end) of the assistant's words and end marks in the rendered turns."""
    head = lambda t: F.length(F.coalesce(t["role"], F.lit("unknown"))) + 5
    none = F.array().cast("array<struct<start: int, end: int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    step = lambda acc, t: F.struct(
        (acc["at"] + F.length(_rendered(t))).alias("at"),
        F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + head(t)).alias("start"), (acc["at"] + F.length(_rendered(t)) - 1).alias("end"))))).otherwise(acc["spans"]).alias("spans"))
    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two turn arrays (role, text) by prompt, completions and their trained ranges.

    Turns are equal if role and text are, nulls included. A null array counts as empty. If
    one conversation is the start of the other, its completion is empty; equal ones leave
    two empty completions, since they state no preference. All other columns stay, except
    earlier ones with the names of the results.
    """
    a, b = (F.coalesce(F.col(c).cast(TURN), F.array().cast(TURN)) for c in (chosen, rejected))
    unequal = F.zip_with(a, b, lambda x, y: x.isNull() | y.isNull() | ~x["role"].eqNullSafe(y["role"]) | ~x["text"].eqNullSafe(y["text"]))
    first = F.array_position(unequal, True)
    common = F.when(first > 0, first - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")
    after = lambda turns: F.slice(turns, common + 1, F.greatest(F.size(turns), F.lit(1)))
    made = {"prompt": _joined(F.slice(a, F.lit(1), common)), "common_turns": common,
            "chosen_completion": _joined(after(a)), "rejected_completion": _joined(after(b)),
            "chosen_trained": _trained(after(a)), "rejected_trained": _trained(after(b))}
    others = [F.col(c) for c in pairs.columns if c not in {chosen, rejected, *made}]
    return pairs.select(*others, *[c.alias(n) for n, c in made.items()])
