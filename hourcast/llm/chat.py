"""Format preference pairs of conversations for training.

The turns that the chosen and the rejected conversation share at the start are rendered
once, as the prompt.  What follows is rendered for each as a completion, with a mask: the
parts that the assistant says are learned from, the others are only context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def gather_turns(turns: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys`` with ``turns``: its (role, text) in the order of ``turn``.

    Repeated rows of a turn count once.  Nulls order first; ties are put in order by role and text.
    """
    turn = F.struct("turn", "role", "text")
    ordered = F.array_sort(F.collect_set(turn))
    return turns.groupBy(*keys).agg(F.transform(ordered, lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def _plain(text: Column) -> Column:
    """Null as empty, and the template's own marks taken apart, so that no text can open or close a turn."""
    text = F.coalesce(text, F.lit(""))
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def _segments(turns: Column) -> Column:
    """Each turn as its header, which is never learned, and its content with the end mark."""

    def parts(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        header = F.concat(F.lit(START), _plain(role), F.lit("\n"))
        content = F.concat(_plain(turn["text"]), F.lit(END + "\n"))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("learn")),
            F.struct(content.alias("text"), (role == "assistant").alias("learn")),
        )

    return F.flatten(F.transform(turns, parts))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with prompt, chosen_completion and rejected_completion instead of chosen and rejected.

    ``chosen`` and ``rejected`` are arrays of (role, text); null counts as no turns.  The prompt
    is the text of the longest common start.  A completion is an array of (text, learn) whose
    texts joined continue the prompt; it is empty if the other conversation goes on from
    there or both are equal.  Null roles are called "unknown", and a null turn is one without role and text.  ``shared_turns`` counts
    the turns of the prompt.  Other columns stay; columns with the new names are replaced.
    """
    empty = F.array().cast(pairs.schema["chosen"].dataType)
    chosen, rejected = F.coalesce("chosen", empty), F.coalesce("rejected", empty.cast(pairs.schema["rejected"].dataType))
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    # zip_with pads the shorter one with nulls, which a null turn would equal.
    shared = F.least(F.when(differs > 0, differs - 1), F.size(chosen), F.size(rejected)).cast("int")

    def rest(turns: Column) -> Column:
        return F.slice(turns, F.col("shared_turns") + 1, F.greatest(F.size(turns), F.lit(1)))

    return (
        pairs.withColumn("shared_turns", shared)
        .withColumns(
            {
                "prompt": _text(_segments(F.slice(chosen, F.lit(1), F.col("shared_turns")))),
                "chosen_completion": _segments(rest(chosen)),
                "rejected_completion": _segments(rest(rejected)),
            }
        )
        .drop("chosen", "rejected")
    )
