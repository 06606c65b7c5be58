"""Format preference pairs for training: one prompt, two completions.

The chosen and the rejected conversation of a pair share their first turns.
Those are rendered once as the prompt; what follows is rendered for each side,
with the spans of the text that the model itself should learn to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

OPEN, MIDDLE, CLOSE = "<|start|>", "\n", "<|end|>\n"


def _rendered(turns: str) -> str:
    return (f"array_join(transform({turns}, t -> concat('{OPEN}', t.role, '{MIDDLE}', t.text, '{CLOSE}')), '')")


def _learned(turns: str) -> str:
    """Start and end, in characters, of each assistant text with its end sign."""
    head, tail = len(OPEN) + len(MIDDLE), len(CLOSE)
    return (f"aggregate({turns}, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)), "
            f"(a, t) -> named_struct('at', a.at + {head + tail} + length(t.role) + length(t.text), 'spans', "
            f"if(t.role = 'assistant', array_append(a.spans, named_struct('start', a.at + {head} + length(t.role), "
            f"'end', a.at + {head + tail} + length(t.role) + length(t.text))), a.spans)), a -> a.spans)")


def format_preferences(turns: DataFrame) -> DataFrame:
    """Turn ``turns(pair_id, side, turn, role, text)`` into one row per pair.

    ``side`` is ``chosen`` or ``rejected``.  Returns ``pair_id, n_common, prompt,
    chosen, rejected, chosen_spans, rejected_spans``; spans are character ranges
    ``[start, end)`` of the completion that count in training, the rest is
    masked.  The prompt is the longest common run of first turns, equal in role
    and text.  Rows that repeat a turn exactly count once; different rows with
    one turn number stand in the order of role and text.  A null role or text
    reads as empty, turns without number come first, and rows without a pair or
    side are passed over.  A side without turns gives an empty completion.
    Other columns are ignored; an empty table gives an empty result.
    """
    clean = turns.filter("pair_id is not null and side in ('chosen', 'rejected')").select(
        "pair_id", "side", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    sides = clean.groupBy("pair_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("said")))).alias(side) for side in ("chosen", "rejected")])
    differs = F.expr("array_position(zip_with(chosen, rejected, (a, b) -> coalesce(a.role = b.role and a.text = b.text, false)), false)")
    shared = sides.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    split = shared.select(
        "pair_id", "n_common", F.expr("slice(chosen, 1, n_common)").alias("prompt"),
        *[F.expr(f"slice({side}, n_common + 1, size({side}))").alias(side) for side in ("chosen", "rejected")])
    return split.select("pair_id", "n_common", *[F.expr(_rendered(part)).alias(part) for part in ("prompt", "chosen", "rejected")],
                        *[F.expr(_learned(side)).alias(f"{side}_spans") for side in ("chosen", "rejected")])
