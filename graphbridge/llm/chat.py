"""Chat formatting with Spark expressions only.

The turns of a conversation are collected as structs, sorted, and joined into one
training text. Neighbouring turns of the same role share one block:

    <s>user[INST]first text[NEXT]second text</s><s>assistant[INST]answer</s>

A control string inside a role or a text gets one backslash after its first
character (`</s>` becomes `<\\/s>`, `<\\/s>` becomes `<\\\\/s>`), so that it can never
be read as a mark and the original comes back by taking one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, NEXT, CLOSE = "<s>", "[INST]", "[NEXT]", "</s>"
_TAILS = r"(/?s>|/?INST\]|NEXT\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, r"$1$2$3")


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once a row, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _segments(turns: Column, learn_role: str) -> Column:
    """The text as (piece, under the loss mask?) in order, one block per run of equal roles."""
    size = F.size(turns)
    index = F.sequence(F.lit(0), size - 1)
    first = F.filter(index, lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))

    def part(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("loss"))

    def blocks(starts: Column) -> Column:
        def block(start: Column, n: Column) -> Column:
            end = F.coalesce(F.get(starts, n + 1), size)
            role = F.get(turns, start)["role"]
            texts = F.transform(
                F.slice(turns, start + 1, end - start),
                lambda t, k: F.array(
                    part(F.when(k == 0, F.concat(F.lit(OPEN), escape(role), F.lit(BODY))).otherwise(F.lit(NEXT)), F.lit(False)),
                    part(escape(t["text"]), role == learn_role),
                ),
            )
            return F.concat(F.flatten(texts), F.array(part(F.lit(CLOSE), F.lit(False))))

        return F.flatten(F.transform(starts, block))

    return _let(first, blocks)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id`, `formatted`, and `segments` with the loss mask.

    `turns` has `conv_id`, `turn`, `role`, `text`; other columns are not read.
    `segments` cuts `formatted` into pieces, each marked whether its text counts in
    the loss: exactly the texts of `learn_role` do. Null roles and texts count as
    empty. Turns are ordered by turn (null first), then role, then text, so ties
    and repeated rows have one fixed order and all stay. A null `conv_id` is a
    conversation of its own. A conversation is one row of the output, so its turns
    do meet in one task.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.collect_list(row).alias("turns"))
    cut = collected.select("conv_id", _let(F.sort_array("turns"), lambda t: _segments(t, learn_role)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), control strings restored."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, BODY, 1)
        texts = F.split(F.substring(block, F.char_length(role) + F.lit(len(BODY) + 1), F.char_length(block)), r"\[NEXT\]")
        name = unescape(F.substring(role, F.lit(len(OPEN) + 1), F.char_length(role)))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, control strings restored, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
