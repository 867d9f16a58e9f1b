"""Conversations as training text with a loss mask, in DataFrame expressions only.

A conversation's turns are sorted, neighbours with the same role become one
block, and the blocks are joined::

    <|im_start|>user
    first text<|im_turn|>second text<|im_end|>

A backslash escapes itself and the bar of ``<|`` inside texts, so no text can
hold a control string, and reading the output gives back every turn as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, END = "<|im_start|>", "<|im_turn|>", "<|im_end|>"
MOST_CHARS = (1 << 31) - 1


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learn_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted``, ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points, from 0, of the texts of
    ``learn_role``; markers and other roles lie outside. A NULL text or role
    counts as empty, turns without a number come first, turns with equal numbers
    are ordered by role and text, and repeated rows are turns of their own. Rows
    without a conversation id form one conversation. A conversation is one row
    of the result, so all its turns must fit in memory.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return (sorted_turns.select(conv_col, let(F.col("turns"), lambda turns: _parts(turns, learn_role)).alias("parts"))
            .select(conv_col, F.array_join(F.flatten(F.transform("parts", lambda p: F.array(p["before"], p["text"], p["after"]))), "").alias("formatted"),
                    let(F.col("parts"), _spans).alias("loss_spans")))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _parts(turns: Column, learn_role: str) -> Column:
    """Each turn's text with the markers before and after it, and whether it is learned.

    Neighbours with the same role share one block: only its first turn opens it and only its last one closes it.
    """
    def part(turn: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get(turns, i - 1)["role"] != turn["role"])
        closes = (i == F.size(turns) - 1) | (F.get(turns, i + 1)["role"] != turn["role"])
        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        return F.struct(F.when(opens, head).otherwise(F.lit(TURN)).alias("before"), escape(turn["text"]).alias("text"),
                        F.when(closes, F.lit(END + "\n")).otherwise(F.lit("")).alias("after"), (turn["role"] == learn_role).alias("learn"))

    return F.transform(turns, part)


def _spans(parts: Column) -> Column:
    """(start, length) of the learned texts."""
    def spans(ends: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            length = F.length(part["text"]).cast("long")
            start = F.get(ends, i) - F.length(part["after"]) - length
            return F.when(part["learn"], F.struct(start.alias("start"), length.alias("length")))

        return F.array_compact(F.transform(parts, span))

    sizes = F.transform(parts, lambda p: (F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"])).cast("long"))
    return let(running_totals(sizes), spans)


def running_totals(values: Column) -> Column:
    """The sum of each value and all before it.

    Sums over 1, 2, 4, ... neighbours are doubled until they reach the start, so
    a long array is passed over a few times rather than copied for every value.
    """
    def double(sums: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda own, i: own + F.when(i >= reach, F.get(sums, i - reach)).otherwise(F.lit(0).cast("long")))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(steps, values, double)


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.replace(head, F.lit(START), F.lit("")))
        texts = F.split(F.substring(block, F.length(head) + 2, F.length(block)), r"<\|im_turn\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting, without anything between them."""
    def text(points: Column, span: Column) -> Column:
        # the added x keeps a text's first character from being taken for a byte order mark
        own = F.concat(F.encode(F.lit("x"), "UTF-32"), F.substring(points, (4 * span["start"] + 1).cast("int"), (4 * span["length"]).cast("int")))
        return unescape(F.substring(F.decode(own, "UTF-32"), 2, MOST_CHARS))

    # four bytes for each code point, so that a span is found without reading what lies before it
    texts = let(F.encode(formatted, "UTF-32"), lambda points: F.transform(loss_spans, lambda span: text(points, span)))
    return F.array_join(texts, "")
