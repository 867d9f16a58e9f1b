"""One very large CSV export, read in parts at the same time.

Quoted fields may hold line breaks, so a part alone can't tell whether it begins
inside a quoted field. The file is therefore described first: for each part, what
it does to a record and to an open quoted field that reach it. Going over these
descriptions, one small row for each part, gives how every part begins, whether a
quote left open at its end is closed later, and the number of its first record.
Then the parts are split into records on their own. Records that cross from one
part into the next leave a piece in each, and the pieces are joined by record
number. Records, fields and quotes follow the rules of ``csv_records``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.sources import exports
from petmart.sources.csv_records import QUOTED, split_record

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTED_TEXT = re.compile(r'"(?:[^"]++|"")*+')
CLOSED_LATER = '"\n'  # stands for the text after a part, where that closes an open quote
ROWS_AT_ONCE = 2000
PART_CHARS = 4 << 20  # of text worked on at once
SPLIT = pa.schema([("part", pa.int64()), ("record_number", pa.int64()), ("record", pa.string()), ("fields", pa.list_(pa.string())),
                   ("unclosed", pa.bool_())])
DESCRIPTION = pa.schema([("part", pa.int64()), ("closes", pa.bool_()), ("outside", pa.list_(pa.int64())), ("inside", pa.list_(pa.int64()))])
RECORDS = "record_number bigint, record string, fields array<string>, unclosed boolean"


class Effect(NamedTuple):
    """What a part does to a record, or to an open quoted field, that reaches it."""

    records: int  # that begin in the part
    open_records: int  # the same, if a quote left open at the end of the part is closed later
    stays_open: bool  # whether there is such a quote


class Start(NamedTuple):
    """What a part must know of the rest of the file."""

    in_quotes: bool
    closed_later: bool
    record_number: int  # of the first record that begins in the part


def _spans(body: str, at: int, size: int) -> Iterator[tuple[int, int, list[str | None], bool]]:
    while at < size:
        fields, unclosed, end = split_record(body, at)
        yield at, end, fields, unclosed
        at = end + 1


def split_part(text: str, start: Start) -> Iterator[tuple[int, str, list[str | None] | None, bool]]:
    """Yield (record number, record text, fields, unclosed) for each record of a part.

    ``fields`` is None for a piece of a record that begins before the part or ends
    after it; such a piece keeps its line breaks.
    """
    body = '"' * start.in_quotes + text
    size, number = len(body), start.record_number - start.in_quotes
    for at, end, fields, unclosed in _spans(body + CLOSED_LATER * start.closed_later, 0, size):
        continued = start.in_quotes and at == 0
        if continued or end >= size:
            yield number, body[at + continued:end + 1], None, False
        elif record := body[at:end].removesuffix("\r"):
            yield number, record, fields, unclosed
        else:
            continue  # an empty line
        number += 1


def describe(text: str) -> tuple[bool | None, Effect, Effect]:
    """Whether the part closes an open quote properly (None: it holds no closing quote), and its two effects."""
    closes = None if QUOTED_TEXT.match('"' + text).end() > len(text) else QUOTED.match('"' + text) is not None
    # a quote that isn't closed properly never reaches the part
    return closes, _effect(text, False), Effect(0, 0, False) if closes is False else _effect(text, True)


def _effect(text: str, in_quotes: bool) -> Effect:
    body = '"' * in_quotes + text

    def begins(at: int, end: int) -> bool:
        return not (in_quotes and at == 0) and body[at:end].removesuffix("\r") != ""

    size, records = len(body), 0
    for at, end, *_ in _spans(body + CLOSED_LATER, 0, size):
        if end >= size:
            rest = sum(begins(a, e) for a, e, *_ in _spans(body, at, size))
            return Effect(records + rest, records + begins(at, size), True)
        records += begins(at, end)
    return Effect(records, records, False)


def plan(parts: Iterable[tuple[int, bool | None, Effect, Effect]]) -> dict[int, Start]:
    """How each part begins, from the descriptions of all parts in order."""
    parts, closed_later, later = list(parts), False, {}
    for part, closes, *_ in reversed(parts):
        later[part] = closed_later
        closed_later = closed_later if closes is None else closes
    starts, in_quotes, number = {}, False, 1
    for part, _, outside, inside in parts:
        starts[part] = Start(in_quotes, later[part], number)
        effect = Effect(*(inside if in_quotes else outside))
        in_quotes = effect.stays_open and later[part]
        number += effect.open_records if in_quotes else effect.records
    return starts


def join_pieces(text: str) -> tuple[str, list[str | None], bool]:
    """(record text, fields, unclosed) of a record whose pieces were put together."""
    fields, unclosed, end = split_record(text, 0)
    return text[:end].removesuffix("\r"), fields, unclosed


def part_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """(place in the file, text) of each part, from its lines; the file's header line is left out.

    A part ends where another block of the file begins, or at the line that brings it to
    ``PART_CHARS``, so a task holds little text however large its block is. The place of a
    part inside a block lies between those of this block and the next, since a character
    takes a byte or more.
    """
    block, taken, part, lines, size = None, 0, 0, [], 0

    def whole() -> tuple[int, str]:
        text = "\n".join(lines) + "\n"
        return part, text if part else text[text.index("\n") + 1:]

    for batch in batches:
        for line, place in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if place != block or size >= PART_CHARS:
                if lines:
                    yield whole()
                taken = taken + size if place == block else 0
                block, part, lines, size = place, place + max(taken - 1, 0), [], 0
            lines.append(line)
            size += len(line) + 1
    if lines:
        yield whole()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV file at ``path`` as rows of RECORDS, numbered from 1 over the whole file.

    Spark cuts the file into blocks of ``spark.sql.files.maxPartitionBytes``, and a task
    cuts its block into smaller parts. A compressed file is one block.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.make_valid_utf8("value").alias("line"), F.col("_metadata.file_block_start").alias("part"))

    def describe_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in part_texts(batches):
            closes, *effects = describe(text)
            yield pa.RecordBatch.from_pylist([{"part": part, "closes": closes, "outside": list(map(int, effects[0])),
                                               "inside": list(map(int, effects[1]))}], DESCRIPTION)

    rows = lines.mapInArrow(describe_parts, "part long, closes boolean, outside array<long>, inside array<long>").collect()
    planned = plan(sorted(map(tuple, rows), key=lambda row: row[0]))
    # a small row for each part, as plain tuples, which executors can read without this module
    starts = spark.sparkContext.broadcast({part: tuple(start) for part, start in planned.items()})

    def split(pieces: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, text in part_texts(batches):
                start = Start(*starts.value[part])
                if pieces and not (start.in_quotes or start.closed_later):
                    continue
                found = ((part, *r) for r in split_part(text, start) if (r[2] is None) == pieces)
                for some in batched(found, ROWS_AT_ONCE):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), SPLIT)], schema=SPLIT)
        return lines.mapInArrow(run, f"part long, {RECORDS}")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*map(join_pieces, batch.column(1).to_pylist())) if batch.num_rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(SPLIT)[2:]))],
                                             names=SPLIT.names[1:])

    ordered = F.array_sort(F.collect_list(F.struct("part", "record")))
    crossing = split(pieces=True).groupBy("record_number").agg(F.array_join(ordered["record"], "").alias("text"))
    return split(pieces=False).drop("part").unionAll(crossing.mapInArrow(join, RECORDS))


def load_huge_file(spark: SparkSession, path: str, target: str) -> dict[str, int]:
    """Append the records of one file to the raw table in ``target``, unless the ledger has its name.

    Returns the counts of ``exports.load_exports``.
    """
    file = exports.deliveries_in(spark, path).select("file_name", "arrived_at")
    return exports.load_new(spark, file, target, lambda new: read_records(spark, path).join(F.broadcast(new)))  # one row
