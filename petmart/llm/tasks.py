"""Helpers shared by the operators: Arrow-batched text functions and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from petmart.sinks.tables import work_dir

SOURCE = "_source_text"
SLICE_BYTES = 8 << 20


class Known(dict):
    """A dictionary that works out missing values, and starts afresh when it is full."""

    def __init__(self, work_out: Callable, most: int):
        super().__init__()
        self.work_out, self.most = work_out, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


def add_columns(df: DataFrame, text_col: str, start: Callable[[], Callable[[bytes], tuple]], fields: str,
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed from one text column, row by row inside Arrow batches.

    ``start`` runs once per task and returns the function that maps a text's
    UTF-8 bytes (a NULL counts as empty) to a tuple of the new values.
    ``fields`` is their DDL. Of the input columns those in ``keep`` stay, or all;
    a new column replaces an input column of its name, in whatever case.
    """
    new = StructType.fromDDL(fields)
    kept = without(df.columns if keep is None else keep, *new.names)
    passed = df.select(*kept, F.col(text_col).alias(SOURCE))
    names, arrow = kept, to_arrow_schema(new)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in slices(batches):
            rows = [compute(text or b"") for text in text_bytes(batch.column(SOURCE))]
            values = zip(*rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(pa.array(v, f.type) for v, f in zip(values, arrow))],
                                             names=names + new.names)

    return passed.mapInArrow(run, StructType(passed.drop(SOURCE).schema.fields + new.fields))


def without(columns: list[str], *names: str) -> list[str]:
    """``columns`` less those that Spark takes for one of ``names``, since it ignores case."""
    gone = {n.lower() for n in names}
    return [c for c in columns if c.lower() not in gone]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    while len(without(df.columns, name)) < len(df.columns):
        name = f"_{name}"
    return name


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that the results held at once stay small."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a text column as UTF-8 bytes, one at a time."""
    return (v.as_py() for v in column.cast(pa.binary()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage: what follows needs neither a second evaluation of
    ``df`` nor the executors that computed it. The table stays in the folder,
    since the caller's result may read it at any later time.
    """
    path = f"{work_dir(df.sparkSession)}/petmart/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
