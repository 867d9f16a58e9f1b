"""Continuous load of arriving CSV exports, and aggregates kept up to date.

Deliveries (file_name, arrived_at, body) land as Parquet files in a folder and
are read as a file stream in arrival order. Of the deliveries of one name that a
micro-batch holds, the earliest is taken, and the streaming state remembers the
name, so a re-delivered file is never counted twice, even across restarts.
Records are split and typed exactly as in the batch load.

- The records of a micro-batch, good and quarantined ones, are written together
  to ``records/batch_id=<n>``, which a repeated batch replaces with the same rows.
- ``start_star_build`` also merges the good ones into a star, once for each
  micro-batch, so dimensions and facts grow with every file.
- Aggregates run in update mode: each micro-batch writes the groups it changed
  to ``updates/batch_id=<n>`` (rewritten whole when a batch is retried), and
  readers take each group's row from its latest batch. Late records simply
  update their sale month or day again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DecimalType

from petmart.functions import parse_sale_date
from petmart.plans import merge
from petmart.sources import exports

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MONEY = DecimalType(22, 2)
DELIVERY_SCHEMA = "file_name string, arrived_at timestamp_ntz, body string"


def delivery_stream(spark: SparkSession, landing: str, schema: str = DELIVERY_SCHEMA,
                    files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Deliveries as a stream; files are taken in modification-time order.

    A micro-batch takes ``files_per_batch`` files or, if given, about ``bytes_per_batch``
    of them. Each one has a fixed cost, and a star build also writes all
    dimensions again, so a backlog of many files is taken in faster by size.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def earliest_if_new(name: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest of a file's deliveries, unless one was taken in an earlier micro-batch."""
    if state.exists:
        return
    state.update((True,))
    first = None
    for part in deliveries:
        rows = part if first is None else pd.concat([first, part])
        first = rows.sort_values("arrived_at", kind="stable").head(1)
    yield first


def classified_stream(deliveries: DataFrame) -> DataFrame:
    """Records of first deliveries only, with reason and typed columns."""
    first = deliveries.groupBy("file_name").applyInPandasWithState(
        earliest_if_new, deliveries.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    return exports.classify(exports.split_records(first))


def _start(rows: DataFrame, take_in: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
           mode: str = "append") -> StreamingQuery:
    return (rows.writeStream.outputMode(mode).foreachBatch(take_in).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_raw_load(deliveries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load arriving files under ``target``; read them with ``loaded_records``."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/records/batch_id={batch_id}")

    return _start(classified_stream(deliveries), take_in, checkpoint, trigger)


def loaded_records(spark: SparkSession, target: str) -> DataFrame:
    """All records loaded so far, for ``exports.good_records`` and ``exports.bad_records``."""
    return spark.read.parquet(f"{target}/records")


def start_star_build(deliveries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load arriving files and merge them into the star in ``<target>/star``; read it with ``merge.merged_tables``.

    The query's checkpoint and ``target`` belong together: a micro-batch that was
    merged before a stop is known by its number and not merged again. Merges run in
    the caller's session, since Spark turns adaptive execution off in that of a stream.
    """
    spark = deliveries.sparkSession

    def take_in(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/records/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        good = exports.good_records(spark.read.parquet(path))
        merge.merge_batch(spark, f"{target}/star", good, f"micro-batch {batch_id}")

    return _start(classified_stream(deliveries), take_in, checkpoint, trigger)


def start_aggregate(aggregated: DataFrame, target: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a per-batch update log."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/updates/batch_id={batch_id}")

    return _start(aggregated, take_in, checkpoint, trigger, "update")


def read_latest(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it."""
    log = spark.read.parquet(f"{target}/updates")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def monthly_revenue(good: DataFrame) -> DataFrame:
    """Revenue, units and records per sale year and month (NULL for unparsed dates)."""
    d = parse_sale_date("sale_date")
    return good.groupBy(F.year(d).alias("yr"), F.month(d).alias("mn")).agg(
        F.sum("sale_total_price").cast(MONEY).alias("monthly_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("monthly_units"),
        F.count(F.lit(1)).cast("bigint").alias("num_transactions"),
    )


def store_daily_revenue(good: DataFrame) -> DataFrame:
    """Revenue and records per store (name, city, country) and sale day."""
    return good.groupBy(
        "store_name", "store_city", "store_country", parse_sale_date("sale_date").alias("sale_day")
    ).agg(
        F.sum("sale_total_price").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
    )


MONTH_KEYS = ["yr", "mn"]
STORE_DAY_KEYS = ["store_name", "store_city", "store_country", "sale_day"]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for availableNow queries to drain what has arrived; raise on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
