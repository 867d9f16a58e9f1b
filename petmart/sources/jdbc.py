"""Relational databases over JDBC: connection settings, parallel reads, writes.

Connection settings come only from the environment: ``<PREFIX>_JDBC_URL``,
``<PREFIX>_USER``, ``<PREFIX>_PASSWORD`` and optionally ``<PREFIX>_DRIVER``.
There are no built-in defaults, so a missing setting fails loudly.
"""

from __future__ import annotations

from collections.abc import Callable

import os

from pyspark.sql import DataFrame, SparkSession

from petmart.plans import marts
from petmart.sinks.tables import fill_nulls
from petmart.sources.tables import Star

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


def connection_options(prefix: str, env: dict[str, str] | None = None) -> dict[str, str]:
    """JDBC options for the database named by ``prefix`` (e.g. 'SOURCE' or 'MARTS')."""
    e = os.environ if env is None else env
    url = e.get(f"{prefix}_JDBC_URL")
    if not url:
        raise ValueError(f"{prefix}_JDBC_URL is not set")
    opts = {"url": url}
    for key, name in (("user", "USER"), ("password", "PASSWORD"), ("driver", "DRIVER")):
        v = e.get(f"{prefix}_{name}")
        if v:
            opts[key] = v
    return opts


def read_ranges(
    spark: SparkSession,
    table: str,
    options: dict[str, str],
    split_column: str,
    partitions: int,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of a numeric column.

    The bounds are the column's minimum and maximum, fetched first with one
    small query. Spark adds ``OR <column> IS NULL`` to the first range, so rows
    whose column is NULL are read too; rows outside the bounds cannot exist.
    """
    bounds = (
        spark.read.format("jdbc").options(**options)
        .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
        .load().first()
    )
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table).option(
        "fetchsize", DEFAULT_FETCH_SIZE)
    if bounds is None or bounds[0] is None:
        return reader.load()
    lo, hi = int(bounds[0]), int(bounds[1])
    return (
        reader.option("partitionColumn", split_column)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, min(partitions, hi - lo + 1)))
        .load()
    )


def write_table(df: DataFrame, table: str, options: dict[str, str], create_options: str | None = None) -> None:
    """Replace the content of ``table``: truncate it when it exists, else create it.

    ``create_options`` is passed as the table clause used when the table is
    created (for example an engine and ORDER BY clause of the target store).
    """
    w = (df.write.format("jdbc").options(**options).option("dbtable", table)
         .option("truncate", "true").option("batchsize", DEFAULT_BATCH_SIZE).mode("overwrite"))
    if create_options:
        w = w.option("createTableOptions", create_options)
    w.save()


def sort_key_clause(sort_key: tuple[str, ...]) -> str:
    """Table clause naming a report's sort key for a column store."""
    return f"ENGINE = MergeTree() ORDER BY ({', '.join(sort_key)})"


def publish(spark: SparkSession, star_tables: dict[str, DataFrame], star: Star,
            options: dict[str, str], table_clause: Callable[[tuple[str, ...]], str] | None = None) -> DataFrame:
    """Write the star tables and the eighteen reports; return rows per target table.

    ``table_clause`` makes the clause with which a report's table is created
    from its sort key, such as ``sort_key_clause``; most databases need none.
    """
    counts = []
    for name, df in star_tables.items():
        write_table(df, name, options)
        counts.append(name)
    for name, df in marts.build_all(star).items():
        clause = table_clause(marts.REPORT_BY_NAME[name].sort_key) if table_clause else None
        write_table(fill_nulls(df), name, options, clause)
        counts.append(name)
    rows = [(n, spark.read.format("jdbc").options(**options).option("dbtable", n).load().count()) for n in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
