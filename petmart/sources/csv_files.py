"""Sales export files read straight from storage with Spark's CSV source.

For exports that arrive as files rather than table rows. The schema is the
flat layout, columns are positional (the header line is skipped, its names are
not checked), quoted fields may hold commas, doubled quotes and line breaks, an
unquoted empty field is NULL and a quoted empty field is ''. Records that do
not fit the schema are kept apart in ``_corrupt_record`` instead of failing the
job (or fail it with ``mode='FAILFAST'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from petmart.schema import RAW_COLUMNS, RAW_SCHEMA

CORRUPT = "_corrupt_record"


def read_sales_csv(spark: SparkSession, paths: str | list[str], mode: str = "PERMISSIVE",
                   multiline: bool = True) -> DataFrame:
    """All files under ``paths`` as one table of the 50 flat columns plus ``_corrupt_record``.

    ``multiline`` is needed when quoted fields hold line breaks; it makes each
    file one task, so leave it off for exports known to be single-line.
    """
    schema = StructType(RAW_SCHEMA.fields + [StructField(CORRUPT, StringType(), True)])
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", "\\N")
        .option("mode", mode)
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    return reader.csv(paths)


def split_good_bad(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that parsed, with the 50 columns; corrupt records as text)."""
    good = df.where(F.col(CORRUPT).isNull()).select(*RAW_COLUMNS)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record"))
    return good, bad
