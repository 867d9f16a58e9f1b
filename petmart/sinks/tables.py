"""Parquet writers, null filling before publishing, and the work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def fill_nulls(df: DataFrame) -> DataFrame:
    """Replace NULLs by a default of the column type in one projection.

    Text -> '', integers -> 0, decimals and floating point -> 0. Date, timestamp
    and boolean columns keep their NULLs, as do nested types.
    """
    cols = []
    for f in df.schema.fields:
        t = f.dataType
        c = F.col(f"`{f.name}`")
        if isinstance(t, StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(t, (IntegralType, DecimalType, DoubleType, FloatType)):
            c = F.coalesce(c, F.lit(0).cast(t))
        elif isinstance(t, (DateType, TimestampType, TimestampNTZType, BooleanType)):
            pass
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing earlier contents.

    With ``cluster_by`` the rows are range-partitioned and sorted on those
    columns, so files hold disjoint key ranges and readers can skip files by
    their min/max statistics.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("overwrite").parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``checkpoint()`` has a folder.

    The session's setting (``spark.checkpoint.dir``) is used when present. Only
    when none is named and Spark runs in local mode, where one machine's
    temporary folder is seen by every task, a new temporary folder is taken.
    On a cluster a missing setting is an error.
    """
    if spark.sparkContext.getCheckpointDir():
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
    elif spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="petmart-ckpt-"))
    else:
        raise ValueError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables under it. It must be set,
    because a folder local to one machine is not visible to all executors.
    """
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def memory_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps what later runs over the input folder ``source`` must know.

    It lies beside the folders that Spark makes for each application, so a
    restarted application finds it again.
    """
    shared = work_dir(spark).rpartition("/")[0]
    return f"{shared}/petmart-{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)
