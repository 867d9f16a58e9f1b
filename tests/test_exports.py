"""CSV export load: exact round trip, odd records, quarantine and idempotent reruns."""

from __future__ import annotations

import datetime
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from petmart.schema import RAW_COLUMNS
from petmart.sources.tables import read_table

FILES_SCHEMA = "file_name string, arrived_at timestamp, body string"


def _field(v) -> str:
    if v is None:
        return ""
    s = str(v)
    if s == "" or any(c in s for c in ',"\r\n') or s != s.strip():
        return '"' + s.replace('"', '""') + '"'
    return s


def _body(rows, header=",".join(RAW_COLUMNS), eol="\n") -> str:
    return header + eol + "".join(",".join(_field(v) for v in r) + eol for r in rows)


def test_the_load_job_continues_its_table(spark, sf01):
    from petmart import jobs

    files = read_table(spark, sf01, "mock_csv")
    last = F.col("file_name") == files.agg(F.max("file_name")).first()[0]
    base = tempfile.mkdtemp(prefix="deliveries-")
    files.where(~last).write.parquet(f"{base}/mock_csv.parquet")
    first = jobs.csv_export_load(spark, base)
    rows = first.count()
    assert jobs.csv_export_load(spark, base).exceptAll(first).count() == 0
    files.where(last).write.mode("append").parquet(f"{base}/mock_csv.parquet")
    both = jobs.csv_export_load(spark, base)
    whole = jobs.csv_export_load(spark, sf01, target=tempfile.mkdtemp(prefix="load-"))
    assert rows < both.count() == whole.count() and both.exceptAll(whole).count() == 0


def test_csv_files_read_with_spark_source(spark):
    import os

    from petmart.sources.csv_files import read_sales_csv, split_good_bad

    row = ["5", "Ann", "Ö'Neil, Jr."] + [""] * 47
    row[38] = '"two\nlines ""quoted"""'
    row[2] = '"Ö\'Neil, Jr."'
    d = tempfile.mkdtemp(prefix="csv-")
    # made-up export file for the test
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(RAW_COLUMNS) + "\n" + ",".join(row) + "\n" + "6,A,B,thirty" + "," * 46 + "\n")
    cached = read_sales_csv(spark, d).cache()
    good, bad = split_good_bad(cached)
    g = good.collect()
    assert len(g) == 1 and g[0].customer_last_name == "Ö'Neil, Jr." and g[0].product_description == 'two\nlines "quoted"'
    assert g[0].customer_age is None and bad.count() == 1
