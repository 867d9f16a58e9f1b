"""Document, key/value and wide-column shapes of report tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from petmart import jobs
from petmart.sinks import graph, shapes


def test_key_escaping_and_json_value(spark):
    df = spark.createDataFrame([("a:b", "c\\d", 1), (None, "x", None), ("", "x", 2), ("\\N", "x", 3)], "p string, q string, n int")
    rows = {r.key: json.loads(r.value) for r in shapes.key_value_rows("rep", df, ["p", "q"]).collect()}
    assert rows == {"rep:a\\:b:c\\\\d": {"p": "a:b", "q": "c\\d", "n": 1}, "rep:\\N:x": {"q": "x"},
                    "rep::x": {"p": "", "q": "x", "n": 2}, "rep:\\\\N:x": {"p": "\\N", "q": "x", "n": 3}}


def test_repeated_key_fails(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "p string, n int")
    with pytest.raises(RuntimeError):
        shapes.write_key_values(spark, {"rep": (df, ["p"])}, tempfile.mkdtemp(prefix="kv-"))


def test_documents_leave_out_nulls_and_keep_unicode(spark):
    df = spark.createDataFrame([("Ødegrav 東京", None, 2)], "name string, city string, n bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="doc-"), "c")
    assert shapes.write_documents(df, path) == 1
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert json.loads(text) == {"name": "Ødegrav 東京", "n": 2}


def test_wide_column_keeps_a_key_in_one_file(spark):
    df = spark.createDataFrame([(k % 7 if k % 5 else None, k) for k in range(200)], "k int, v int")
    path = os.path.join(tempfile.mkdtemp(prefix="wide-"), "t")
    assert shapes.write_wide_column(df, path, ["k"], buckets=4) == (200, 8)
    from pyspark.sql import functions as F

    located = spark.read.parquet(path).select("k", F.input_file_name().alias("file")).distinct()
    files_per_key = located.groupBy("k").agg(F.count(F.lit(1)).alias("f"))
    assert files_per_key.where("f > 1").count() == 0


def test_graph_links_reports_through_what_they_name(spark):
    goods = spark.createDataFrame([("a:b", "Rome", 1), ("a:b", None, 2), (None, "Rome", 3), ("", "x", 4)], "product string, city string, n int")
    places = spark.createDataFrame([("Peru", 5), (None, 6)], "supplier_country string, n int")
    homes = spark.createDataFrame([("Peru", 2020)], "country string, yr int")
    reports = {"goods": (goods, ["product", "city"]), "places": (places, ["supplier_country"]), "homes": (homes, ["country"])}
    path = tempfile.mkdtemp(prefix="graph-")
    for _ in range(2):  # the second time it replaces the first
        counts = {r.label: (r.nodes, r.relationships) for r in graph.write_graph(spark, reports, path).collect()}
    assert {label: n for label, n in counts.items() if n != (0, 0)} == {
        "goods": (4, 6), "places": (2, 1), "homes": (1, 2), "product": (2, 3), "city": (2, 3), "country": (1, 2), "yr": (1, 1)}
    assert set(counts) == {*reports, *graph.ENTITY_LABELS.values()}
    nodes = {r.id: (r.label, json.loads(r.properties)) for r in spark.read.parquet(f"{path}/nodes").collect()}
    assert len(nodes) == 13
    links = {tuple((nodes[i][0], *nodes[i][1].values()) for i in (r.from_id, r.to_id)) for r in spark.read.parquet(f"{path}/relationships").collect()}
    assert links == {(("goods", "a:b", "Rome", 1), ("product", "a:b")), (("goods", "a:b", "Rome", 1), ("city", "Rome")), (("goods", "a:b", 2), ("product", "a:b")),
                     (("goods", "Rome", 3), ("city", "Rome")), (("goods", "", "x", 4), ("product", "")), (("goods", "", "x", 4), ("city", "x")),
                     (("places", "Peru", 5), ("country", "Peru")), (("homes", "Peru", 2020), ("country", "Peru")), (("homes", "Peru", 2020), ("yr", "2020"))}


def test_all_reports_form_one_graph(spark, odd):
    counts = {r.label: r for r in jobs.marts_graph_export(spark, odd).collect()}
    assert len(counts) == 27
    of_reports = sum(r.relationships for label, r in counts.items() if label.startswith("rpt_"))
    assert of_reports == sum(r.relationships for label, r in counts.items() if not label.startswith("rpt_")) > 0
