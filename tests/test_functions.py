"""Column expressions and operators on small frames built by the tests."""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.functions import mean_half_up, null_safe_hash, parse_sale_date, unscaled
from petmart.operators.dedup import first_per_key
from petmart.operators.ranking import count_before, count_before_in_groups
from petmart.plans.marts import pearson_or_zero
from petmart.sinks.tables import fill_nulls


def test_sale_date_accepts_only_month_day_year(spark):
    cases = {
        "1/5/2020": datetime.date(2020, 1, 5), "12/31/2024": datetime.date(2024, 12, 31),
        "02/29/2020": datetime.date(2020, 2, 29), "2/29/2021": None, "13/1/2020": None,
        "1/32/2020": None, "2020-01-05": None, " 1/5/2020": None, "1/5/2020 ": None,
        "": None, "n/a": None, "05.01.2020": None, "1/5/20": None, "1/5/02020": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_sale_date("s").alias("d")).collect()}
    assert got == cases


def test_hash_keeps_null_positions_apart(spark):
    rows = [(None, "a"), ("a", None), ("a", ""), ("", "a"), (None, None), ("", ""), ("a", "a")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r.k for r in df.select(null_safe_hash("x", "y").alias("k")).collect()]
    assert None not in keys and len(set(keys)) == len(rows)


def test_first_per_key_takes_whole_row_and_groups_null(spark):
    df = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 9), (None, "x", 1), (None, "y", None), (2, None, 3)], "k int, s string, n int"
    )
    got = {r.k: (r.s, r.n) for r in first_per_key(df, ["k"], ["s", "n"]).collect()}
    assert got == {1: ("a", 9), None: ("x", 1), 2: (None, 3)}


def test_first_per_key_prefers_the_most_complete_row(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "z", 9), (1, "y", None), (1, None, 1)], "k int, s string, n int")
    assert [tuple(r) for r in first_per_key(df, ["k"], ["s", "n"]).collect()] == [(1, "z", 9)]


def test_mean_half_up_matches_decimal_rounding(spark):
    groups = {1: ["1.00", "2.00", "2.01"], 2: ["-1.005", "0"], 3: ["0.125"], 4: ["10.00", "-3.33", "7.77", "1.01"]}
    rows = [(g, Decimal(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v decimal(12,3)")
    agg = df.groupBy("g").agg(F.sum(unscaled("v", 3)).alias("s"), F.count("v").alias("n"))
    got = {r.g: r.m for r in agg.select("g", mean_half_up("s", "n", 3, DecimalType(13, 2)).alias("m")).collect()}
    for g, vs in groups.items():
        exact = sum(Decimal(v) for v in vs) / len(vs)
        assert got[g] == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), g


def test_pearson_is_zero_when_undefined(spark):
    def r(rows):
        df = spark.createDataFrame(rows, "x double, y double")
        return df.agg(pearson_or_zero("x", "y").alias("r")).first().r

    assert r([(1.0, 2.0), (1.0, 3.0)]) == 0.0
    assert r([(1.0, 2.0)]) == 0.0
    import numpy as np

    pts = [(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)]
    want = np.corrcoef([p[0] for p in pts], [p[1] for p in pts])[0, 1]
    assert abs(r(pts) - want) < 1e-12


def test_fill_nulls_by_type(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None)],
        "s string, i int, l bigint, d decimal(5,2), f double, dt date",
    )
    r = fill_nulls(df).first()
    assert (r.s, r.i, r.l, r.d, r.f, r.dt) == ("", 0, 0, Decimal("0.00"), 0.0, None)
    assert [(f.name, f.dataType) for f in fill_nulls(df).schema] == [(f.name, f.dataType) for f in df.schema]


def test_count_before_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.choice([None] + list(range(40))) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    for desc in (False, True):
        got = {r.id: r.n_before for r in count_before(df, "v", descending=desc, buckets=8).collect()}
        for i, v in enumerate(vals):
            want = None if v is None else sum(1 for w in vals if w is not None and (w > v if desc else w < v))
            assert got[i] == want


def test_dense_key_equals_global_row_number(spark):
    import random

    from pyspark.sql import Window

    from petmart.operators.dense import dense_key

    rnd = random.Random(3)
    keys = list({rnd.randrange(10_000) for _ in range(3000)}) + [None]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k int, s string")
    for parts in (1, 4, 13):
        got = {r.k: r.dense_id for r in dense_key(df, ["k"], partitions=parts).collect()}
        w = Window.orderBy(F.asc_nulls_first("k"))
        want = {r.k: r.n for r in df.select("k", F.row_number().over(w).alias("n")).collect()}
        assert got == want


def test_count_before_in_groups_is_exact(spark):
    rows = [(g, (k * k * 7919) % m if k % 11 else None) for g, m in (("a", 50), ("b", 100_000), ("c", 1)) for k in range(700)] + [("d", None)]
    got = count_before_in_groups(spark.createDataFrame(rows, "g string, v int"), "g", "v", buckets=9).collect()
    known = {g: [v for h, v in rows if h == g and v is not None] for g in "abc"}
    assert {(r.g, r.v): (r.n_before, r.group_rows) for r in got} == {
        (g, v): (sum(w < v for w in values), len(values)) for g, values in known.items() for v in set(values)}
    assert len(got) == sum(len(set(values)) for values in known.values())
