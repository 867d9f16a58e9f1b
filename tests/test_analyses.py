"""Baskets, forecasts, country history, entity discovery and label spellings beyond what their reference SQL shows."""

from __future__ import annotations

import datetime
import os
import tempfile
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from petmart import jobs
from petmart.plans import baskets, drivers, entities, forecast, history, labels, raw_quality, returns
from petmart.schema import RAW_SCHEMA
from petmart.sources.tables import Star, read_star, read_table
from tests.compare import duck


def test_a_buyer_of_everything_is_spread_and_still_counted_exactly(spark):
    rng = np.random.default_rng(1)
    bought = {(1, p) for p in range(120)} | {(int(c), int(p)) for c, p in zip(rng.integers(2, 40, 600), rng.integers(0, 120, 600))}
    df = spark.createDataFrame(sorted(bought), "customer_nk long, product_key long")
    want = defaultdict(int)
    for c in range(1, 40):
        own = sorted(p for b, p in bought if b == c)
        for i, a in enumerate(own):
            for b in own[i + 1:]:
                want[a, b] += 1
    for block in (7, 1000):
        got = baskets.common_buyers(df, block).collect()
        assert len(got) == len(want) and {(r.product, r.other): r.common_buyers for r in got} == want


def test_pairs_are_made_in_as_many_tasks_as_their_number_asks_for(spark, monkeypatch, capsys):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 10)
    bought = spark.createDataFrame([(c, p) for c in (1, 2, None) for p in range(40)], "customer_nk long, product_key long")
    pairs = baskets.common_buyers(bought)
    assert pairs.count() == 780 and {r.common_buyers for r in pairs.collect()} == {2}  # rows without a customer have no common buyer
    pairs.explain()
    assert capsys.readouterr().out.count(f", {3 * 780 // 10 + 1}), REPARTITION_BY_NUM") >= 2
    assert baskets.common_buyers(bought.limit(0)).count() == 0


def test_also_bought_is_the_same_in_both_directions(spark, sf01):
    rows = {(r.product_key, r.other_product_key): (r.common_buyers, r.lift) for r in jobs.product_also_bought(spark, sf01).collect()}
    both = [(rows[k], rows[k[::-1]]) for k in rows if k[::-1] in rows]
    assert both and all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-9 * a[1] for a, b in both)
    assert all(a != b for a, b in rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_demand_forecast_is_no_worse_than_last_year(spark, sf01, size):
    folder = os.path.join(os.path.dirname(sf01), size)
    rows = jobs.category_demand_forecast(spark, folder).collect()
    star = read_star(spark, folder)
    sold = (star.facts.join(star.products.select("product_key", "category"), "product_key").where("sale_date is not null")
            .groupBy("category", F.year("sale_date").alias("yr"), F.month("sale_date").alias("mn")).agg(F.sum("qty").alias("n")).collect())
    units = {(r.category, r.yr, r.mn): r.n or 0 for r in sold}
    assert len(rows) == 9 * len({c for c, *_ in units})
    tested = [r for r in rows if r.actual_units is not None]
    assert len(tested) * 3 == len(rows) * 2
    assert all(r.actual_units == units.get((r.category, r.yr, r.mn), 0) for r in tested)
    assert all(np.isfinite(r.forecast_units) and r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.forecast_units - r.actual_units) for r in tested)
    assert error <= sum(abs(units.get((r.category, r.yr - 1, r.mn), 0) - r.actual_units) for r in tested)


def test_forecasts_follow_seasons_and_short_histories():
    season = np.array([10, 12, 20, 30, 45, 60, 70, 65, 40, 25, 15, 10.0])
    grown = np.concatenate([season * 1.2**year for year in range(5)])
    assert np.abs(forecast.forecast(grown[:54], 6) - grown[54:]).sum() < 0.1 * grown[54:].sum()
    for known in ([], [3.0], [0.0] * 20, [-1.0] * 8):
        assert len(forecast.forecast(np.array(known), 3)) == 3


def sales(spark, rows):
    blank = dict.fromkeys(RAW_SCHEMA.names)
    return spark.createDataFrame([{**blank, **r} for r in rows], RAW_SCHEMA)


def test_past_sales_keep_the_country_of_their_time(spark):
    rows = [(1, "Peru", "1/5/2020"), (1, "Peru", "2/1/2020"), (1, "Chile", "3/1/2020"), (1, "Cuba", "3/2/2020"), (1, "Peru", "3/2/2020"),
            (1, "Peru", "5/1/2020"), (2, "Mali", "13/1/2020"), (2, None, "1/1/2020"), (None, "Fiji", "1/1/2020")]
    raw = sales(spark, [{"sale_customer_id": c, "customer_country": n, "sale_date": d} for c, n, d in rows * 2])
    periods = history.customer_country_history(raw)
    day = datetime.date
    assert sorted(map(tuple, periods.collect())) == [(1, 1, "Peru", day(2020, 1, 5), day(2020, 2, 29)),
                                                     (1, 2, "Chile", day(2020, 3, 1), day(2020, 4, 30)), (1, 3, "Peru", day(2020, 5, 1), None)]
    asked = [(1, day(2020, 1, 1)), (1, day(2020, 2, 29)), (1, day(2020, 4, 30)), (1, day(2024, 1, 1)), (2, day(2020, 1, 1)), (None, None)]
    sold = spark.createDataFrame(asked, "customer_nk long, sale_date date")
    found = {(r.customer_nk, r.sale_date): r.country_at_sale for r in history.with_country_at_sale(sold, periods).collect()}
    assert [found[a] for a in asked] == [None, "Peru", "Chile", "Peru", None, None]


def test_discovery_gives_columns_to_their_dimensions(spark, sf01):
    assigned = {r.column_name: r.entity for r in entities.assign_columns(jobs.raw_entity_discovery(spark, sf01)).collect()}
    assert assigned["product_brand"] == "products" and assigned["customer_pet_breed"] == "customers"
    assert assigned["supplier_address"] == "suppliers" and "sale_quantity" not in assigned
    empty = entities.raw_entity_discovery(read_table(spark, sf01, "mock_data").limit(0)).collect()
    assert len(empty) == 250 and {(r.counted_rows, r.agreement) for r in empty} == {(0, None)}


def test_discovery_counts_large_keys_alike_and_clears_its_shuffles(spark, sf01):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if f.endswith(".data")}

    raw, before = read_table(spark, sf01, "mock_data"), shuffles()
    found = entities.raw_entity_discovery(raw)
    deadline = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, entities.raw_entity_discovery(raw, task_rows=100).collect()))


def test_discovery_scans_once_for_all_key_sizes_and_once_for_each_candidate(spark):
    scanned = spark.sparkContext.accumulator(0)

    def scan(batches):
        for batch in batches:
            scanned.add(batch.num_rows)
            yield batch

    rows = [(1, 7, None), (1, 7, None), (1, 8, None), (2, None, None), (None, 7, None), (None, None, None)]
    columns = "sale_customer_id long, sale_seller_id long, sale_product_id long"
    raw = spark.createDataFrame(rows, columns).mapInArrow(scan, columns)
    keys = {"customers": ["sale_customer_id"], "sellers": ["sale_seller_id"], "products": ["sale_product_id"]}
    found = {tuple(r)[:4] for r in entities.raw_entity_discovery(raw, keys).collect()}
    assert found == {("customers", "sale_customer_id", 3, 3), ("customers", "sale_seller_id", 3, 2), ("customers", "sale_product_id", 0, 0),
                     ("sellers", "sale_customer_id", 2, 2), ("sellers", "sale_seller_id", 3, 3), ("sellers", "sale_product_id", 0, 0),
                     ("products", "sale_customer_id", 0, 0), ("products", "sale_seller_id", 0, 0), ("products", "sale_product_id", 0, 0)}
    assert scanned.value == 4 * len(rows)


def test_repeats_are_counted_from_two_numbers_a_row(spark, capsys):
    rows = [(None, "a", "x" * 999), ("a", None, "x" * 999), ("", "a", None), (None, "a", "x" * 999), (None, None, None)]
    counted = raw_quality.raw_duplicate_summary(spark.createDataFrame(rows, "a string, b string, c string"))
    assert tuple(counted.first()) == (5, 4, 1, 1)
    counted.explain()
    assert "hashpartitioning(_forwards" in capsys.readouterr().out


def test_conforming_twice_changes_nothing(spark, sf01):
    star, first, second = read_star(spark, sf01), tempfile.mkdtemp(prefix="labels-"), tempfile.mkdtemp(prefix="labels-")
    labels.star_label_conform(spark, star, first)
    dims = [spark.read.parquet(f"{first}/{t}") for t in ("star_customers", "star_products", "star_stores", "star_suppliers")]
    conformed = Star(star.facts, dims[0], star.sellers, *dims[1:])
    assert labels.star_label_conform(spark, conformed, second).where("label != conformed or spellings > 1").count() == 0
    for (table, columns), new, old in zip(labels.LABELS.items(), dims, (star.customers, star.products, star.stores, star.suppliers)):
        again = spark.read.parquet(f"{second}/{table}")
        assert again.exceptAll(new).count() == 0 and new.exceptAll(again).count() == 0
        assert new.schema == old.schema and new.count() == old.count()
        assert new.drop(*columns).exceptAll(old.drop(*columns)).count() == 0


def test_drivers_add_up_to_the_change(spark, sf01):
    rows = jobs.revenue_change_drivers(spark, sf01).collect()
    assert rows and all(abs(r.volume_effect + r.price_effect + r.assortment_effect - float(r.revenue - r.previous_revenue)) < 0.02 for r in rows)


def test_each_effect_has_its_own_products(spark, sf01):
    day, star = datetime.date, read_star(spark, sf01)
    products = spark.createDataFrame([(1, "toys"), (2, "toys"), (3, None), (4, "food")], "product_key long, category string")
    sold = [(1, 2020, 10, 100), (1, 2021, 15, 180), (2, 2021, 1, 7), (3, 2020, 0, 5), (3, 2021, 2, 9), (4, 2023, 1, 1), (9, 2022, 1, 1), (None, 2022, 1, 1)]
    facts = spark.createDataFrame([(k, day(y, 3, 1), q, float(r)) for k, y, q, r in sold] + [(1, None, 5, 5.0), (4, day(2023, 1, 1), None, None)],
                                  "product_key long, sale_date date, qty int, revenue double")
    made = Star(facts, star.customers, star.sellers, products, star.stores, star.suppliers)
    got = {(r.category, r.yr): [float(v) for v in r[2:]] for r in drivers.revenue_change_drivers(made).collect()}
    # toys: 5 more units at 10 each, then 2 more a unit; a new product. 2022 and 2023 follow years without known sales.
    assert got == {("toys", 2021): [187, 100, 50, 30, 7], (None, 2021): [9, 5, 0, 0, 4]}
    made = Star(facts.limit(0), star.customers, star.sellers, products, star.stores, star.suppliers)
    assert drivers.revenue_change_drivers(made).count() == 0


KNOWN_CUSTOMERS = """
WITH sold AS (
  SELECT customer_nk, sale_date, max(sale_date) OVER () - 180 AS cut FROM star_facts f JOIN star_customers c ON c.customer_key = f.customer_key
  WHERE customer_nk IS NOT NULL AND sale_date IS NOT NULL)
SELECT customer_nk, max(sale_date) > any_value(cut), min(sale_date) <= any_value(cut) - 180,
       count(*) FILTER (sale_date > cut - 180 AND sale_date <= cut) > 0, any_value(cut)
FROM sold GROUP BY customer_nk HAVING min(sale_date) <= any_value(cut)"""


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_return_forecast_is_better_than_the_earlier_share(spark, sf01, size):
    folder = os.path.join(os.path.dirname(sf01), size)
    known = duck(folder).sql(KNOWN_CUSTOMERS).fetchall()
    got = {r.customer_nk: r for r in jobs.customer_return_forecast(spark, folder).collect()}
    assert {c: r.returned for c, r in got.items()} == {c: returned for c, returned, *_ in known}
    assert all(0 <= r.return_probability <= 1 for r in got.values())
    share = np.mean([came for _, _, earlier, came, _ in known if earlier])
    error, bound = (np.mean([(p(r) - r.returned) ** 2 for r in got.values()]) for p in (lambda r: r.return_probability, lambda r: share))
    assert error < 0.9 * bound


def test_return_forecast_knows_nothing_after_the_cut(spark, sf01):
    star, cut = read_star(spark, sf01), duck(sf01).sql(KNOWN_CUSTOMERS).fetchall()[0][-1]
    latest = cut + datetime.timedelta(days=180)
    fewer = star.facts.where((F.col("sale_date") <= F.lit(cut)) | (F.col("sale_date") == F.lit(latest)))
    full, less = (
        {r.customer_nk: r.return_probability for r in returns.customer_return_forecast(Star(f, star.customers, *[None] * 4)).collect()}
        for f in (star.facts, fewer))
    assert full.keys() == less.keys() and np.allclose([full[c] for c in full], [less[c] for c in full])
    assert returns.customer_return_forecast(Star(star.facts.limit(0), star.customers, *[None] * 4)).count() == 0
    recent = fewer.where(F.col("sale_date") > F.lit(cut - datetime.timedelta(days=90)))  # nobody bought earlier
    assert {r.return_probability for r in returns.customer_return_forecast(Star(recent, star.customers, *[None] * 4)).collect()} == {0.5}
