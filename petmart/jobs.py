"""Entry points, one per query: each takes a session and the folder of input tables.

Input tables are Parquet files ``<base_dir>/<table>.parquet``. Jobs that
publish tables write under ``<spark.checkpoint.dir>/petmart/<job>/run-<id>`` and return
the written rows or a summary of them. The export load and the refresh go on from
what their earlier runs over the same folder left.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from petmart.plans import (
    baskets,
    drivers,
    entities,
    forecast,
    history,
    integrity,
    labels,
    marts,
    merge,
    persons,
    raw_quality,
    reach,
    refresh,
    returns,
    segments,
    sellers,
    shares,
    snowflake,
    star,
    trends,
)
from petmart.schema import DIM_BY_NAME, RAW_COLUMNS
from petmart.sinks import graph, shapes
from petmart.sinks.tables import ensure_checkpoint_dir, fill_nulls, memory_dir, work_dir, write_parquet
from petmart.sources import exports, huge_csv
from petmart.sources.tables import read_star, read_table


def job(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Mark an entry point: it gets a checkpoint folder before it runs."""
    @functools.wraps(fn)
    def run(spark: SparkSession, base_dir: str, **options) -> DataFrame:
        ensure_checkpoint_dir(spark)
        return fn(spark, base_dir, **options)
    return run


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, so no run changes what another one returned."""
    return f"{work_dir(spark)}/petmart/{job}/run-{uuid.uuid4().hex}"


def _report(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return marts.report(read_star(spark, base_dir), name)


@job
def rpt_product_top10(spark, base_dir): return _report(spark, base_dir, "rpt_product_top10")
@job
def rpt_product_by_category(spark, base_dir): return _report(spark, base_dir, "rpt_product_by_category")
@job
def rpt_product_ratings(spark, base_dir): return _report(spark, base_dir, "rpt_product_ratings")
@job
def rpt_customer_top10(spark, base_dir): return _report(spark, base_dir, "rpt_customer_top10")
@job
def rpt_customer_geo(spark, base_dir): return _report(spark, base_dir, "rpt_customer_geo")
@job
def rpt_customer_avg_order(spark, base_dir): return _report(spark, base_dir, "rpt_customer_avg_order")
@job
def rpt_time_monthly(spark, base_dir): return _report(spark, base_dir, "rpt_time_monthly")
@job
def rpt_time_yearly(spark, base_dir): return _report(spark, base_dir, "rpt_time_yearly")
@job
def rpt_time_avg_basket(spark, base_dir): return _report(spark, base_dir, "rpt_time_avg_basket")
@job
def rpt_store_top5(spark, base_dir): return _report(spark, base_dir, "rpt_store_top5")
@job
def rpt_store_geo(spark, base_dir): return _report(spark, base_dir, "rpt_store_geo")
@job
def rpt_store_avg_check(spark, base_dir): return _report(spark, base_dir, "rpt_store_avg_check")
@job
def rpt_supplier_top5(spark, base_dir): return _report(spark, base_dir, "rpt_supplier_top5")
@job
def rpt_supplier_avg_price(spark, base_dir): return _report(spark, base_dir, "rpt_supplier_avg_price")
@job
def rpt_supplier_countries(spark, base_dir): return _report(spark, base_dir, "rpt_supplier_countries")
@job
def rpt_quality_extremes(spark, base_dir): return _report(spark, base_dir, "rpt_quality_extremes")
@job
def rpt_quality_corr(spark, base_dir): return _report(spark, base_dir, "rpt_quality_corr")
@job
def rpt_quality_reviews(spark, base_dir): return _report(spark, base_dir, "rpt_quality_reviews")


@job
def marts_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole star -> marts job over the star tables in ``base_dir``."""
    return marts.build_marts(spark, read_star(spark, base_dir), output_dir(spark, "marts"))


# ---------------------------------------------------------------- star

def _dim(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    raw = read_table(spark, base_dir, "mock_data")
    return star.write_dim(spark, raw, DIM_BY_NAME[name], output_dir(spark, "star"))


@job
def dim_customers(spark, base_dir): return _dim(spark, base_dir, "dim_customers")
@job
def dim_sellers(spark, base_dir): return _dim(spark, base_dir, "dim_sellers")
@job
def dim_products(spark, base_dir): return _dim(spark, base_dir, "dim_products")
@job
def dim_stores(spark, base_dir): return _dim(spark, base_dir, "dim_stores")
@job
def dim_suppliers(spark, base_dir): return _dim(spark, base_dir, "dim_suppliers")


@job
def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the star from mock_data and return the written fact table."""
    out = output_dir(spark, "star")
    star.build_star(spark, read_table(spark, base_dir, "mock_data"), out)
    return spark.read.parquet(f"{out}/{star.FACT_TABLE}")


@job
def star_schema_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.build_star(spark, read_table(spark, base_dir, "mock_data"), output_dir(spark, "star"))


# ---------------------------------------------------------------- further reports

def _inputs(spark: SparkSession, base_dir: str) -> marts.MartInputs:
    return marts.MartInputs(read_star(spark, base_dir))


@job
def monthly_revenue_change(spark, base_dir): return trends.monthly_revenue_change(_inputs(spark, base_dir))
@job
def yearly_revenue_change(spark, base_dir): return trends.yearly_revenue_change(_inputs(spark, base_dir))
@job
def month_seasonality_index(spark, base_dir): return trends.month_seasonality_index(_inputs(spark, base_dir))
@job
def store_geo_rollup(spark, base_dir): return shares.store_geo_rollup(_inputs(spark, base_dir))
@job
def supplier_country_share(spark, base_dir): return shares.supplier_country_share(_inputs(spark, base_dir))
@job
def customer_country_share(spark, base_dir): return shares.customer_country_share(_inputs(spark, base_dir))
@job
def customer_geo_approx(spark, base_dir): return shares.customer_geo_approx(_inputs(spark, base_dir))
@job
def customer_rfm_segments(spark, base_dir): return segments.customer_rfm_segments(_inputs(spark, base_dir))
@job
def customer_cohort_retention(spark, base_dir): return segments.customer_cohort_retention(_inputs(spark, base_dir))
@job
def customer_spend_quantiles(spark, base_dir): return segments.customer_spend_quantiles(_inputs(spark, base_dir))
@job
def rating_extremes_topn(spark, base_dir): return segments.rating_extremes_topn(_inputs(spark, base_dir))
@job
def product_ratings_per_product(spark, base_dir): return segments.product_ratings_per_product(_inputs(spark, base_dir))
@job
def purchase_graph_edges(spark, base_dir): return segments.purchase_graph_edges(_inputs(spark, base_dir))
@job
def mart_revenue_coverage(spark, base_dir):
    return integrity.mart_revenue_coverage(marts.MartInputs.materialized(read_star(spark, base_dir)))


@job
def fact_orphan_keys(spark, base_dir): return integrity.fact_orphan_keys(read_star(spark, base_dir))


@job
def seller_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the seller mart, in order of its key, and return it."""
    path = output_dir(spark, "seller_mart")
    write_parquet(sellers.seller_mart(read_star(spark, base_dir)), path, ["seller_key"])
    return spark.read.parquet(path)


@job
def product_also_bought(spark, base_dir): return baskets.product_also_bought(read_star(spark, base_dir))
@job
def category_demand_forecast(spark, base_dir): return forecast.category_demand_forecast(read_star(spark, base_dir))
@job
def revenue_change_drivers(spark, base_dir): return drivers.revenue_change_drivers(read_star(spark, base_dir))
@job
def customer_return_forecast(spark, base_dir): return returns.customer_return_forecast(read_star(spark, base_dir))


@job
def customer_reach_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one customer summary per country and month, and answer every period from these."""
    path = output_dir(spark, "customer_reach")
    write_parquet(reach.monthly_reach(read_star(spark, base_dir)), path)
    return reach.reach_by_period(spark.read.parquet(path))


def matched_persons(entries: DataFrame) -> DataFrame:
    """Write customer entries with the person each belongs to, in order of the persons, and return them."""
    spark = entries.sparkSession
    path = output_dir(spark, "persons")
    write_parquet(persons.match_persons(entries), path, ["person_id"])
    return spark.read.parquet(path)


@job
def star_label_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dimensions with one spelling for each label; return every label with its new spelling."""
    return labels.star_label_conform(spark, read_star(spark, base_dir), output_dir(spark, "conformed"))


@job
def star_key_uniqueness_check(spark, base_dir):
    return integrity.star_key_uniqueness_check(read_star(spark, base_dir))


@job
def sink_null_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table as it would be published: NULLs replaced by type defaults."""
    return fill_nulls(read_table(spark, base_dir, "star_customers"))


@job
def snowflake_country_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the country table and the four rewritten dimensions; return the countries."""
    return snowflake.snowflake_countries(spark, read_star(spark, base_dir), output_dir(spark, "snowflake"))


# ---------------------------------------------------------------- raw quality

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mock_data")


@job
def raw_quality_flags(spark, base_dir): return raw_quality.raw_quality_flags(_raw(spark, base_dir))
@job
def natural_key_conflicts(spark, base_dir): return raw_quality.natural_key_conflicts(_raw(spark, base_dir))
@job
def sale_date_parse_audit(spark, base_dir): return raw_quality.sale_date_parse_audit(_raw(spark, base_dir))
@job
def raw_duplicate_summary(spark, base_dir): return raw_quality.raw_duplicate_summary(_raw(spark, base_dir))


@job
def raw_entity_discovery(spark, base_dir): return entities.raw_entity_discovery(_raw(spark, base_dir))


@job
def customer_country_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the periods in which each customer lived in one country, in order of the customer, and return them."""
    path = output_dir(spark, "customer_country_history")
    write_parquet(history.customer_country_history(_raw(spark, base_dir)), path, ["sale_customer_id", "version"])
    return spark.read.parquet(path)


@job
def customer_orders_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw -> star -> report in one go: build the star from ``mock_data``, then
    compute the average-order report over the written star."""
    out = output_dir(spark, "star")
    star.build_star(spark, read_table(spark, base_dir, "mock_data"), out)
    return marts.report(star.read_built_star(spark, out), "rpt_customer_avg_order")


# ---------------------------------------------------------------- CSV exports

def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mock_csv")


def _loaded(spark: SparkSession, target: str) -> DataFrame:
    return exports.loaded_raw(spark, target) or exports.no_records(spark)


@job
def csv_export_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the new deliveries of ``mock_csv`` into the raw table in ``target``; return its rows.

    Without ``target`` the table of earlier runs over ``base_dir`` is continued.
    """
    target = target or memory_dir(spark, "csv_export_load", base_dir)
    exports.load_exports(spark, _deliveries(spark, base_dir), target)
    return _loaded(spark, target)


@job
def csv_folder_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the new CSV files of ``folder`` into the raw table in ``target``; return its rows.

    Without ``target`` the table of earlier runs over ``folder`` is continued.
    """
    target = target or memory_dir(spark, "csv_folder_load", folder)
    exports.load_exports(spark, exports.deliveries_in(spark, folder), target)
    return _loaded(spark, target)


@job
def csv_huge_file_load(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load one very large CSV file into the raw table in ``target``; return its numbered good records."""
    target = target or memory_dir(spark, "csv_huge_file_load", path)
    huge_csv.load_huge_file(spark, path, target)
    return exports.committed_records(spark, target).where("reason is null").select("record_number", *RAW_COLUMNS)


@job
def csv_export_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.export_inventory(_deliveries(spark, base_dir))


@job
def csv_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    files = exports.earliest_deliveries(_deliveries(spark, base_dir))
    return exports.bad_records(exports.classify(exports.split_records(files)))


# ---------------------------------------------------------------- report store shapes

@job
def marts_document_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report as a folder of JSON documents; returns (collection, documents)."""
    out = output_dir(spark, "documents")
    rows = [(name, shapes.write_documents(df, f"{out}/{name}"))
            for name, df in marts.build_all(read_star(spark, base_dir)).items()]
    return spark.createDataFrame(rows, "collection string, documents bigint")


def _keyed_reports(spark: SparkSession, base_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    reports = marts.build_all(read_star(spark, base_dir))
    return {n: (df, list(marts.REPORT_BY_NAME[n].row_key)) for n, df in reports.items()}


@job
def marts_keyvalue_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report row as a unique key and JSON value; returns (report_name, entries)."""
    return shapes.write_key_values(spark, _keyed_reports(spark, base_dir), output_dir(spark, "keyvalue"))


@job
def marts_graph_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All reports as one graph of rows and the things they are about; returns (label, nodes, relationships)."""
    return graph.write_graph(spark, _keyed_reports(spark, base_dir), output_dir(spark, "graph"))


@job
def marts_wide_column_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report clustered by its sort key; returns (report_name, rows, partitions)."""
    out = output_dir(spark, "widecolumn")
    rows = []
    for name, df in marts.build_all(read_star(spark, base_dir)).items():
        key = list(marts.REPORT_BY_NAME[name].sort_key)
        rows.append((name, *shapes.write_wide_column(df, f"{out}/{name}", key)))
    return spark.createDataFrame(rows, "report_name string, rows bigint, partitions bigint")


# ---------------------------------------------------------------- whole runs

@job
def sales_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the new exports of ``mock_csv``, build the star from all of them, build the marts.

    A run that was stopped is continued by the next one over the same ``base_dir``.
    """
    return refresh.run_refresh(spark, _deliveries(spark, base_dir), memory_dir(spark, "sales_refresh_run", base_dir))


@job
def star_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the star from ``mock_data``, then merge the loaded exports into it.

    Returns (table_name, row_count, distinct_keys) of the merged star.
    """
    run = output_dir(spark, "star_incremental_merge")
    star.build_star(spark, read_table(spark, base_dir, "mock_data"), f"{run}/star")
    exports.load_exports(spark, _deliveries(spark, base_dir), f"{run}/load")
    batch = exports.loaded_raw(spark, f"{run}/load")
    if batch is None:
        return star.summarize(spark, merge.merged_tables(spark, f"{run}/star"))
    return merge.merge_into_star(spark, f"{run}/star", batch)


@job
def category_monthly_revenue(spark, base_dir): return trends.category_monthly_revenue(_inputs(spark, base_dir))
