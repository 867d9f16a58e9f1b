"""Star -> the eighteen report tables of six marts.

Each report starts from per-key totals of the fact (see
``petmart.operators.totals``) and joins them, inner, to the dimension it
labels by. Facts whose key is NULL or points to no dimension row drop out of
that report, as with a join of the raw facts. Groups are labels (title, name,
country ...), compared exactly; a NULL label is one group.

Means are exact: sums are kept as unscaled integers and rounded half up once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.functions import mean_half_up, unscaled
from petmart.operators.lookup import attach_row
from petmart.operators.totals import (
    GROUPINGS,
    MEASURE_NAMES,
    all_totals,
    grouping_id_of,
    totals_by,
    write_totals,
)
from petmart.sinks.tables import fill_nulls, work_dir, write_parquet
from petmart.sources.tables import Star

MONEY = DecimalType(22, 2)


class MartInputs:
    """The star plus per-key fact totals, computed lazily or all at once."""

    def __init__(self, star: Star, totals: DataFrame | None = None):
        self.star = star
        self._totals = totals

    @classmethod
    def materialized(cls, star: Star) -> "MartInputs":
        """Compute every key set's totals in one pass and store them.

        They lie in the shared work folder, so a lost executor does not force the
        fact to be scanned again.
        """
        path = f"{work_dir(star.facts.sparkSession)}/petmart/totals/{uuid.uuid4().hex}"
        return cls(star, write_totals(all_totals(star.facts), path))

    def by(self, grouping: str) -> DataFrame:
        if self._totals is None:
            return totals_by(self.star.facts, grouping)
        keys = GROUPINGS[grouping]
        return self._totals.where(F.col("_gid") == grouping_id_of(grouping)).select(*keys, *MEASURE_NAMES)


def _money(c) -> F.Column:
    return F.sum(c).cast(MONEY)


def _top(df: DataFrame, measure: str, labels: list[str], n: int) -> DataFrame:
    """The ``n`` groups with the largest ``measure`` (NULL last), labels break ties."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_first(c) for c in labels]).limit(n)


def _sale_weighted_mean(value: str, scale: int, out: DecimalType, name: str) -> F.Column:
    """Mean of a dimension value over the fact rows joined to it, from per-key totals."""
    s = F.sum(F.when(F.col(value).isNotNull(), unscaled(value, scale) * F.col("n_rows")))
    n = F.sum(F.when(F.col(value).isNotNull(), F.col("n_rows")))
    return mean_half_up(s, n, scale, out).alias(name)


# ---------------------------------------------------------------- products

def _products_joined(inp: MartInputs) -> DataFrame:
    p = inp.star.products.select("product_key", "title", "category", "rating", "num_reviews")
    return inp.by("product").join(p, "product_key")


def rpt_product_top10(inp: MartInputs) -> DataFrame:
    """Ten best-selling product titles by units sold, with their revenue."""
    g = _products_joined(inp).groupBy(F.col("title").alias("product")).agg(
        F.sum("qty_sum").cast("bigint").alias("units_sold"), _money("revenue_sum").alias("gross_revenue")
    )
    return _top(g, "units_sold", ["product"], 10)


def rpt_product_by_category(inp: MartInputs) -> DataFrame:
    """Revenue per product category."""
    return _products_joined(inp).groupBy("category").agg(_money("revenue_sum").alias("category_revenue"))


def rpt_product_ratings(inp: MartInputs) -> DataFrame:
    """Sale-weighted mean rating and review count (once per sale) per title and category."""
    return _products_joined(inp).groupBy(F.col("title").alias("product"), "category").agg(
        _sale_weighted_mean("rating", 1, DecimalType(5, 2), "mean_rating"),
        F.sum(F.col("num_reviews") * F.col("n_rows")).cast("bigint").alias("review_count"),
    )


def rpt_quality_extremes(inp: MartInputs) -> DataFrame:
    """Sale-weighted mean rating and units per title and category, best and worst readable."""
    return _products_joined(inp).groupBy(F.col("title").alias("product"), "category").agg(
        _sale_weighted_mean("rating", 1, DecimalType(5, 2), "avg_rating"),
        F.sum("qty_sum").cast("bigint").alias("total_units"),
    )


def rpt_quality_reviews(inp: MartInputs) -> DataFrame:
    """Review counts (once per sale) and units sold per title and category."""
    return _products_joined(inp).groupBy(F.col("title").alias("product"), "category").agg(
        F.sum(F.col("num_reviews") * F.col("n_rows")).cast("bigint").alias("reviews_total"),
        F.sum("qty_sum").cast("bigint").alias("units_sold"),
    )


def pearson_or_zero(x: str, y: str) -> F.Column:
    """Population Pearson correlation, 0.0 when undefined (< 2 pairs or zero variance).

    Rows where either side is NULL must be removed before this aggregate.
    """
    vx, vy = F.var_pop(x), F.var_pop(y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    undefined = (F.count(F.lit(1)) < 2) | (vx == 0) | (vy == 0)
    return F.coalesce(F.when(~undefined, r), F.lit(0.0))


def rpt_quality_corr(inp: MartInputs) -> DataFrame:
    """Per title rating and units, with their correlation across titles on every row."""
    per_title = _products_joined(inp).groupBy(F.col("title").alias("product")).agg(
        _sale_weighted_mean("rating", 1, DecimalType(5, 2), "avg_rating"),
        F.sum("qty_sum").cast("bigint").alias("units_sold"),
    )
    pairs = per_title.where(F.col("avg_rating").isNotNull() & F.col("units_sold").isNotNull())
    corr = pairs.agg(
        F.round(pearson_or_zero("avg_rating", "units_sold"), 4).cast("double").alias("pearson_r")
    )
    return attach_row(per_title, corr).select("product", "avg_rating", "units_sold", "pearson_r")


# ---------------------------------------------------------------- customers

def _customers_joined(inp: MartInputs) -> DataFrame:
    c = inp.star.customers.select("customer_key", "customer_nk", "fname", "lname", "country")
    return inp.by("customer").join(c, "customer_key")


def rpt_customer_top10(inp: MartInputs) -> DataFrame:
    """Ten customers with the highest total revenue."""
    labels = ["customer_nk", "fname", "lname"]
    g = _customers_joined(inp).groupBy(*labels).agg(_money("revenue_sum").alias("lifetime_value"))
    return _top(g, "lifetime_value", labels, 10)


def rpt_customer_geo(inp: MartInputs) -> DataFrame:
    """Distinct customers and revenue per customer country."""
    return _customers_joined(inp).groupBy("country").agg(
        F.countDistinct("customer_nk").alias("unique_customers"),
        _money("revenue_sum").alias("country_revenue"),
    )


def rpt_customer_avg_order(inp: MartInputs) -> DataFrame:
    """Per customer: total spent, orders (fact rows) and average order value."""
    g = _customers_joined(inp).groupBy("customer_nk", "fname", "lname").agg(
        _money("revenue_sum").alias("total_spent"), F.sum("n_rows").cast("bigint").alias("num_orders")
    )
    return g.withColumn(
        "avg_order_value", mean_half_up(unscaled("total_spent", 2), "num_orders", 2, DecimalType(23, 2))
    )


# ---------------------------------------------------------------- time

def rpt_time_monthly(inp: MartInputs) -> DataFrame:
    """Revenue, units and transactions per calendar year and month (all facts)."""
    return inp.by("month").select(
        F.col("yr").cast("int"), F.col("mn").cast("int"),
        F.col("revenue_sum").cast(MONEY).alias("monthly_revenue"),
        F.col("qty_sum").cast("bigint").alias("monthly_units"),
        F.col("n_rows").cast("bigint").alias("num_transactions"),
    )


def rpt_time_yearly(inp: MartInputs) -> DataFrame:
    """Revenue and orders per calendar year (all facts)."""
    return inp.by("month").groupBy(F.col("yr").cast("int").alias("yr")).agg(
        _money("revenue_sum").alias("annual_revenue"), F.sum("n_rows").cast("bigint").alias("annual_orders")
    )


def rpt_time_avg_basket(inp: MartInputs) -> DataFrame:
    """Mean non-NULL revenue per sale and number of sales per calendar month."""
    return inp.by("month").select(
        F.col("yr").cast("int"), F.col("mn").cast("int"),
        mean_half_up(unscaled("revenue_sum", 2), "revenue_n", 2, DecimalType(13, 2)).alias("avg_basket"),
        F.col("n_rows").cast("bigint").alias("orders"),
    )


# ---------------------------------------------------------------- stores

def _stores_joined(inp: MartInputs) -> DataFrame:
    s = inp.star.stores.select("store_key", "name", "city", "country")
    return inp.by("store").join(s, "store_key")


def rpt_store_top5(inp: MartInputs) -> DataFrame:
    """Five store names with the highest revenue (same-named stores merge)."""
    g = _stores_joined(inp).groupBy(F.col("name").alias("store")).agg(_money("revenue_sum").alias("store_revenue"))
    return _top(g, "store_revenue", ["store"], 5)


def rpt_store_geo(inp: MartInputs) -> DataFrame:
    """Store revenue and transactions per store city and country."""
    return _stores_joined(inp).groupBy("city", "country").agg(
        _money("revenue_sum").alias("location_revenue"), F.sum("n_rows").cast("bigint").alias("transactions")
    )


def rpt_store_avg_check(inp: MartInputs) -> DataFrame:
    """Per store name: total revenue, orders and average check."""
    g = _stores_joined(inp).groupBy(F.col("name").alias("store")).agg(
        _money("revenue_sum").alias("total_rev"), F.sum("n_rows").cast("bigint").alias("orders")
    )
    return g.withColumn("avg_check", mean_half_up(unscaled("total_rev", 2), "orders", 2, DecimalType(23, 2)))


# ---------------------------------------------------------------- suppliers

def _suppliers_joined(inp: MartInputs) -> DataFrame:
    s = inp.star.suppliers.select("supplier_key", "name", "country")
    return inp.by("supplier").join(s, "supplier_key")


def rpt_supplier_top5(inp: MartInputs) -> DataFrame:
    """Five supplier names with the highest revenue."""
    g = _suppliers_joined(inp).groupBy(F.col("name").alias("supplier")).agg(
        _money("revenue_sum").alias("supplier_revenue")
    )
    return _top(g, "supplier_revenue", ["supplier"], 5)


def rpt_supplier_avg_price(inp: MartInputs) -> DataFrame:
    """Per supplier name, the sale-weighted mean catalog price of the products sold."""
    s = inp.star.suppliers.select("supplier_key", "name")
    p = inp.star.products.select("product_key", "unit_price")
    j = inp.by("supplier_product").join(s, "supplier_key").join(p, "product_key")
    return j.groupBy(F.col("name").alias("supplier")).agg(
        _sale_weighted_mean("unit_price", 2, DecimalType(11, 2), "mean_price")
    )


def rpt_supplier_countries(inp: MartInputs) -> DataFrame:
    """Revenue and orders per supplier country."""
    return _suppliers_joined(inp).groupBy(F.col("country").alias("supplier_country")).agg(
        _money("revenue_sum").alias("total_revenue"), F.sum("n_rows").cast("bigint").alias("num_orders")
    )


# ---------------------------------------------------------------- registry

@dataclass(frozen=True)
class Report:
    """A report: its table name, builder, physical sort key and grouping key.

    ``group_key`` names the columns that identify one row of the report.
    """

    name: str
    build: Callable[[MartInputs], DataFrame]
    sort_key: tuple[str, ...]
    group_key: tuple[str, ...] = ()

    @property
    def row_key(self) -> tuple[str, ...]:
        return self.group_key or self.sort_key


REPORTS: tuple[Report, ...] = (
    Report("rpt_product_top10", rpt_product_top10, ("product",)),
    Report("rpt_product_by_category", rpt_product_by_category, ("category",)),
    Report("rpt_product_ratings", rpt_product_ratings, ("product",), ("product", "category")),
    Report("rpt_customer_top10", rpt_customer_top10, ("customer_nk",), ("customer_nk", "fname", "lname")),
    Report("rpt_customer_geo", rpt_customer_geo, ("country",)),
    Report("rpt_customer_avg_order", rpt_customer_avg_order, ("customer_nk",), ("customer_nk", "fname", "lname")),
    Report("rpt_time_monthly", rpt_time_monthly, ("yr", "mn")),
    Report("rpt_time_yearly", rpt_time_yearly, ("yr",)),
    Report("rpt_time_avg_basket", rpt_time_avg_basket, ("yr", "mn")),
    Report("rpt_store_top5", rpt_store_top5, ("store",)),
    Report("rpt_store_geo", rpt_store_geo, ("country", "city"), ("city", "country")),
    Report("rpt_store_avg_check", rpt_store_avg_check, ("store",)),
    Report("rpt_supplier_top5", rpt_supplier_top5, ("supplier",)),
    Report("rpt_supplier_avg_price", rpt_supplier_avg_price, ("supplier",)),
    Report("rpt_supplier_countries", rpt_supplier_countries, ("supplier_country",)),
    Report("rpt_quality_extremes", rpt_quality_extremes, ("product",), ("product", "category")),
    Report("rpt_quality_corr", rpt_quality_corr, ("product",)),
    Report("rpt_quality_reviews", rpt_quality_reviews, ("product",), ("product", "category")),
)
REPORT_BY_NAME: dict[str, Report] = {r.name: r for r in REPORTS}


def report(star: Star, name: str) -> DataFrame:
    """One report computed straight from the star (no materialized totals)."""
    return REPORT_BY_NAME[name].build(MartInputs(star))


def build_all(star: Star) -> dict[str, DataFrame]:
    """All eighteen reports over totals computed once, in registry order."""
    inp = MartInputs.materialized(star)
    return {r.name: r.build(inp) for r in REPORTS}


def build_marts(spark: SparkSession, star: Star, out_dir: str, parallel_jobs: int = 6) -> DataFrame:
    """Write the eighteen reports, NULLs filled, each clustered by its sort key.

    Each table replaces earlier contents of ``<out_dir>/<report name>``. The
    reports share one checkpointed set of fact totals and are independent of
    each other, so up to ``parallel_jobs`` of them are written at once.
    Returns (report_name, row_count) with the rows written.
    """
    reports = build_all(star)

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir}/{name}"
        write_parquet(fill_nulls(reports[name]), path, list(REPORT_BY_NAME[name].sort_key))
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(write, reports))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
