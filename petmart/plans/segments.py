"""Customer segments, spend quantiles, rating extremes and per-product figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.functions import safe_ratio
from petmart.operators.lookup import attach_row
from petmart.operators.ranking import count_before_in_groups
from petmart.plans.marts import MartInputs, _customers_joined, rpt_customer_avg_order, rpt_quality_extremes

MONEY = DecimalType(22, 2)
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


SCORES = {"recency_days": "r_score", "frequency": "f_score", "monetary": "m_score"}


def _worth(measure: str) -> Column:
    """A measure as a number that is larger for better customers."""
    value = F.col(measure).cast(MONEY)
    return -value if measure == "recency_days" else value


def score_starts(customers: DataFrame) -> DataFrame:
    """One row with an array for each measure: the scores 1 to 5 that occur, and the worth from which each is given.

    A score is the fifth of the customers, from the worst, in which a value lies.
    All measures are ranked together. ``SCORES`` times five values come out, so
    the customers themselves are never joined with their ranks.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _worth(m).alias("worth")) for m in SCORES])).alias("v")
    ranked = count_before_in_groups(customers.select(values).select("v.*"), "measure", "worth")
    place = F.when(F.col("group_rows") <= 1, 0.0).otherwise(F.col("n_before") / (F.col("group_rows") - 1))
    score = F.least(F.lit(5), 1 + F.floor(place * 5)).cast("int").alias("score")
    starts = ranked.groupBy("measure", score).agg(F.min("worth").alias("worth"))
    return starts.agg(*[F.collect_list(F.when(F.col("measure") == m, F.struct("score", "worth"))).alias(f"{m}_starts") for m in SCORES])


def customer_rfm_segments(inp: MartInputs) -> DataFrame:
    """Recency, frequency and monetary scores of 1 to 5 per customer."""
    per_key = _customers_joined(inp)
    as_of = inp.by("customer").agg(F.max("last_sale").alias("_as_of"))
    c = per_key.where(F.col("customer_nk").isNotNull()).groupBy("customer_nk").agg(
        F.max("last_sale").alias("_last"),
        F.sum("n_rows").cast("bigint").alias("frequency"),
        F.sum("revenue_sum").cast(MONEY).alias("monetary"),
    )
    c = attach_row(c, as_of).withColumn("recency_days", F.datediff("_as_of", "_last").cast("int"))
    # one row per customer, ranked and then scored
    c = c.select("customer_nk", "recency_days", "frequency", "monetary").checkpoint(eager=True)

    def score(measure: str) -> Column:
        reached = F.filter(f"{measure}_starts", lambda start: start["worth"] <= _worth(measure))
        return F.array_max(F.transform(reached, lambda start: start["score"]))

    scored = attach_row(c, score_starts(c)).select(*c.columns, *[score(m).alias(name) for m, name in SCORES.items()])
    return scored.withColumn("rfm_code", F.concat(*[F.col(name).cast("string") for name in SCORES.values()]))


def customer_cohort_retention(inp: MartInputs) -> DataFrame:
    """How many customers first seen in a month buy again in each later month, and for how much.

    Sales are first reduced per customer and month, so even the most frequent
    customer is a few rows when the cohorts are formed.
    """
    month = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month")
    keys = inp.star.customers.where("customer_nk is not null").select("customer_key", "customer_nk")
    per_month = (inp.star.facts.where("sale_date is not null").groupBy("customer_key", month).agg(F.sum("revenue").alias("revenue"))
                 .join(keys, "customer_key").groupBy("customer_nk", "month").agg(F.sum("revenue").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_nk"))
    active = per_month.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_customers", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_yr"), (F.col("cohort") % 12 + 1).alias("cohort_mn"), "months_since",
        "cohort_customers", "active_customers", safe_ratio("active_customers", "cohort_customers").alias("retention"), "revenue")


def customer_spend_quantiles(inp: MartInputs, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of customer lifetime spend (rank error about 1/accuracy)."""
    spend = rpt_customer_avg_order(inp).where(F.col("total_spent").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = spend.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("total_spent", qs, accuracy).alias("_vals"),
    )
    return agg.select(
        "customers", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("v"))).alias("_i", "_z")
    ).select(
        F.col("_z.q").cast("double").alias("q"), "customers", F.col("_z.v").cast(MONEY).alias("lifetime_value")
    )


def _extreme(groups: DataFrame, n: int, end: str, descending: bool) -> DataFrame:
    """Groups with rank <= n at one end; rank = 1 + groups strictly better."""
    order = F.desc("avg_rating") if descending else F.asc("avg_rating")
    cut = groups.orderBy(order).limit(n).agg(
        (F.min if descending else F.max)("avg_rating").alias("_cut")
    )
    inside = attach_row(groups, cut).where(
        (F.col("avg_rating") >= F.col("_cut")) if descending else (F.col("avg_rating") <= F.col("_cut"))
    ).drop("_cut")
    # at most n distinct values reach rank <= n, so this window is small
    values = inside.groupBy("avg_rating").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    return inside.join(F.broadcast(values.select("avg_rating", "rank")), "avg_rating").select(
        F.lit(end).alias("end"), "rank", "product", "category", "avg_rating", "total_units"
    )


def rating_extremes_topn(inp: MartInputs, n: int = 5) -> DataFrame:
    """The n best and n worst rated titles by sale-weighted mean rating, ties kept."""
    g = rpt_quality_extremes(inp).where(F.col("avg_rating").isNotNull())
    return _extreme(g, n, "top", True).unionByName(_extreme(g, n, "bottom", False))


def product_ratings_per_product(inp: MartInputs) -> DataFrame:
    """Rating, reviews and sales per product row, without merging titles."""
    t = inp.by("product").select("product_key", "n_rows", "qty_sum")
    p = inp.star.products.select("product_key", "title", "category", "rating", "num_reviews")
    return p.join(t, "product_key", "left").select(
        "product_key", "title", "category", "rating", "num_reviews",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("qty_sum", F.lit(0)).cast("bigint").alias("units_sold"),
    )


def purchase_graph_edges(inp: MartInputs) -> DataFrame:
    """Customer -> product edges weighted by purchases, units and revenue.

    Facts are reduced per (customer_key, product_key) first; only pairs whose
    both ends exist as dimension rows are kept.
    """
    f = inp.star.facts
    pairs = f.groupBy("customer_key", "product_key").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    c = inp.star.customers.select("customer_key")
    p = inp.star.products.select("product_key")
    return pairs.join(c, "customer_key", "left_semi").join(p, "product_key", "left_semi").select(
        "customer_key", "product_key", "purchases", "units", "revenue"
    )
