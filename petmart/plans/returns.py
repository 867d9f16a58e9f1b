"""How likely each customer is to buy again within half a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.operators.lookup import attach_row
from petmart.sources.tables import Star

HALF_YEAR = 180
BUSIEST = 6  # levels of buying: 0, 1, 2, 3-4, 5-10, 11-21 sales a year, and more
PRIOR_CUSTOMERS = 20  # a level counts as if it held so many average customers more
TREND_LIMIT = 2.0


def customer_days(star: Star) -> DataFrame:
    """(customer_nk, back, sales): sales of a day, ``back`` days before the cut; later ones are below 0.

    The cut is half a year before the latest sale. Facts are counted by customer
    and day before they meet the customers.
    """
    sold = star.facts.select("customer_key", "sale_date").dropna().groupBy("customer_key", "sale_date").agg(F.count(F.lit(1)).alias("sales"))
    known = sold.join(star.customers.select("customer_key", "customer_nk").dropna(), "customer_key").drop("customer_key").checkpoint()
    latest = attach_row(known, known.agg(F.max("sale_date").alias("latest")))
    return latest.select("customer_nk", (F.datediff("latest", "sale_date") - HALF_YEAR).alias("back"), "sales")


def _sales(first: int, end: int) -> Column:
    """Sales from ``first`` to less than ``end`` half-years before the cut."""
    within = (F.col("back") >= first * HALF_YEAR) & (F.col("back") < end * HALF_YEAR)
    return F.sum(F.when(within, F.col("sales")).otherwise(0))


def _level(sales: str) -> Column:
    return F.least(F.round(F.log2(F.col(sales) + 1)), F.lit(BUSIEST)).cast("int")


def trend(days: DataFrame) -> DataFrame:
    """One row: how many sales a customer's past year leads to now, relative to half a year earlier.

    It takes the sales of all customers to go on growing or shrinking as they did
    in the last half-year before the cut.
    """
    halves = days.agg(*[_sales(n, n + 1).cast("double").alias(f"h{n}") for n in range(3)])
    expected = F.try_divide(F.col("h0") * F.col("h0"), F.col("h1") * (F.col("h0") + F.col("h1")))
    earlier = F.try_divide(F.col("h0"), F.col("h1") + F.col("h2"))
    change = F.coalesce(F.try_divide(expected, earlier), F.lit(1.0))
    return halves.select(F.greatest(F.least(change, F.lit(TREND_LIMIT)), F.lit(1 / TREND_LIMIT)).alias("trend"))


def customer_return_forecast(star: Star) -> DataFrame:
    """Per customer known at the cut: the probability of a sale in the half-year after it, and whether there was one.

    Customers are put into levels by their sales in the year before. The share of
    each level that came back is learned half a year earlier, where the outcome
    was known at the cut, and then follows the trend of all sales. Nothing after
    the cut enters a probability. Without earlier customers it is one half.
    """
    days = customer_days(star)
    customers = days.groupBy("customer_nk").agg(
        F.max("back").alias("first"), F.min("back").alias("last"), _sales(0, 2).alias("past_year"),
        _sales(1, 3).alias("earlier_year"), _sales(0, 1).alias("half_year")).where("first >= 0")
    learned = customers.where(F.col("first") >= HALF_YEAR).groupBy(_level("earlier_year").alias("level")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("half_year") > 0).alias("returned"))
    overall = learned.agg(F.try_divide(F.sum("returned"), F.sum("customers")).alias("share"))
    shares = learned.withColumnRenamed("returned", "came_back")  # at most BUSIEST + 1 rows
    known = attach_row(attach_row(customers.withColumn("level", _level("past_year")), overall), trend(days)).join(shares, "level", "left")
    share = F.coalesce("share", F.lit(0.5))
    shrunk = ((F.coalesce("came_back", F.lit(0)) + PRIOR_CUSTOMERS * share) / (F.coalesce("customers", F.lit(0)) + PRIOR_CUSTOMERS))
    # a customer who stays away with probability q at some rate of sales does so with q ** t at t times the rate
    probability = 1 - F.pow(F.greatest(1 - shrunk, F.lit(0.0)), F.col("trend"))
    return known.select("customer_nk", probability.alias("return_probability"), (F.col("last") < 0).alias("returned"))
