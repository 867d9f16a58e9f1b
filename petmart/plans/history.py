"""Where customers lived when: periods of one country each, from the countries their sales name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.functions import parse_sale_date


def customer_country_history(raw: DataFrame) -> DataFrame:
    """(sale_customer_id, version, country, valid_from, valid_to) for each period in which a customer's country stays the same.

    A day on which a customer's sales name several countries says nothing and is
    left out. A period lasts until the day before the next one; the last has no end.
    Sales are reduced to one row per customer and day before any customer's days
    are put in order, so frequent customers cost no more than their days.
    """
    seen = raw.select("sale_customer_id", F.col("customer_country").alias("country"), parse_sale_date("sale_date").alias("day")).dropna()
    days = (seen.groupBy("sale_customer_id", "day").agg(F.min("country").alias("country"), F.max("country").alias("last"))
            .where(F.col("country") == F.col("last")))
    in_order = Window.partitionBy("sale_customer_id").orderBy("day")
    moves = days.withColumn("before", F.lag("country").over(in_order)).where("before is null or before != country")
    return moves.select("sale_customer_id", F.row_number().over(in_order).alias("version"), "country", F.col("day").alias("valid_from"),
                        F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"))


def with_country_at_sale(sales: DataFrame, history: DataFrame, customer_col: str = "customer_nk", date_col: str = "sale_date") -> DataFrame:
    """``sales`` with ``country_at_sale``, the country that the customer lived in on the day of the sale.

    It is NULL for a sale before the customer's first period, and for one without
    a customer or a date. The periods neither overlap nor leave gaps, so every
    sale stays one row.
    """
    periods = history.select(F.col("sale_customer_id").alias("_customer"), F.col("country").alias("country_at_sale"), "valid_from", "valid_to")
    day = F.col(date_col)
    within = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    return sales.join(periods, (F.col(customer_col) == F.col("_customer")) & within, "left").drop("_customer", "valid_from", "valid_to")
