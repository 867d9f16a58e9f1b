"""Units that each product category will sell, from its own past months."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.operators.lookup import attach_row
from petmart.sources.tables import Star

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEST_MONTHS, FUTURE_MONTHS = 6, 3
RECENT = 3  # months that make up the current level
RESULT = "category string, yr int, mn int, actual_units long, forecast_units double"


def monthly_units(star: Star) -> DataFrame:
    """(category, month, units, last) with a month for each category that sold in it; ``last`` is the latest of all.

    Months are counted from the year 0. Facts are summed by product before they
    meet the products, so a product with many sales joins as a row a month.
    """
    month = (12 * F.year("sale_date") + F.month("sale_date") - 1).alias("month")
    sold = star.facts.where("sale_date is not null and product_key is not null").groupBy("product_key", month).agg(F.sum("qty").alias("units"))
    known = sold.join(star.products.select("product_key", "category"), "product_key")
    by_month = known.groupBy("category", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")).checkpoint()
    return attach_row(by_month, by_month.agg(F.max("month").alias("last")))


def _year_before(units: np.ndarray, ahead: int) -> np.ndarray:
    """The twelve months before, over and over; months without a past are 0."""
    return np.resize(np.pad(units, (12, 0))[-12:], ahead)


def same_as_last_year(units: np.ndarray, ahead: int) -> np.ndarray:
    return _year_before(units, ahead)


def current_level(units: np.ndarray, ahead: int) -> np.ndarray:
    return np.full(ahead, units[-RECENT:].mean() if len(units) else 0.0)


def season_with_growth(units: np.ndarray, ahead: int) -> np.ndarray:
    """Last year's months, times the growth since then, which itself goes on changing as in the last half-year."""
    past = np.pad(units, (12 + 6 + RECENT, 0))

    def growth(end: int) -> float:
        return (past[end - RECENT:end].sum() + 1) / (past[end - 12 - RECENT:end - 12].sum() + 1)

    now, before = max(growth(len(past)), 0.0), max(growth(len(past) - 6), 1e-3)
    change = np.clip((max(now, 1e-3) / before) ** (1 / 6), 0.8, 1.1)
    return _year_before(units, ahead) * np.clip(now * change ** (2 + np.arange(ahead)), 0, 10)


MODELS: list[Callable[[np.ndarray, int], np.ndarray]] = [current_level, season_with_growth, same_as_last_year]


def forecast(units: np.ndarray, ahead: int) -> np.ndarray:
    """The next ``ahead`` months by the model that was best on the last ``TEST_MONTHS`` known ones, never below 0."""
    known, held_back = units[:-TEST_MONTHS], units[-TEST_MONTHS:]
    errors = [np.abs(model(known, len(held_back)) - held_back).sum() for model in MODELS]
    return np.maximum(MODELS[int(np.argmin(errors))](units, ahead), 0.0)


def forecast_category(months: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one category: of the test months from what came before them, of the future months from everything."""
    last, first = int(months["last"].iloc[0]), int(months["month"].min())
    units = np.zeros(max(last - first + 1, TEST_MONTHS))
    units[months["month"].to_numpy() - last - 1] = months["units"].to_numpy()
    month = np.arange(last - TEST_MONTHS + 1, last + FUTURE_MONTHS + 1)
    actual = pd.array([*units[-TEST_MONTHS:].astype(int), *[None] * FUTURE_MONTHS], "Int64")
    expected = np.concatenate([forecast(units[:-TEST_MONTHS], TEST_MONTHS), forecast(units, FUTURE_MONTHS)])
    return pd.DataFrame({"category": months["category"].iloc[0], "yr": month // 12, "mn": month % 12 + 1, "actual_units": actual,
                         "forecast_units": expected})


def category_demand_forecast(star: Star) -> DataFrame:
    """Units per category in the last six months, as sold and as forecast without them, and forecasts for the next three.

    A category's months are a few hundred numbers at most, whatever the number of sales.
    """
    return monthly_units(star).groupBy("category").applyInPandas(forecast_category, RESULT)
