"""Forecast the daily invoice count per store."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
)

from tillstream.functions.clock import DAY, slot

# Epoch day 0 was a Thursday, so day 2 is the first Saturday.
_FIRST_SATURDAY = 2


def forecast_demand(invoices: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Forecast each store from a least-squares fit of level, trend and weekend effect.

    All stores share the same date range, with zeros for days without sales. The normal equations
    are therefore inverted once, and each forecast is a fixed linear combination of three per-store
    aggregates. With too few days for a unique fit, the forecast is the store's daily mean.
    """
    day = slot("arrived_at", DAY)
    first_day, last_day = invoices.agg(F.min(day), F.max(day)).fillna(0).first()
    x_train = _build_design_matrix(first_day, last_day, first_day)
    x_future = _build_design_matrix(last_day + 1, last_day + days_ahead, first_day)
    if np.linalg.matrix_rank(x_train) == x_train.shape[1]:
        weights = x_future @ np.linalg.inv(x_train.T @ x_train)
    else:
        weights = np.tile([1 / len(x_train), 0, 0], (days_ahead, 1))

    aggregates = {
        "level": count("*"),
        "trend": F.sum(day - first_day),
        "weekend": count_if(pmod(day - _FIRST_SATURDAY, lit(7)) < 2),
    }
    by_store = invoices.filter(isnotnull("store_id")).groupBy("store_id")
    predictions = [
        sum(col(name) * weight for name, weight in zip(aggregates, row))
        for row in weights.tolist()
    ]
    forecasts = by_store.agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    ).select("store_id", posexplode(array(*predictions)).alias("ahead", "value"))
    return forecasts.select(
        "store_id",
        date_from_unix_date(col("ahead") + last_day + 1).alias("forecast_date"),
        when(col("value") >= 0.001, col("value"))
        .otherwise(0.0)
        .alias("expected_invoices"),
    )


def _build_design_matrix(start: int, end: int, origin: int) -> np.ndarray:
    """Build the intercept, trend and weekend features for epoch days ``start`` through ``end``."""
    days = np.arange(start, end + 1)
    return np.column_stack(
        [np.ones(len(days)), days - origin, (days - _FIRST_SATURDAY) % 7 < 2]
    )
