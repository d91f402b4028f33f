"""One-year-ahead forecasts for each commodity-country series, using a pooled regression model."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from quayside.analytics.series import series_window
from quayside.functions.numbers import is_finite, is_positive, rounded_sum
from quayside.runtime.scratch import materialise

_FEATURES = ("constant", "repeats", "jump", "modest_jump", "drift")
_MODEST_JUMP_LIMIT = 0.7
_MAX_LOG_LEVEL = 700.0
_RIDGE_PENALTY = 1.0


def _log_level(amount: Column) -> Column:
    return least(log1p(amount), lit(_MAX_LOG_LEVEL))


def _forecast_origins(silver: DataFrame, last_year: int) -> DataFrame:
    """Build lag features for each series and year with a positive total, labelled with the next year's total."""
    year = col("yearnum").cast("long")
    total = col("total")
    level = col("level")
    window = series_window()
    yearly_totals = (
        silver.filter(col("commodity").isNotNull() & (year <= last_year + 1))
        .groupBy("commodity", "country", "yearnum")
        .agg(rounded_sum("foodvalue").alias("total"), count("*").alias("rows"))
        .withColumn(
            "next_total",
            when(lead(year).over(window) == year + 1, lead(total).over(window)),
        )
        .filter(is_positive(total) & (year <= last_year))
        .withColumn("level", _log_level(total / col("rows")))
    )
    lag_1 = coalesce(lag(level).over(window), level)
    lag_2 = coalesce(lag(level, 2).over(window), lag_1)
    jump = level - greatest(least(lag_1, lag_2), least(greatest(lag_1, lag_2), level))
    return yearly_totals.withColumns(
        {
            "constant": lit(1.0),
            "repeats": _log_level(total) - level,
            "jump": jump,
            "modest_jump": greatest(
                lit(-_MODEST_JUMP_LIMIT), least(jump, lit(_MODEST_JUMP_LIMIT))
            ),
            "drift": level - avg(level).over(window.rowsBetween(-4, 0)),
        }
    )


def _fit_ridge(train_df: DataFrame) -> list[float]:
    """Fit a ridge regression for the change in log level, aggregating the normal equations in one pass."""
    target = _log_level(col("next_total")) - col("level")
    terms = [*map(col, _FEATURES), target]
    sums = train_df.agg(
        *(zeroifnull(F.sum(left * right)) for left in terms[:-1] for right in terms)
    ).first()
    moments = np.array(sums).reshape(len(_FEATURES), len(terms))
    return np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), moments[:, -1]
    ).tolist()


def forecast_next_year(silver: DataFrame, last_year: int = 2023) -> DataFrame:
    """Forecast each series for the year after `last_year`, including the actual total where available.

    The model is trained in log space, only on data up to and including `last_year`. Its baseline is the
    yearly mean, which duplicate rows do not inflate, and it learns how much of a recent jump
    persists: moderate jumps tend to, while very large ones are mostly decimal point errors.
    """
    origins = materialise(_forecast_origins(silver, last_year), "origins")
    is_train = (
        (col("yearnum") < last_year)
        & (col("next_total") > 0)
        & is_finite("next_total")
        & is_finite("total")
    )
    weights = _fit_ridge(origins.filter(is_train))
    log_forecast = sum(
        (col(name) * weight for name, weight in zip(_FEATURES, weights)), col("level")
    )
    return origins.filter(col("yearnum") == last_year).select(
        "commodity",
        "country",
        col("total").alias("last_total"),
        expm1(least(greatest(log_forecast, lit(0.0)), lit(_MAX_LOG_LEVEL))).alias(
            "forecast"
        ),
        col("next_total").alias("actual_total"),
    )
