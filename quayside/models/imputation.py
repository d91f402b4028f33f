"""Imputation of suppressed or unparseable monetary values."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    expm1,
    last,
    lit,
    log1p,
    struct,
    try_divide,
    weekday,
    when,
)

from quayside.functions.numbers import is_finite, nan_to_null
from quayside.operators.cleaning import (
    MONEY_RULES,
    CleaningRules,
    clean_keeping_null_values,
)
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import materialise

SUNDAY = 6
_CELL_KEYS = ["commodity", "country", "yearnum"]


def _with_estimates(cells: DataFrame) -> DataFrame:
    """Add an `estimate` per cell: its own `level`, an interpolated or nearest level, or the commodity mean."""
    level = col("level")
    year = col("yearnum").cast("double")

    def last_observation(order: Column) -> Column:
        window = (
            Window.partitionBy("commodity", "country")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return last(
            when(level.isNotNull(), struct(year.alias("year"), level)), True
        ).over(window)

    with_neighbours = cells.withColumn(
        "usual", avg(level).over(Window.partitionBy("commodity"))
    ).withColumns(
        {
            "before": last_observation(asc("yearnum")),
            "after": last_observation(desc("yearnum")),
        }
    )
    before, after = col("before"), col("after")
    weight = try_divide(year - before["year"], after["year"] - before["year"])
    interpolated = before["level"] + (after["level"] - before["level"]) * weight
    estimate = coalesce(interpolated, before["level"], after["level"], "usual")
    return with_neighbours.select(*cells.columns, estimate.alias("estimate"))


def impute_missing_values(
    raw: DataFrame, held_out_weekday: int = SUNDAY, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Impute values for rows that cleaning drops only for a missing value, and for a holdout set.

    Rows reported on `held_out_weekday` (Monday is 0) are excluded from training and returned with their
    `actual_value`. Estimates are computed in log space from the first available source: the same
    series and year, linear interpolation between neighbouring years, the nearest year, the mean over
    the commodity's other suppliers, and finally the global mean.
    """
    facts = clean_keeping_null_values(raw, rules).withColumn(
        "foodvalue", nan_to_null("foodvalue")
    )
    is_held_out = weekday("reported_at").eqNullSafe(held_out_weekday)
    is_train = ~is_held_out & (col("foodvalue") >= 0) & is_finite("foodvalue")
    needs_estimate = is_held_out | col("foodvalue").isNull()
    cells = facts.groupBy(*_CELL_KEYS).agg(
        avg(when(is_train, log1p("foodvalue"))).alias("level"),
        bool_or(needs_estimate).alias("wanted"),
    )
    global_stats = Observation()
    imputed_cells = _with_estimates(cells).observe(
        global_stats, avg("level").alias("level")
    )
    estimates = materialise(
        imputed_cells.filter("wanted").select(*_CELL_KEYS, "estimate"), "estimates"
    )
    imputed_value = expm1(coalesce("estimate", lit(global_stats.get["level"] or 0.0)))
    return spread_join(facts.filter(needs_estimate), estimates, _CELL_KEYS).select(
        "record_id",
        *_CELL_KEYS,
        col("foodvalue").alias("actual_value"),
        imputed_value.alias("estimated_value")
    )
