"""Dashboard tables for drill-downs, pivots and point-in-time audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from quayside.functions import retractable
from quayside.functions.numbers import is_finite, round_measure, rounded_sum
from quayside.operators.cleaning import MONEY_RULES, CleaningRules, clean
from quayside.operators.joins import spread_join
from quayside.operators.marts import TOTAL, totals_by
from quayside.operators.quantiles import percentile_of_ranked, ranked_values
from quayside.operators.revisions import revision_sort_key, build_revised_silver_rows
from quayside.runtime.scratch import materialise

_CUBE_BITS = {"yearnum": 4, "country": 2, "category": 1}
# Every grouping set of one or two dimensions is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("yearnum", "country"),
    ("country", "category"),
    ("category", "yearnum"),
)
_SORT_TASKS_PER_INPUT_TASK = 4


def _distinct_commodity_flags() -> dict[int, Column]:
    """Map each grouping ID (`rolled_up`) to a flag that marks exactly one row per commodity and group."""
    flags = {0: lit(True)}
    for sort_cols in _CUBE_SORT_ORDERS:
        window = Window.partitionBy("commodity").orderBy(*sort_cols)
        flags.setdefault(7, row_number().over(window) == 1)
        is_first_in_group, grouping_id = row_number().over(window) == 1, 7
        for name in sort_cols:
            is_first_in_group |= ~col(name).eqNullSafe(lag(name).over(window))
            grouping_id -= _CUBE_BITS[name]
            flags[grouping_id] = is_first_in_group
    return {
        grouping_id: flag & col("commodity").isNotNull()
        for grouping_id, flag in sorted(flags.items())
    }


def imports_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of row count, distinct commodity count and value over year, country and category.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for year, 2 for country and 1 for category.
    Spark's `cube` would shuffle eight copies of the rows to count distinct commodities. Instead, each
    commodity's aggregated rows are sorted, with a partition count proportional to the input's, and its
    first row in each group is flagged. The flags are additive, so only the subtotals by year, country
    and category are replicated eight times.
    """
    flags = {
        f"counts_{grouping_id}": flag
        for grouping_id, flag in _distinct_commodity_flags().items()
    }
    subtotals = (
        silver.groupBy("commodity", *_CUBE_BITS)
        .agg(count("*").alias("fact_rows"), F.sum("foodvalue").alias("amount"))
        .repartition(
            max(1, _SORT_TASKS_PER_INPUT_TASK * silver.rdd.getNumPartitions()),
            "commodity",
        )
        .withColumns(flags)
        .groupBy(*_CUBE_BITS)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("amount").alias("amount"),
            array(*map(count_if, flags)).alias("counts"),
        )
    )
    expanded = subtotals.select(
        "*", posexplode("counts").alias("rolled_up", "commodities")
    ).withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in _CUBE_BITS.items()
        }
    )
    return expanded.groupBy("rolled_up", *_CUBE_BITS).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("commodities").alias("commodity_count"),
        rounded_sum("amount").alias(TOTAL),
    )


def trend_pivot(
    silver: DataFrame, first_year: int = 2000, last_year: int = 2024
) -> DataFrame:
    """Pivot totals by country and category into one column per year, plus one for all other years."""
    year = col("yearnum")
    pivot_key = when(year.between(first_year, last_year), year)
    totals = totals_by(
        silver.withColumn("yearnum", pivot_key), ["country", "category", "yearnum"]
    )
    conditions = {
        f"y{year_num}": year == year_num
        for year_num in range(first_year, last_year + 1)
    }
    conditions["other_years"] = year.isNull()
    return totals.groupBy("country", "category").agg(
        *(
            F.max(when(condition, col(TOTAL))).alias(name)
            for name, condition in conditions.items()
        )
    )


def category_value_distribution(silver: DataFrame) -> DataFrame:
    """Compute the min, max, standard deviation and exact percentiles of each category's finite values."""
    ranked = ranked_values(
        silver.filter(is_finite("foodvalue")), ["category"], "foodvalue"
    )
    value, freq = col("value"), col("copies")
    return ranked.groupBy("category").agg(
        F.sum(freq).alias("fact_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        sqrt(
            try_divide(F.sum(freq * (value - col("mean")) ** 2), F.sum(freq) - 1)
        ).alias("std_value"),
        *(
            percentile_of_ranked(percent / 100).alias(f"p{percent}")
            for percent in (25, 50, 75, 99)
        ),
    )


def _revision_validity_intervals(revisions: DataFrame) -> DataFrame:
    """Return each revision that was ever its record's latest, with its validity interval [`release_date`, `until`)."""
    record_window = Window.partitionBy("record_id").orderBy("release_date")
    return (
        revisions.groupBy("record_id", "release_date")
        .agg(F.max(revision_sort_key()).alias("best"))
        .withColumn(
            "holder",
            F.max("best").over(
                record_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(col("holder").isNull() | (col("best") > col("holder")))
        .select(
            "best.*",
            "release_date",
            lead("release_date").over(record_window).alias("until"),
        )
    )


def _signed_event(date_col: str, sign: int) -> Column:
    return struct(col(date_col).alias("day"), lit(sign).alias("sign"))


def category_totals_by_release(
    raw: DataFrame, revisions: DataFrame, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Compute point-in-time totals by year and category as of each release.

    Each value is added at one release and retracted at most once. These deltas are netted per
    release and summed cumulatively, which avoids recomputing the mart for every release.
    """
    group_cols = ["yearnum", "category"]
    first_revisions = materialise(
        revisions.groupBy("record_id").agg(F.min("release_date").alias("until")),
        "revised",
    )
    version_cols = [*group_cols, "foodvalue", "release_date", "until"]
    versions = (
        spread_join(clean(raw, rules), first_revisions, ["record_id"], "left")
        .filter(col("until").isNull() | (col("release_date") < col("until")))
        .select(version_cols)
        .union(
            build_revised_silver_rows(
                _revision_validity_intervals(revisions), rules
            ).select(version_cols)
        )
    )
    deltas = (
        versions.select(
            *group_cols,
            "foodvalue",
            inline(array(_signed_event("release_date", 1), _signed_event("until", -1))),
        )
        .filter(col("day").isNotNull())
        .groupBy(*group_cols, "day")
        .agg(*retractable.signed_component_sums("foodvalue", col("sign")))
    )
    window = Window.partitionBy(*group_cols).orderBy("day")
    releases = (
        raw.select("release_date").union(revisions.select("release_date")).distinct()
    )
    snapshots = deltas.withColumns(
        {
            **{
                component: F.sum(component).over(window)
                for component in retractable.SUM_COMPONENTS
            },
            "next_day": lead("day").over(window),
        }
    ).withColumn("releases", releases.agg(collect_list("release_date")).scalar())
    as_of_dates = F.filter(
        "releases",
        lambda day: (day >= col("day")) & coalesce(day < col("next_day"), lit(True)),
    )
    return snapshots.filter(col("fact_rows") > 0).select(
        explode(as_of_dates).alias("as_of"),
        *group_cols,
        "fact_rows",
        round_measure(retractable.total_from_components()).alias(
            "yearlyvalue_millionusd"
        ),
    )
