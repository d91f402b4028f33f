"""Test the side outputs of the data quality checks and their handling of very large series."""

import math
import random
from datetime import date

from quayside.quality import double_counting, outliers, profiling, rejections, salvage
from tests.builders import (
    collect_multiset,
    make_fact,
    collect_tuples,
    make_raw_df,
    make_silver_df,
)
from tests.comparison import assert_same_table


def test_each_row_is_routed_to_silver_or_quarantine(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        make_fact(1),
        make_fact(2, country=" world "),
        make_fact(2, country=" world "),
    )
    rejected_df = rejections.quarantine_rejected_facts(
        raw_df, str(tmp_path / "silver"), str(tmp_path / "quarantine")
    )
    assert collect_multiset(rejected_df, "country", "reason") == {
        (" world ", "world_rollup"): 2
    }
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "silver")), "record_id"
    ) == [(1,)]


def test_quality_gate_publishes_releases_with_at_most_20_percent_invalid_rows(
    spark, tmp_path
):
    passing_release = date(2021, 1, 1)
    failing_release = date(2021, 4, 1)
    rows = [
        make_fact(release_date=passing_release, foodvalue=value)
        for value in [1] * 12 + ["1,5"] * 3
    ]
    rows += [
        make_fact(release_date=failing_release, foodvalue=value)
        for value in [1] * 11 + ["1,5"] * 3
    ]
    report_df = rejections.release_quality_gate(
        make_raw_df(spark, *rows), str(tmp_path / "silver"), str(tmp_path / "report")
    )
    assert dict(collect_tuples(report_df, "release_date", "passed")) == {
        passing_release: True,
        failing_release: False,
    }
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "silver")), "release_date"
    ) == {(passing_release,): 12}


def test_profiling_handles_empty_table(spark):
    assert collect_tuples(profiling.profile_columns(make_raw_df(spark), ["uom"])) == [
        ("uom", 0, 0, 0, 0, 0, None, None, 0)
    ]


def test_overcount_is_unaffected_by_infinite_latest_value(spark):
    silver_df = make_silver_df(
        spark,
        make_fact(1, foodvalue="inf"),
        make_fact(2, foodvalue=2.5, reported_at=None),
    )
    assert collect_tuples(
        double_counting.latest_figures(silver_df), "foodvalue", "fact_rows", "overcount"
    ) == [(math.inf, 2, 2.5)]


def test_overcount_sums_superseded_values_including_in_skewed_groups(spark):
    values_by_country = {"TIE": [1.005, 1000], "HUGE": [2e10, 1e30], "HOT": [2] * 600}
    rows = [
        make_fact(record_id, country=country, foodvalue=value)
        for country, values in values_by_country.items()
        for record_id, value in enumerate(values)
    ]
    latest_df = double_counting.latest_figures(
        make_silver_df(spark, *rows).repartition(4), rows_per_task=100
    )
    assert dict(collect_tuples(latest_df, "country", "overcount")) == {
        "TIE": 1.01,
        "HUGE": 2e10,
        "HOT": 1198.0,
    }


def test_only_unambiguous_values_are_salvaged(spark):
    parseable_values = {
        "1,234.5": 1234.5,
        "1,234": 1234.0,
        " -12,5 ": -12.5,
        "7.5*": 7.5,
        "0,25*": 0.25,
    }
    rows = [
        make_fact(foodvalue=text)
        for text in (*parseable_values, "0,125", "1,234,5", "withheld", "NaN", "3.5")
    ]
    salvaged_df = salvage.salvage_rejected_values(
        make_raw_df(spark, *rows, make_fact(foodvalue="12,5", country="World"))
    )
    assert collect_tuples(salvaged_df, "raw_value", "foodvalue") == list(
        parseable_values.items()
    )


def test_outliers_are_unchanged_when_series_is_split_across_tasks(spark):
    rng = random.Random(4)
    rows = [
        make_fact(
            record_id,
            country=rng.choice("AAAAAAAABBBCDEFG"),
            foodvalue=round(rng.lognormvariate(0, 1.5), 1),
        )
        for record_id in range(600)
    ]
    silver_df = make_silver_df(
        spark,
        *rows,
        *[make_fact(country="FLAT")] * 80,
        make_fact(country="FLAT", foodvalue=9)
    )
    expected = outliers.flag_value_outliers(silver_df).toArrow()
    assert expected.num_rows > 20
    assert_same_table(
        outliers.flag_value_outliers(silver_df, rows_per_task=60).toArrow(), expected
    )
