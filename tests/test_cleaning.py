"""Test the cleaning rules and the marts built from cleaned data."""

import math
from decimal import Decimal

import pytest

from quayside import CleaningRules
from quayside.operators import marts, ordering
from quayside.operators.cleaning import TONNES, clean, rejection_reason
from quayside.runtime.session import session_settings
from tests.builders import (
    make_fact,
    make_df,
    collect_tuples,
    make_raw_df,
    make_silver_df,
)

EDGE_ROWS = [
    (make_fact(1, commodity=" Tea ", country=" north ", foodvalue=10.5), None),
    (make_fact(2, yearnum="2020.7", foodvalue=4.5), None),
    (
        make_fact(3, country="South, Rep.", category=None, yearnum=2021, foodvalue=15),
        None,
    ),
    (
        make_fact(4, country="South, Rep.", category=None, yearnum=2021, foodvalue=15),
        None,
    ),
    (make_fact(5, country="New World", yearnum=2021, foodvalue=99), None),
    (make_fact(6, country=" world "), "world_rollup"),
    (make_fact(7, country="World (Quantity)", uom=TONNES), "world_rollup"),
    (make_fact(8, country="Rest of World"), "world_rollup"),
    (make_fact(9, country=None), "no_country"),
    (make_fact(10, yearnum="n/a", country=None), "bad_year"),
    (make_fact(11, foodvalue="NaN", yearnum=None), "bad_value"),
    (make_fact(12, foodvalue="1,234.5"), "bad_value"),
    (make_fact(13, uom=TONNES), "other_unit"),
    (make_fact(14, uom="Million $ "), "other_unit"),
    (make_fact(15, country="  ", foodvalue=3), None),
    (make_fact(16, country="West", foodvalue=-1), None),
    (make_fact(17, uom=None), "other_unit"),
]


@pytest.fixture
def raw(spark):
    return make_raw_df(spark, *(row for row, _ in EDGE_ROWS))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_each_row_is_valid_or_has_rejection_reason(spark, raw, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert [row.record_id for row in clean(raw).collect()] == [
            1,
            2,
            3,
            4,
            5,
            15,
            16,
        ]
        assert collect_tuples(raw.select(rejection_reason())) == [
            (reason,) for _, reason in EDGE_ROWS
        ]


def test_cleaning_is_idempotent(spark, raw):
    silver_df = clean(raw.union(make_raw_df(spark, make_fact(foodvalue="1e999"))))
    assert collect_tuples(clean(silver_df)) == collect_tuples(silver_df)
    assert collect_tuples(silver_df, "foodvalue")[-1] == (math.inf,)


def test_unit_and_rollup_filters_are_configurable(raw):
    assert collect_tuples(
        clean(raw, CleaningRules(units=(TONNES,), rollups=())), "record_id"
    ) == [(7,), (13,)]


def test_preserves_column_order_and_names(spark):
    schema = "`Port.Name` string, FoodValue string, YearNum int, UOM string, Country string, Commodity string"
    silver_df = clean(
        make_df(spark, [(" 007 ", "1", 2020, "Million $", "a", " b")], schema)
    )
    assert silver_df.columns == [
        "Port.Name",
        "FoodValue",
        "YearNum",
        "UOM",
        "Country",
        "Commodity",
    ]
    assert collect_tuples(silver_df) == [(" 007 ", 1.0, 2020, "Million $", "A", "b")]


def test_error_names_missing_required_column(raw):
    with pytest.raises(ValueError, match="yearnum"):
        clean(raw.drop("yearnum"))


def test_marts_have_expected_values_and_sort_order(raw):
    silver_df = clean(raw)
    by_country = [
        ("NEW WORLD", 99.0),
        ("SOUTH, REP.", 30.0),
        ("NORTH", 15.0),
        ("", 3.0),
        ("WEST", -1.0),
    ]
    by_category = [(2020, "Drinks", 17.0), (2021, "Drinks", 99.0), (2021, None, 30.0)]
    assert collect_tuples(marts.total_by_country(silver_df)) == by_country
    assert collect_tuples(marts.total_by_year_category(silver_df)) == by_category
    assert collect_tuples(marts.average_by_category(silver_df)) == [
        ("Drinks", 23.2),
        (None, 15.0),
    ]
    assert [row[1] for row in collect_tuples(marts.yearly_trend(silver_df))] == [
        "",
        "NORTH",
        "WEST",
        "NEW WORLD",
        "SOUTH, REP.",
    ]


def test_summary_stats_handles_empty_mart(spark):
    assert collect_tuples(
        marts.summary_stats(marts.total_by_country(make_silver_df(spark)))
    ) == [(0, None, None, None, None)]


def test_report_ranks_by_total_and_breaks_ties_by_name(spark):
    rows = [
        ("\xc4", 2.0),
        ("Z", 2.0),
        ("A WORLD APART", 9.0),
        ("HUGE", 1e14),
        ("SMALL", 1.0),
        ("NONE", None),
    ]
    mart_df = make_df(spark, rows, "country string, total double")
    report_df = ordering.top_k_report(mart_df, "country", "total", "%WORLD%", k=3)
    assert collect_tuples(report_df) == [
        ("HUGE", None),
        ("Z", Decimal("2.00")),
        ("\xc4", Decimal("2.00")),
    ]
    assert collect_tuples(ordering.sort_by_measure(mart_df, "total"))[-1] == (
        "NONE",
        None,
    )
