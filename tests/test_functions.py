"""Tests for column expressions with ANSI mode enabled and disabled."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from quayside.functions import retractable
from quayside.functions.numbers import (
    is_positive,
    lenient_double,
    lenient_int,
    round_measure,
    share_of,
    to_decimal,
)
from quayside.functions.text import normalize_key, trim_text
from quayside.runtime.session import session_settings
from tests.builders import make_df, collect_tuples

INF = math.inf

CASES = [
    (
        lenient_double,
        "string",
        {" 1.5\t": 1.5, "-1.25E+01": -12.5, "+.5": 0.5, "3.": 3.0, "-Infinity": -INF},
    ),
    (
        lenient_double,
        "string",
        dict.fromkeys(
            ["1,234.5", "7.5*", "--", "", "5d", "2.F", "0x1p3", "1\xa0", None]
        ),
    ),
    (lenient_double, "double", {0.1: 0.1, 1e300: 1e300, INF: INF}),
    (
        lenient_int,
        "string",
        {"2020.7": 2020, "-0.9": 0, " 2e3 ": 2000, "2147483647.9": 2147483647},
    ),
    (
        lenient_int,
        "string",
        dict.fromkeys(
            ["2147483648", "-2147483649", "NaN", "inf", "2019/20", "FY2020", None]
        ),
    ),
    (
        normalize_key,
        "string",
        {" s\xe3o ": "S\xc3O", "a\t": "A\t", "a\xa0": "A\xa0", "  ": "", None: None},
    ),
    (trim_text, "string", {" Tea ": "Tea", "\tTea": "\tTea"}),
    (round_measure, "double", {1.005: 1.01, -1.005: -1.01, 2.5: 2.5, INF: INF}),
    (to_decimal, "double", {1.005: Decimal("1.01"), 1e13: None, INF: None}),
    (is_positive, "double", {0.01: True, INF: True, 0.0: False, math.nan: False}),
    (
        lambda total: share_of(lit(1.0), total),
        "double",
        {4.0: 0.25, 0.0: None, -1.0: None, None: None},
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("function", "data_type", "expected"), CASES)
def test_expression(spark, function, data_type, expected, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        assert collect_tuples(input_df.select(function("value"))) == [
            (value,) for value in expected.values()
        ]


@pytest.mark.parametrize(
    ("added", "removed", "total"),
    [
        ([1.25, INF], [], INF),
        ([1.25, INF, -INF], [INF], -INF),
        ([1.25, INF, 1e300], [INF, 1e300], 1.25),
    ],
)
def test_retracted_extreme_values_do_not_affect_sum(spark, added, removed, total):
    changes_df = make_df(
        spark,
        [(v, 1) for v in added] + [(v, -1) for v in removed],
        "value double, sign int",
    )
    components_df = changes_df.agg(
        *retractable.signed_component_sums("value", col("sign"))
    )
    assert collect_tuples(
        components_df.select(retractable.total_from_components())
    ) == [(total,)]


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.timestampType": "TIMESTAMP_NTZ",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
