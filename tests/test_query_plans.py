"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from quayside.analytics import queries as analytics
from quayside.models import queries as models
from quayside.operators import queries as operators
from quayside.quality import queries as quality
from quayside.sources import queries as sources
from quayside.sources.tables import load_silver
from tests.builders import collect_multiset


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query) -> str:
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_avoids_shuffle_and_pushes_down_unit_filter(plan_of):
    plan = plan_of(load_silver)
    assert count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: .*EqualTo\(uom,Million \$\)", plan)


def test_supplier_report_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of(operators.largest_suppliers)
    assert (
        "ReadSchema: struct<country:string,uom:string,yearnum:string,foodvalue:string>"
        in plan
    )
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "query", [analytics.top_suppliers_per_commodity, models.stratified_sample]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (quality.check_csv_headers, 0),
        (sources.scan_csv_declared_schema, 1),
        (quality.latest_figures, 1),
        (quality.reconcile_world_totals, 1),
        (analytics.unit_values, 1),
        (analytics.moving_series_totals, 2),
        (analytics.fill_series_gaps, 2),
        (analytics.supplier_concentration, 2),
    ],
)
def test_shuffle_count_is_within_limit(plan_of, query, most):
    assert count_shuffles(plan_of(query)) <= most


@pytest.mark.parametrize(
    "query",
    [
        analytics.commodity_pareto,
        analytics.category_value_distribution,
        analytics.country_specialisation,
        quality.repair_country_names,
        sources.scan_csv_declared_schema,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python", plan_of(query)
    )


def test_each_csv_line_is_parsed_once(plan_of):
    assert (
        plan_of(sources.scan_csv_declared_schema).count(
            "regexp_extract_all(concat(raw_line"
        )
        == 1
    )


def test_preview_returns_five_silver_rows_without_shuffle(spark, small_tables, plan_of):
    preview = collect_multiset(operators.preview_silver(spark, small_tables))
    assert preview.total() == 5
    assert preview <= collect_multiset(load_silver(spark, small_tables))
    assert count_shuffles(plan_of(operators.preview_silver)) == 0
