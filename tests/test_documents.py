"""Test published documents against a brute-force reference built from edge-case rows."""

import json
from collections import Counter, defaultdict

import pytest

from quayside.operators.marts import yearly_trend
from quayside.plans import queries
from quayside.plans.exports import FACT_FIELDS
from quayside.sources.queries import trend_as_json
from quayside.sources.tables import load_silver


@pytest.fixture
def silver(spark, odd_tables):
    return load_silver(spark, odd_tables)


def non_null_fields(names, row) -> tuple:
    return tuple((name, value) for name, value in zip(names, row) if value is not None)


def parse_document_fields(document: str) -> tuple:
    return tuple(json.loads(document).items())


def test_silver_rows_round_trip_through_json(spark, odd_tables, silver):
    published_rows = queries.export_fact_documents(spark, odd_tables).collect()
    expected = Counter(
        non_null_fields(FACT_FIELDS, row)
        for row in silver.select(*FACT_FIELDS).collect()
    )
    assert (
        Counter(parse_document_fields(row.document) for row in published_rows)
        == expected
    )
    for record_id, field_names, document in published_rows:
        assert (record_id, field_names) == (
            json.loads(document)["record_id"],
            ",".join(json.loads(document)),
        )


def test_trend_rows_round_trip_through_json(spark, odd_tables, silver):
    trend_df = yearly_trend(silver)
    expected = [non_null_fields(trend_df.columns, row) for row in trend_df.collect()]
    assert [
        parse_document_fields(document)
        for (document,) in trend_as_json(spark, odd_tables).collect()
    ] == expected


def test_profiles_include_every_supplier_and_year(spark, odd_tables, silver):
    amounts = defaultdict(lambda: defaultdict(Counter))
    for row in silver.dropna(subset="commodity").collect():
        amounts[row.commodity][row.country][row.yearnum] += row.foodvalue

    published_rows = queries.commodity_profile_documents(spark, odd_tables).collect()

    assert sorted(row.commodity for row in published_rows) == sorted(amounts)
    for commodity, total, supplier_count, top_country, document in published_rows:
        suppliers = [
            {
                "country": country,
                "total": yearly_totals.total(),
                "years": [
                    {"yearnum": year, "total": amount}
                    for year, amount in sorted(yearly_totals.items())
                ],
            }
            for country, yearly_totals in sorted(
                amounts[commodity].items(), key=lambda item: (-item[1].total(), item[0])
            )
        ]
        assert json.loads(document) == {
            "commodity": commodity,
            "total": total,
            "suppliers": suppliers,
        }
        assert total == sum(supplier["total"] for supplier in suppliers)
        assert (supplier_count, top_country) == (
            len(suppliers),
            suppliers[0]["country"],
        )
