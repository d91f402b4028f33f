"""Tests for the pipeline from raw CSV ingestion to exports, documents and catalog tables."""

import json
import math
import os
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from quayside.operators.cleaning import CleaningRules
from quayside.plans import (
    exports,
    layers,
    outputs,
    refresh,
    star_schema,
    warehouse,
    yearly,
)
from quayside.runtime.session import session_settings
from quayside.schemas import COUNTRIES, COUNTRY_MART
from quayside.sources import catalog
from quayside.sources.parquet import parquet_scan, parquet_sink
from tests.builders import (
    HEADER,
    collect_multiset,
    make_fact,
    list_data_files,
    make_df,
    collect_tuples,
    make_raw_df,
    make_silver_df,
)
from tests.failures import stopped_at

SOURCE_CSV = f"""{HEADER},Code,Note
 Tea , north ,Million $,Drinks,2020,12345678.9,007,"two
lines"
Tea,"South, ""Rep."" ",Million $ , Drinks,2020.7,2,010,
Tea,  ,Million $,Drinks,2020,3,011,
Tea,World,Million $,Drinks,2020,4,012,
Nuts,New World,Million $,,2021,"12,5",013,
Nuts,New World,Million $,,2021,2,013,
"""


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "imports.csv"
    path.write_text(SOURCE_CSV)
    return str(path)


def read_folder_text(folder: str) -> str:
    return "".join(path.read_text() for path in sorted(list_data_files(folder)))


def read_json_lines(folder: str) -> list[dict]:
    return [json.loads(line) for line in read_folder_text(folder).splitlines()]


def write_mart(spark, path, *rows):
    parquet_sink(make_df(spark, rows, COUNTRY_MART), path)


def test_bronze_ingestion_keeps_all_rows_and_is_idempotent(spark, source, lake):
    reports = [layers.ingest_bronze(spark, source, lake) for _ in range(2)]
    bronze = layers.read_bronze(spark, lake)
    assert [report.rows for report in reports] == [6, 6] == [bronze.count()] * 2
    bronze = bronze.orderBy("Code")
    assert collect_tuples(bronze)[0] == (
        "Tea",
        "north",
        "Million $",
        "Drinks",
        "2020",
        "12345678.9",
        7,
        "two\nlines",
    )
    assert collect_tuples(bronze, "Country")[2] == (None,)


def test_bronze_ingestion_is_independent_of_input_splits(spark, source, lake):
    expected = layers.ingest_bronze(spark, source, lake), collect_multiset(
        layers.read_bronze(spark, lake)
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "4",
        },
    ):
        assert (
            layers.ingest_bronze(spark, source, lake),
            collect_multiset(layers.read_bronze(spark, lake)),
        ) == expected
    assert len(list_data_files(lake.bronze)) > 1
    assert Path(source).read_text() == SOURCE_CSV


def test_explicit_schema_preserves_leading_zeros_in_silver(spark, source, lake):
    layers.ingest_bronze(spark, source, lake, StructType.fromDDL("Code string"))
    report = layers.build_silver(spark, lake)
    assert sorted(row.Code for row in report.sample) == ["007", "010", "013"]
    assert report.schema == parquet_scan(spark, lake.silver).schema
    assert layers.preview_silver(spark, lake, rows=2).count() == 2


def test_invalid_source_leaves_bronze_unchanged(spark, source, lake, tmp_path):
    layers.ingest_bronze(spark, source, lake)
    bronze_files = list_data_files(lake.bronze)
    (tmp_path / "empty.csv").touch()
    (tmp_path / "imports reordered.csv").write_text(
        SOURCE_CSV.replace("Commodity,Country", "Country,Commodity")
    )
    (tmp_path / "open.csv").write_text(
        SOURCE_CSV + 'Tea,North,Million $,Drinks,2020,1,014,"never closed\n'
    )
    for invalid_source in (
        *(
            f"{tmp_path}/{name}.csv"
            for name in ("missing", "empty", "imports*", "open")
        ),
        lake.bronze,
    ):
        with pytest.raises((AnalysisException, ValueError)):
            layers.ingest_bronze(spark, invalid_source, lake)
    assert list_data_files(lake.bronze) == bronze_files


def test_extra_string_columns_pass_through_to_silver_unchanged(spark, lake, tmp_path):
    values = ("12:30", "2020-03", "12F", "true", "2021-02-30", "9" * 20, "1e999")
    extra_columns = [f"more{i}" for i in range(len(values))]
    (tmp_path / "in.csv").write_text(
        f"{HEADER},{','.join(extra_columns)}\nTea,North,Million $,,2020,1,{','.join(values)}"
    )
    layers.ingest_bronze(spark, str(tmp_path / "in.csv"), lake)
    assert layers.build_silver(spark, lake).sample[0][6:] == values


def test_full_refresh_and_rerun(spark, source, lake):
    summary = refresh.refresh_lake(spark, source, lake, run_id="nightly")
    reports = summary.stages
    published = collect_multiset(outputs.read_outputs(spark, lake))

    assert [(report.stage_no, report.outcome) for report in reports] == [
        (n, "finished") for n in range(1, 9)
    ]
    assert [row.row_count for row in summary.table(spark).collect()] == [
        6,
        3,
        5,
        2,
        3,
        3,
        3,
        3,
    ]
    assert summary.seconds >= sum(report.seconds for report in reports) - 0.05
    assert read_folder_text(lake.country_csv).splitlines() == [
        "Country,TotalValue_MillionUSD",
        "NORTH,12345678.90",
        "NEW WORLD,2.00",
        '"SOUTH, ""REP.""",2.00',
    ]
    assert read_folder_text(lake.trend_csv).splitlines()[::3] == [
        "YearNum,Country,Category,YearlyValue_MillionUSD",
        "2021,NEW WORLD,,2.00",
    ]
    assert {"Country": "NORTH", "TotalValue_MillionUSD": 12345678.9} in read_json_lines(
        lake.documents
    )
    assert parquet_scan(spark, lake.country_mart).columns == [
        "Country",
        "TotalValue_MillionUSD",
    ]
    assert parquet_scan(spark, lake.category_mart).columns == [
        "YearNum",
        "Category",
        "YearlyValue_MillionUSD",
    ]
    assert parquet_scan(spark, lake.average_mart).columns == [
        "Category",
        "Promedio_Millones_USD",
    ]
    country_outputs = ["country_mart", "country_csv", "documents", "catalog_table"]
    assert collect_multiset(
        outputs.control_totals(spark, lake, country_outputs), "row_count", "value_sum"
    ) == {(3, 12345682.9): 4}

    refresh.refresh_lake(spark, source, lake)
    assert collect_multiset(outputs.read_outputs(spark, lake)) == published

    Path(source).write_text(f"{HEADER}\nTea,New,Million $,Drinks,2020,1")
    refresh.refresh_lake(spark, source, lake, run_id="nightly")
    assert collect_tuples(parquet_scan(spark, lake.country_mart)) == [("NEW", 1.0)]


def test_audit_distinguishes_stale_surplus_and_missing_groups(spark, lake):
    infinite_rows = [
        make_fact(country="ODD", foodvalue=value) for value in ("inf", "-inf")
    ]
    rows = [make_fact(country=name) for name in ("", "NEW", "TWICE")] + [
        make_fact(country="TIE", foodvalue=1.005)
    ]
    parquet_sink(
        make_silver_df(spark, *rows, *infinite_rows, make_fact(foodvalue="inf")),
        lake.silver,
    )
    mart_rows = [(name, 1.0) for name in ("", "NORTH", "OLD", "TIE", "TWICE", "TWICE")]
    write_mart(spark, lake.country_mart, *mart_rows, ("ODD", math.nan))
    audit = outputs.audit_lake_outputs(spark, lake).collect()
    expected = {"": "ok", "TIE": "ok", "ODD": "ok", "NEW": "missing", "OLD": "surplus"}
    expected |= {"NORTH": "stale", "TWICE": "stale"}
    assert {
        row.country: row.status for row in audit if row.output_name == "country_mart"
    } == expected
    assert {row.status for row in audit if row.output_name != "country_mart"} == {
        "missing"
    }


def test_surrogate_keys_are_stable_across_interrupted_and_repeated_loads(
    spark, tmp_path
):
    path = str(tmp_path)
    countries = make_df(spark, [("NORTH", "Cold")], COUNTRIES)
    star_schema.load_star_schema(
        make_silver_df(spark, make_fact(1), make_fact(2, commodity=None)),
        countries,
        path,
        "first",
    )
    initial_fact_files = list_data_files(tmp_path / "facts")
    with stopped_at(star_schema, "write_record"):
        star_schema.load_star_schema(
            make_silver_df(spark, make_fact(commodity="Abandoned")),
            countries,
            path,
            "stopped",
        )
    for _ in range(2):
        star_schema.load_star_schema(
            make_silver_df(spark, make_fact(3, commodity=""), make_fact(4)),
            countries,
            path,
            "second",
        )

    actual = collect_tuples(
        star_schema.read_star_schema(spark, path),
        "record_id",
        "commodity_key",
        "commodity",
        "region_name",
    )
    assert sorted(actual) == [
        (1, 1, "Tea", "Cold"),
        (2, 0, None, "Cold"),
        (3, 2, "", "Cold"),
        (4, 1, "Tea", "Cold"),
    ]
    assert star_schema.read_dimension(spark, path, "commodity").count() == 3
    assert initial_fact_files.items() <= list_data_files(tmp_path / "facts").items()


def test_failed_stage_aborts_refresh(spark, lake):
    with pytest.raises(refresh.RefreshFailed) as exc_info:
        refresh.refresh_from_bronze(spark, lake)
    assert [(report.stage, report.outcome) for report in exc_info.value.reports] == [
        ("build_silver", "failed")
    ]
    assert not Path(lake.country_mart).exists()


def test_refresh_resumes_from_failed_stage(spark, source, lake, monkeypatch):
    def fail_after_partial_write(*_):
        Path(lake.trend_csv).mkdir(parents=True)
        Path(lake.trend_csv, "part-0.csv").write_text("YearNum,Cou")
        raise OSError

    layers.ingest_bronze(spark, source, lake)
    with monkeypatch.context() as patched, pytest.raises(refresh.RefreshFailed):
        patched.setattr(exports, "export_trend_csv", fail_after_partial_write)
        refresh.refresh_from_bronze(spark, lake, run_id="monday")
    assert not Path(lake.documents).exists()
    completed_outputs = {
        path: list_data_files(path)
        for path in (lake.bronze, lake.silver, lake.country_mart, lake.country_csv)
    }
    with pytest.raises(ValueError, match="other stages or settings"):
        refresh.refresh_lake(spark, source, lake, run_id="monday")
    with pytest.raises(ValueError, match="other stages or settings"):
        refresh.refresh_from_bronze(
            spark, lake, CleaningRules(rollups=()), run_id="monday"
        )

    reports = refresh.refresh_from_bronze(spark, lake, run_id="monday").stages

    assert [report.attempt_no for report in reports] == [1, 1, 1, 2, 2]
    assert {
        path: list_data_files(path) for path in completed_outputs
    } == completed_outputs
    assert len(list_data_files(lake.trend_csv)) == 1
    assert len(read_folder_text(lake.trend_csv).splitlines()) == 4


def test_trend_export_distinguishes_null_from_empty_and_keeps_infinity(spark, lake):
    rows = [
        make_fact(category=" A "),
        make_fact(category=""),
        make_fact(category=None, foodvalue="inf"),
        make_fact(country=" "),
    ]
    parquet_sink(make_silver_df(spark, *rows), lake.silver)
    assert exports.export_trend_csv(spark, lake).rows == 4
    assert read_folder_text(lake.trend_csv).splitlines() == [
        "YearNum,Country,Category,YearlyValue_MillionUSD",
        '2020,"",Drinks,1.00',
        "2020,NORTH,,Infinity",
        '2020,NORTH,"",1.00',
        "2020,NORTH, A ,1.00",
    ]
    assert collect_tuples(outputs.control_totals(spark, lake, ["trend_csv"])) == [
        ("trend_csv", 4, math.inf)
    ]


def test_documents_are_kept_if_mart_is_corrupt_and_cleared_if_empty(spark, lake):
    write_mart(spark, lake.country_mart, ("A", 1.0), ("B", 2.0))
    assert exports.publish_documents(spark, lake).rows == 2

    # Corrupt the last file, so Spark detects the problem only when it reads the rows.
    max(list_data_files(lake.country_mart)).write_bytes(b"not parquet")
    with pytest.raises(Py4JJavaError):
        exports.publish_documents(spark, lake)
    assert len(read_json_lines(lake.documents)) == 2

    write_mart(spark, lake.country_mart)
    assert exports.publish_documents(spark, lake).rows == 0
    assert read_json_lines(lake.documents) == []


def test_connector_receives_collection_options_and_rows(spark, lake, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.options, self.overwrite = options, overwrite

        def write(self, rows):
            for row in rows:
                received = [self.options["collection"], self.overwrite, row.asDict()]
                Path(self.options["connection.uri"]).write_text(json.dumps(received))
            return WriterCommitMessage()

    class FakeMongoDataSource(DataSource):
        """Fake MongoDB connector that records the writes it receives."""

        @classmethod
        def name(cls):
            return "mongodb"

        def writer(self, schema, overwrite):
            return RecordingWriter(dict(self.options), overwrite)

    spark.dataSource.register(FakeMongoDataSource)
    write_mart(spark, lake.country_mart, ("A", 1.0))
    options = {"connection.uri": str(tmp_path / "received")}
    mongo_lake = replace(
        lake, documents="totals", document_format="mongodb", document_options=options
    )
    assert exports.publish_documents(spark, mongo_lake).rows == 1
    received = json.loads((tmp_path / "received").read_text())
    assert received == ["totals", True, {"Country": "A", "TotalValue_MillionUSD": 1.0}]


def test_fact_documents_match_published_schema(spark, tmp_path):
    silver = make_silver_df(
        spark,
        make_fact(1, category=None, footnote=""),
        make_fact(2, commodity=None, footnote='a\n"b"'),
    )
    assert exports.export_fact_documents(silver, str(tmp_path)) == 2
    common_fields = {
        "Country": "NORTH",
        "UOM": "Million $",
        "YearNum": 2020,
        "FoodValue": 1.0,
    }
    assert read_json_lines(str(tmp_path)) == [
        {"record_id": 1, "Commodity": "Tea", "footnote": "", **common_fields},
        {"record_id": 2, "Category": "Drinks", "footnote": 'a\n"b"', **common_fields},
    ]


def test_profiles_nest_suppliers_and_round_each_total_once(spark, tmp_path):
    rows = [
        make_fact(country="C", yearnum=year, foodvalue=1.004) for year in (2021, 2020)
    ]
    silver = make_silver_df(
        spark,
        *rows,
        make_fact(country="B"),
        make_fact(country="A"),
        make_fact(commodity=None),
    )
    exports.export_commodity_profiles(silver, str(tmp_path))
    years = [{"yearnum": 2020, "total": 1.0}, {"yearnum": 2021, "total": 1.0}]
    suppliers = [
        {"country": "C", "total": 2.01, "years": years},
        {"country": "A", "total": 1.0, "years": years[:1]},
        {"country": "B", "total": 1.0, "years": years[:1]},
    ]
    assert read_json_lines(str(tmp_path)) == [
        {"commodity": "Tea", "total": 4.01, "suppliers": suppliers}
    ]


def test_publish_replaces_table_definition_but_overview_does_not(spark, lake, tmp_path):
    other_lake = replace(lake, country_mart=str(tmp_path / "it's elsewhere"))
    write_mart(spark, other_lake.country_mart, ("OLD", 1.0))
    write_mart(spark, lake.country_mart, ("NEW WORLD", 3.0), ("B", 2.0), ("A", 2.0))
    warehouse.publish_catalog(spark, other_lake)
    assert collect_tuples(warehouse.catalog_overview(spark, lake)) == [
        ("OLD", 1.0, 1, 1.0, 1.0, 1.0, 1.0)
    ]

    top_suppliers = [("A", Decimal("2.00")), ("B", Decimal("2.00"))]
    assert collect_tuples(warehouse.publish_catalog(spark, lake)) == top_suppliers
    assert (
        collect_tuples(
            warehouse.supplier_report(spark, lake.database),
            "Pais_Origen",
            "Millones_USD",
        )
        == top_suppliers
    )
    assert collect_tuples(warehouse.catalog_overview(spark, lake), "Country") == [
        ("NEW WORLD",),
        ("A",),
        ("B",),
    ]
    properties = spark.sql(
        f"SHOW TBLPROPERTIES {warehouse.country_table_name(lake.database)}"
    )
    assert ("parquet.compression", "SNAPPY") in collect_tuples(properties)
    assert list_data_files(other_lake.country_mart)
    assert spark.catalog.currentDatabase() == "default"


def test_reports_reflect_mart_rebuilt_in_same_session(spark, lake):
    write_mart(spark, lake.country_mart, ("OLD", 1.0))
    warehouse.publish_catalog(spark, lake)
    write_mart(spark, lake.country_mart, ("NEW", 1.0))
    assert collect_tuples(
        warehouse.supplier_report(spark, lake.database), "Pais_Origen"
    ) == [("NEW",)]


def test_catalog_table_resolves_relative_mart_path(spark, lake):
    relative_lake = replace(lake, country_mart=os.path.relpath(lake.country_mart))
    write_mart(spark, relative_lake.country_mart, ("A", 1.0))
    assert collect_tuples(
        warehouse.publish_catalog(spark, relative_lake), "Country"
    ) == [("A",)]


def test_overview_handles_empty_table(spark, lake):
    write_mart(spark, lake.country_mart)
    assert collect_tuples(warehouse.catalog_overview(spark, lake)) == [
        (None, None, 0, None, None, None, None)
    ]


def test_missing_inputs_raise_errors(spark, lake):
    with pytest.raises(AnalysisException):
        warehouse.supplier_report(spark, lake.database)
    with pytest.raises(AnalysisException):
        exports.export_trend_csv(spark, lake)
    with pytest.raises(FileNotFoundError):
        warehouse.publish_catalog(spark, lake)


def test_replace_table_does_not_drop_managed_table_at_same_location(spark, lake):
    table = f"{lake.database}.owner"
    catalog.ensure_database(spark, lake.database, lake.database_location)
    make_df(spark, [("A", 1.0)], COUNTRY_MART).write.saveAsTable(table)
    with pytest.raises(ValueError, match="overlaps"):
        catalog.replace_table(
            spark, table, f"{lake.database_location}/owner", COUNTRY_MART
        )
    assert spark.table(table).count() == 1


def test_query_lake_supports_unqualified_table_names_and_parameters(spark, lake):
    yearly.store_by_year(
        make_raw_df(spark, make_fact(country="D'OR"), make_fact(yearnum=2021)),
        lake.silver,
    )
    result_df = warehouse.query_lake(
        spark,
        lake,
        "SELECT yearnum FROM imports WHERE country = :name",
        {"name": "D'OR"},
    )
    assert collect_tuples(result_df) == [(2020,)]

    layers.build_average_mart(spark, lake)
    assert collect_tuples(
        warehouse.query_lake(spark, lake, "SELECT * FROM category_averages")
    ) == [("Drinks", 1.0)]
    assert spark.catalog.currentDatabase() == "default"
