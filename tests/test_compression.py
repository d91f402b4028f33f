"""Test that ingestion compresses its copies of the source without changing rows or counts."""

import gzip

import pyarrow.parquet as pq
import pytest

from quayside.plans import layers, refresh
from quayside.sources.csv_files import read_csv_as_text
from tests.builders import HEADER, collect_multiset, list_data_files, collect_tuples

SOURCE_CSV = (
    f'{HEADER}\n"Tea,\ngreen",S\xe3o,Million $,,2021,2\n'
    + "Tea,North,Million $,Drinks,2020,1.5\n" * 2000
)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "imports.csv.gz"
    path.write_bytes(gzip.compress(SOURCE_CSV.encode()))
    return str(path)


def folder_size_bytes(folder: str) -> int:
    return sum(path.stat().st_size for path in list_data_files(folder))


def test_bronze_is_compressed_csv_with_header(spark, source, lake):
    assert layers.ingest_bronze(spark, source, lake).rows == 2001
    assert folder_size_bytes(lake.bronze) < len(SOURCE_CSV) / 3
    assert {
        gzip.decompress(path.read_bytes()).decode().splitlines()[0]
        for path in list_data_files(lake.bronze)
    } == {HEADER}
    bronze_counts = collect_multiset(
        layers.read_bronze(spark, lake), "Commodity", "Country"
    )
    assert bronze_counts == {("Tea,\ngreen", "S\xe3o"): 1, ("Tea", "North"): 2000}


def test_validated_lines_use_zstd_compression(spark, source):
    paths = [
        uri.removeprefix("file://")
        for uri in read_csv_as_text(spark, source).inputFiles()
        if "-lines-" in uri
    ]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in paths
    } == {"ZSTD"}


def test_refresh_compresses_bronze_but_not_exports(spark, source, lake):
    refresh.refresh_lake(spark, source, lake)
    assert folder_size_bytes(lake.bronze) < len(SOURCE_CSV) / 3
    (export_path,) = list_data_files(lake.country_csv)
    assert export_path.read_text("utf-8").splitlines() == [
        "Country,TotalValue_MillionUSD",
        "NORTH,3000.00",
        "S\xc3O,2.00",
    ]


@pytest.mark.parametrize(("compression", "suffix"), [("gzip", ".gz"), ("none", ".csv")])
def test_summary_row_counts_are_independent_of_bronze_compression(
    spark, source, lake, compression, suffix
):
    summary_df = refresh.refresh_lake(
        spark, source, lake, compression=compression
    ).table(spark)
    assert {path.suffix for path in list_data_files(lake.bronze)} == {suffix}
    assert [row_count for (row_count,) in collect_tuples(summary_df, "row_count")] == [
        2001,
        2001,
        4,
        2,
        2,
        2,
        2,
        2,
    ]
