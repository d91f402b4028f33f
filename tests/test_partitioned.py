"""Test partitioned tables, keyed tables and the year-partitioned silver table."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from quayside.plans import yearly
from quayside.runtime.session import session_settings
from quayside.sources import catalog, keyed, partitioned
from quayside.sources.keyed import KeyedTable
from quayside.sources.parquet import parquet_sink
from quayside.sources.partitioned import PartitionedTable
from tests.builders import (
    collect_multiset,
    make_fact,
    list_data_files,
    make_df,
    collect_tuples,
    make_raw_df,
    make_silver_df,
)
from tests.failures import stopped_at

TABLE_SCHEMA = "key string, part int, value int"
INITIAL_ROWS = [("a", 1, 10), ("b", 1, 20), (None, 2, 30), ("d", 3, 40)]
MERGED_ROWS = [("a", 4, 11), ("b", 1, 20), ("d", 3, 40)]


@pytest.fixture
def table(spark, tmp_path):
    initial_df = make_df(spark, INITIAL_ROWS, TABLE_SCHEMA)
    partitioned_table = PartitionedTable(
        spark, str(tmp_path), "part", initial_df.schema
    )
    partitioned_table.create(initial_df)
    return partitioned_table


def merge(table):
    table.merge(
        make_df(table.spark, [("a",), (None,)], "key string"),
        make_df(table.spark, MERGED_ROWS[:1], TABLE_SCHEMA),
    )


def test_merge_moves_and_deletes_rows_without_rewriting_other_partitions(
    spark, table, tmp_path
):
    files_before = list_data_files(tmp_path / "part=3")
    merge(table)
    assert collect_multiset(
        spark.read.parquet(table.path), "key", "part", "value"
    ) == Counter(MERGED_ROWS)
    assert list_data_files(tmp_path / "part=3") == files_before
    assert table.recover() == 1
    assert spark.read.parquet(f"{table.path}/_merge/rows").isEmpty()


def test_merge_interrupted_before_commit_leaves_table_unchanged(table):
    with stopped_at(partitioned, "write_record"):
        merge(table)
    assert table.recover() == 0
    assert collect_multiset(table.read()) == Counter(INITIAL_ROWS)


def test_recovery_completes_interrupted_merge_with_missing_partition(spark, table):
    with stopped_at(partitioned, "write_record", after=True):
        merge(table)
    parquet_sink(make_df(spark, [], "key string, value int"), f"{table.path}/part=1")
    assert table.recover() == 1
    assert collect_multiset(table.read()) == Counter(MERGED_ROWS)


def test_create_replaces_all_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.create(make_df(spark, INITIAL_ROWS[:1], TABLE_SCHEMA))
    assert collect_tuples(table.read()) == INITIAL_ROWS[:1]


def make_range_df(spark, end: int, step: int = 1, value: int = 0):
    return spark.range(0, end, step).withColumn("value", lit(value))


def test_growing_table_is_rebucketed_without_losing_updates(spark, tmp_path):
    initial_df = make_range_df(spark, 20)
    updates_df = make_range_df(spark, 400, value=1)
    keyed_table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["id"], "json", backlog=0
    )
    keyed_table.create(initial_df)
    initial_bucket_count = len(list(tmp_path.glob("bucket=*")))
    keyed_table.upsert(updates_df, updates_df)
    assert len(list(tmp_path.glob("bucket=*"))) > initial_bucket_count
    assert collect_multiset(
        spark.read.json(str(tmp_path)), "id", "value"
    ) == collect_multiset(updates_df)


@pytest.mark.parametrize(
    ("file_format", "backlog", "untouched_share"),
    [("parquet", 1.0, 1.0), ("json", 0, 0.65)],
)
def test_small_upsert_leaves_most_files_untouched(
    spark, tmp_path, file_format, backlog, untouched_share
):
    initial_df = make_range_df(spark, 200_000)
    updates_df = make_range_df(spark, 200_000, step=5000, value=1)
    keyed_table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["id"], file_format, backlog
    )
    keyed_table.create(initial_df)
    files_before = list_data_files(tmp_path)
    keyed_table.upsert(updates_df, updates_df.filter("id > 0"))
    assert len(
        files_before.items() & list_data_files(tmp_path).items()
    ) >= untouched_share * len(files_before)
    assert dict(collect_tuples(keyed_table.read().groupBy("value").count())) == {
        0: 199_960,
        1: 39,
    }


def test_logged_changes_are_visible_after_commit_and_eventually_compacted(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), make_range_df(spark, 0).schema, ["id"]
    )
    keyed_table.create(make_range_df(spark, 6))

    def upsert(key_count: int, row_count: int, value: int):
        keyed_table.upsert(
            make_range_df(spark, key_count),
            make_range_df(spark, row_count, value=value),
        )

    upsert(3, 1, value=1)
    with stopped_at(keyed, "write_record"):
        upsert(3, 3, value=9)
    assert sorted(collect_tuples(keyed_table.read())) == [
        (0, 1),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    upsert(2, 2, value=2)
    assert sorted(collect_tuples(keyed_table.read())) == [
        (0, 2),
        (1, 2),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    keyed_table.upsert(
        make_range_df(spark, 6, step=5), make_range_df(spark, 1, value=3)
    )
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path)), "id", "value")) == [
        (0, 3),
        (1, 2),
        (3, 0),
        (4, 0),
    ]
    assert (keyed_table.recover(), list_data_files(tmp_path / "_changes")) == (3, {})


def test_backfill_overwrites_only_selected_years(spark, tmp_path):
    yearly.store_by_year(
        make_raw_df(spark, *(make_fact(yearnum=year) for year in (2018, 2019, 2020))),
        str(tmp_path),
    )
    files_before = list_data_files(tmp_path / "yearnum=2018")
    raw_df = make_raw_df(
        spark,
        *(
            make_fact(yearnum=year, foodvalue=2)
            for year in (2018, 2019, 2019, 2021, 2022)
        ),
    )

    first_report = collect_multiset(
        yearly.backfill_years(raw_df, str(tmp_path), [2019, 2020, 2021])
    )
    second_report = collect_multiset(
        yearly.backfill_years(raw_df, str(tmp_path), [2019, 2020, 2021])
    )

    assert set(first_report) == {
        (2018, 1, 1, 1.0),
        (2019, 1, 2, 4.0),
        (2021, 0, 1, 2.0),
    }
    assert set(second_report) == {
        (2018, 1, 1, 1.0),
        (2019, 2, 2, 4.0),
        (2021, 1, 1, 2.0),
    }
    assert list_data_files(tmp_path / "yearnum=2018") == files_before


def test_backfill_rejects_table_not_partitioned_by_year(spark, tmp_path):
    parquet_sink(make_silver_df(spark, make_fact()), str(tmp_path))
    with pytest.raises(ValueError, match="not stored by year"):
        yearly.backfill_years(make_raw_df(spark, make_fact()), str(tmp_path), [2020])


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    yearly.store_by_year(
        make_raw_df(spark, make_fact(1, yearnum=2019), make_fact(2)), str(tmp_path)
    )
    for _ in range(2):
        yearly.append_by_year(make_raw_df(spark, make_fact(3)), str(tmp_path))
    rows_before = collect_multiset(spark.read.parquet(str(tmp_path)))
    files_before = list_data_files(tmp_path / "yearnum=2019")

    assert set(collect_multiset(yearly.compact_years(spark, str(tmp_path)))) == {
        (2019, 1, 1, 1.0),
        (2020, 3, 3, 3.0),
    }
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == rows_before
    assert len(list_data_files(tmp_path / "yearnum=2020")) == 1
    assert list_data_files(tmp_path / "yearnum=2019") == files_before


def test_compaction_merges_schemas_across_files(spark, tmp_path):
    yearly.store_by_year(
        make_raw_df(spark, make_fact(1, yearnum=2019), make_fact(2)), str(tmp_path)
    )
    yearly.append_by_year(
        make_raw_df(spark, make_fact(3)).withColumn("port", lit("Quay")), str(tmp_path)
    )
    yearly.compact_years(spark, str(tmp_path))
    compacted_df = spark.read.parquet(str(tmp_path / "yearnum=2020"))
    assert dict(collect_tuples(compacted_df, "record_id", "port")) == {
        2: None,
        3: "Quay",
    }


def test_sync_discovers_files_in_new_and_existing_partitions(spark, lake):
    table_name = f"{lake.database}.imports"
    catalog.ensure_database(spark, lake.database, lake.database_location)
    yearly.store_by_year(
        make_raw_df(spark, make_fact()).withColumnRenamed("yearnum", "YearNum"),
        lake.silver,
    )
    yearly.declare_by_year(spark, table_name, lake.silver)
    counts_before = yearly.count_visible_rows(spark, table_name)
    files_before = list_data_files(lake.silver)

    yearly.append_by_year(
        make_raw_df(
            spark, make_fact(release_date=date(2022, 1, 1)), make_fact(yearnum=2021)
        ),
        lake.silver,
    )

    assert collect_tuples(spark.table(table_name).select("yearnum").distinct()) == [
        (2020,)
    ]
    for _ in range(2):
        assert set(
            collect_multiset(yearly.sync_by_year(spark, table_name, counts_before))
        ) == {(2020, 1, 2, 2.0), (2021, 0, 1, 1.0)}
    assert files_before.items() <= list_data_files(lake.silver).items()
