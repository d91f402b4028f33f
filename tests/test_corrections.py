"""Test that revisions propagate to silver, the trend mart and the published documents."""

import math
from collections import Counter
from datetime import date

import pytest

from quayside.analytics.dashboards import category_totals_by_release
from quayside.plans import corrections, document_sync, trend_mart, yearly
from quayside.sources import partitioned
from tests.builders import (
    collect_multiset,
    make_fact,
    list_data_files,
    collect_tuples,
    make_raw_df,
    make_revision,
    make_revisions_df,
    make_silver_df,
)
from tests.failures import stopped_at

FACTS = [
    make_fact(1),
    make_fact(1),
    make_fact(2, foodvalue="inf"),
    make_fact(3, yearnum=2018),
    make_fact(4, yearnum=2019),
    make_fact(5),
    make_fact(5),
]
NEWER_REVISIONS = [
    make_revision(10, 1, day=5, yearnum=2021, foodvalue=7),
    make_revision(11, 2, day=5, change_kind="delete"),
    make_revision(12, 4, day=5, foodvalue="withheld"),
    make_revision(13, 9, day=5, category=None, foodvalue=2),
    make_revision(14, 9, day=5, category=None, foodvalue=3),
]
OLDER = [
    make_revision(20, 1, day=1, foodvalue=100),
    make_revision(21, 2, day=1, foodvalue=1e300),
]


@pytest.mark.parametrize(
    "batches",
    [(NEWER_REVISIONS, OLDER), (OLDER, NEWER_REVISIONS)],
    ids=["late", "in order"],
)
def test_merge_result_is_independent_of_batch_order(spark, tmp_path, batches):
    yearly.store_by_year(make_raw_df(spark, *FACTS), str(tmp_path))
    unaffected_files = list_data_files(tmp_path / "yearnum=2018")
    with stopped_at(partitioned, "write_record", call=2):
        corrections.merge_revisions(
            make_revisions_df(spark, *batches[0]), str(tmp_path)
        )
    for batch in batches:
        merged_df = corrections.merge_revisions(
            make_revisions_df(spark, *batch, *batch), str(tmp_path)
        )

    assert collect_multiset(
        merged_df, "record_id", "yearnum", "foodvalue", "revision_id"
    ) == Counter(
        [
            (1, 2021, 7.0, 10),
            (3, 2018, 1.0, None),
            (5, 2020, 1.0, None),
            (5, 2020, 1.0, None),
            (9, 2020, 3.0, 14),
        ]
    )
    assert list_data_files(tmp_path / "yearnum=2018") == unaffected_files


def test_recorded_revisions_apply_on_read_without_rewriting_partitions_until_merge(
    spark, tmp_path
):
    path = str(tmp_path)
    columns = ("record_id", "yearnum", "foodvalue", "revision_id")
    expected = Counter(
        [
            (1, 2021, 7.0, 10),
            (3, 2018, 1.0, None),
            *[(5, 2020, 1.0, None)] * 2,
            (9, 2020, 3.0, 14),
        ]
    )
    yearly.store_by_year(make_raw_df(spark, *FACTS), path)
    original_files = {
        partition: list_data_files(partition)
        for partition in tmp_path.glob("yearnum=*")
    }
    assert corrections.corrected_silver(spark, path).count() == len(FACTS)

    for batch in (NEWER_REVISIONS, OLDER):
        corrections.record_revisions(make_revisions_df(spark, *batch), path)
    assert (
        collect_multiset(corrections.corrected_silver(spark, path), *columns)
        == expected
    )
    assert {
        partition: list_data_files(partition)
        for partition in tmp_path.glob("yearnum=*")
    } == original_files

    corrections.merge_revisions(make_revisions_df(spark), path)
    assert (
        collect_multiset(spark.read.parquet(path, mergeSchema=True), *columns)
        == expected
    )
    assert (
        collect_multiset(corrections.corrected_silver(spark, path), *columns)
        == expected
    )


@pytest.mark.parametrize(
    ("batches", "committed"),
    [((NEWER_REVISIONS, OLDER), False), ((OLDER, NEWER_REVISIONS), True)],
)
def test_trend_mart_matches_full_rebuild_after_failures_and_replays(
    spark, tmp_path, batches, committed
):
    silver_df = make_silver_df(spark, *FACTS)
    path = str(tmp_path)
    assert (2020, "NORTH", "Drinks", 5, math.inf) in collect_tuples(
        trend_mart.start_trend_mart(silver_df, path)
    )
    unaffected_files = list_data_files(tmp_path / "yearnum=2018")
    with stopped_at(partitioned, "write_record", after=committed):
        trend_mart.update_trend_mart(
            silver_df, make_revisions_df(spark, *batches[0]), path
        )
    for batch in batches:
        mart_df = trend_mart.update_trend_mart(
            silver_df, make_revisions_df(spark, *batch), path
        )

    assert set(collect_multiset(mart_df)) == {
        (2018, "NORTH", "Drinks", 1, 1.0),
        (2020, "NORTH", "Drinks", 2, 2.0),
        (2020, "NORTH", None, 1, 3.0),
        (2021, "NORTH", "Drinks", 1, 7.0),
    }
    assert list_data_files(tmp_path / "yearnum=2018") == unaffected_files


def test_backfill_preserves_merged_corrections(spark, tmp_path):
    raw_df = make_raw_df(spark, *FACTS)
    path = str(tmp_path)
    yearly.store_by_year(raw_df, path)
    merged_df = corrections.merge_revisions(
        make_revisions_df(spark, *NEWER_REVISIONS), path
    )
    expected = collect_multiset(merged_df)
    yearly.backfill_years(raw_df, path, [2019, 2020])
    assert (
        collect_multiset(yearly.open_by_year(spark, path).read(), *merged_df.columns)
        == expected
    )


def test_document_sync_is_idempotent(spark, tmp_path):
    paths = str(tmp_path / "collection"), str(tmp_path / "changes")
    before_df = make_silver_df(
        spark, make_fact(), make_fact(commodity=None), make_fact(commodity="")
    )
    after_df = make_silver_df(
        spark,
        make_fact(foodvalue=1.001),
        make_fact(commodity=None, foodvalue="inf"),
        make_fact(country=" "),
    )
    document_sync.publish_supply_totals(before_df, paths[0])

    assert set(
        collect_multiset(document_sync.sync_supply_totals(after_df, *paths))
    ) == {
        (None, "NORTH", "update", 1.0, math.inf),
        ("", "NORTH", "delete", 1.0, None),
        ("Tea", "", "insert", None, 1.0),
    }
    assert collect_tuples(document_sync.sync_supply_totals(after_df, *paths)) == []


def test_corrected_infinity_does_not_affect_later_releases(spark):
    first_release = date(2021, 4, 1)
    second_release = date(2021, 7, 1)
    raw_df = make_raw_df(spark, make_fact(1, foodvalue="inf"), make_fact(2))
    history_df = category_totals_by_release(
        raw_df,
        make_revisions_df(
            spark, make_revision(1, 1, foodvalue=2, release_date=second_release)
        ),
    )
    assert sorted(collect_tuples(history_df, "as_of", "yearlyvalue_millionusd")) == [
        (first_release, math.inf),
        (second_release, 3.0),
    ]
