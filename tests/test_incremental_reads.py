"""Tests that incremental jobs avoid a full scan on each batch."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from quayside.operators.cleaning import ALL_UNIT_RULES, TONNES, clean
from quayside.operators.joins import around_keys
from quayside.plans import intake, trend_mart, yearly
from quayside.runtime.session import session_settings
from quayside.sources.deliveries import read_delivery_folder
from quayside.streaming import pairing
from quayside.streaming.runner import append_batch
from tests.builders import (
    HEADER,
    make_fact,
    collect_tuples,
    make_raw_df,
    make_revision,
    make_revisions_df,
)


def rows_scanned(df: DataFrame) -> int:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


def test_small_revision_batch_avoids_full_silver_scan(spark, tmp_path, monkeypatch):
    shuffled_facts = (
        make_fact(i * 7919 % 30_000, yearnum=2020 + i % 2) for i in range(30_000)
    )
    with session_settings(spark, {"parquet.page.row.count.limit": "200"}):
        yearly.store_by_year(make_raw_df(spark, *shuffled_facts), f"{tmp_path}/silver")
    silver = spark.read.parquet(f"{tmp_path}/silver")
    scanned_row_counts = []

    def around_keys_spy(df, *args):
        pruned_df = around_keys(df, *args)
        if df is silver:
            scanned_row_counts.append(rows_scanned(pruned_df))
        return pruned_df

    monkeypatch.setattr(trend_mart, "around_keys", around_keys_spy)
    trend_mart.start_trend_mart(silver, f"{tmp_path}/mart")
    deletes = (
        make_revision(record_id, record_id, change_kind="delete")
        for record_id in (5, 14_000, 29_990)
    )
    mart = trend_mart.update_trend_mart(
        silver, make_revisions_df(spark, *deletes), f"{tmp_path}/mart"
    )

    assert sum(row.fact_rows for row in mart.collect()) == 29_997
    assert 0 < sum(scanned_row_counts) <= 1500


def test_rerun_does_not_read_already_ingested_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    source_file = tmp_path / "in" / "a.csv"
    source_file.write_text(f"{HEADER}\nTea,North,Million $,Drinks,2020,1.5\n")
    deliveries = read_delivery_folder(spark, f"{tmp_path}/in")
    output_paths = (f"{tmp_path}/bronze", f"{tmp_path}/ledger")
    ledger = collect_tuples(intake.load_new_files(deliveries, *output_paths))
    # Under this limit, any attempt to read the file's bytes would fail.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        assert (
            collect_tuples(intake.load_new_files(deliveries, *output_paths)) == ledger
        )


def test_pairing_joins_prune_one_side_to_current_batch(spark, tmp_path, capsys):
    facts_df = clean(
        make_raw_df(spark, make_fact(1), make_fact(2, uom=TONNES)), ALL_UNIT_RULES
    )
    for batch_no in range(3):
        append_batch(facts_df, str(tmp_path), batch_no)
    pairs = pairing.find_pairs_completed_in_batch(
        spark.read.parquet(str(tmp_path)), 2, timedelta(days=14)
    )
    pairs.explain("formatted")
    scans = re.findall(
        r"PartitionFilters: .*batch_no#\d+ (\S+) 2.*\nPushedFilters: (.*)",
        capsys.readouterr().out,
    )
    assert [comparison for comparison, _ in scans] == ["=", "<=", "<", "="]
    assert all(
        "GreaterThanOrEqual(reported_at" in pushed_filters
        for _, pushed_filters in scans[1:3]
    )
    assert pairs.count() == 3 * 3 - 2 * 2


@pytest.mark.parametrize(("copies", "salted"), [(3, False), (150_000, True)])
def test_pairing_join_is_salted_only_for_skewed_keys(spark, capsys, copies, salted):
    facts_df = clean(
        make_raw_df(spark, make_fact(1), make_fact(2, uom=TONNES)), ALL_UNIT_RULES
    )
    duplicated_df = facts_df.selectExpr(
        "*",
        f"explode(array_repeat(record_id, if(record_id = 1, {copies}, 1))) AS batch_no",
    )
    pairs = pairing.find_pairs_completed_in_batch(duplicated_df, 2, timedelta(days=14))
    pairs.explain()
    assert ("_salt" in capsys.readouterr().out) == salted
    assert pairs.count() == copies
