"""Test streaming jobs over multiple micro-batches, restarting after each and replaying the last."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside import schemas
from quayside.operators.cleaning import ALL_UNIT_RULES, LITERS, TONNES, clean
from quayside.runtime.session import session_settings
from quayside.sources import partitioned
from quayside.streaming import corrections, pairing, totals
from quayside.streaming.runner import StreamRun, await_all, read_table_stream
from tests.builders import (
    MONDAY,
    make_arrow_table,
    collect_multiset,
    make_fact,
    collect_tuples,
    make_raw_df,
    make_revision,
)
from tests.failures import stopped_at


class StreamHarness:
    """Run streaming jobs with a dedicated landing directory, output path and checkpoint."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.landing = root / "landing"
        self.output = str(root / "output")
        self.run = StreamRun(str(root / "checkpoint"))
        self.landing.mkdir()

    def deliver(self, rows, schema):
        pq.write_table(
            make_arrow_table(rows, schema),
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet",
        )

    def start(self, job, schema, *extra_paths):
        queries = job(
            read_table_stream(self.spark, str(self.landing), schema),
            self.output,
            *extra_paths,
            self.run,
        )
        await_all(queries if isinstance(queries, list) else [queries])

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.run.checkpoint).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def feed(self, job, schema, batches, *extra_paths):
        for rows in batches:
            self.deliver(rows, schema)
            self.start(job, schema, *extra_paths)
        self.forget_last_commit()
        self.start(job, schema, *extra_paths)

    def stored(self):
        return self.spark.read.parquet(self.output)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def timestamp_after(days: float, microseconds: int = 0):
    return MONDAY + timedelta(days=days, microseconds=microseconds)


def test_country_totals_are_rounded_once_and_not_double_counted(spark, rig):
    low_value_fact = make_fact(foodvalue=0.004)
    rig.feed(
        totals.stream_country_documents,
        schemas.FACTS,
        [
            [low_value_fact, make_fact(country=" ")],
            [low_value_fact, make_fact(country="B")],
        ],
    )
    assert collect_multiset(
        totals.open_country_collection(spark, rig.output).read()
    ) == Counter([("NORTH", 0.01), ("", 1.0), ("B", 1.0)])


def test_late_rows_are_counted_separately_and_written_to_side_output(
    spark, rig, tmp_path
):
    on_time_fact = make_fact(
        1, reported_at=timestamp_after(6.9), release_date=timestamp_after(126).date()
    )
    late_fact = make_fact(2, foodvalue=5, release_date=timestamp_after(121).date())
    late_output_path = str(tmp_path / "late")
    rig.feed(
        totals.stream_weekly_intake,
        schemas.FACTS,
        [[on_time_fact, late_fact], [late_fact, make_fact(reported_at=None)]],
        late_output_path,
    )
    assert collect_multiset(rig.stored()) == Counter(
        [(MONDAY.date(), 1, 2, 1.0, 10.0), (None, 1, 0, 1.0, 0.0)]
    )
    assert collect_multiset(spark.read.parquet(late_output_path), "record_id") == {
        (2,): 2
    }


def test_only_newer_revisions_overwrite_or_restore_records(spark, rig):
    first_batch = [
        make_revision(1, 1, day=5),
        make_revision(2, 2, 5, "delete"),
        make_revision(3, 3, 5, "delete"),
        make_revision(4, 4, day=5),
    ]
    second_batch = [
        make_revision(5, 1, day=4),
        make_revision(6, 2, day=4),
        make_revision(7, 3, day=5),
        make_revision(8, 4, 6, "delete"),
    ]
    rig.feed(
        corrections.stream_apply_revisions,
        schemas.REVISIONS,
        [first_batch, second_batch],
    )
    current_df = corrections.open_current_figures(spark, rig.output).read()
    assert sorted(collect_tuples(current_df, "record_id", "revision_id")) == [
        (1, 1),
        (3, 7),
    ]


def test_late_revision_merges_two_bursts(spark, rig):
    first_batch = [
        make_revision(1, 1, day=0),
        make_revision(2, 1, day=14),
        make_revision(3, 1, day=21.001),
        make_revision(4, 2, day=1),
    ]
    rig.deliver(first_batch, schemas.REVISIONS)
    with stopped_at(partitioned, "write_record", after=True):
        rig.start(corrections.stream_revision_bursts, schemas.REVISIONS)
    rig.feed(
        corrections.stream_revision_bursts,
        schemas.REVISIONS,
        [[make_revision(5, 1, 7, "delete"), *first_batch]],
    )
    assert sorted(
        collect_tuples(corrections.open_revision_bursts(spark, rig.output).read())
    ) == [
        (1, timestamp_after(0), timestamp_after(14), 3),
        (1, timestamp_after(21.001), timestamp_after(21.001), 1),
        (2, timestamp_after(1), timestamp_after(1), 1),
    ]


def test_pairing_matches_records_within_and_across_batches(rig):
    first_batch = [
        make_fact(1),
        make_fact(10, uom=TONNES, reported_at=timestamp_after(-14)),
        make_fact(11, uom=TONNES, reported_at=timestamp_after(14, 1)),
    ]
    second_batch = [
        make_fact(1),
        make_fact(12, uom=LITERS, reported_at=timestamp_after(14)),
        make_fact(13, uom=TONNES, yearnum=2019),
    ]
    unmatched_rows = [
        make_fact(2, commodity=None),
        make_fact(14, uom=TONNES, commodity=None),
        make_fact(15, uom=TONNES, reported_at=None),
    ]
    rig.feed(
        pairing.stream_pair_value_quantity,
        schemas.FACTS,
        [first_batch, second_batch + unmatched_rows],
    )
    assert collect_multiset(rig.stored(), "value_record_id", "quantity_record_id") == {
        (1, 10): 2,
        (1, 12): 2,
    }


def test_pairing_stores_each_record_once(rig):
    rig.deliver([make_fact(1), make_fact(2, uom=TONNES)], schemas.FACTS)
    rig.start(pairing.stream_pair_value_quantity, schemas.FACTS)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(rig.run.checkpoint).rglob("part-*.parquet")
        )
        == 2
    )
    assert collect_tuples(rig.stored(), "value_record_id", "quantity_record_id") == [
        (1, 2)
    ]


def rows_shuffled(plan) -> int:
    records_written = (
        plan.longMetric("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size())
    )


def test_pairing_finds_all_pairs_across_time_buckets_with_low_shuffle_overhead(spark):
    days = range(700)
    rows = [
        make_fact(day, reported_at=timestamp_after(day), **overrides)
        for day in days
        for overrides in ({}, {"uom": TONNES})
    ]
    facts_df = clean(make_raw_df(spark, *rows), ALL_UNIT_RULES).selectExpr(
        "*", "0 AS batch_no"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        pairs_df = pairing.find_pairs_completed_in_batch(
            facts_df, 0, timedelta(days=14)
        )
        actual = Counter(
            (row.value_record_id, row.quantity_record_id) for row in pairs_df.collect()
        )
    assert actual == Counter(
        (value_day, quantity_day)
        for value_day in days
        for quantity_day in days
        if abs(value_day - quantity_day) <= 14
    )
    assert (
        len(rows)
        <= rows_shuffled(pairs_df._jdf.queryExecution().executedPlan())
        <= 1.1 * len(rows)
    )
