"""Test running jobs through the CLI."""

import random

import pyarrow.parquet as pq
import pytest

from quayside import schemas
from quayside.cli.commands import COMMANDS
from quayside.cli.main import build_parser, main
from quayside.plans.refresh import RefreshFailed
from tests.builders import (
    HEADER,
    make_arrow_table,
    collect_multiset,
    make_fact,
    collect_tuples,
    make_raw_df,
    make_revision,
    make_revisions_df,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        f"{HEADER},Code",
        "Tea,North,Million $,Drinks,2020,2.5,007",
        'Tea,South,"1,000 mt",,2020,9,1',
    ]
    (landing_dir / "a.csv").write_text("\n".join(lines))
    return str(landing_dir)


def test_every_command_supports_help(capsys):
    parser = build_parser()
    for args in [[], *([job.__name__.replace("_", "-")] for job in COMMANDS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "Land a headered CSV file" in capsys.readouterr().out


def test_refresh_then_report(spark, lake, landing, tmp_path, capsys):
    silver_path = str(tmp_path / "elsewhere")
    growth_path = str(tmp_path / "growth")
    (tmp_path / "settings").write_text(
        f"--lake={tmp_path}/lake\n--silver={silver_path}\n--database={lake.database}\n"
    )
    lake_args = [f"@{tmp_path}/settings"]
    main(["refresh-lake", "--source", landing, "--schema", "Code string", *lake_args])
    main(["supplier-report", "--database", lake.database, "--k", "1"])
    main(
        [
            "query-lake",
            "--sql",
            "SELECT Code FROM imports WHERE Country = :c",
            "--parameters",
            "c=NORTH",
            *lake_args,
        ]
    )
    main(["country-yearly-growth", "--silver", silver_path, "--output", growth_path])

    stdout = capsys.readouterr().out
    assert "|NORTH      |2.50" in stdout
    assert "|007 |" in stdout
    assert "ingest_bronze: 2 rows" in stdout
    assert collect_tuples(spark.read.parquet(growth_path), "country", "year_rank") == [
        ("NORTH", 1)
    ]


def test_applies_cleaning_rules_to_csv_input(spark, landing, tmp_path):
    main(
        [
            "store-by-year",
            "--raw",
            landing,
            "--raw-format",
            "csv",
            "--units",
            "1,000 mt",
            "--path",
            f"{tmp_path}/out",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "country", "yearnum"
    ) == [("SOUTH", 2020)]


def test_stream_processes_available_data_then_stops(spark, landing, tmp_path):
    path_args = [
        "--bronze",
        f"{tmp_path}/bronze",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "stream-csv-to-bronze",
            "--deliveries",
            landing,
            "--deliveries-format",
            "csv",
            *path_args,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 2


def test_stream_accepts_custom_csv_schema(spark, landing, tmp_path):
    schema = ", ".join(f"{name} string" for name in [*HEADER.split(","), "Code"])
    path_args = [
        "--silver",
        f"{tmp_path}/silver",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "stream-silver",
            "--raw",
            landing,
            "--raw-format",
            "csv",
            "--raw-schema",
            schema,
            *path_args,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/silver"), "Country", "Code"
    ) == [("NORTH", "007")]


def test_backlog_is_split_into_micro_batches_that_fit_state_partitions(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_id in (1, 2):
        # Pad each file to 3 MB with a random footnote that does not compress.
        rows = [
            make_fact(0),
            make_fact(
                file_id, footnote=random.Random(file_id).randbytes(1_500_000).hex()
            ),
        ]
        pq.write_table(
            make_arrow_table(rows, schemas.FACTS),
            tmp_path / "in" / f"{file_id}.parquet",
        )
    path_args = [
        "--raw",
        f"{tmp_path}/in",
        "--path",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(["stream-drop-resent", *path_args, "--state-partitions", "1"])
    deduplicated_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_multiset(deduplicated_df, "batch_no") == {(0,): 2, (1,): 1}
    assert collect_multiset(deduplicated_df, "record_id") == {(0,): 1, (1,): 1, (2,): 1}


def test_rejects_output_path_overlapping_input(spark, landing):
    with pytest.raises(ValueError, match="overlaps"):
        main(
            [
                "store-by-year",
                "--raw",
                landing,
                "--raw-format",
                "csv",
                "--path",
                landing,
            ]
        )


def test_exports_recorded_revisions_but_rejects_overwriting_source_table(
    spark, tmp_path
):
    table_args = ["--path", f"{tmp_path}/silver"]
    make_raw_df(spark, make_fact(1), make_fact(2)).write.parquet(f"{tmp_path}/raw")
    make_revisions_df(spark, make_revision(1, 2, foodvalue=5)).write.parquet(
        f"{tmp_path}/revisions"
    )
    main(["store-by-year", "--raw", f"{tmp_path}/raw", *table_args])
    main(["record-revisions", "--revisions", f"{tmp_path}/revisions", *table_args])
    with pytest.raises(ValueError, match="overlaps"):
        main(["corrected-silver", *table_args, "--output", f"{tmp_path}/silver"])
    main(["corrected-silver", *table_args, "--output", f"{tmp_path}/current"])
    assert sorted(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/current"), "record_id", "foodvalue"
        )
    ) == [(1, 1.0), (2, 5.0)]


def test_job_failure_propagates(spark, tmp_path):
    with pytest.raises(RefreshFailed):
        main(
            [
                "refresh-lake",
                "--source",
                f"{tmp_path}/missing.csv",
                "--lake",
                f"{tmp_path}/lake",
            ]
        )
