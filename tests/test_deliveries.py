"""Test ingestion of delivered CSV files. All contents, including invalid bytes, are synthetic."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, transform

from quayside.functions.csv_text import decode_file, split_fields, unquote
from quayside.plans import intake
from quayside.sources.deliveries import (
    validate_lines,
    read_delivery_folder,
    scan_deliveries,
)
from tests.builders import (
    HEADER,
    collect_multiset,
    make_deliveries_df,
    make_delivery,
    make_df,
    collect_tuples,
)
from tests.failures import stopped_at

VALID_LINE = "Tea,North,Million $,Drinks,2020,1.5"


def test_invalid_bytes_are_replaced_as_unicode_recommends(spark):
    rng = random.Random(2)
    alphabet = b"a\x80\x90\xa0\xbb\xbf\xc0\xc3\xe0\xe2\xed\xef\xf0\xf4\xff"
    contents = [bytes(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(3000)]
    contents += [b"\xef\xbb\xbf" + content for content in contents[:200]]
    binary_df = make_df(spark, [(content,) for content in contents], "content binary")
    decoded_df = binary_df.select(
        *(
            decode_file(col("content"), lit(encoding))
            for encoding in ("utf-8", "iso-8859-1")
        )
    )
    assert collect_tuples(decoded_df) == [
        (
            content.decode("utf-8", "replace").removeprefix("\ufeff"),
            content.decode("iso-8859-1"),
        )
        for content in contents
    ]


def test_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a," \\', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(1000)
    ]
    records += [["x"] * 50_000, ['"' * 100_000, "y" * 1_000_000]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = make_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert collect_tuples(
        lines_df.select(transform(split_fields(col("line")), unquote))
    ) == [(row,) for row in records]


def test_line_numbers_continue_across_blocks(spark):
    body = [
        VALID_LINE,
        "",
        "short",
        HEADER,
        VALID_LINE,
        '"open',
        VALID_LINE + ",",
        VALID_LINE,
    ]
    lines_df = validate_lines(
        make_deliveries_df(spark, make_delivery(1, "\r\n".join([HEADER, *body]))),
        lines_per_block=3,
    )
    assert dict(collect_tuples(lines_df, "line_no", "reason")) == {
        2: None,
        4: "too_few_fields",
        5: "repeated_header",
        6: None,
        7: "bad_quoting",
        8: "too_many_fields",
        9: None,
    }


def test_delivery_folder_uses_given_encoding_and_preserves_leading_zeros(
    spark, tmp_path
):
    (tmp_path / "office 1").mkdir()
    (tmp_path / "office 1" / "a.csv").write_bytes(
        "TariffCode, COUNTRY\n007,S\xe3o\n".encode("iso-8859-1")
    )
    scanned_df = scan_deliveries(
        read_delivery_folder(spark, str(tmp_path), "iso-8859-1")
    )
    assert collect_tuples(scanned_df, "tariffcode", "country", "yearnum") == [
        ("007", "S\xe3o", None)
    ]


def test_every_line_is_ingested_or_quarantined(spark, tmp_path):
    deliveries_df = make_deliveries_df(
        spark, make_delivery(1, f"{HEADER}\n{VALID_LINE}\nend of report\n{VALID_LINE}")
    )
    quarantined_df = intake.quarantine_csv_lines(
        deliveries_df, str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    )
    assert collect_tuples(quarantined_df) == [(1, 3, "too_few_fields", "end of report")]
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == 2


def test_retrying_interrupted_load_does_not_duplicate_rows(spark, tmp_path):
    paths = str(tmp_path / "bronze"), str(tmp_path / "ledger")
    one_row_csv = f"{HEADER}\n{VALID_LINE}\n"
    two_row_csv = f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\n"
    files = [
        make_delivery(5, one_row_csv, day=3),
        make_delivery(1, one_row_csv),
        make_delivery(2, two_row_csv, day=2),
        make_delivery(3, two_row_csv),
        make_delivery(4, ""),
    ]
    intake.load_new_files(make_deliveries_df(spark, files[0]), *paths)

    with stopped_at(intake, "write_record"):
        intake.load_new_files(make_deliveries_df(spark, *files), *paths)
    assert intake.read_ledger(spark, paths[1]).count() == 1

    for _ in range(2):
        assert sorted(
            collect_tuples(
                intake.load_new_files(make_deliveries_df(spark, *files), *paths)
            )
        ) == [
            (1, 2, "duplicate", 5, 0),
            (2, 2, "duplicate", 3, 0),
            (3, 2, "loaded", None, 2),
            (4, 2, "loaded", None, 0),
            (5, 1, "loaded", None, 1),
        ]
        assert collect_multiset(spark.read.parquet(paths[0]), "file_id") == Counter(
            {(3,): 2, (5,): 1}
        )


@pytest.mark.parametrize("step", [1, -1])
def test_schema_evolution_adds_columns_only_from_files_with_valid_rows(
    spark, tmp_path, step
):
    files = [
        make_delivery(
            1, "Country,UOM,YearNum,FoodValue,Port\nA,Million $,2020,1,007\n"
        ),
        make_delivery(2, "names,FoodValue,YearNum,UOM,Country\nx,2,2021,Million $,B\n"),
        make_delivery(3, f"{HEADER},Unused\nTea,World,Million $,Drinks,2020,1,x\n"),
    ]
    silver_df = intake.evolve_silver_schema(
        make_deliveries_df(spark, *files[::step]), str(tmp_path)
    )
    assert silver_df.columns == [
        "country",
        "uom",
        "yearnum",
        "foodvalue",
        "names",
        "port",
    ]
    assert set(collect_multiset(silver_df, "country", "names", "port")) == {
        ("A", None, "007"),
        ("B", "x", None),
    }
