"""Tests for CSV, Parquet and JSON I/O and scratch storage."""

import csv
import json
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from quayside.runtime.filesystem import (
    exists,
    read_json_metadata,
    require_disjoint_paths,
    write_record,
)
from quayside.runtime.scratch import materialise, new_scratch_path, scratch_scope
from quayside.runtime.session import session_settings
from quayside.sources.csv_files import (
    csv_scan,
    csv_sink,
    read_csv_as_text,
    read_numbered_records,
    single_csv_sink,
    read_stored_csv_as_text,
)
from quayside.sources.documents import document_sink, to_json_documents, read_documents
from quayside.sources.parquet import parquet_sink
from tests.builders import collect_multiset, list_data_files, make_df, collect_tuples


def random_texts(count: int) -> list[tuple]:
    """Generate random string pairs from characters that often break serialization, plus one very long row."""
    rng = random.Random(1)
    tokens = [*'",\\\n\r\t #a;\x00\xa0\xe9 \U0001f34e', '""', "\r\n", "null", "NaN"]

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(tokens, k=length)) for length in range(7))]
        )

    return [(random_text(), random_text()) for _ in range(count)] + [
        ("long", "x" * 2_000_000)
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rows = random_texts(5000)
    assert csv_sink(make_df(spark, rows, "a string, b string"), str(tmp_path)) == len(
        rows
    )
    assert (
        collect_multiset(read_csv_as_text(spark, str(tmp_path)))
        == collect_multiset(read_stored_csv_as_text(spark, str(tmp_path)))
        == Counter(rows)
    )


def test_strip_removes_only_surrounding_spaces_and_control_characters(spark, tmp_path):
    rows = random_texts(5000)
    strip_chars = "".join(map(chr, range(0x21)))
    csv_sink(make_df(spark, rows, "a string, b string"), str(tmp_path), strip=True)
    expected = Counter(
        tuple((text or "").strip(strip_chars) or None for text in row) for row in rows
    )
    assert collect_multiset(read_stored_csv_as_text(spark, str(tmp_path))) == expected


def with_max_partition_bytes(spark, max_bytes: int):
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)}
    )


@pytest.mark.parametrize(
    ("encoding", "ending"), [("utf-8", "\n"), ("iso-8859-1", "\r\n")]
)
def test_csv_records_are_preserved_across_input_splits(
    spark, tmp_path, encoding, ending
):
    def to_encodable(text):
        return (text or "-").encode(encoding, "replace").decode(encoding)

    rows = [tuple(map(to_encodable, row)) for row in random_texts(3000)]
    rows = [
        *rows[:2000],
        ("spans several blocks", "looks like,a record\n\n" * 900),
        *rows[2000:-1],
    ]
    for name in ("one.csv", "two.csv"):
        with open(tmp_path / name, "w", encoding=encoding, newline="") as file:
            csv.writer(file, lineterminator=ending).writerows(
                [(), ("two\nlines", "b"), *rows]
            )

    with with_max_partition_bytes(spark, 8000):
        df = read_csv_as_text(spark, str(tmp_path), encoding)

    assert df.columns == ["two\nlines", "b"]
    assert collect_multiset(df) == Counter(rows + rows)


def test_csv_stays_splittable_after_early_quoted_newline_or_literal_quote(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        'a,b\n"two\nlines",1\n12" pizza,2\n' + "plain,3\n" * 12_000
    )
    with with_max_partition_bytes(spark, 8000):
        df = read_csv_as_text(spark, str(tmp_path))
        assert max(collect_multiset(df.select(spark_partition_id())).values()) <= 1001
    assert collect_multiset(df) == {
        ("two\nlines", "1"): 1,
        ('12" pizza', "2"): 1,
        ("plain", "3"): 12_000,
    }


def test_csv_read_avoids_join_and_keeps_records_matching_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('unit price,b\n"two\nlines",1\nunit price,b\nx,2\n')
    (tmp_path / "2.csv").write_text('"Unit Price","B"\r\ny,3\r\n')
    df = read_csv_as_text(spark, str(tmp_path))
    assert collect_multiset(df) == Counter(
        [("two\nlines", "1"), ("unit price", "b"), ("x", "2"), ("y", "3")]
    )
    assert "Join" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("block", [4000, 2**27])
@pytest.mark.parametrize(
    "line", ['x,"open', '"open,1\nx,"two\nlines"', "x,1,234.5", "short"]
)
def test_rejects_malformed_record_regardless_of_split_size(
    spark, tmp_path, line, block
):
    (tmp_path / "made-up.csv").write_text(
        "a,b\n" + "x,1\n" * 1500 + line + "\nx,1" * 1500
    )
    with with_max_partition_bytes(spark, block), pytest.raises(
        ValueError, match="made-up.csv has a record"
    ):
        read_csv_as_text(spark, str(tmp_path))


def test_discovers_partition_columns(spark, tmp_path):
    for office in ("north", "south"):
        (tmp_path / f"office={office}").mkdir()
        (tmp_path / f"office={office}" / "in.csv").write_text('line\n1\n"2\n"\n')
    actual = collect_multiset(read_csv_as_text(spark, str(tmp_path)), "line", "office")
    assert actual == Counter(
        (line, office) for line in ("1", "2\n") for office in ("north", "south")
    )


def test_document_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rows = random_texts(2000)
    df = make_df(spark, rows, "a string, b string")
    assert document_sink(df, str(tmp_path)) == len(rows)
    assert collect_multiset(
        read_documents(spark, str(tmp_path), df.schema), "a", "b"
    ) == Counter(rows)


def test_documents_omit_nulls_but_keep_empty_strings(spark):
    documents = to_json_documents(
        make_df(spark, [("", None, 1.5)], "a string, b string, c double")
    )
    assert json.loads(documents.first().document) == {"a": "", "c": 1.5}


def test_csv_scan_uses_inferred_or_explicit_schema(spark, tmp_path):
    source = tmp_path / "in.csv"
    source.write_text(
        'code,amount,odd,day,time\n007,1.5,"12,5",2021-03-14,2021-03-14T02:30:00.000001\n'
    )
    temporal_values = (date(2021, 3, 14), datetime(2021, 3, 14, 2, 30, 0, 1))
    assert collect_tuples(csv_scan(spark, str(source))) == [
        (7, 1.5, "12,5", *temporal_values)
    ]
    assert collect_tuples(
        csv_scan(spark, str(source), StructType.fromDDL("AMOUNT double")),
        "code",
        "amount",
    ) == [("007", 1.5)]


def test_schema_inference_scans_all_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "a,b,c,d\n" + "1,1,,1\n" * 1000 + "12F,1.5,2021-03-14T02:30:00Z, 2 \n"
    )
    assert [dtype for _, dtype in csv_scan(spark, str(tmp_path)).dtypes] == [
        "string",
        "double",
        "timestamp",
        "bigint",
    ]


@pytest.mark.parametrize(
    ("written_as", "read_as"), [("iso-8859-1", "iso-8859-1"), ("utf-8-sig", "utf-8")]
)
def test_reads_latin1_and_utf8_with_bom(spark, tmp_path, written_as, read_as):
    source = tmp_path / "in.csv"
    source.write_bytes('name,note\r\nS\xe3o,""\r\n'.encode(written_as))
    df = read_csv_as_text(spark, str(source), read_as)
    assert collect_tuples(df, "name", "note") == [("S\xe3o", "")]


@pytest.mark.parametrize("third", ["c", "HS2", "", "a"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, third):
    (tmp_path / "1.csv").write_text(f"a,b,{third}\n1,2,3\n")
    (tmp_path / "2.csv").write_text(f"b,a,{third}\n2,1,3\n")
    with pytest.raises(ValueError, match="1.csv and .*2.csv disagree"):
        read_csv_as_text(spark, str(tmp_path))


def test_unnamed_and_duplicate_columns_get_indexed_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",a,a\n1,2,3\n")
    assert read_csv_as_text(spark, str(tmp_path)).first().asDict() == {
        "_c0": "1",
        "a1": "2",
        "a2": "3",
    }


def test_single_file_is_sorted_and_has_one_header(spark, tmp_path):
    df = make_df(
        spark, [(3, 'a "b", c'), (1, None), (2, " x ")], "n int, text string"
    ).repartition(3)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        single_csv_sink(df, str(tmp_path), ["n"])
    (part_file,) = list_data_files(tmp_path)
    records = list(csv.reader(part_file.read_text().splitlines()))
    assert records == [["n", "text"], ["1", ""], ["2", " x "], ["3", 'a "b", c']]
    assert collect_tuples(
        read_numbered_records(spark, str(tmp_path), df.schema), "line_no", "n"
    ) == [(1, 1), (2, 2), (3, 3)]


def test_parquet_sink_overwrites_with_snappy_compression(spark, tmp_path):
    parquet_sink(spark.range(9), str(tmp_path))
    assert parquet_sink(spark.range(0, 2, 1, 1), str(tmp_path)).count() == 2
    (part_file,) = list_data_files(tmp_path)
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_write_record_fully_overwrites_json_metadata(spark, tmp_path):
    path = str(tmp_path / "new folder" / "record.json")
    assert read_json_metadata(spark, path) is None
    for record in ({"text": "\xe9" * 100}, [1]):
        write_record(spark, path, record)
        assert read_json_metadata(spark, path) == record


@pytest.mark.parametrize(
    "target",
    ["/lake/raw", "file:///lake/raw/", "/lake", "/lake/raw/out", "/lake/x/../raw"],
)
def test_rejects_overlapping_paths(spark, target):
    require_disjoint_paths(spark, "/lake/raw", "/lake/raw2")
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, "/lake/raw", target)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialise(spark.range(1), "outer")
    with scratch_scope(spark):
        inner_df = materialise(spark.range(1), "inner")
    assert exists(spark, outer_df.inputFiles()[0])
    assert not exists(spark, str(Path(inner_df.inputFiles()[0]).parent))


def test_scratch_path_requires_checkpoint_dir_on_cluster(tmp_path):
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    checkpoint_dir = tmp_path.as_uri()
    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": f"{checkpoint_dir}/"}), "x"
    ).startswith(f"{checkpoint_dir}/quayside-x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
