"""Builders for small test inputs. All names and values are synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.operators.cleaning import MONEY, clean
from quayside.sources.tables import SOURCE_TABLES

HEADER = "Commodity,Country,UOM,Category,YearNum,FoodValue"
MONDAY = datetime(2021, 3, 1)
_DEFAULT_FIGURE = {
    "commodity": "Tea",
    "country": "NORTH",
    "uom": MONEY,
    "category": "Drinks",
    "yearnum": 2020,
    "foodvalue": 1,
}


def _make_figure(**overrides) -> dict:
    row = {**_DEFAULT_FIGURE, "release_date": date(2021, 4, 1), **overrides}
    return {
        **row,
        **{
            name: str(row[name])
            for name in ("yearnum", "foodvalue")
            if row[name] is not None
        },
    }


def make_fact(record_id: int = 1, **overrides) -> dict:
    """Build a raw fact row that passes cleaning unless `overrides` make it invalid."""
    return _make_figure(**{"record_id": record_id, "reported_at": MONDAY, **overrides})


def make_revision(
    revision_id: int,
    record_id: int,
    day: float = 0,
    change_kind: str = "upsert",
    **overrides,
) -> dict:
    """Build a revision row timestamped `day` days after `MONDAY`."""
    revised_at = MONDAY + timedelta(days=day)
    return _make_figure(
        revision_id=revision_id,
        record_id=record_id,
        change_kind=change_kind,
        revised_at=revised_at,
        **overrides,
    )


def make_delivery(
    file_id: int, content: str | bytes, charset: str | None = None, day: int = 0
) -> dict:
    """Build a delivery row for a file received `day` days after `MONDAY`."""
    return {
        "file_id": file_id,
        "file_name": "office/figures.csv",
        "charset_name": charset,
        "received_at": MONDAY + timedelta(days=day),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.FACTS)


def make_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean(make_raw_df(spark, *rows))


def make_revisions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.REVISIONS)


def make_deliveries_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.DELIVERIES)


def write_tables(tables_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving result order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(collect_tuples(df, *columns))


def list_data_files(directory: str | Path, pattern: str = "part-*") -> dict[Path, int]:
    """Recursively list the data files in a directory with their modification times."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}
