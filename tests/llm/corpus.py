"""Builders for small test corpora. All prose is generated from random syllables."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.tables import CORPUS_TABLES
from tests.builders import make_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ka lo mi ne su ta ri vo pe du ga fi zé ßo bu he".split()
_COMMON = "the of and to in a is that it for".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, about a third of them stop words to mimic natural text."""
    return [
        (
            rng.choice(_COMMON)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_sentence(rng: random.Random, n_words: int | None = None) -> str:
    """Generate a capitalised sentence ending in a full stop."""
    return " ".join(random_words(rng, n_words or rng.randint(5, 16))).capitalize() + "."


def random_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate a single line of random sentences."""
    return " ".join(random_sentence(rng) for _ in range(n_sentences))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with the rows spread across multiple partitions."""
    return make_df(spark, rows, schema).repartition(3)


def read_corpus_rows(tables_dir: str, name: str) -> list[dict]:
    """Read all rows of a corpus table as dicts."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_corpus(tables_dir, tables: dict[str, list[tuple]]) -> str:
    """Write every corpus table as Parquet and return the directory. Omitted tables are written empty."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for name, ddl in CORPUS_TABLES.items():
        schema = pa.schema(
            [
                (column, arrow_types[sql_type])
                for column, sql_type in map(str.split, ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
