"""Test that the cube computes exact distinct commodity counts without replicating commodities per grouping set."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from quayside.analytics.dashboards import imports_cube
from tests.builders import collect_multiset, make_df

DIMENSIONS = ("yearnum", "country", "category")


def test_cube_matches_builtin_cube_with_nulls_and_duplicates(spark):
    rng = random.Random(1)
    values = (
        [None, *"abcdefghijklmnopqrst"],
        [None, 2020, 2021],
        [None, "N", "S"],
        [None, "x", "y"],
        [0.25, 1.0],
    )
    rows = [tuple(map(rng.choice, values)) for _ in range(90)]
    schema = "commodity string, yearnum int, country string, category string, foodvalue double"
    silver_df = make_df(spark, rows + rows[:20], schema)
    expected_df = silver_df.cube(*DIMENSIONS).agg(
        grouping_id().alias("rolled_up"),
        count("*"),
        count_distinct("commodity"),
        F.sum("foodvalue"),
    )
    assert collect_multiset(imports_cube(silver_df)) == collect_multiset(
        expected_df, "rolled_up", *expected_df.drop("rolled_up").columns
    )


def test_shuffle_partitions_scale_with_input_without_replicating_commodities(
    spark, capsys
):
    shuffle_partitions = []
    for input_partitions in (2, 20):
        dimension_exprs = (f"id % 3 AS {name}" for name in DIMENSIONS)
        silver_df = spark.range(0, 100, 1, input_partitions).selectExpr(
            "id % 7 AS commodity", *dimension_exprs, "id AS foodvalue"
        )
        imports_cube(silver_df).explain()
        plan = capsys.readouterr().out
        assert not re.search(r"keys=\[commodity[^\]]*rolled_up", plan)
        shuffle_partitions += map(
            int, re.findall(r"hashpartitioning\(commodity#\w+, (\d+)\)", plan)
        )
    assert shuffle_partitions == [8, 80]
