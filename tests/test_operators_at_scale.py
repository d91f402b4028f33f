"""Test the scalable group and graph operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from quayside.operators import graphs, matrix_blocks
from quayside.operators.joins import spread_join
from quayside.operators.quantiles import exact_percentiles
from quayside.operators.running import running_sums, with_lag_and_lead
from quayside.operators.similarity import (
    gram_matrix,
    nearest_neighbours,
    build_sparse_vectors,
)
from quayside.operators.spelling import fuzzy_match_names
from quayside.runtime import scratch
from quayside.runtime.session import session_settings
from tests.builders import collect_multiset, make_df, collect_tuples

LINKS_SCHEMA = "node long, target long"


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def groups(spark, chance):
    """Yield sorted values per key, including one hot key, with AQE partition coalescing disabled."""
    values = defaultdict(list)
    for value in range(600):
        values[
            chance.choice(["hot", "hot", None, f"key {chance.randrange(40)}"])
        ].append(value)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield values


def make_key_value_df(spark, groups):
    return make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value long",
    )


def test_running_sums_span_partitions(spark, groups):
    sums_df = running_sums(
        make_key_value_df(spark, groups),
        ["key"],
        [desc("value")],
        {"sum": col("value")},
    )
    assert collect_multiset(sums_df, "key", "value", "sum", "sum_total") == Counter(
        (key, value, running_sum, sum(values))
        for key, values in groups.items()
        for value, running_sum in zip(values[::-1], accumulate(values[::-1]))
    )


def test_lag_and_lead_span_partitions(spark, groups):
    result_df = with_lag_and_lead(make_key_value_df(spark, groups), ["key"], ["value"])
    assert collect_multiset(
        result_df, "key", "position", "previous.value", "value", "next.value"
    ) == Counter(
        (key, position, *window_values)
        for key, values in groups.items()
        for position, window_values in enumerate(
            zip([None, *values], values, [*values[1:], None]), 1
        )
    )


def test_percentiles_are_exact_across_partitions(spark, groups):
    groups_with_ties = {
        key: [value * value % 97 for value in values] for key, values in groups.items()
    }
    fractions = {"lowest": 0.0, "middle": 0.5, "high": 0.99, "highest": 1.0}
    actual = {
        key: percentiles
        for key, *percentiles in collect_tuples(
            exact_percentiles(
                make_key_value_df(spark, groups_with_ties), ["key"], "value", fractions
            )
        )
    }
    assert actual == {
        key: pytest.approx(np.quantile(values, list(fractions.values())))
        for key, values in groups_with_ties.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_key_without_changing_join_result(spark, how):
    left_df = spark.range(0, 3000, 1, 8).select(
        when(col("id") % 3 == 0, col("id")).alias("key")
    )
    right_rows = [
        (None, "hot"),
        (None, "also hot"),
        *[(3, "copy")] * 500,
        (4, "unmatched"),
    ]
    right_df = make_df(spark, right_rows, "key long, tag string")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = spread_join(
            left_df, right_df, ["key"], how, hot_right=how == "inner", rows_per_task=100
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()

    expected_df = left_df.join(
        right_df, left_df["key"].eqNullSafe(right_df["key"]), how
    ).drop(right_df["key"])
    assert Counter(row[:-1] for row in rows) == collect_multiset(expected_df)
    assert len({row.task for row in rows if row.key is None}) != 1


def walk_ancestors(node, links):
    """Return the path from `node` through its ancestors, and whether it ends at a root rather than a cycle."""
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path, path[-1] not in links


@pytest.fixture
def links(chance):
    random_links = {node: chance.randrange(70) for node in range(60)}
    return {
        **random_links,
        **{node: node + 1 for node in range(100, 170)},
        200: 201,
        201: 200,
        202: 202,
    }


def test_rollup_counts_amounts_once_per_ancestor_with_long_chains_and_cycles(
    spark, links, chance
):
    amounts = [
        (node, chance.choice(["a", None]), chance.randrange(1, 99))
        for node in [*links, *links, 999]
    ]
    expected = Counter()
    for node, key, amount in amounts:
        expected.update(
            {(ancestor, key): amount for ancestor in walk_ancestors(node, links)[0]}
        )
    input_dfs = make_df(spark, amounts, "node long, key string, amount long"), make_df(
        spark, links.items(), LINKS_SCHEMA
    )
    assert collect_multiset(graphs.roll_up_hierarchy(*input_dfs, ["key"])) == Counter(
        (*group_key, total) for group_key, total in expected.items()
    )


def test_chain_ends_resolves_long_chains_and_excludes_cycles(spark, links):
    walks = [walk_ancestors(node, links) for node in links]
    assert collect_multiset(
        graphs.chain_ends(make_df(spark, links.items(), LINKS_SCHEMA))
    ) == Counter((path[0], path[-1]) for path, reaches_root in walks if reaches_root)


def test_connected_components_of_chain_star_and_random_graphs(spark, chance):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [(chance.randrange(-150, 0), chance.randrange(-150, 0)) for _ in range(90)]
    components = []
    for edge in map(set, edges):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]

    labelled_df = graphs.connected_components(
        make_df(spark, [*edges, (5, None)], LINKS_SCHEMA)
    )
    actual_df = labelled_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(collect_tuples(actual_df, "nodes")) == sorted(
        (sorted(component),) for component in components if len(component) > 1
    )


def test_graph_operators_distribute_hub_node_and_clean_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    rows_per_key_and_task = []

    def spy_join(left, right, keys, *args, **kwargs):
        joined_df = spread_join(left, right, keys, *args, **kwargs)
        rows_per_key_and_task.extend(
            collect_multiset(joined_df.select(*keys, spark_partition_id())).values()
        )
        return joined_df

    monkeypatch.setattr(graphs, "spread_join", spy_join)
    star_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS node", "least(0, id - 1) AS target"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    with session_settings(spark, shuffle_join_conf):
        assert list(
            collect_multiset(
                graphs.connected_components(star_df, rows_per_task=100), "component"
            ).values()
        ) == [3001]
        assert collect_multiset(
            graphs.chain_ends(star_df, rows_per_task=100), "target"
        ) == {(-1,): 3000}
        assert len(list(tmp_path.iterdir())) == 2
        totals_df = graphs.roll_up_hierarchy(
            star_df.select("node", lit(1).alias("amount")), star_df, rows_per_task=100
        )
        assert dict(collect_tuples(totals_df))[-1] == 3000
    assert max(rows_per_key_and_task) < 2000


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_fuzzy_match_finds_all_names_within_max_edit_distance(spark, chance, limit):
    def make_random_names(count):
        return sorted(
            {
                "".join(chance.choices("ab\xe9\U0001f34e", k=chance.randrange(9)))
                for _ in range(count)
            }
        )

    names = make_random_names(500)
    reference_names = make_random_names(40)
    best_matches = {
        name: min(
            (edit_distance(name, candidate), candidate) for candidate in reference_names
        )
        for name in names
    }
    input_dfs = make_df(spark, zip(names), "name string"), make_df(
        spark, zip(reference_names), "listed_name string"
    )
    matches_df = fuzzy_match_names(*input_dfs, limit)
    assert collect_multiset(matches_df, "name", "distance", "listed_name") == Counter(
        (name, *best) for name, best in best_matches.items() if best[0] <= limit
    )


@pytest.fixture
def matrix():
    rng = np.random.default_rng(6)
    nonzero_mask = rng.random((300, 40)) < np.linspace(0.5, 0.01, 40) ** 1.5
    nonzero_mask[:40] = np.arange(40) == 0
    nonzero_mask[:, 0] |= ~nonzero_mask.any(axis=1)
    return rng.lognormal(size=nonzero_mask.shape) * nonzero_mask


def make_vectors_df(spark, matrix):
    entries = [
        (str(row), str(column), matrix[row, column])
        for row, column in zip(*np.nonzero(matrix))
    ]
    return build_sparse_vectors(
        make_df(spark, entries, "row string, column string, weight double"),
        "row",
        "column",
        "weight",
    )


def test_gram_matrix(spark, matrix):
    actual = np.zeros((40, 40))
    for feature, other_feature, product in gram_matrix(
        make_vectors_df(spark, matrix).repartition(3)
    ).collect():
        actual[int(feature), int(other_feature)] += product
    np.testing.assert_allclose(actual, matrix.T @ matrix)


def test_wide_blocks_are_multiplied_in_chunks(matrix, monkeypatch):
    monkeypatch.setattr(matrix_blocks, "_MAX_CELLS", 100)
    block = pa.RecordBatch.from_pylist(
        [{"features": np.flatnonzero(row), "weights": row[row > 0]} for row in matrix]
    )
    actual = np.zeros((40, 40))
    for chunk in matrix_blocks.feature_products([block]):
        np.add.at(
            actual,
            (np.asarray(chunk["feature"]), np.asarray(chunk["other"])),
            np.asarray(chunk["product"]),
        )
    np.testing.assert_allclose(actual, np.triu(matrix.T @ matrix))


def test_nearest_neighbours_are_accurate_and_independent_of_batching_and_partitioning(
    spark, matrix
):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    neighbours = nearest_neighbours(make_vectors_df(spark, matrix)).collect()
    with session_settings(spark, small_batch_conf):
        assert sorted(
            nearest_neighbours(make_vectors_df(spark, matrix)).collect()
        ) == sorted(neighbours)

    assert [row.similarity for row in neighbours] == pytest.approx(
        [cosines[int(row.id), int(row.other)] for row in neighbours]
    )
    assert (
        len({(row.id, row.other) for row in neighbours})
        == len({(row.id, row.rank) for row in neighbours})
        == len(neighbours)
    )
    assert (
        sum(row.similarity for row in neighbours)
        >= 0.95 * np.sort(cosines)[:, -5:].sum()
    )
