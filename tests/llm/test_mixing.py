"""Tests comparing the training mix with a reference budget allocation."""

import random
from collections import Counter
from itertools import cycle

import pytest

from quayside.llm import queries
from quayside.llm.mixing import plan_mix
from quayside.runtime.session import session_settings
from tests.llm.corpus import documents, has_python_operator, write_corpus


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_query_meets_source_targets_within_tolerance(spark, tmp_path):
    rng = random.Random(1)
    sources = (
        rng.choices(
            ["hot", "Z", "", "é", "small", None], [40, 20, 15, 10, 2, 10], k=900
        )
        + ["blank"] * 2
    )
    sizes = [rng.randint(0, 20) for _ in range(900)] + [0, 0]
    rows = [
        (doc_id, "word\t" * sizes[doc_id] or None, None, source)
        for doc_id, source in enumerate(sources)
    ]
    result_df = queries.source_mix(spark, write_corpus(tmp_path, {"documents": rows}))
    mix_rows = sorted(result_df.collect())
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in mix_rows:
        source_sizes[row.source] += sizes[row.doc_id]
        sampled_sizes[row.source] += row.taken

    targets = reference_targets(source_sizes)
    assert [(row.size, row.source_size) for row in mix_rows] == list(
        zip(sizes, map(source_sizes.get, sources))
    )
    assert [row.target for row in mix_rows] == pytest.approx(
        [targets[source] for source in sources]
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix_rows)
    assert sampled_sizes == pytest.approx(targets, abs=2 * max(sizes))
    assert sampled_sizes.total() <= 1.5 * sum(sizes)
    assert not has_python_operator(result_df)


def test_every_prefix_matches_weights_regardless_of_partitioning(spark):
    rows = [(doc_id, "one two", "aab"[doc_id % 3], "mine") for doc_id in range(300)]
    edge_cases = [
        (None, "one two", None, None),
        (1000, "unweighted", "c", None),
        (1001, None, "a", None),
    ]
    docs = documents(
        spark,
        rows + edge_cases + edge_cases,
        "doc_id long, text string, source string, position string",
    )

    def collect_mix(df):
        mix = plan_mix(df, {"a": 1, "b": 3, None: 1}, budget_share=0.8, max_epochs=2)
        return mix.documents().orderBy("position").collect()

    mix_rows = collect_mix(docs)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_mix(docs.repartition(5)) == mix_rows

    source_counts = Counter()
    for row in mix_rows:
        source_counts[row.source] += 1
        assert abs(source_counts["b"] - 3 * source_counts["a"]) <= 3
        assert row.epoch == 1 + (
            source_counts[row.source] > {"a": 200, "b": 100, None: 2}[row.source]
        )
    assert (source_counts[None], source_counts["c"]) == (4, 0)
    assert {row.position for row in mix_rows} == set(range(1, len(mix_rows) - 1))
    source_a_ids = [row.doc_id for row in mix_rows if row.source == "a"]
    assert source_a_ids != sorted(source_a_ids)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(documents(spark, []), [1, -1])
