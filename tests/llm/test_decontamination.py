"""Tests comparing spaced-seed matching with a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest

from quayside.llm import queries
from quayside.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.llm.corpus import documents, random_words, random_prose, read_corpus_rows

ITEMS_SCHEMA = "item_id long, text string"


def token_ngrams(text: str | None, length: int = 13) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(tokens[offset:] for offset in range(length))))


def test_query_flags_documents_with_benchmark_overlap(spark, small_tables):
    item_ngrams = set().union(
        *(
            token_ngrams(row["text"])
            for row in read_corpus_rows(small_tables, "benchmark")
        )
    )
    expected = {
        row["doc_id"]: bool(item_ngrams & token_ngrams(row["text"]))
        for row in read_corpus_rows(small_tables, "documents")
    }
    assert 0 < sum(expected.values()) < len(expected) / 10
    assert (
        dict(
            queries.contamination_flags(spark, small_tables)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("seeds_per_broadcast", [1_000_000, 40])
def test_finds_all_overlaps_with_up_to_two_substitutions(spark, seeds_per_broadcast):
    rng = random.Random(1)
    items = [random_words(rng, 13), rng.choices("ab", k=40)]
    substitution_positions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        ["other" if i in positions else word for i, word in enumerate(items[0])]
        for positions in substitution_positions
    ]
    texts += [rng.choices("abbc", k=20) for _ in range(200)]
    texts, items = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (texts, items)
    )
    min_distances = {
        (doc_id, item_id): min(
            sum(map(str.__ne__, left, right))
            for left in token_ngrams(text)
            for right in token_ngrams(item_text)
        )
        for doc_id, text in texts
        for item_id, item_text in items
    }
    input_dfs = documents(spark, texts), documents(spark, items, ITEMS_SCHEMA)
    overlaps = find_benchmark_overlaps(
        *input_dfs, seeds_per_broadcast=seeds_per_broadcast
    ).collect()
    assert {(row.doc, row.item_id): row.substitutions for row in overlaps} == {
        p: n for p, n in min_distances.items() if n <= 2
    }


def test_handles_edge_case_rows_and_short_items_and_reports_match_details(spark):
    rng = random.Random(2)
    item = " ".join(random_words(rng, 20))
    short_item = " ".join(random_words(rng, 8))
    items = [(7, item), (3, item), (4, short_item), (5, None), (6, "the"), (None, "")]
    reformatted = "Read this: " + item.upper().replace(" ", ",\n")
    texts = [
        (1, reformatted),
        (1, reformatted),
        (2, f"{random_prose(rng, 4000)} {short_item}"),
        (3, None),
        (4, ""),
        (None, short_item[:-1]),
    ]
    docs = documents(
        spark,
        [(*row, "mine") for row in texts],
        "doc_id long, text string, seed string",
    )
    rows = (
        flag_contamination(docs, documents(spark, items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_id for row in rows] == [None, 3, 3, 4, None, None]
    assert all(row.contaminated == (row.item_id is not None) for row in rows)
    assert (
        rows[1].start_token,
        rows[1].end_token,
        rows[1].substitutions,
        rows[1].seed,
    ) == (2, 22, 0, "mine")


def test_logs_items_too_short_for_full_search(spark, caplog):
    rng = random.Random(3)
    texts = [(size, " ".join(random_words(rng, size))) for size in (1, 6, 7, 9, 12, 13)]
    flagged_df = flag_contamination(
        documents(spark, texts), documents(spark, texts, ITEMS_SCHEMA)
    ).filter("contaminated")
    assert {row.doc_id for row in flagged_df.collect()} == {7, 9, 12, 13}
    assert (
        "Of 6 benchmark items, 2 are too short to be searched and 3 are found only if exact"
        in caplog.messages
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would be missed"):
        SpacedSeeds(masks=("######",))
