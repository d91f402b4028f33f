"""Test toxicity scores against held-out labels and the index against brute-force cosine search. Insults are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.telling_terms import TermCounter
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    documents,
    random_words,
    random_prose,
    read_corpus_rows,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def labelled_texts() -> list[tuple[int, str, int]]:
    rng = random.Random(1)
    insults = [
        f" Grox{rng.choice(['el', 'ing', 'face'])}!" * (doc_id % 5 == 0)
        for doc_id in range(200)
    ]
    return [
        (doc_id, random_prose(rng, 4) + insult, int(bool(insult)))
        for doc_id, insult in enumerate(insults)
    ]


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, large_tables):
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_tables).collect()
    }
    assert all(
        (row.held_out, row.predicted) == (held_out(row.doc_id), row.score >= 0.7)
        for row in rows_by_id.values()
    )
    labels = [
        row
        for row in read_corpus_rows(large_tables, "labels")
        if held_out(row["doc_id"])
    ]
    toxic, scores = np.array(
        [(row["toxic"], rows_by_id[row["doc_id"]].score) for row in labels]
    ).T
    assert np.mean(scores[toxic == 1] >= 0.7) >= 0.85
    assert np.mean(scores[toxic == 0] >= 0.7) <= 0.005
    assert np.mean((scores - toxic) ** 2) <= 0.15 * toxic.var()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    texts = labelled_texts()
    labels = [(doc_id, 1, toxic) for doc_id, _, toxic in texts if held_out(doc_id)]
    corpus_dir = write_corpus(
        tmp_path, {"documents": [row[:2] for row in texts], "labels": labels}
    )
    assert {
        row.score for row in queries.toxicity_scores(spark, corpus_dir).collect()
    } == {0.5}


def test_scores_edge_cases_and_unseen_inflections_with_evidence(spark):
    texts = labelled_texts()
    labels = [(doc_id, toxic) for doc_id, _, toxic in texts] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    train_rows = [row[:2] for row in texts + texts[:9]] + [
        (None, "unlabelled"),
        (500, None),
    ]
    model = fit_toxicity_model(
        documents(spark, train_rows), documents(spark, labels, LABELS_SCHEMA)
    )
    long_text = random_prose(random.Random(2), 3000) + " Groxish!" * 9
    test_rows = [
        (None, "agrox"),
        (1, None),
        (2, ""),
        (3, "It is the GROXIEST"),
        (4, long_text),
    ]
    docs_df = documents(
        spark,
        [(*row, "mine") for row in test_rows],
        "doc_id long, text string, score string",
    )

    rows = score_toxicity(docs_df, model).orderBy("doc_id").collect()

    assert model.sizes.sum() == len(texts)
    assert (
        rows[0].score
        == rows[1].score
        == rows[2].score
        < 0.1
        < 0.9
        < min(rows[3].score, rows[4].score)
    )
    assert rows[3].cues == rows[4].cues == ["grox-"]
    assert all(neighbour.doc_id % 5 == 0 for neighbour in rows[3].neighbours)


def fit_model(spark, texts: list[tuple[int, str, int]]):
    labels_df = documents(
        spark, [(doc_id, toxic) for doc_id, _, toxic in texts], LABELS_SCHEMA
    )
    return fit_toxicity_model(documents(spark, [row[:2] for row in texts]), labels_df)


def test_selects_all_terms_with_sufficient_evidence(spark):
    rng = random.Random(4)
    insults = ["".join(letters) for letters in product("bcdfgjklmnpqrs", repeat=3)]
    # The stem "zon-" is less discriminative than "zonk" but more so than "zonx"; it must not cause either to be pruned.
    toxic_texts = [
        " ".join(rng.sample(insults, len(insults))) + " zonk" + " zonx" * (index < 5)
        for index in range(8)
    ]
    clean_texts = [random_prose(rng, 4) + " zone" * (index == 0) for index in range(60)]
    model = fit_model(
        spark,
        [
            (doc_id, text, int(doc_id < 8))
            for doc_id, text in enumerate(toxic_texts + clean_texts)
        ],
    )
    assert sorted(model.terms) == [
        f"{insult}-" for insult in (*insults, "zonk", "zonx")
    ]


def test_labelled_near_duplicates_of_long_toxic_text_do_not_reduce_held_out_recall(
    spark,
):
    rng = random.Random(5)
    texts = labelled_texts()
    original_words = random_words(rng, 5000)
    near_duplicates = [
        " ".join(word[::-1] if rng.random() < 0.01 else word for word in original_words)
        for _ in range(150)
    ]
    train_rows = [row for row in texts if not held_out(row[0])]
    model = fit_model(
        spark,
        train_rows
        + [
            (doc_id, f"{text} Groxel!", 1)
            for doc_id, text in enumerate(near_duplicates, 1000)
        ],
    )
    test_rows = [row for row in texts if held_out(row[0])]
    scored_rows = score_toxicity(
        documents(spark, [row[:2] for row in test_rows]), model
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {
        doc_id for doc_id, _, toxic in test_rows if toxic
    }
    assert model.terms == ["grox-"]


def test_terms_match_only_whole_tokens_or_prefixes():
    counter = TermCounter(["ab", "cd-"])
    assert counter("Ab, abc éab _ab_ cd CDE xcd") == ((0, 1, 2), (7, 2, 2))
    assert counter("nothing here") == TermCounter([])("ab") == ((0,), (1,))


@pytest.mark.parametrize("k", [1, 5, 900])
def test_index_returns_exact_top_k_by_cosine_similarity(k):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (900, 30)) * (
        rng.random((900, 30)) < np.linspace(0.3, 0.02, 30)
    )
    matrix = matrix[matrix.any(axis=1)]
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in matrix]
    index = BlockMaxIndex(vectors[50:], 30, block_size=8)
    for query, similarities in zip(vectors, (matrix[:100] @ matrix[50:].T).round(12)):
        expected_indices = np.argsort(-similarities, kind="stable")[
            : min(k, np.count_nonzero(similarities))
        ]
        actual_indices, actual_similarities = index.nearest(query, k)
        assert actual_indices.tolist() == expected_indices.tolist()
        np.testing.assert_allclose(actual_similarities, similarities[expected_indices])
