"""End-to-end tests of the pipeline stages on synthetic cases, and of every query on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quayside.llm import queries
from quayside.runtime.scratch import materialise
from tests.llm.corpus import documents, random_prose, random_sentence, write_corpus


def test_each_stage_removes_expected_content_and_preserves_columns(spark, tmp_path):
    rng = random.Random(1)
    passage = random_prose(rng, 7)
    item = random_sentence(rng, 20)
    texts = {doc_id: random_prose(rng, 30) for doc_id in range(30)} | {
        None: random_prose(rng, 3000)
    }
    texts[3] += f"\n{passage}"
    unique_prefix = texts[4] + " "
    texts |= {
        4: unique_prefix + passage,
        5: f"{texts[5]} {item}",
        40: None,
        41: "",
        42: random_prose(rng, 30).upper(),
    }
    texts |= {50: texts[1], 51: texts[2].replace(" ", "  ")}
    rows = [
        (doc_id, text, "xx", rng.choice(["a", "b", None]), len(text or ""), 7, 7)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row int, version int"
    docs = documents(spark, rows + rows[:2], schema)
    tables_dir = write_corpus(tmp_path, {"benchmark": [(1, item)]})
    snapshots = [docs.collect()]

    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == snapshots[0][0].__fields__
        docs = materialise(stage(spark, docs, tables_dir), "stage")
        snapshots.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in snapshot) for snapshot in snapshots]
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:5])
    ] == [{40, 41, 42}, {0, 1, 50, 51}, set(), {5}]
    for row in snapshots[-1]:
        text = unique_prefix if row.doc_id == 4 else texts[row.doc_id]
        assert (row.text, row.n_chars, row.row, row.version) == (text, len(text), 7, 7)
    assert set(id_counts[-1]) <= set(id_counts[-2])
    assert max(id_counts[-1].values()) == 2


@pytest.mark.parametrize(
    "query",
    [
        queries.main_texts,
        queries.simhash_groups,
        queries.source_mix,
        queries.quality_verdicts,
        queries.repeated_bytes,
        queries.toxicity_scores,
        queries.formatted_chats,
        queries.contamination_flags,
        queries.repeated_sentences,
        queries.token_counts,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, {})).collect() == []
