"""Tests comparing the quality rules with pure Python reference counts and held-out labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from quayside.llm import queries
from quayside.llm.quality import (
    drop_low_quality,
    fit_language_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    WORD,
    documents,
    random_words,
    random_prose,
    has_python_operator,
    read_corpus_rows,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_query_matches_reference_counts_and_agrees_with_labels(spark, small_tables):
    result_df = queries.quality_verdicts(spark, small_tables)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    expected = {
        row["doc_id"]: reference_counts(row["text"])
        for row in read_corpus_rows(small_tables, "documents")
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    assert not has_python_operator(result_df)
    labelled_rows = [
        (row["quality"], rows_by_id[row["doc_id"]])
        for row in read_corpus_rows(small_tables, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.7, 0.3, 0.0], [0.1, 0.5, 0.4]),
    ]
    actual = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    divergences = [
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
        for p, q in pairs
    ]
    assert list(actual) == pytest.approx(list(map(math.sqrt, divergences)))


def test_keeps_only_clean_prose_among_edge_case_rows_and_bulk_spam(spark):
    rng = random.Random(1)
    clean = [random_prose(rng, 25) for _ in range(60)] + [random_prose(rng, 5000)]
    keyword_spam = " ".join(word for word in random_words(rng, 1500) if len(word) > 4)
    all_caps, symbol_spam = random_prose(rng, 25).upper(), "### ".join(
        random_words(rng, 200)
    )
    low_quality = [
        None,
        "",
        "a\x0bb\xa0c \U0001f34e\n \n \nx\nx",
        "buy now " * 60_000,
        all_caps,
        symbol_spam,
        *[keyword_spam] * 60,
    ]
    rows = [
        (doc_id or None, text, "xx", "mine")
        for doc_id, text in enumerate(clean + low_quality)
    ]
    docs = documents(spark, rows, "doc_id long, text string, lang string, kept string")
    references = fit_language_references(docs)
    null_lang_df = docs.withColumn("lang", lit(None))

    results = evaluate_quality(null_lang_df, references).collect()

    assert len(results) == len(rows)
    for row in results:
        assert (*(row[name] for name in COUNT_COLUMNS), row.kept) == (
            *reference_counts(row.text),
            row.text in clean,
        )
    assert [
        row.kept for row in drop_low_quality(null_lang_df, references).collect()
    ] == ["mine"] * len(clean)


def test_language_references_ignore_duplicates_regardless_of_corpus_size(spark):
    rng = random.Random(2)
    schema = "doc_id long, text string, lang string"
    rows = [(doc_id, random_prose(rng, 25), "xx") for doc_id in range(4)]
    duplicated_df = documents(
        spark, rows + [(doc_id, rows[0][1], "xx") for doc_id in (4, 5)], schema
    )
    too_short_df = spark.range(10, 40_000).select(
        "id", col("id").cast("string"), lit("xx")
    )
    assert fit_language_references(
        duplicated_df.union(too_short_df)
    ) == fit_language_references(documents(spark, rows, schema))


def test_falls_back_to_base_rules_without_references(spark):
    docs = documents(
        spark, [(n_words, " ".join(map(str, range(n_words)))) for n_words in (49, 50)]
    )
    assert dict(evaluate_quality(docs, []).select("doc_id", "kept").collect()) == {
        49: False,
        50: True,
    }
