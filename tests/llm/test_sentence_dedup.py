"""Tests comparing sentence deduplication with an in-memory reference that tracks every sentence span."""

import random

from quayside.llm import queries
from quayside.llm.sentence_dedup import remove_repeated_sentences
from quayside.llm.text import sentences
from tests.llm.corpus import (
    documents,
    random_words,
    random_prose,
    random_sentence,
    write_corpus,
)


def split_into_clauses(sentence: str) -> list[str]:
    if len(f"{sentence} ".encode()) <= 200:
        return [sentence]
    clauses = [[]]
    for word in sentence.split():
        clauses[-1].append(word)
        if word.endswith(",") or len(clauses[-1]) == 25:
            clauses.append([])
    return [" ".join(clause) for clause in clauses if clause]


def test_query_matches_reference_span_deduplication(spark, tmp_path):
    rng = random.Random(1)
    pool = [
        random_sentence(rng, n_words) for n_words in (1, 2, 3, 5, 8, 12, 14, 30, 70)
    ]
    pool.append(", ".join(part.rstrip(".") for part in pool[2:8]) + ".")
    texts = [rng.choices(pool, k=rng.randint(0, 9)) for _ in range(120)]
    texts += [rng.choices(pool[:2], k=rng.randint(9, 20)) for _ in range(40)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        parts, removed = [
            clause for sentence in text for clause in split_into_clauses(sentence)
        ], set()
        for start in range(len(parts)):
            n_words_1, n_words_2, n_words_3 = (
                len(" ".join(parts[start : start + length]).split())
                for length in (1, 2, 3)
            )
            for length, is_span in {
                1: n_words_1 >= 25,
                2: n_words_2 >= 25,
                3: n_words_3 >= 10,
                10: n_words_3 < 10,
            }.items():
                span = tuple(parts[start : start + length])
                if is_span and len(span) == length:
                    if span in seen:
                        removed.update(range(start, start + length))
                    seen.add(span)
        kept_text = "".join(
            f"{part} " for i, part in enumerate(parts) if i not in removed
        )
        expected.append((doc_id, len(parts), len(removed), kept_text))
    rows = [
        (doc_id, "".join(f"{part} " for part in parts))
        for doc_id, parts in enumerate(texts)
    ]
    result_df = queries.repeated_sentences(
        spark, write_corpus(tmp_path, {"documents": rows[::-1]})
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_removes_duplicate_passages_in_short_and_run_on_sentences(spark):
    rng = random.Random(4)
    short_sentences = "".join(f"{word}!! " for word in random_words(rng, 60))
    prefix, suffix, *shared_clauses = (
        " ".join(random_words(rng, 15)) + ", " for _ in range(6)
    )
    passage = "".join(shared_clauses)
    texts = [
        short_sentences,
        f"Read this. {short_sentences}",
        passage,
        prefix + passage + suffix,
        "again " * 100,
    ]
    rows = (
        remove_repeated_sentences(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == [
        short_sentences,
        "Read this. ",
        passage,
        prefix + suffix,
        "again " * 25,
    ]


def test_sentence_splitting_is_lossless(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('ab .!?"\n\r。\xa0', k=rng.randrange(12)))
        for _ in range(2000)
    ]
    texts += ["a.b" * 200_000, 'Pi is 3.14. "Really?" Yes\nIt is']
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", sentences("text"))
        .collect()
    )
    sentence_lists = [doc_sentences for _, doc_sentences in sorted(rows)]
    assert list(map("".join, sentence_lists)) == texts
    assert sentence_lists[-1] == ["Pi is 3.14. ", '"Really?" ', "Yes\n", "It is"]


def test_handles_edge_case_rows_and_whitespace_differences(spark):
    rng = random.Random(3)
    passage = random_prose(rng, 4)
    long_text = random_prose(rng, 6000) + " "
    whitespace_variant = passage.replace(". ", ".\n").replace(" ", "  ")
    texts = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, long_text + whitespace_variant),
        (3, None),
        (4, ""),
    ]
    docs = documents(
        spark, [(*row, 7) for row in texts], "doc_id long, text string, start int"
    )
    rows = remove_repeated_sentences(docs).orderBy("doc_id").collect()
    assert [(row.kept_text, row.start) for row in rows] == [
        (t, 7) for t in ("", passage, passage, long_text, "", "")
    ]
    assert rows[3].removed_sentences == [6000, 6001, 6002, 6003]
