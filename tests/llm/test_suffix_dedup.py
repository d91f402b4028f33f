"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.repeat_intervals import anchored_runs, maximal_repeat_groups
from quayside.llm.suffix_dedup import maximal_repeats, remove_repeated_bytes
from tests.llm.corpus import documents, random_prose, read_corpus_rows


def reference_span_removal(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + window_size,
                    )
                )
            seen.add(data[start : start + window_size])
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id] = spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return results


def run_span_removal(spark, texts: dict[int, str | None], **options) -> dict:
    rows = remove_repeated_bytes(
        documents(spark, list(texts.items())), **options
    ).collect()
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    }


def test_query_matches_brute_force_reference(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_corpus_rows(small_tables, "documents")
    }
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in reference_span_removal(texts, 100).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, small_tables).collect()))
        == expected
    )


@pytest.mark.parametrize("max_entries", [100_000, 6])
def test_removes_dense_and_periodic_repeats_with_skewed_anchors(spark, max_entries):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(rng.choices("aab", k=rng.randint(0, 300)))
        for doc_id in range(60)
    }
    texts |= {
        -1: "ab" * 200,
        70: "a" * 500,
        71: None,
        72: "é" * 40 + "ü" * 9,
        73: "Ã" + "é" * 30,
    }
    assert run_span_removal(
        spark, texts, min_bytes=16, max_entries=max_entries
    ) == reference_span_removal(texts, 16)


def test_handles_long_texts_and_min_repeat_length_boundary(spark):
    long_text = random_prose(random.Random(2), 3000)
    line = "".join(random.Random(3).choices("abcdefgh", k=100))
    texts = {1: long_text, 2: f"x{long_text[:150_000]}y{long_text[90_000:]}"}
    texts |= {3: line, 4: f"<{line}>", 5: f"[{line[:99]}]"}
    result = run_span_removal(spark, texts)
    assert result == reference_span_removal(texts, 100)
    assert (result[4][0], result[5][0]) == ([(1, 101)], [])


def test_groups_list_all_occurrences(spark):
    rng = random.Random(4)
    passage = random_prose(rng, 3)
    texts = {
        doc_id: f"{random_prose(rng, 2)}{doc_id}{passage}{doc_id}{random_prose(rng, 2)}".encode()
        for doc_id in range(5)
    }
    groups = defaultdict(list)
    for row in maximal_repeats(
        documents(spark, [(doc_id, text.decode()) for doc_id, text in texts.items()])
    ).collect():
        groups[row.group_id].append(row)
    assert groups
    for rows in groups.values():
        assert sorted(row.doc for row in rows) == list(range(5))
        assert {(row.occurrences, row.first_doc) for row in rows} == {(5, 0)}
        assert (
            len({texts[row.doc][row.start : row.start + row.length] for row in rows})
            == 1
        )


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    shared_text = random_prose(random.Random(5), 4)
    rows = [
        (2, f"ä{shared_text}é"),
        (2, f"ä{shared_text}é"),
        (3, f"x Ĥ{shared_text}è y"),
        (None, shared_text),
    ]
    docs_df = documents(
        spark, [(*row, 7) for row in rows], "doc_id long, text string, spans int"
    )
    actual = [
        (row.doc_id, row.kept_text, row.spans)
        for row in remove_repeated_bytes(docs_df).collect()
    ]
    assert sorted(actual, key=str) == [
        (2, rows[0][1], 7),
        (2, rows[0][1], 7),
        (3, "x  y", 7),
        (None, "", 7),
    ]


@settings(deadline=None)
@given(st.text("ab", min_size=20, max_size=200))
def test_runs_cover_each_window_once_and_equal_windows_share_their_anchor(text):
    data, anchors, starts = text.encode(), {}, []
    for runs in anchored_runs(data, 20, 9):
        for anchor, start, anchor_pos, end in runs.tolist():
            for offset in range(start, end - 19):
                starts.append(offset)
                assert anchors.setdefault(
                    data[offset : offset + 20], (anchor, anchor_pos - offset)
                ) == (anchor, anchor_pos - offset)
    assert starts == list(range(len(data) - 19))


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(*[st.text("ab", max_size=4).map(str.encode)] * 2),
        st.integers(1, 2),
        min_size=1,
    )
)
def test_scan_finds_exactly_the_maximal_repeats(entries):
    suffixes, left_contexts = zip(*sorted(entries))
    counts = [entries[entry] for entry in sorted(entries)]
    members_by_match = defaultdict(list)
    for index, (suffix, left_context) in enumerate(zip(suffixes, left_contexts)):
        for right in range(len(suffix) + 1):
            for left in range(len(left_context) + 1):
                members_by_match[left_context[:left], suffix[:right]].append(index)
    max_lengths = {}
    for (left_context, suffix), members in members_by_match.items():
        if sum(counts[index] for index in members) > 1:
            max_lengths[tuple(members)] = max(
                max_lengths.get(tuple(members), (0, 0)),
                (len(left_context), len(suffix)),
            )
    expected = [
        (*lengths, list(members))
        for members, lengths in max_lengths.items()
        if sum(lengths) >= 3
    ]
    actual = [
        (left, right, sorted(group))
        for left, right, group in maximal_repeat_groups(
            suffixes, left_contexts, counts, 3
        )
    ]
    assert sorted(actual) == sorted(expected)
