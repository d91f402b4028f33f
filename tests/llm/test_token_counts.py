"""Test token counts against the reference tokenizer libraries."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from quayside.llm import queries
from quayside.llm.token_counts import JsonTokenizer, count_tokens, single_token_strings
from tests.llm.corpus import documents, random_prose, read_corpus_rows


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=tokenizer_file(name)
                ).encode(texts),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def test_query_matches_reference_tokenizer(spark, small_tables):
    rows = read_corpus_rows(small_tables, "documents")
    counts = reference_token_counts(
        queries.TOKENIZER_FILE, [row["text"] for row in rows]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(rows, counts)
    ]
    assert sorted(
        map(tuple, queries.token_counts(spark, small_tables).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_handles_irregular_whitespace_special_tokens_and_long_texts(spark, name):
    rng = random.Random(1)
    fragments = [*"  \n\t\r\x00\xa0▁aé7.数\U0001f34e\ufffd", " " * 17, "the", "'s"]
    fragments += ["<s>", "<unk>", "<0x41>", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(3000)]
    texts += [None, "", random_prose(rng, 5000), "x" * 20_000]
    docs_df = documents(
        spark,
        [(*row, "mine") for row in enumerate(texts)],
        "doc_id long, text string, n_tokens string",
    )
    count_rows = sorted(
        count_tokens(docs_df, tokenizer_file(name))
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert [count for _, count in count_rows] == reference_token_counts(name, texts)


def test_single_token_strings_excludes_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    assert set(
        single_token_strings(JsonTokenizer(model.to_str().encode()))
    ) == vocabulary.keys() - {"abc"}
