"""Passage deduplication using sliding windows of sentences.

Every span of a few consecutive sentences is hashed. The hashes are joined to their first
occurrence in the corpus, and every sentence covered by a later occurrence is removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.columns import prevent_inlining
from quayside.llm.documents import KEY, select_with_key, join_document_results
from quayside.llm.text import index_range, let, sentences, words
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import materialise, materialise_and_clean_up


@dataclass(frozen=True)
class SpanRules:
    """Thresholds that determine which sentence windows qualify as spans.

    A window of `sentences` sentences qualifies if it has at least `min_words` words. Otherwise it is
    extended to `min_words` sentences, because a few very short sentences can repeat by chance. A shorter
    window qualifies with at least `long_words` words, which catches passages of one or two long sentences.

    A sentence longer than `run_on_bytes` can contain an entire repeated passage, so it is split into
    clauses of at most `long_words` words, each treated as a sentence.
    """

    sentences: int = 3
    min_words: int = 10
    long_words: int = 25
    run_on_bytes: int = 200


def _split_sentences(rules: SpanRules) -> Column:
    """Split `text` into sentences, and run-on sentences into clauses. Concatenating the parts restores the text."""
    clause_pattern = (
        rf"(?!\z)\s*+(?:\S++(?<![,;:])\s++){{0,{rules.long_words - 1}}}+\S*+\s*+"
    )

    def split_clauses(sentence: Column) -> Column:
        is_run_on = octet_length(sentence) > rules.run_on_bytes
        return when(
            is_run_on, regexp_extract_all(sentence, lit(clause_pattern), 0)
        ).otherwise(array(sentence))

    return flatten(transform(sentences("text"), split_clauses))


def _hash_spans(docs: DataFrame, rules: SpanRules) -> DataFrame:
    """Return each span's `start` and `length` in sentences, with hashes of all its words and of its `opening` sentence."""
    start = col("start")

    def hash_sentence(sentence: Column) -> Column:
        return let(
            words(sentence),
            lambda tokens: struct(
                xxhash64(tokens).alias("hash"), size(tokens).alias("size")
            ),
        )

    def count_words(length: int) -> Column:
        """Count the words in a window of `length` sentences, or return null if it extends past the end of the text."""
        return sum(get("digests", start + offset)["size"] for offset in range(length))

    lengths = [
        when(count_words(length) >= rules.long_words, length)
        for length in range(1, rules.sentences)
    ]
    full_length = when(count_words(rules.sentences) >= rules.min_words, rules.sentences)
    max_length = max(rules.sentences, rules.min_words)
    lengths.append(full_length.when(start + max_length <= size("digests"), max_length))

    hashed = select_with_key(docs, "text").select(
        *KEY,
        prevent_inlining(transform(_split_sentences(rules), hash_sentence)).alias(
            "digests"
        ),
    )
    with_starts = hashed.withColumn("start", explode(index_range(size("digests"))))
    spans = with_starts.withColumn("length", explode(array(*lengths))).filter(
        col("length").isNotNull()
    )
    span_hash = xxhash64(F.slice("digests", start + 1, col("length"))).alias("span")
    return spans.select(
        *KEY,
        "start",
        "length",
        span_hash,
        get("digests", start)["hash"].alias("opening"),
    )


def _repeated_sentences(docs: DataFrame, rules: SpanRules) -> DataFrame:
    """Return, per document, the indices (`numbers`) of sentences covered by a span that occurred earlier."""
    spans = materialise(_hash_spans(docs, rules), "sentence-spans")
    position = struct("doc", "start")
    span_stats = spans.groupBy("span", "opening").agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    repeated_spans = materialise(span_stats.filter("occurrences > 1"), "repeated-spans")
    duplicates = spread_join(spans, repeated_spans, ["span", "opening"]).filter(
        position != col("first")
    )
    indices = duplicates.select(
        *KEY,
        explode(sequence("start", col("start") + col("length") - 1)).alias("number"),
    )
    return indices.groupBy(*KEY).agg(sort_array(collect_set("number")).alias("numbers"))


def remove_repeated_sentences(
    docs: DataFrame, rules: SpanRules = SpanRules()
) -> DataFrame:
    """Remove every sentence in a span that duplicates an earlier span, ignoring whitespace differences.

    Spans are ordered by document id, then by sentence index. They never cross documents and are matched
    against the original input. Adds `n_sentences`, `removed_sentences` (0-based indices) and
    `kept_text` (the remaining text, unchanged). A null or empty text has no sentences and produces
    an empty `kept_text`.
    """
    repeats = materialise_and_clean_up(
        docs.sparkSession,
        "repeated-sentences",
        lambda: _repeated_sentences(docs, rules),
    )

    def remove_sentences(parts: Column, removed_indices: Column) -> Column:
        remaining_parts = transform(
            array_except(index_range(size(parts)), removed_indices), lambda i: parts[i]
        )
        return struct(
            size(parts).cast("long").alias("n_sentences"),
            removed_indices.alias("removed_sentences"),
            concat_ws("", remaining_parts).alias("kept_text"),
        )

    def build_result(doc_repeats: Column) -> Column:
        return let(
            _split_sentences(rules),
            lambda parts: remove_sentences(
                parts, coalesce(doc_repeats["numbers"], index_range(lit(0)))
            ),
        )

    return join_document_results(docs, repeats, build_result)
