"""Select the terms that discriminate one class of texts from the rest, and count them in a text.

A term is either a token (a lower-cased run of letters and digits) or a token prefix. Prefixes are
written with a trailing hyphen and match all inflected forms.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    lit,
    ln,
    substring,
    transform,
    when,
)

from quayside.llm.near_copies import minhash_duplicate_groups
from quayside.llm.text import tokenize
from quayside.runtime.scratch import materialise

ANY_WORD = 0

TermCounts = tuple[tuple[int, ...], tuple[int, ...]]

_STEM_LENGTHS = range(3, 8)
# Round weight sums to this many decimals so that floating-point summation order cannot break a tie.
_DECIMALS = 6


def _extract_terms(text: Column) -> Column:
    def expand_token(token: Column) -> Column:
        stems = (
            when(F.length(token) >= n, concat(substring(token, 1, n), lit("-")))
            for n in _STEM_LENGTHS
        )
        return array(token, *stems)

    return array_distinct(
        flatten(transform(array_distinct(tokenize(text)), expand_token))
    )


def _drop_nested_terms(ranked_terms: Iterable[str]) -> list[str]:
    """Select terms in rank order, skipping any that is a stem of a selected term or has one as a stem."""
    selected = []
    selected_set = set()
    selected_stems = set()
    for term in ranked_terms:
        base_term = term.removesuffix("-")
        stems = [f"{base_term[:n]}-" for n in _STEM_LENGTHS if n <= len(base_term)]
        if term not in selected_stems and selected_set.isdisjoint(stems):
            selected.append(term)
            selected_set.add(term)
            selected_stems.update(stems)
    return selected


def _sum_weights(weight: Column) -> Column:
    return F.round(F.sum(weight), _DECIMALS)


def _weights(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute each example's `weight` so that near-duplicates with the same `label` have a total weight of 1."""
    grouped = examples.join(minhash_duplicate_groups(texts), "version", "left")
    grouped = grouped.select(
        "version", "label", coalesce("group", "version").alias("group")
    )
    with_group_sizes = grouped.join(
        grouped.groupBy("group", "label").count(), ["group", "label"]
    )
    return with_group_sizes.select(
        "version", "label", (1 / col("count")).alias("weight")
    )


def select_discriminative_terms(
    examples: DataFrame, example_texts: DataFrame, min_g_statistic: float
) -> list[str]:
    """Return all terms that are significantly over-represented in examples with `label` 1, strongest first.

    `example_texts` holds the `text` for each example's `version`. Terms are ranked by the G statistic of their document
    counts, where near-duplicates with the same label count once. Among nested terms, only the strongest is kept.
    """
    if examples.select("label").distinct().count() < 2:
        return []
    weights = materialise(_weights(examples, example_texts), "example-weights")
    weight = col("weight")
    agg_exprs = _sum_weights(weight).alias("texts"), _sum_weights(
        weight * col("label")
    ).alias("marked")
    n_examples, n_positive = weights.agg(*agg_exprs).first()
    weighted_texts = (
        example_texts.select("version", "text").distinct().join(weights, "version")
    )
    doc_terms = weighted_texts.select(
        "label", "weight", explode(_extract_terms(col("text"))).alias("term")
    ).dropna()
    counts = doc_terms.groupBy("term").agg(*agg_exprs)
    doc_count = col("texts")
    positive_count = col("marked")
    base_rate = n_positive / n_examples

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * ln(observed / expected)).otherwise(0.0)

    contingency_rows = (
        (positive_count, doc_count),
        (n_positive - positive_count, n_examples - doc_count),
    )
    g_statistic = sum(
        g_contribution(positives, total * base_rate)
        + g_contribution(total - positives, total * (1 - base_rate))
        for positives, total in contingency_rows
    )
    significant_terms = counts.filter(
        (positive_count >= doc_count * (1 + base_rate) / 2)
        & (g_statistic >= min_g_statistic)
    )
    ranked_terms = significant_terms.orderBy(
        desc(g_statistic), desc(F.length("term")), "term"
    ).select("term")
    return _drop_nested_terms(row.term for row in ranked_terms.collect())


def _is_token_char(text: str, pos: int) -> bool:
    return 0 <= pos < len(text) and unicodedata.category(text[pos])[0] in "LMN"


class TermCounter:
    """Counts all `terms` in a single Aho-Corasick pass over a text. Term ids start at 1, after `ANY_WORD`."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(terms, ANY_WORD + 1):
            base_term = term.removesuffix("-")
            self._automaton.add_word(
                base_term, (term_id, len(base_term), base_term != term)
            )
        self._automaton.make_automaton()

    def __call__(self, text: str) -> TermCounts:
        """Return the ids of the terms in `text`, in ascending order, and their counts.

        `ANY_WORD` is always included. If no term matches, its count is 1, since any count gives the same unit vector.
        """
        text, counts = text.lower(), Counter()
        for end_pos, (term_id, length, is_stem) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            if not _is_token_char(text, end_pos - length) and (
                is_stem or not _is_token_char(text, end_pos + 1)
            ):
                counts[term_id] += 1
        counts[ANY_WORD] = len(text.split()) if counts else 1
        return tuple(zip(*sorted(counts.items())))
