"""Quality filters based on repetition counts and distance from per-language reference distributions.

Each language reference has two histograms: character classes and most common words. Spam, tables
and keyword lists have a large Jensen-Shannon distance from every reference. Documents are
evaluated row by row with built-in functions, without a shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    ln,
    log2,
    map_contains_key,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.functions.columns import prevent_inlining
from quayside.llm.documents import select_with_key, with_struct_fields
from quayside.llm.text import WHITE_SPACE, index_range, let, null_to_empty, words
from quayside.operators.joins import null_safe_join, spread_join
from quayside.operators.ordering import top_k_per_group
from quayside.runtime.scratch import materialise, scratch_scope

# Lower-case letters, and the letters of scripts without case.
_PLAIN_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Upper-case letters, digits and prose punctuation. The other three classes are plain letters, word separators and "other".
_NON_PLAIN_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
)
_SYMBOLS = r"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_MAX_NON_PLAIN_RATIO = 0.125
# Round weights before comparing them so that floating-point summation order cannot change a reference.
_DECIMALS = 8
_REFERENCES_TYPE = "array<struct<lang: string, characters: array<double>, words: map<string, double>, rare: double>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated n-grams. Distances range from 0 to 1. Short texts deviate from a reference by chance, so
    each limit is widened by the sampling noise expected at the text's length, and the word distance
    limit only applies to texts with at least `min_words_for_histogram` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.3
    min_words_for_histogram: int = 100


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of each character class, each common word, and all other words combined."""

    lang: str | None
    characters: list[float]
    words: dict[str, float]
    rare: float


def _non_plain_chars(text: Column) -> Column:
    """Strip plain letters and whitespace. The result is short, so further counts on it are cheap."""
    return regexp_replace(text, f"[{WHITE_SPACE}{_PLAIN_LETTERS}]+", "")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(regexp_replace(text, f"[^{char_class}]+", ""))


def _class_counts(
    n_words: Column, word_chars: Column, non_plain: Column
) -> list[Column]:
    non_plain_counts = [
        _count_chars(non_plain, char_class) for char_class in _NON_PLAIN_CHAR_CLASSES
    ]
    other_count = F.length(
        regexp_replace(non_plain, f"[{''.join(_NON_PLAIN_CHAR_CLASSES)}]+", "")
    )
    return [word_chars - F.length(non_plain), n_words, *non_plain_counts, other_count]


def _weighted_prose(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the `lang`, `words` and per-word `weight` of each text that is mostly letters.

    Every text has the same total weight and exact duplicates count once, so that very long or
    heavily duplicated spam cannot dominate a language's reference.
    """
    keyed_docs = select_with_key(docs, "lang", null_to_empty("text").alias("text"))
    duplicate_counts = keyed_docs.groupBy("version").count().filter(col("count") > 1)
    with_counts = spread_join(
        keyed_docs, materialise(duplicate_counts, "copies"), ["version"], "left"
    ).fillna(1, ["count"])
    prose = with_counts.filter(
        F.length(_non_plain_chars(col("text")))
        <= _MAX_NON_PLAIN_RATIO * F.length("text")
    )
    prose = prose.withColumn("words", prevent_inlining(words("text"))).filter(
        size("words") >= max(1, min_words)
    )
    return prose.select(
        "lang", "words", (1 / size("words") / col("count")).alias("weight")
    )


def _build_reference(language: Row) -> LanguageReference:
    def normalise(value: float, total: float) -> float:
        return round(value / total, _DECIMALS)

    word_freqs = {
        word: normalise(weight, language.weight)
        for word, weight in sorted(language.common)
    }
    char_freqs = [
        normalise(weight, sum(language.classes)) for weight in language.classes
    ]
    return LanguageReference(
        language.lang, char_freqs, word_freqs, 1 - sum(word_freqs.values())
    )


def fit_language_references(
    docs: DataFrame,
    common_words: int = 20,
    min_words: int = 50,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Fit a reference for each `lang` (including null) from its documents that are mostly letters.

    Only documents with at least `min_words` words are used. Only the `max_languages` largest languages
    get a reference; documents in other languages are evaluated against the nearest of those.
    """
    weight = col("weight")
    weight_desc = F.round("weight", _DECIMALS).desc()
    with scratch_scope(docs.sparkSession):
        occurrences = _weighted_prose(docs, min_words).select(
            "lang", "weight", explode("words").alias("word")
        )
        vocabulary = materialise(
            occurrences.groupBy("lang", "word").agg(F.sum(weight).alias("weight")),
            "vocabulary",
        )
        class_counts = _class_counts(lit(1), F.length("word"), col("marks"))
        totals = (
            vocabulary.withColumn("marks", _non_plain_chars(col("word")))
            .groupBy("lang")
            .agg(
                F.sum(weight).alias("weight"),
                array(*(F.sum(n * weight) for n in class_counts)).alias("classes"),
            )
        )
        words_with_letters = vocabulary.filter(col("word").rlike(r"\p{L}"))
        top_words = top_k_per_group(
            words_with_letters, ["lang"], [weight_desc, "word"], common_words, "rank"
        )
        top_words = top_words.groupBy("lang").agg(
            collect_list(struct("word", "weight")).alias("common")
        )
        languages = (
            null_safe_join(totals, top_words, ["lang"])
            .orderBy(weight_desc, "lang")
            .take(max_languages)
        )
    return list(map(_build_reference, languages))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = flatten(
            transform(
                starts, lambda start: sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
            )
        )
        return size(array_distinct(positions))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(indexed_ngrams), count_covered_words)
        )

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(get(all_words, start + offset) for offset in range(_REPEAT_NGRAM_SIZE))
        )

    return let(
        transform(index_range(size(all_words) - _REPEAT_NGRAM_SIZE + 1), hash_ngram),
        count_repeated_words,
    )


def _value_counts(values: Column) -> Column:
    """Count each distinct value in an array, returning structs of `word` and `count`."""

    def run_length_encode(sorted_values: Column) -> Column:
        def encode_run(ends: Column, end: Column, run_index: Column) -> Column:
            length = end - coalesce(get(ends, run_index - 1), lit(-1))
            return struct(sorted_values[end].alias("word"), length.alias("count"))

        run_ends = F.filter(
            index_range(size(sorted_values)),
            lambda i: ~sorted_values[i].eqNullSafe(get(sorted_values, i + 1)),
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, run_index: encode_run(ends, end, run_index)
            ),
        )

    return let(sort_array(values), run_length_encode)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def jensen_shannon_distance(observed: Column, expected: Column) -> Column:
    """Return the distance (0 to 1) between two probability arrays. Bins that are zero in either may be omitted."""

    def bin_overlap(p: Column, q: Column) -> Column:
        return when(
            (p > 0) & (q > 0), p * log2((p + q) / p) + q * log2((p + q) / q)
        ).otherwise(0.0)

    return sqrt(
        greatest(
            1 - _array_sum(zip_with(observed, expected, bin_overlap)) / 2, lit(0.0)
        )
    )


def _distance_to_limit_ratio(
    distance: Column, limit: float, n_bins: Column, n_observations: Column
) -> Column:
    """Divide the distance by its limit, after widening the limit by the expected sampling noise."""
    sampling_noise = n_bins / (8 * ln(lit(2.0)) * n_observations)
    return distance / sqrt(limit**2 + sampling_noise)


def _compare_to_reference(
    profile: Column, reference: Column, rules: QualityRules
) -> Column:
    """Return a struct of both distances to a reference. Results within the limits sort first, then by distance."""
    n_words = profile["n_words"]
    class_counts = profile["classes"]
    n_chars = profile["word_chars"] + n_words

    def compute_word_distance(matched: Column) -> Column:
        counts = array_append(
            matched["count"].cast("array<double>"),
            n_words - _array_sum(matched["count"]),
        )
        expected = array_append(
            transform(matched["word"], lambda word: reference["words"][word]),
            reference["rare"],
        )
        return jensen_shannon_distance(
            transform(counts, lambda count: count / n_words), expected
        )

    def check_limits(distances: Column) -> Column:
        char_distance = distances[0]
        word_distance = distances[1]
        word_ratio = _distance_to_limit_ratio(
            word_distance, rules.max_word_distance, size(reference["words"]), n_words
        )
        max_ratio = greatest(
            _distance_to_limit_ratio(
                char_distance, rules.max_character_distance, size(class_counts), n_words
            ),
            when(n_words >= rules.min_words_for_histogram, word_ratio),
        )
        return struct(
            (max_ratio > 1).alias("misfit"),
            word_distance.alias("word_distance"),
            char_distance.alias("character_distance"),
            reference["lang"].alias("lang"),
        )

    matched = F.filter(
        profile["common"],
        lambda entry: map_contains_key(reference["words"], entry["word"]),
    )
    char_distance = jensen_shannon_distance(
        transform(class_counts, lambda n: n / n_chars), reference["characters"]
    )
    return let(array(char_distance, let(matched, compute_word_distance)), check_limits)


def _text_profile(text: Column, vocabulary: Sequence[str]) -> Column:
    def build_profile(
        all_words: Column, non_plain: Column, word_chars: Column
    ) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": word_chars,
            "n_symbols": _count_chars(non_plain, _SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_ngram_words(all_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            array(*_class_counts(size(all_words), word_chars, non_plain)).alias(
                "classes"
            ),
            _value_counts(
                F.filter(all_words, lambda word: word.isin(*vocabulary))
            ).alias("common"),
        )

    def profile_words(all_words: Column) -> Column:
        word_chars = F.length(concat_ws("", all_words))
        return let(
            _non_plain_chars(text),
            lambda non_plain: let(
                word_chars, lambda chars: build_profile(all_words, non_plain, chars)
            ),
        )

    return let(words(text), profile_words)


def quality_metrics(
    text: Column, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    """Return the `evaluate_quality` metrics for one text as a struct."""
    reference_array = from_json(
        lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_TYPE,
    )
    vocabulary = sorted({word for reference in references for word in reference.words})

    def build_metrics(profile: Column, nearest: Column) -> Column:
        n_words = profile["n_words"]
        failed = (n_words < rules.min_words) | (
            100 * profile["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *(profile[name].alias(name) for name in count_fields),
            failed.alias("base_failed"),
            (~failed & ~nearest["misfit"].eqNullSafe(True)).alias("kept"),
            nearest["lang"].alias("nearest_lang"),
            nearest["character_distance"].alias("character_distance"),
            nearest["word_distance"].alias("word_distance"),
        )

    def evaluate_profile(profile: Column) -> Column:
        comparisons = transform(
            reference_array,
            lambda reference: _compare_to_reference(profile, reference, rules),
        )
        return let(
            when(profile["n_words"] > 0, array_min(comparisons)),
            lambda nearest: build_metrics(profile, nearest),
        )

    return let(_text_profile(null_to_empty(text), vocabulary), evaluate_profile)


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the base counts, `base_failed`, `kept`, and the distances from the `nearest_lang`.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
    earlier line) and `n_repeat_words` (words in trigrams that occur more than once). A document is
    kept if it passes the base rules and matches any reference, so a wrong or missing language tag
    does not cause rejection. Ties between languages are broken by name. A text without words fails
    the base rules and has null distances. If there are no references, only the base rules apply.
    """
    return with_struct_fields(docs, quality_metrics(col("text"), references, rules))


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, unchanged."""
    return docs.filter(quality_metrics(col("text"), references, rules)["kept"])
