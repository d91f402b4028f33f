"""Exact substring deduplication using the maximal repeats of a distributed suffix array.

1. The suffix array is sparse: it holds only suffixes that start at an anchor, about one in 35. Anchors
   are content-defined, so every occurrence of a long repeat has the same anchors.
2. Each suffix carries its context: the bytes of all windows that selected its anchor. Unique anchors are
   dropped, and identical contexts are aggregated into one entry with a count, which handles heavy duplication.
3. Spark sorts the entries. Each task scans the longest-common-prefix (LCP) intervals with a stack and
   checks them for left diversity, which yields the maximal repeats and all their members.
4. A skewed anchor, with too many distinct contexts for one task, is searched recursively with longer anchors.

Text DataFrames contain the `KEY` columns, `bytes`, the number of `copies`, and the position of the
earliest copy in `first_doc` and `first_start`.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    first,
    floor,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.batches import to_record_batches, iter_rows
from quayside.llm.documents import KEY, select_with_key, join_document_results
from quayside.llm.repeat_intervals import (
    MAX_WINDOW_BYTES,
    MIN_ANCHOR_BYTES,
    anchored_runs,
    maximal_repeat_groups,
)
from quayside.llm.text import let, null_to_empty
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

_ORIGIN = ("copies", "first_doc", "first_start")
_CONTEXT_KEY = ("anchor", "digest")
_GROUP = ("length", "group_id", "occurrences", "first_doc", "first_start")
_CONTEXTS = pa.schema(
    [
        *((name, pa.int64()) for name in (*KEY, *_ORIGIN, "anchor", "start", "lead")),
        ("bytes", pa.binary()),
    ]
)
_MEMBERS = pa.schema(
    [(name, pa.int64()) for name in (*_CONTEXT_KEY, "offset", *_GROUP)]
)


def _unique_anchor_runs(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return, for each text, the indices of the runs whose anchor is globally unique.

    Finding unique anchors instead of repeated ones avoids a join, so a frequent anchor costs one row per task.
    """

    @arrow_udf("array<long>")
    def extract_anchors_udf(batch: pa.Array) -> pa.Array:
        def extract_anchors(text: bytes) -> np.ndarray:
            return np.concatenate(
                [runs[:, 0] for runs in anchored_runs(text, window_bytes, anchor_bytes)]
            )

        return pa.array(
            [extract_anchors(text.as_py()) for text in batch], pa.list_(pa.int64())
        )

    runs = texts.select(
        *KEY, "copies", posexplode(extract_anchors_udf("bytes")).alias("run", "anchor")
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("copies").alias("copies"), *(F.min(c).alias(c) for c in (*KEY, "run"))
    )
    unique_runs = anchor_stats.where("copies = 1").select(*KEY, "run").repartition(*KEY)
    return unique_runs.groupBy(*KEY).agg(sort_array(collect_list("run")).alias("lone"))


def _repeated_contexts(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each run with a repeated anchor: its `bytes`, its `start`, and the anchor's offset in it (`lead`)."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *metadata, text, unique_indices in iter_rows(batches):
            unique_indices = np.array(unique_indices or (), np.int64)
            run_offset = 0
            for runs in anchored_runs(text, window_bytes, anchor_bytes):
                low, high = np.searchsorted(
                    unique_indices, (run_offset, run_offset + len(runs))
                )
                if high - low < len(runs):
                    for anchor_hash, start, anchor_pos, end in np.delete(
                        runs, unique_indices[low:high] - run_offset, axis=0
                    ).tolist():
                        yield *metadata, anchor_hash, start, anchor_pos - start, text[
                            start:end
                        ]
                run_offset += len(runs)

    unique_runs = materialise(
        _unique_anchor_runs(texts, window_bytes, anchor_bytes), "lone-runs"
    )
    joined = texts.join(unique_runs.hint("merge"), list(KEY), "left").select(
        *KEY, *_ORIGIN, "bytes", "lone"
    )
    contexts = joined.mapInArrow(
        lambda batches: to_record_batches(extract_contexts(batches), _CONTEXTS),
        from_arrow_schema(_CONTEXTS),
    )
    return contexts.withColumn("digest", xxhash64("bytes"))


def _scan_suffix_array(entries: DataFrame, window_bytes: int) -> DataFrame:
    """Sort the entries into a suffix array and return each entry's repeat groups with their `offset` in the entry."""

    def find_group_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for anchor, anchor_rows in groupby(iter_rows(batches, 4096), itemgetter(0)):
            _, suffixes, prefixes, digests, copies, docs, starts = zip(*anchor_rows)
            for left, right, group in maximal_repeat_groups(
                suffixes, [prefix[::-1] for prefix in prefixes], copies, window_bytes
            ):
                offsets = [len(prefixes[i]) - left for i in group]
                repeat = prefixes[group[0]][offsets[0] :] + suffixes[group[0]][:right]
                first_occurrence = min(
                    (docs[i], starts[i] + offset) for i, offset in zip(group, offsets)
                )
                group_fields = (
                    len(repeat),
                    xxhash.xxh64_intdigest(repeat) >> 1,
                    sum(copies[i] for i in group),
                    *first_occurrence,
                )
                for i, offset in zip(group, offsets):
                    yield anchor, digests[i], offset, *group_fields

    anchor_offset = col("lead").cast("int")
    suffix = substr("bytes", anchor_offset + 1).alias("suffix")
    prefix = substr("bytes", lit(1), anchor_offset).alias("before")
    suffix_array = entries.select("anchor", suffix, prefix, "digest", *_ORIGIN)
    suffix_array = suffix_array.repartition("anchor").sortWithinPartitions(
        "anchor", "suffix"
    )
    return suffix_array.mapInArrow(
        lambda batches: to_record_batches(find_group_members(batches), _MEMBERS),
        from_arrow_schema(_MEMBERS),
    )


def _find_repeat_occurrences(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, max_entries: int
) -> DataFrame:
    """Return every repeat group occurrence in `texts`: the text's `KEY`, the `start` offset and the `_GROUP` columns."""
    contexts = materialise(
        _repeated_contexts(texts, window_bytes, anchor_bytes), "contexts"
    )
    first_occurrence = F.min(
        struct("first_doc", (col("first_start") + col("start")).alias("first_start"))
    )
    entries = contexts.groupBy(*_CONTEXT_KEY).agg(
        first("lead").alias("lead"),
        first("bytes").alias("bytes"),
        F.sum("copies").alias("copies"),
        first_occurrence.alias("first"),
    )
    entries = materialise(entries.select("*", "first.*").drop("first"), "entries")
    skewed_anchors = entries.groupBy("anchor").count().where(col("count") > max_entries)
    skewed_anchors, n_skewed = materialise_with_metric(
        skewed_anchors, "crowded", count("*")
    )
    if n_skewed and anchor_bytes < window_bytes:
        entries = materialise(
            spread_join(entries, skewed_anchors, ["anchor"], "left"), "entries"
        )
        # Grow the anchor halfway to the window size. A full-window anchor has only one context, so the recursion ends.
        skewed_entries = entries.where("count IS NOT NULL").withColumnsRenamed(
            dict(zip(_CONTEXT_KEY, KEY))
        )
        skewed_members = _find_repeat_occurrences(
            skewed_entries,
            window_bytes,
            (anchor_bytes + window_bytes + 1) // 2,
            max_entries,
        )
        members = _scan_suffix_array(
            entries.where("count IS NULL"), window_bytes
        ).union(skewed_members)
    else:
        members = _scan_suffix_array(entries, window_bytes)
    occurrences = spread_join(
        contexts.select(*KEY, *_CONTEXT_KEY, "start"),
        materialise(members, "members"),
        _CONTEXT_KEY,
    )
    return occurrences.select(
        *KEY, (col("start") + col("offset")).alias("start"), *_GROUP
    )


def _utf8() -> Column:
    return null_to_empty("text").cast("binary")


def maximal_repeats(
    docs: DataFrame, min_bytes: int = 100, max_entries: int = 100_000
) -> DataFrame:
    """Return one row per occurrence of each repeat group of at least `min_bytes` UTF-8 bytes.

    An occurrence is located by document id `doc`, text hash `version` and byte offset `start`. Its
    group has a `group_id`, a `length`, a number of `occurrences`, and a `first_doc` and `first_start`.
    A group ends where its occurrences differ or its anchor's context ends, so a much longer repeat is
    returned as a chain of overlapping groups. A task holds at most `max_entries` contexts per anchor.
    """
    if not MIN_ANCHOR_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {MIN_ANCHOR_BYTES} to {MAX_WINDOW_BYTES}"
        )
    texts = select_with_key(docs, _utf8().alias("bytes")).where(
        length("bytes") >= min_bytes
    )
    texts = texts.withColumns(
        {"copies": lit(1), "first_doc": col("doc"), "first_start": lit(0)}
    )
    return _find_repeat_occurrences(
        texts, min_bytes, max(MIN_ANCHOR_BYTES, min(32, min_bytes // 3)), max_entries
    )


def _duplicate_spans(repeats: DataFrame, min_bytes: int) -> DataFrame:
    """Merge all occurrences except each group's first into sorted, maximal byte `spans` per document."""
    duplicates = repeats.where(
        (col("doc") != col("first_doc")) | (col("start") != col("first_start"))
    )
    # Occurrences that start within `min_bytes` of each other overlap, so they can be merged by an aggregate.
    buckets = duplicates.groupBy(*KEY, floor(col("start") / min_bytes)).agg(
        F.min("start").alias("start"), F.max(col("start") + col("length")).alias("end")
    )
    doc_window = Window.partitionBy(*KEY).orderBy("start")
    is_new_span = col("start") > F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = buckets.withColumn("opens", is_new_span).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    span = struct(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    merged_spans = with_span_ids.groupBy(*KEY, "run").agg(span.alias("span"))
    return merged_spans.groupBy(*KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from the bytes of one text and build the result struct for `remove_repeated_bytes`."""

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        def is_continuation_byte(pos: Column) -> Column:
            return substr(text, pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

        candidates = sequence(offset, offset + 3 * direction)
        return coalesce(
            get(F.filter(candidates, lambda pos: ~is_continuation_byte(pos)), 0), offset
        )

    def concat_slices(starts: Column, ends: Column) -> Column:
        slices = zip_with(
            starts,
            ends,
            lambda start, end: substr(text, start + 1, end - start).cast("string"),
        )
        return concat_ws("", slices)

    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    kept_text = concat_slices(
        transform(starts, lambda start: align_to_char_boundary(start, 1)),
        transform(ends, lambda end: align_to_char_boundary(end, -1)),
    )
    kept_bytes = concat_slices(starts, ends).cast("binary")
    return struct(
        spans.alias("removed_spans"),
        kept_bytes.alias("kept_bytes"),
        kept_text.alias("kept_text"),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, max_entries: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Substrings never cross documents,
    may overlap, and are matched against the original input. Adds `removed_spans` (maximal ranges, as
    byte `start` and `end`), `kept_bytes`, and `kept_text`, which also drops partial UTF-8 characters
    at span boundaries. Nothing is removed from null or short texts; null gives empty results.
    """
    spans = materialise_and_clean_up(
        docs.sparkSession,
        "spans",
        lambda: _duplicate_spans(
            maximal_repeats(docs, min_bytes, max_entries), min_bytes
        ),
    )

    def build_result(matched: Column) -> Column:
        doc_spans = coalesce(
            matched["spans"], array().cast(spans.schema["spans"].dataType)
        )
        return let(_utf8(), lambda text: _remove_spans(text, doc_spans))

    return join_document_results(docs, spans, build_result)
