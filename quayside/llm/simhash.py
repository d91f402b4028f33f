"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The 64 bits form a ring of segments. If two fingerprints are within a Hamming distance threshold, there is
a segment from which every chain of consecutive segments stays within its proportional share of it (Qin and
Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). The first two segments
of a chain provide the blocking keys for candidate pairs, and longer chains prune those candidates.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from quayside.functions.columns import ColumnOrName, hash_bucket
from quayside.llm.batches import values_of, align_batches_to_groups
from quayside.llm.documents import (
    KEY,
    filter_by_keys,
    select_with_key,
    join_document_results,
)
from quayside.llm.text import index_range, null_to_empty
from quayside.operators.graphs import connected_components
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

TILE_ROWS = 8192

_BITS = 64
_HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased first. A text shorter than a shingle is one shingle, and one without words gives 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text, shingle_words) for text in values_of(texts)), pa.int64()
        )

    return fingerprints(null_to_empty(text).cast("binary"))


def _mask(bits: np.ndarray) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


class Ring:
    """Pigeonring filter that splits 64 bits into `max_distance` + 1 segments, so a viable chain starts with an exact match."""

    def __init__(self, max_distance: int, n_subsegments: int = 4):
        if not 0 <= max_distance < _BITS:
            raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
        n_segments = max_distance + 1
        segments = np.array_split(np.arange(_BITS), n_segments)
        masks = np.array([_mask(bits) for bits in segments])
        self.budgets = [
            length * max_distance // n_segments for length in range(1, n_segments + 1)
        ]
        self.chains = np.array(
            [
                np.bitwise_or.accumulate(np.roll(masks, -start))
                for start in range(n_segments)
            ]
        )
        # A two-segment chain may differ in one bit of its second segment, so at most one subsegment differs.
        self.keys = [
            (
                start,
                masks[start] | (masks[(start + 1) % n_segments] & ~_mask(subsegment)),
            )
            for start in range(n_segments)
            for subsegment in np.array_split(
                segments[(start + 1) % n_segments], n_subsegments
            )
        ]

    def survivors(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains from `starts` are all within budget. The last is the full Hamming check."""
        candidates = np.arange(len(diff_bits))
        for chain, budget in zip(self.chains.T, self.budgets):
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates] & chain[starts[candidates]])
                <= budget
            ]
        return candidates


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every node points to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots


def _spanning_links(entries: DataFrame, ring: Ring) -> DataFrame:
    """Find near-duplicate edges within each bounded-size `bucket`. One edge per fingerprint preserves connectivity."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "bucket"):
            buckets, starts, fingerprints = (
                batch[name].to_numpy() for name in ("bucket", "start", "fingerprint")
            )
            bucket_ends = np.searchsorted(buckets, buckets, side="right")
            distinct, nodes = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(distinct))
            rows = np.arange(len(fingerprints))
            for offset in count(1):
                rows = rows[rows + offset < bucket_ends[rows]]
                if not len(rows):
                    break
                candidates = rows[roots[nodes[rows]] != roots[nodes[rows + offset]]]
                matches = candidates[
                    ring.survivors(
                        (
                            fingerprints[candidates] ^ fingerprints[candidates + offset]
                        ).view(np.uint64),
                        starts[candidates],
                    )
                ]
                _union_sets(roots, nodes[matches], nodes[matches + offset])
            non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
            yield pa.record_batch(
                {"node": distinct[non_roots], "target": distinct[roots[non_roots]]}
            )

    partitioned = (
        entries.select("bucket", "start", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(find_edges, "node long, target long")


def _tile_counts(entries: DataFrame, output_col: str, tile_rows: int) -> DataFrame:
    return entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_rows).cast("int").alias(output_col)
    )


def _cross_tile_buckets(
    tiled: DataFrame, components: DataFrame, tile_rows: int
) -> DataFrame:
    """Build bounded-size buckets that pair every tile with the fingerprints outside its bucket's largest component.

    Bucket skew comes from one large cluster of near duplicates. Its members are already connected and
    need no further comparison with each other, so the cost scales with the outliers instead of all pairs.
    """
    members = tiled.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = materialise(
        members.withColumn("component", coalesce("component", "fingerprint")), "crowds"
    )
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    outliers = materialise(
        spread_join(members, largest, ["bucket"]).filter("component != largest"),
        "strays",
    )
    shard_counts = _tile_counts(outliers, "shares", tile_rows)
    member_replicas = spread_join(members, shard_counts, ["bucket"]).withColumn(
        "share", explode(index_range(col("shares")))
    )
    outlier_replicas = spread_join(outliers, shard_counts, ["bucket"]).withColumn(
        "share", hash_bucket(["fingerprint"], col("shares"))
    )
    outlier_replicas = outlier_replicas.withColumn(
        "tile", explode(index_range(col("tiles")))
    ).select(member_replicas.columns)
    return member_replicas.unionByName(outlier_replicas).withColumn(
        "bucket", xxhash64("bucket", "tile", "share")
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign a connected `component` to each distinct `fingerprint` that is within `max_distance` bits of another.

    Buckets with more than `tile_rows` fingerprints are searched in tiles of about that size, without losing matches.
    """
    ring = Ring(max_distance)
    blocking_keys = [
        struct(
            xxhash64(
                lit(key_index), col("fingerprint").bitwiseAND(int(mask.view(np.int64)))
            ).alias("bucket"),
            lit(start).alias("start"),
        )
        for key_index, (start, mask) in enumerate(ring.keys)
    ]
    entries = fingerprints.select("fingerprint", inline(array(*blocking_keys)))
    skewed_buckets = _tile_counts(entries, "tiles", tile_rows).filter("tiles > 1")
    skewed_buckets, n_skewed = materialise_with_metric(
        skewed_buckets, "crowded", F.count("*")
    )
    if n_skewed:
        tiled = spread_join(entries, skewed_buckets, ["bucket"], "left").fillna(
            1, ["tiles"]
        )
        tiled = tiled.withColumn(
            "tile", hash_bucket(["bucket", "fingerprint"], col("tiles"))
        )
        edges = materialise(
            _spanning_links(
                tiled.withColumn("bucket", xxhash64("bucket", "tile")), ring
            ),
            "links",
        )
        cross_tile_entries = _cross_tile_buckets(
            tiled.filter("tiles > 1"), connected_components(edges), tile_rows
        )
        edges = edges.unionByName(_spanning_links(cross_tile_entries, ring))
    else:
        edges = _spanning_links(entries, ring)
    return connected_components(edges).toDF("fingerprint", "component")


def _label_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each document's `KEY`, `fingerprint`, `component_id`, canonical flag (`leads`) and row count (`rows`)."""

    def build_labels() -> DataFrame:
        fingerprints = materialise(
            select_with_key(
                docs, "doc_id", simhash("text", shingle_words).alias("fingerprint")
            ),
            "prints",
        )
        first_docs = fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY, "doc_id")).alias("first")
        )
        first_docs = materialise(first_docs, "firsts")
        members = first_docs.join(
            fingerprint_components(first_docs, max_distance, tile_rows),
            "fingerprint",
            "left",
        )
        members = materialise(
            members.withColumn("component", coalesce("component", "fingerprint")),
            "members",
        )
        canonical_docs = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        canonical_lookup = spread_join(members, canonical_docs, ["component"]).select(
            "fingerprint", "leader"
        )
        is_canonical = (col("doc") == col("leader.doc")) & (
            col("version") == col("leader.version")
        )
        label_cols = [
            "fingerprint",
            col("leader.doc_id").alias("component_id"),
            is_canonical.alias("leads"),
        ]
        return (
            spread_join(fingerprints, canonical_lookup, ["fingerprint"])
            .groupBy(*KEY, *label_cols)
            .agg(F.count("*").alias("rows"))
        )

    return materialise_and_clean_up(docs.sparkSession, "near-duplicates", build_labels)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Fingerprints are
    deduplicated before the search. Null and blank texts have fingerprint 0 and are matched like any
    other. `component_id` is null only if every id in the group is null.
    """
    labels = _label_documents(docs, shingle_words, max_distance, tile_rows).drop(
        "leads", "rows"
    )
    return join_document_results(docs, labels, lambda result: result.dropFields(*KEY))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicate_groups` group, unchanged."""
    canonical_docs = _label_documents(
        docs, shingle_words, max_distance, TILE_ROWS
    ).filter("leads")
    unique_keys = canonical_docs.filter("rows = 1")
    duplicate_keys = canonical_docs.filter("rows > 1")
    if duplicate_keys.isEmpty():
        return filter_by_keys(docs, unique_keys)
    return filter_by_keys(docs, unique_keys).union(
        filter_by_keys(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )
