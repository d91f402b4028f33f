"""Group near-duplicate texts using MinHash signatures.

Changing just one word in a hundred flips more than a few bits of a SimHash fingerprint. The fraction of matching
positions in two MinHash signatures estimates the Jaccard similarity of their shingles, which such edits barely lower.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    size,
    xxhash64,
    zip_with,
)

from quayside.llm.batches import values_of
from quayside.llm.text import null_to_empty
from quayside.operators.graphs import connected_components
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import materialise

_SHINGLE_WORDS = 3
_SHINGLE_BATCH_SIZE = 4096
_BANDS, _BAND_PLACES = 16, 4
_NUM_PERMUTATIONS = _BANDS * _BAND_PLACES
_MIN_JACCARD_SIMILARITY = 0.5
# Multiplying by an odd number permutes the 64-bit hashes.
_PERMUTATIONS = np.array(
    [xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(_NUM_PERMUTATIONS)],
    np.uint64,
)


def _compute_minhash(text: str) -> np.ndarray:
    words = text.lower().encode().split() or [b""]
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64)
    batches = (
        hashes[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    return np.min(
        [np.outer(batch, _PERMUTATIONS).min(axis=0) for batch in batches], axis=0
    ).astype(np.int32)


def _minhash_signature(text: Column) -> Column:
    @arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(map(_compute_minhash, values_of(texts)), pa.list_(pa.int32()))

    return compute_signatures(text)


def minhash_duplicate_groups(texts_df: DataFrame) -> DataFrame:
    """Return the `group` of each `version` whose `text` has a near-duplicate (estimated Jaccard similarity >= 0.5).

    Each text is compared only with the first text in each of its LSH buckets, so cost is linear in group size.
    """
    signatures_df = materialise(
        texts_df.select(
            "version", _minhash_signature(null_to_empty("text")).alias("own")
        ).distinct(),
        "signatures",
    )
    band_hashes = (
        xxhash64(lit(band), F.slice("own", band * _BAND_PLACES + 1, _BAND_PLACES))
        for band in range(_BANDS)
    )
    bands_df = signatures_df.select(
        col("version").alias("node"), explode(array(*band_hashes)).alias("band")
    )
    representatives_df = (
        bands_df.groupBy("band")
        .agg(F.min("node").alias("target"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    candidates_df = (
        spread_join(bands_df, representatives_df, ["band"])
        .filter("node != target")
        .select("node", "target")
        .distinct()
    )
    pairs_df = candidates_df.join(signatures_df.toDF("node", "own"), "node").join(
        signatures_df.toDF("target", "other"), "target"
    )
    num_matches = size(
        array_remove(zip_with("own", "other", lambda left, right: left == right), False)
    )
    edges_df = pairs_df.filter(
        num_matches >= _MIN_JACCARD_SIMILARITY * _NUM_PERMUTATIONS
    ).select("node", "target")
    return connected_components(edges_df).toDF("version", "group")
