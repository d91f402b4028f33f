"""Tests comparing SimHash groups with a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.corpus import WORD, documents, random_prose, read_corpus_rows


def reference_fingerprint(text: str | None) -> int:
    words = WORD.findall(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    groups = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_query_matches_all_pairs_reference(spark, small_tables):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_corpus_rows(small_tables, "documents")
    }
    components = reference_components(fingerprints)
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, small_tables).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_pairs_within_distance_share_a_bucket_key_and_pass_chain_filter(distance):
    ring = Ring(distance)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    is_matched = np.zeros(len(differences), bool)
    for start, mask in ring.keys:
        candidates = np.flatnonzero(differences & mask == 0)
        is_matched[
            candidates[
                ring.survivors(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert is_matched.all()


def test_chain_filter_prunes_pair_with_differing_bits_clustered_after_start():
    three_bits_in_third_segment = np.array([0b111 << 26] * 2, np.uint64)
    assert Ring(4).survivors(
        three_bits_in_third_segment, np.array([0, 3])
    ).tolist() == [1]


@pytest.mark.parametrize("tile_rows", [8192, 5])
def test_tiling_skewed_buckets_preserves_connected_components(spark, tile_rows):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    values = {
        flip_random_bits(rng, base_fingerprint, rng.randint(1, 7)) for _ in range(250)
    }
    for _ in range(40):
        variant = base_fingerprint ^ rng.getrandbits(14) << 50
        values |= {variant, variant ^ 0b1111 << 55}
    values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    labels = dict(fingerprint_components(fingerprints_df, 4, tile_rows).collect())
    expected = reference_components({value: value for value in values})
    pairs = {(labels.get(value, value), expected[value]) for value in values}
    assert (
        len(pairs)
        == len({actual_id for actual_id, _ in pairs})
        == len({expected_id for _, expected_id in pairs})
    )


def test_handles_edge_case_rows(spark):
    text = random_prose(random.Random(2), 40)
    long_text = random_prose(random.Random(3), 9000)
    rows = [(5, None), (3, ""), (9, " \t"), (7, text), (7, text), (None, text)]
    rows += [(8, "É one"), (1, long_text), (8, "two")]
    schema = "doc_id long, text string, fingerprint string, doc int"
    docs = documents(spark, [(*row, "mine", 1) for row in rows], schema)
    groups = near_duplicate_groups(docs).collect()
    expected_ids = {
        None: 3,
        "": 3,
        " \t": 3,
        text: 7,
        long_text: 1,
        "É one": 8,
        "two": 8,
    }
    assert len(groups) == len(rows)
    for row in groups:
        assert (row.fingerprint % 2**64, row.component_id, row.doc) == (
            reference_fingerprint(row.text),
            expected_ids[row.text],
            1,
        )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id, row.fingerprint) for row in deduplicated_df.collect()
    ) == [(n, "mine") for n in (1, 3, 7, 8, 8)]
