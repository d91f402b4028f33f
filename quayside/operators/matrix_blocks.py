"""Matrix products on one block of sparse vectors, run inside Spark tasks.

A block is an Arrow table or batch with the columns `id`, `features` and `weights`.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CELLS = 4_000_000

Block = pa.Table | pa.RecordBatch


def distinct_features(block: Block) -> pa.Array:
    """Return the distinct features of a block in ascending order."""
    return pc.unique(pc.list_flatten(block["features"])).sort()


def to_dense_matrix(block: Block, features: pa.Array) -> np.ndarray:
    """Convert a block to a dense matrix with one column per entry in `features`, ignoring other features."""
    rows = np.repeat(
        np.arange(block.num_rows), np.asarray(pc.list_value_length(block["features"]))
    )
    columns = np.asarray(
        pc.index_in(pc.list_flatten(block["features"]), features).fill_null(-1)
    )
    is_known = columns >= 0
    matrix = np.zeros((block.num_rows, len(features)))
    matrix[rows[is_known], columns[is_known]] = np.asarray(
        pc.list_flatten(block["weights"])
    )[is_known]
    return matrix


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` positive scores."""
    k = min(k, scores.shape[1])
    rows = np.repeat(np.arange(len(scores)), k)
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
    is_positive = scores[rows, columns] > 0
    return rows[is_positive], columns[is_positive]


def feature_products(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero dot products between each block's features (upper triangle only)."""
    for block in blocks:
        features = distinct_features(block)
        if block.num_rows > 1 and block.num_rows * len(features) > _MAX_CELLS:
            midpoint = block.num_rows // 2
            yield from feature_products([block[:midpoint], block[midpoint:]])
            continue
        matrix = to_dense_matrix(block, features)
        chunk_size = 1 + _MAX_CELLS // (1 + len(features))
        for start in range(0, len(features), chunk_size):
            products = np.triu(matrix[:, start : start + chunk_size].T @ matrix, start)
            left, right = np.nonzero(products)
            columns = [
                features.take(left + start),
                features.take(right),
                products[left, right],
            ]
            yield pa.record_batch(columns, names=["feature", "other", "product"])


def top_k_similar(block: Block, k: int) -> pa.Table:
    """Find each unit vector's `k` nearest neighbours in the block, keeping only positive cosine similarities."""
    block = block.sort_by("id")
    matrix = to_dense_matrix(block, distinct_features(block))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, 0.0)
    rows, columns = _top_k_per_row(scores, k)
    matches = [
        block["id"].take(rows),
        block["id"].take(columns),
        np.minimum(scores[rows, columns], 1.0),
    ]
    return pa.table(matches, names=["id", "other", "similarity"])


def top_k_similar_by_bucket(vectors: pa.Table, k: int) -> pa.Table:
    """Apply `top_k_similar` to the vectors in each `bucket`."""
    vectors = vectors.sort_by("bucket")
    _, starts, sizes = np.unique(
        vectors["bucket"].to_numpy(), return_index=True, return_counts=True
    )
    return pa.concat_tables(
        top_k_similar(vectors.slice(start, size), k)
        for start, size in zip(starts, sizes)
    )
