"""Arrow helpers for streaming rows through Python tasks in bounded batches."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa


def values_of(column: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow column to Python objects."""
    return (value.as_py() for value in column)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples, converting at most `chunk_size` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of at most `batch_size` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), schema)
            ],
            schema,
        )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Input must be sorted by the numeric column `key`."""
    buffer = None
    for batch in batches:
        if not batch.num_rows:
            continue
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield buffer.slice(0, last_group_start)
            buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer
