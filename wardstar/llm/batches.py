"""Helpers for working with ragged arrays and running NumPy code on Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.sources.shipping import ship_library

# Intermediate arrays are tens of times larger than the input text, so batches are sliced to about this size.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def encode_utf8(column: str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) into one array."""
    range_offsets = offsets(counts)
    return np.repeat(starts - range_offsets[:-1], counts) + np.arange(range_offsets[-1])


def runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values."""
    if not len(values):
        return []
    return pairwise(
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    )


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterable[tuple[int, int]]:
    """Split items into (start, stop) chunks. A chunk may exceed `target_size` by less than its last item's size."""
    return runs(offsets(sizes)[:-1] // target_size)


def slice_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Yield batch slices with about `target_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with `counts[i]` values in row i, without copying `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets(counts) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row counts of a binary array. Inverse of `to_binary_array`."""
    contiguous = pa.concat_arrays(
        array.chunks if isinstance(array, pa.ChunkedArray) else [array]
    )
    counts = pc.binary_length(contiguous).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(contiguous.buffers()[2], dtype, counts.sum()), counts


def to_list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array with `counts[i]` values in row i."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def _release_memory() -> None:
    """Release unused memory. Spark keeps idle Python workers per UDF type, and each would stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`, skipping empty partitions."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            yield from func(chain([first_batch], batches))
        del first_batch
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of its input columns. The first must be non-null text.

    Only the UDF's arguments are sent to Python, so the DataFrame's other columns can have any name and type.
    """
    ship_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        slice_bounds = split_by_size(
            pc.binary_length(columns[0]).to_numpy(), SLICE_BYTES
        )
        results = pa.concat_arrays(
            [
                func(*(column[start:stop] for column in columns))
                for start, stop in slice_bounds
            ]
        )
        _release_memory()
        return results

    return F.arrow_udf(apply, return_type)
