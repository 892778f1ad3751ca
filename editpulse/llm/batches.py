"""Helpers for vectorised text processing in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.session import get_unset_settings

# Intermediate arrays use ten to twenty times as much memory as the input text.
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set Spark's Arrow batch size limit to `BATCH_BYTES` unless it is already configured."""
    defaults = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    for key, value in get_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)


def slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices that each exceed `max_bytes` by at most their last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    bounds = [*run_starts((np.cumsum(sizes) - sizes) // max_bytes), len(values)]
    return map(slice, bounds, bounds[1:])


def chunk_batches(batches: Batches, max_bytes: int) -> Iterator[pa.Table]:
    """Group batches into tables that each exceed `max_bytes` by at most their last batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield `results`, then release unused memory that Arrow would retain in reused workers."""
    yield from results
    pa.default_memory_pool().release_unused()
    # NumPy also uses the system allocator.
    pa.system_memory_pool().release_unused()


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], col: Column, return_type: str
) -> Column:
    """Apply `func` to a string or binary column as an Arrow UDF, in size-bounded slices."""
    _configure_arrow_batch_size(SparkSession.active())

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[span]) for span in slices(batch, BATCH_BYTES)]
        )

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(process_batch, batches))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in each dependent expression.
    return process_batches.asNondeterministic()(col)


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition of `rows`, batched by the byte size of its `text` column."""
    _configure_arrow_batch_size(rows.sparkSession)

    def rebatch(batches: Batches) -> Batches:
        for batch in batches:
            yield from (batch[span] for span in slices(batch["text"], BATCH_BYTES))

    return rows.mapInArrow(
        lambda batches: _release_memory_after(func(rebatch(batches))), schema
    )


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each Arrow batch of `rows`, which must have a `text` column."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and the n + 1 offsets of a string or binary array of n values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `items` at the given element offsets."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n consecutive segments to their n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true `flags` in each segment delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment ascending and deduplicate it, returning the values and new offsets."""
    values = values.copy()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], sizes_to_offsets(
        count_per_segment(is_first[:-1], offsets)
    )
