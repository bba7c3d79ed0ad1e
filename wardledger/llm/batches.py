"""Utilities for processing texts with NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 2 << 20


def map_texts(
    docs: DataFrame,
    result_ddl: str,
    batch_fn: Callable[[pa.BinaryArray], Sequence],
    column: str = "text",
) -> DataFrame:
    """Add the columns defined by `result_ddl`, replacing existing columns with the same names.

    `batch_fn` receives about 2 MB of `column` values as bytes and returns one sequence per result column.
    Values are never split across batches, and nulls are passed as empty bytes.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    names = [name.lower() for name in docs.columns]
    input_idx = names.index(column.lower())
    passthrough = [i for i, name in enumerate(names) if name not in result_schema.names]
    renamed_df = docs.toDF(*(f"_{i}" for i in range(len(names))))
    schema = StructType([*(renamed_df.schema[i] for i in passthrough), *result_schema])

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_idx):
            results = batch_fn(batch[input_idx].cast(pa.binary()).fill_null(b""))
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[i] for i in passthrough), *arrays], schema.names
            )

    return renamed_df.mapInArrow(add_columns, schema).toDF(
        *(docs.columns[i] for i in passthrough), *result_schema.names
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about 2 MB of `column`, plus at most one large value."""
    for batch in batches:
        starts = find_run_starts(
            sizes_to_offsets(_byte_sizes(batch[column]))[:-1] // _BATCH_BYTES
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text or numeric list."""
    if pa.types.is_list(values.type):
        return values.value_lengths().fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - starts.repeat(np.diff(starts, append=len(values)))
