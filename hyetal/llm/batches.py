"""Run Python on the executors over Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target input size per kernel call, in text bytes or list items. May be exceeded by up to one row.
SLICE_SIZE = 2 << 20

Kernel = Callable[[pa.Array], pa.Array]


def apply_batched(
    kernel_factory: Callable[[], Kernel], return_type: str, values: Column
) -> Column:
    """Apply a kernel to a column of non-null strings or arrays.

    ``kernel_factory`` is called once per non-empty task, so use it for setup such as model loading.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, iter_slices(batch))
        # Spark keeps idle workers alive, and Arrow would otherwise retain their peak batch memory.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``values``, each of roughly ``SLICE_SIZE``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = lengths_to_offsets(length_fn(values).to_numpy())[:-1] // SLICE_SIZE
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)), len(values)]
    ):
        yield values[start:stop]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary(
    packed: pa.BinaryArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ``dtype`` view of a binary array, and the row offsets into that view."""
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array; the inverse of ``unpack_binary``."""
    byte_offsets = pa.array(
        offsets.astype(np.int64) * data.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )
