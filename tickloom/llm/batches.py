"""Moving between Arrow batches and flat NumPy arrays inside tasks, in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

MEBIBYTE = 1024 * 1024


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has about `size` bytes of `column`."""
    for batch in batches:
        _, offsets = to_bytes_and_offsets(batch[column])
        firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View text or binary values as their bytes end to end, and the offsets that divide them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(
        bounds, "i8" if is_large else "i4", values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Make binary values from a flat array and byte offsets into it."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Divide items into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), items
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return `start, start + 1, ...` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
