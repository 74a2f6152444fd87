"""Conversions between Arrow and numpy within Spark tasks.

Token IDs are stored as one binary value per row, encoded as little-endian unsigned 32-bit integers. Spark can slice,
concatenate and hash this representation without unpacking it.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

BATCH_BYTES = 4 << 20


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into ``(start, stop)`` ranges, each exceeding ``target_size`` by less than its last item."""
    if len(sizes):
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        yield from pairwise(
            [
                0,
                *(np.flatnonzero(np.diff(starts // target_size)) + 1).tolist(),
                len(sizes),
            ]
        )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``column``, to bound a task's working memory."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)
            # The allocators would otherwise retain a batch's peak memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert consecutive segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from ``values``, with one list per pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def filter_list_items(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the items of each list by a boolean ``mask`` over the flattened values."""
    offsets = np.searchsorted(
        np.flatnonzero(mask), lengths_to_offsets(lists.value_lengths())
    )
    return to_list_array(offsets, lists.flatten().filter(mask))


def ids_to_binary(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    """Encode ``ids`` as one binary value per pair of adjacent ``offsets``."""
    byte_offsets = pa.array(offsets * ID_BYTES, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(ids.astype(ID_TYPE))],
    )


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
