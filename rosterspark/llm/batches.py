"""Helpers for converting between Arrow batches and NumPy arrays in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
# Token IDs are serialized in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict keyed by column name."""
    for batch in batches:
        yield from batch.to_pylist()


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller but is never empty."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= batch_size:
            combined = pa.concat_batches(buffered)
            yield combined[:batch_size]
            buffered = [combined[batch_size:]]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes``. An oversized value gets its own batch."""
    for batch in batches:
        for start, end in iter_chunk_bounds(flatten_bytes(batch[column])[1], max_bytes):
            yield batch[start:end]


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` index ranges over the items delimited by ``offsets``.

    Each range has a total size of at most ``max_size`` or contains a single oversized item.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per range of ``items`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_dense_matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix with at least one column. Null lists become all-zero rows."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    value_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, dtype)
    matrix[value_mask] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def flatten_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of a binary array and its value offsets, measured in tokens."""
    data, offsets = flatten_bytes(values)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
