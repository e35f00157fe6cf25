"""Vectorized helpers for variable-length sequences stored in one flat array."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows where any column differs from the prior row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]


def bisect(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary search all ranges at once for the first position where ``is_before`` is false.

    ``is_before(search_ids, positions)`` returns whether each position precedes its search target.
    """
    low, high = low.copy(), high.copy()
    active_ids = np.flatnonzero(low < high)
    while len(active_ids):
        middle = (low[active_ids] + high[active_ids]) >> 1
        go_right = is_before(active_ids, middle)
        low[active_ids[go_right]] = middle[go_right] + 1
        high[active_ids[~go_right]] = middle[~go_right]
        active_ids = active_ids[low[active_ids] < high[active_ids]]
    return low


def build_list_array(
    parent_indices: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. They must be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), values
    )


def build_span_array(
    parent_indices: np.ndarray, num_rows: int, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a list of ``(start, end)`` structs for each row."""
    return build_list_array(
        parent_indices,
        num_rows,
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array that splits ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
