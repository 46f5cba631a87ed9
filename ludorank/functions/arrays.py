"""Conversions between Arrow columns and numpy arrays, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

ENTRIES_PER_CHUNK = 1 << 20


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Return the list lengths and flattened values of a list column."""
    lists = _combine_chunks(column)
    return lists.value_lengths().to_numpy().astype(np.int64), lists.flatten()


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from lengths and flattened values; the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(_to_offsets(lengths), values)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one row per vector."""
    lengths, values = flatten_lists(column)
    return (
        values.to_numpy()
        .astype(np.float64)
        .reshape(len(lengths), lengths.max(initial=0))
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_binary(lengths: np.ndarray, records: np.ndarray) -> pa.Array:
    """Pack fixed-size records into a binary array, with `lengths[i]` records in value `i`."""
    offsets = _to_offsets(lengths * records.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(column: ArrowColumn, dtype: np.dtype) -> np.ndarray:
    """Unpack the records packed by `to_binary`; zero-copy unless they span multiple chunks."""
    if isinstance(column, pa.ChunkedArray):
        # Concatenate with numpy, since an Arrow copy would stay in the worker's memory pool.
        arrays = [from_binary(chunk, dtype) for chunk in column.chunks if len(chunk)]
        return (
            arrays[0]
            if len(arrays) == 1
            else np.concatenate([np.empty(0, dtype), *arrays])
        )
    values = column.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype)


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its own list, given the list lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` scores in rank order; smaller ids win ties."""
    keys = pa.record_batch({"group": groups, "demerit": -scores, "id": ids})
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    return order[positions_within(run_lengths(groups[order])[1]) < k].astype(np.int64)


def row_chunks(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Yield row slices of at most `ENTRIES_PER_CHUNK` matrix entries, but at least one row."""
    chunk_rows = max(ENTRIES_PER_CHUNK // n_cols, 1)
    return (slice(start, start + chunk_rows) for start in range(0, n_rows, chunk_rows))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `max_size`; an oversized entry gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        yield slice(start, start := max(stop, start + 1))


def _to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
