"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of unsigned columns. Collision-free for a single column."""
    hashes = splitmix64(columns[0] + ODD_MULTIPLIER)
    for column in columns[1:]:
        hashes = splitmix64(hashes + column)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def argsort_uint64(values: np.ndarray) -> np.ndarray:
    """Like `argsort` for uint64, but faster: sorts each value's high bits with its index packed into the low bits."""
    index_bits = len(values).bit_length()
    unused_bits = 64 - int(values.max(initial=1)).bit_length()
    index_mask = np.uint64(2**index_bits - 1)
    packed = values << np.uint64(unused_bits)
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    if (
        unused_bits < index_bits
        and ((ordered := values[order])[1:] < ordered[:-1]).any()
    ):
        return order[np.argsort(ordered, kind="stable")]
    return order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a uint64 array and each element's index into them."""
    order = argsort_uint64(values)
    sorted_values = values[order]
    starts = run_starts(sorted_values)
    codes = np.empty_like(order)
    codes[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    return sorted_values[starts], codes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def run_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding `target_size` by less than the size of its last item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def list_array(lists: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(values) for values in lists]))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate([np.empty(0, dtype), *lists])
    )


def list_views(array: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    values = array.values.to_numpy()
    offsets = array.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array by splitting `data` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array. Inverse of `to_binary_array`."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
