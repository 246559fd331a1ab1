"""Tokenize a batch of texts into words without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsift.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    splitmix64,
)

# Word delimiters. Both sets are ASCII, so they never split a multi-byte UTF-8 character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LEADING_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts with A-Z lowercased. Text `i` has the words in `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text on the bytes in `separators`. A null text has no words."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        raw, text_starts = from_binary_array(terminated)
        # Pad the buffer so that every word can be read eight bytes at a time.
        data = raw.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            ends - starts,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        sums = splitmix64(
            uint64_view[self.starts] & _LEADING_BYTES[np.minimum(lengths, 8)]
        )
        long_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_blocks)
        blocks = (
            uint64_view[self.starts[word_idx] + block_offsets]
            & _LEADING_BYTES[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        block_hashes = splitmix64(
            blocks + block_offsets.view(np.uint64) * ODD_MULTIPLIER
        )
        sums[long_idx] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return splitmix64(sums + lengths.view(np.uint64) * ODD_MULTIPLIER)


def split_batches_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of up to roughly `max_bytes` of `text`. Individual texts are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"].cast(pa.large_binary()))
            .fill_null(0)
            .to_numpy()
            + 1
        )
        total_bytes = int(sizes.sum())
        for batch_slice in slice_by_size(
            sizes, total_bytes // (total_bytes // max_bytes + 1) + 1
        ):
            yield batch[batch_slice]
