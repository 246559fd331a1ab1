"""Read-only tables of sorted hashes, written by tasks and memory-mapped by workers."""

import uuid
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from fleetsift.llm.arrays import factorize, hash_rows, run_starts, argsort_uint64
from fleetsift.llm.files import is_mounted, resolve_filesystem, new_file
from fleetsift.llm.tally import Columns, assign_shards

# Well below the typical OS limit on memory mappings per process.
_MAX_MAPPED_SHARDS = 8192
_HASHES_PER_SLOT = 12


class _Shard(NamedTuple):
    """A memory-mapped shard.

    Slot `s` holds the sorted hashes `hashes[directory[s] : directory[s + 1]]`. A hash's values are `rows[:, code]`.
    """

    directory: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class HashTable:
    """A read-only hash table stored as one file per `ShardedAggregator` shard.

    Each file has a header of four sizes, followed by the rows, hashes, directory and codes. Value rows have low
    cardinality, so they are dictionary-encoded and each hash needs only a small code.

    The high 32 bits of a hash select its shard and slot, so with `hash_bytes=4` only the low 32 bits are stored. The
    false positive rate is then about three in a billion at any table size. With `hash_bytes=8`, lookups are exact up
    to 64-bit hash collisions.
    """

    folder: str
    name: str
    shards: int
    value_columns: int
    hash_bytes: int
    _mapped: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def new(
        cls,
        folder: str,
        name_prefix: str,
        shards: int,
        value_columns: int,
        hash_bytes: int,
    ) -> "HashTable":
        return cls(
            folder,
            f"{name_prefix}-{uuid.uuid4().hex}",
            shards,
            value_columns,
            hash_bytes,
        )

    def write_shard(self, shard: int, hashes: np.ndarray, values: Columns) -> None:
        """Write a shard. Idempotent: a retried task rewrites the same file."""
        unique_value_hashes, codes = factorize(hash_rows(values))
        unique_indices = np.empty(len(unique_value_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        slot_count = len(hashes) // _HASHES_PER_SLOT + 1
        slots = self._slots(hashes, slot_count)
        fingerprints = hashes.astype(f"u{self.hash_bytes}")
        order = argsort_uint64(
            hashes
            if self.hash_bytes == 8
            else slots.view(np.uint64) << 32 | fingerprints
        )
        directory = np.searchsorted(slots[order], np.arange(slot_count + 1)).astype(
            np.int32
        )
        codes = codes[order].astype(np.min_scalar_type(len(unique_value_hashes)))
        header = np.array(
            [len(hashes), len(unique_value_hashes), slot_count, codes.itemsize],
            np.uint64,
        )
        with new_file(self.folder, self._file_name(shard)) as file:
            for section in (
                header,
                *(column[unique_indices] for column in values),
                fingerprints[order],
                directory,
                codes,
            ):
                file.write(section.tobytes())

    def distribute(self, spark: SparkSession) -> None:
        """Make the written shards available for memory mapping, copying them to each executor if not mounted."""
        if not is_mounted(self.folder):
            for shard in range(self.shards):
                spark.sparkContext.addFile(f"{self.folder}/{self._file_name(shard)}")

    def look_up(self, keys: Columns) -> Columns:
        """Return each key's values, or zeros if missing. Distinct keys are probed in hash order for sequential I/O."""
        query_hashes, inverse = factorize(hash_rows(keys))
        shards = assign_shards(query_hashes, self.shards)
        starts = run_starts(shards).tolist()
        values = np.zeros((self.value_columns, len(query_hashes)), np.uint64)
        for start, end in zip(starts, [*starts[1:], len(query_hashes)]):
            shard = self._map(int(shards[start]))
            if len(shard.hashes):
                positions, found = self._search(shard, query_hashes[start:end])
                values[:, start:end] = (
                    shard.rows.take(shard.codes.take(positions, mode="clip"), axis=1)
                    * found
                )
        return [column[inverse] for column in values]

    def column_of(self, shard: int, column: int) -> np.ndarray:
        mapped = self._map(shard)
        return mapped.rows[column][mapped.codes]

    def _slots(self, hashes: np.ndarray, slot_count: int) -> np.ndarray:
        """Range-partition a shard's hashes into slots, the same way the full hash range is partitioned into shards."""
        return assign_shards(
            (hashes >> np.uint64(32)) * np.uint64(self.shards) << np.uint64(32),
            slot_count,
        )

    def _search(
        self, shard: _Shard, query_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search within each hash's slot, returning positions and a mask of hashes found."""
        slots = self._slots(query_hashes, len(shard.directory) - 1)
        fingerprints = query_hashes.astype(shard.hashes.dtype)
        positions = shard.directory[slots].astype(np.int64)
        ends = shard.directory[slots + 1]
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + 2**bit
            positions += 2**bit * (
                (probes < ends)
                & (shard.hashes.take(probes, mode="clip") <= fingerprints)
            )
        return positions, (positions < ends) & (
            shard.hashes.take(positions, mode="clip") == fingerprints
        )

    def _file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:07d}.bin"

    def _map(self, shard: int) -> _Shard:
        if shard not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            name = self._file_name(shard)
            path = (
                f"{resolve_filesystem(self.folder)[1]}/{name}"
                if is_mounted(self.folder)
                else SparkFiles.get(name)
            )
            with pa.memory_map(path) as file:

                def read_array(count: int, dtype: str) -> np.ndarray:
                    return np.frombuffer(
                        file.read_buffer(count * np.dtype(dtype).itemsize), dtype
                    )

                entry_count, dictionary_size, slot_count, code_bytes = read_array(
                    4, "u8"
                ).tolist()
                rows = read_array(dictionary_size * self.value_columns, "u8").reshape(
                    self.value_columns, dictionary_size
                )
                hashes = read_array(entry_count, f"u{self.hash_bytes}")
                directory = read_array(slot_count + 1, "i4")
                self._mapped[shard] = _Shard(
                    directory, hashes, rows, read_array(entry_count, f"u{code_bytes}")
                )
        return self._mapped[shard]
