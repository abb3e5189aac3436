"""Sorted lookup tables keyed by 64-bit hashes, stored in Arrow files that workers memory-map.

The upper 32 bits of a hash select a slot, which a directory maps to a range of about 16 sorted
keys. A key is the full hash or its lower 32 bits; the latter gives about four false positives per
billion lookups. Values are highly repetitive counts, so they are dictionary-encoded. An entry takes
about six bytes, and a lookup touches three pages.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from feira.llm.arrays import lengths_to_offsets, hash_rows, to_list_array

_ENTRIES_PER_SLOT = 16


class HashArray(NamedTuple):
    """A read-only map from hashes to rows of integers."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, values: np.ndarray, key_type: type = np.uint32
    ) -> HashArray:
        """Build a table from distinct hashes and their values, shaped (field, entry)."""
        n_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
        slots = _hash_to_slot(hashes, n_slots)
        keys = hashes.astype(key_type)
        order = np.argsort(
            keys if key_type is np.uint64 else slots << 32 | keys, kind="stable"
        )
        _, unique_indices, codes = np.unique(
            hash_rows(values), return_index=True, return_inverse=True
        )
        return cls(
            lengths_to_offsets(np.bincount(slots, minlength=n_slots)).astype(np.uint32),
            keys[order],
            codes[order].astype(np.min_scalar_type(len(unique_indices))),
            values[:, unique_indices].ravel().astype(np.int64),
        )

    @classmethod
    def map(cls, path: str) -> HashArray:
        """Memory-map a file; pages are loaded on demand and shared by all processes on the host."""
        return cls._read(pa.memory_map(path))

    @classmethod
    def open(cls, url: str) -> HashArray | None:
        """Memory-map a locally mounted file or read a remote one; return None if it is missing."""
        filesystem, path = _resolve_filesystem(url)
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return None
        return (
            cls.map(path)
            if mounted_path(url)
            else cls._read(filesystem.open_input_file(path))
        )

    @classmethod
    def _read(cls, file: pa.NativeFile) -> HashArray:
        with file:
            columns = pa.ipc.open_file(file).get_batch(0).columns
        return cls(*(column.values.to_numpy() for column in columns))

    def write(self, url: str) -> None:
        """Write the file atomically so that task retries are safe."""
        filesystem, path = _resolve_filesystem(url)
        batch = pa.record_batch(
            [to_list_array([0, len(array)], array) for array in self],
            list(self._fields),
        )
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's entry index, or -1 if absent, using a vectorised binary search."""
        slots = _hash_to_slot(hashes, len(self.directory) - 1)
        keys = hashes.astype(self.keys.dtype)
        low = self.directory[slots].astype(np.int64)
        end = self.directory[slots + 1]
        for bit in reversed(range(int((end - low).max(initial=0)).bit_length())):
            probe = low + ((1 << bit) - 1)
            low += ((probe < end) & (self.keys.take(probe, mode="clip") < keys)) * (
                1 << bit
            )
        return np.where(
            (low < end) & (self.keys.take(low, mode="clip") == keys), low, -1
        )

    def values_at(self, indices: np.ndarray, fields: int) -> np.ndarray:
        """Return the values at ``indices``, shaped (field, entry), with zeros for index -1."""
        return self.values.reshape(fields, -1).take(self.codes[indices], axis=1) * (
            indices >= 0
        )


def mounted_path(url: str) -> str | None:
    """Return the local path of a ``file:`` URL, or None for any other scheme."""
    scheme, _, path = url.partition(":")
    return f"/{path.lstrip('/')}" if scheme == "file" else None


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(url):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def _hash_to_slot(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return ((hashes >> 32) * n_slots >> 32).view(np.int64)
