"""Batches of texts as flat arrays of bytes and of hashed words, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feira.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    portions,
    concat_ranges,
)


def _build_byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# What words are made of: all but ASCII white space, or digits, letters and all beyond ASCII.
NON_SPACE = _build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """The UTF-8 bytes of some texts, end to end, and where each one starts and the last ends."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes | None]) -> Texts:
        """From strings or byte strings; null becomes empty."""
        column = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_binary())
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    @property
    def size(self) -> int:
        """How many texts there are."""
        return len(self.bounds) - 1

    def each(self) -> Iterator[bytes]:
        """The texts, one by one."""
        return (
            self.data[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        )

    def portions(self, size: int) -> Iterator[Texts]:
        """The same texts in batches of at most ``size`` bytes; a longer text comes alone."""
        for first, last in portions(self.bounds, size):
            bounds = self.bounds[first : last + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])


class Words(NamedTuple):
    """The words of some texts: 64-bit hashes, byte ranges, and where each text's words start."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, letters: bytes = NON_SPACE, lower: bool = True) -> Words:
        """The maximal runs of ``letters``; with ``lower``, A to Z count as a to z."""
        inside = np.frombuffer(texts.data.translate(letters), bool)
        continues = np.zeros(len(inside) + 1, bool)
        np.logical_and(inside[1:], inside[:-1], out=continues[1:-1])
        continues[texts.bounds] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        hashes = hash_slices(
            texts.data.lower() if lower else texts.data, starts, ends - starts
        )
        return cls(hashes, starts, ends, np.searchsorted(starts, texts.bounds))

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every ``width`` consecutive words of a text, and the texts' bounds."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        places = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:places].copy()
        for offset in range(1, width):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + places]
        return mix64(
            hashes[concat_ranges(self.bounds[:-1], counts)]
        ), lengths_to_offsets(counts)


def uint64_windows(data: bytes) -> np.ndarray:
    """The eight bytes from every position on as one number, with zeros beyond the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of some non-empty slices, however long."""
    chunks = uint64_windows(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    slices = np.repeat(long, further)
    offsets = 8 * concat_ranges(1, further)
    rest = (
        chunks[starts[slices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slices] - offsets, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(rest ^ mix64(offsets)), lengths_to_offsets(further)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))
