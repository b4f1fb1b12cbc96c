"""Words of whole Arrow batches, found and hashed with numpy.

The operators of this package read every word of every text. They do it on the
bytes of an Arrow string column, many documents at once: one table look-up
marks the bytes that belong to words, and every word gets a 64-bit hash from
unaligned 8-byte loads. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Slices of this size take a quarter of that memory, and arrays of all their words fit into the processor's cache.
SMALL_SLICE_BYTES = 1 << 20

_U64 = np.uint64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], _U64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_classes(separators: str) -> np.ndarray:
    """Class 1 for bytes of words, 0 for the ASCII characters in ``separators``."""
    classes = np.ones(256, np.uint8)
    classes[list(separators.encode("ascii"))] = 0
    return classes


#: Words between ASCII white space (space, and the characters 9 to 13).
SPACED = byte_classes(" \t\n\x0b\f\r")
#: Words of lower-case letters, digits and non-ASCII characters.
ALNUM = byte_classes("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).islower())))


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the total at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text (one long text is not cut)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(texts: pa.Array, classes: np.ndarray, lower: bool = False) -> Words:
    """Find the words of every text: longest runs of bytes of one non-zero class."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    kind = classes[data]
    change = np.ones(size + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    word = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][word], edges[1:][word]
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range. Ranges of up to 8 bytes and equal length never collide."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(_U64))
    for i in np.flatnonzero(left > 4096):  # the loop below would take a turn for every 8 bytes
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    todo = np.flatnonzero(left <= 4096)
    at, left = starts[todo], left[todo]
    while len(todo):
        out[todo] = mix(out[todo] ^ (loads[at] & _MASKS[np.minimum(left, 8)]))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes, by its first index."""
    n = max(len(hashes) - size + 1, 0)
    out, done, power, width = np.full(n, size, _U64), 0, hashes, 1
    while done < size:
        if size & width:
            out = mix(out * _U64(3) + power[done:done + n])
            done += width
        if done < size:
            power = mix(power[:-width] * _U64(3) + power[width:]) if len(power) > width else power[:0]
            width *= 2
    return out


def gram_starts(words: Words, size: int) -> np.ndarray:
    """First word of every run of ``size`` words that lies in one text."""
    last = np.repeat(words.first[1:], words.counts) - size
    return np.flatnonzero(np.arange(len(words.starts)) <= last)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``counts[i]`` numbers each), one after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow list column whose row ``i`` holds the next ``counts[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with one value of ``key``, across batch borders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and held[-1][key][-1] != batch[key][0]:
            yield pa.Table.from_batches(held)
            held = []
        codes = batch[key].dictionary_encode().indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-1]))
    if held:
        yield pa.Table.from_batches(held)
