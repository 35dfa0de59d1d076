"""Words of whole texts as 64-bit hashes, computed on Arrow batches.

A word is a run of bytes other than the ASCII white space 0x20 and
0x09-0x0D. Texts are read as one UTF-8 buffer and hashed with numpy, so no
string object is made per word. The buffer is worked through in pieces of
about a megabyte cut at white space, so memory follows the number of words,
not the temporary arrays, also for one very long text.

The hash is multilinear: each byte is multiplied by a fixed random 64-bit
number of its place in the word. Two different words share a hash with a
probability of about 2^-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

# Each byte's value in the hash: 0 for the six bytes that separate words.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] += np.uint64(32)

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def mix(x: np.ndarray | int) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(start: int, n: int) -> np.ndarray:
    """``n`` odd random 64-bit numbers, the same in every process."""
    return mix((np.arange(start, start + n, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_FIRST_PLACE = 1 << 20
_PLACE = seeds(_FIRST_PLACE, 256)


def seeds_at(pos: np.ndarray) -> np.ndarray:
    """The place numbers of ``_PLACE``, for words longer than that table."""
    return mix((pos.astype(np.uint64) + np.uint64(_FIRST_PLACE + 1)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _place(pos: np.ndarray, longest: int) -> np.ndarray:
    if longest > len(_PLACE):
        return seeds_at(pos)
    return _PLACE[pos]


@dataclass
class Words:
    """Words of a run of texts: ``hashes`` in reading order, ``first`` with the
    index of each text's first word (one entry more than texts), and the byte
    place of each word in ``data``. ``stems`` hashes the first bytes alone."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    stems: np.ndarray | None = None


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and its offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return bytes_[at[0] : at[-1]], at - at[0]


def _cut(data: np.ndarray, at: np.ndarray, lo: int) -> int:
    """End of the piece from ``lo``: white space or the end of a text."""
    hi = lo + PIECE_BYTES
    while hi < len(data):
        edge = int(at[np.searchsorted(at, hi)])
        gap = np.flatnonzero(_VALUE[data[hi : min(edge, hi + PIECE_BYTES)]] == 0)
        if len(gap):
            return hi + int(gap[0])
        if edge <= hi + PIECE_BYTES:
            return edge
        hi += PIECE_BYTES
    return len(data)


def split_words(texts: pa.Array, lower: bool = True, stem_bytes: int = 0, stops: bytes = b"") -> Words:
    """Hash every word of the texts; ``lower`` first lower-cases A-Z. One of the
    bytes ``stops`` behind an ASCII letter begins a word of its own."""
    data, at = text_buffer(texts)
    value = _LOWER_VALUE if lower else _VALUE
    hashes, stems, begins, ends = [], [], [], []
    lo = 0
    while lo < len(data):
        hi = _cut(data, at, lo)
        v = value[data[lo:hi]]
        inside = v != 0
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        edges = at[np.searchsorted(at, lo) : np.searchsorted(at, hi)] - lo
        start[edges] = inside[edges]  # a new text begins a new word
        if stops:
            b = data[lo:hi]
            start[1:] |= np.isin(b, np.frombuffer(stops, np.uint8))[1:] & _LETTER[b[:-1]]
        first = np.flatnonzero(start)
        if len(first):
            runs = np.diff(first, append=hi - lo)  # a word and the space behind it
            pos = np.arange(first[0], hi - lo) - np.repeat(first, runs)
            part = v[first[0] :] * _place(pos, int(runs.max()))
            hashes.append(mix(np.add.reduceat(part, first - first[0])))
            if stem_bytes:
                part[pos >= stem_bytes] = 0
                stems.append(mix(np.add.reduceat(part, first - first[0]) + np.uint64(7)))
            begins.append(first + lo)
            ends.append(first + lo + np.add.reduceat(inside, first, dtype=np.int64))
        lo = hi
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begin = join(begins, np.int64)
    return Words(
        join(hashes, np.uint64),
        np.searchsorted(begin, at),
        begin,
        join(ends, np.int64),
        data,
        join(stems, np.uint64) if stem_bytes else None,
    )


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20, max_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``max_rows`` rows whose texts hold about
    ``max_bytes``. Memory of earlier batches goes back to the system, since a
    worker process outlives its tasks."""
    pa.default_memory_pool().release_unused()
    _, at = text_buffer(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + max_bytes, side="right")) - 1)
        hi = min(hi, lo + max_rows)
        yield batch.slice(lo, hi - lo)
        lo = hi


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within each text, with the index of
    each text's first run. Texts of fewer than ``n`` words have none."""
    counts = np.maximum(np.diff(first) - (n - 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for j, c in enumerate(seeds(n * 64, n)):
        total += words[at + j] * c
    return mix(total), starts
