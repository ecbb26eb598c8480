"""Vectorised helpers for Arrow text columns: words, byte hashes and batches.

Texts are handled as one run of UTF-8 bytes per batch.  A word is a maximal
run of bytes other than space and the control characters 0x09 to 0x0D.  Hashes
are 64-bit polynomial hashes of byte ranges, taken from prefix sums, so the
hash of any range costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_LOW_BITS = 12  # powers are products of one for the high and one for the low bits of their exponent


def _low_powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_LOW = _low_powers(BASE, 1 << _LOW_BITS)
_LOW_INVERSE = _low_powers(BASE_INVERSE, 1 << _LOW_BITS)
_STEP, _STEP_INVERSE = (np.uint64(pow(int(b), 1 << _LOW_BITS, 2**64)) for b in (BASE, BASE_INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``len(data) + 1`` prefix sums from which ``range_hashes`` takes the hash of any range."""
    high = _low_powers(_STEP, (len(data) >> _LOW_BITS) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    for i, power in enumerate(high):  # block by block, so that no other array of this size is needed
        start = i << _LOW_BITS
        part = data[start : start + len(_LOW)].astype(np.uint64) + np.uint64(1)
        sums[start + 1 : start + 1 + len(part)] = part * _LOW[: len(part)] * power
    return np.cumsum(sums, out=sums)


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per byte range ``[start, end)``; equal bytes have equal hashes wherever they stand."""
    high = _low_powers(_STEP_INVERSE, (len(prefixes) >> _LOW_BITS) + 1)
    return mix((prefixes[ends] - prefixes[starts]) * _LOW_INVERSE[starts & (len(_LOW) - 1)] * high[starts >> _LOW_BITS])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column as one run, and each text's offsets in it; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the index of its first word (one more entry at the end)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    filled = ~SPACE[data]
    first = np.empty(len(data), dtype=bool)
    first[0] = True
    np.logical_not(filled[:-1], out=first[1:])
    first[offsets[offsets < len(data)]] = True
    last = np.empty(len(data), dtype=bool)
    last[-1] = True
    np.logical_not(filled[1:], out=last[:-1])
    last[offsets[offsets > 0] - 1] = True
    starts = np.flatnonzero(first & filled)
    return starts, np.flatnonzero(last & filled) + 1, np.searchsorted(starts, offsets)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    start = 0
    while start < len(batch):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` of every (s, n), one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
