"""Hashes of the words of many texts at once, on numpy arrays.

Texts reach Python in Arrow batches, where all texts of a batch lie in one
buffer.  Word boundaries and word hashes are computed on that whole buffer,
without a Python loop over words.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

SPACE, WORD, OTHER = 0, 1, 2
CHUNK_BYTES = 4_000_000
SLICE_BYTES = 1 << 18
SLICE_SHINGLES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(7).integers(1, _MASK, 256, dtype=np.uint64)


def spaced_classes() -> np.ndarray:
    """Byte classes for words between blanks: tab to carriage return, and space."""
    classes = np.full(256, WORD, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = SPACE
    return classes


def punctuated_classes() -> np.ndarray:
    """Like :func:`spaced_classes`, with runs of ASCII punctuation as words of their own."""
    classes = spaced_classes()
    classes[[b for b in range(33, 127) if not chr(b).isalnum()]] = OTHER
    return classes


def alphanumeric_classes() -> np.ndarray:
    """Byte classes for words of ASCII letters and digits and of all characters beyond ASCII."""
    classes = np.full(256, SPACE, np.uint8)
    classes[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = WORD
    return classes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of ``texts`` of a few megabytes: first and last row, bytes, and row offsets.

    A null counts as an empty text; a text longer than a slice gets its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the position of its first word (one more at the end).

    The bytes are read in short slices.  A word that a slice cuts is carried into
    the next one, so besides the hashes themselves the memory needed does not
    depend on how long a text or a word is.
    """
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    found, starts = [], np.zeros(len(offsets), np.int64)
    begun = 0
    open_sum, open_length, open_kind = 0, 0, SPACE
    for low in range(0, len(data), SLICE_BYTES):
        part = data[low : low + SLICE_BYTES]
        kind = classes[part]
        inside = slice(*np.searchsorted(offsets, [low, low + len(part)]))
        row_starts = offsets[inside] - low
        changes = np.empty(len(part), bool)
        changes[1:] = kind[1:] != kind[:-1]
        changes[0] = kind[0] != open_kind
        changes[row_starts] = True
        begins = np.flatnonzero(changes)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _UP[: len(part)], out=total[1:])

        first_end = int(begins[0]) if len(begins) else len(part)
        open_sum = (open_sum + pow(_BASE, open_length, 1 << 64) * int(total[first_end])) & _MASK
        open_length += first_end
        if len(begins):
            if open_kind != SPACE:
                found.append(np.array([open_sum], np.uint64))
            ends = np.append(begins[1:], len(part))
            sums = (total[ends] - total[begins]) * _DOWN[begins]
            is_word = kind[begins] != SPACE
            found.append(sums[:-1][is_word[:-1]])
            open_sum, open_length, open_kind = int(sums[-1]), len(part) - int(begins[-1]), int(kind[begins[-1]])
            begins = begins[is_word]
        starts[inside] = begun + np.searchsorted(begins, row_starts)
        begun += len(begins)
    if open_kind != SPACE:
        found.append(np.array([open_sum], np.uint64))
    starts[np.searchsorted(offsets, len(data)) :] = begun
    return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64), starts


def runs(hashes: np.ndarray, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at the positions ``at``."""
    length = np.broadcast_to(length, at.shape)
    out = length.astype(np.uint64)
    for i in range(int(length.max(initial=0))):
        # A run that has ended keeps its hash, whatever longer runs stand beside it.
        out = np.where(i < length, mix(out) + hashes[np.minimum(at + i, len(hashes) - 1)], out)
    return mix(out)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first one.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = np.diff(starts)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(counts), dtype=np.int32), per_row)
    out = np.empty(len(row), np.uint64)
    for low in range(0, len(out), SLICE_SHINGLES):
        rows = row[low : low + SLICE_SHINGLES]
        at = (starts[:-1] - firsts[:-1])[rows] + np.arange(low, low + len(rows))
        out[low : low + len(rows)] = runs(hashes, at, np.minimum(counts, size)[rows])
    return out, firsts
