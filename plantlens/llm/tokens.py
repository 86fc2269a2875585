"""Words and word-sequence hashes of whole texts, computed for many documents at once.

Operators that compare word sequences stream Arrow batches through these
helpers: words are found and hashed over the UTF-8 bytes of a block of texts
with numpy, so no Python object is made per word.  A word is a run of bytes
other than the ASCII blanks (0x20, 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_NO_LETTER = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``first`` has one entry per text plus one: text ``i`` owns the words ``first[i]`` up to ``first[i + 1]``.
    ``start`` and ``end`` are byte positions in ``data``; ``hash`` is a 64-bit hash of the word's bytes.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that sums and products of them behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` (exclusive), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into ``(from row, to row, UTF-8 bytes, text offsets)``; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        to = min(to, len(column))
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, punctuation: bool = True) -> Words:
    """The words of one block.

    With ``fold_case`` the letters A to Z count as a to z.  Without ``punctuation``
    ASCII characters other than letters and digits part words like blanks.
    """
    if fold_case:
        data = _FOLD[data]
    n = len(data)
    inside = np.concatenate(([False], ~(_BLANK if punctuation else _NO_LETTER)[data], [False]))
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    value = (sums[end] - sums[start]) * powers(_INVERSE, n + 1)[start]
    return Words(data, np.searchsorted(start, offsets), start, end, mix(value + (end - start).astype(np.uint64)))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive word hashes; empty where there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(_INVERSE, n))


def blank_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII blanks."""
    return _BLANK[data]
