"""Splitting Arrow batches of texts into hashed words with NumPy.

Texts are handled as UTF-8 bytes. A table of 256 entries says which bytes
belong to words (and folds ASCII case), so a whole batch is split and hashed
by a few array operations instead of a Python step per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C13 | 3
_SPAN = 1 << 12


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """Maps each byte to itself (A-Z to a-z if folding), separators to 0."""
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    table[0] = 1  # a NUL inside a word stays distinct from a separator
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\v\f\r", fold_case=False)
SPACED_FOLDED = byte_table(b" \t\n\v\f\r", fold_case=True)
#: Words are runs of ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC_FOLDED = byte_table(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode())), fold_case=True
)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(BASE, _SPAN)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; text ``i`` holds the
    words ``first[i]`` to ``first[i + 1]`` and the bytes ``offsets[i]`` to
    ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values, cut at any byte), joined, and where each begins; NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, table: np.ndarray) -> Words:
    """Splits texts into words, hashed to 64 bits after case folding."""
    data, offsets = text_bytes(texts)
    folded = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), _hashes(folded, start, end))


def _hashes(folded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    out = np.empty(len(start), np.uint64)
    total = np.concatenate([[0], np.cumsum(size)])
    i = 0
    while i < len(start):  # some bytes at a time keep temporaries small
        j = max(i + 1, int(np.searchsorted(total, total[i] + 250_000, "right")) - 1)
        begin = total[i:j] - total[i]
        place = np.arange(total[j] - total[i]) - np.repeat(begin, size[i:j])
        value = BYTE_VALUES[folded[place + np.repeat(start[i:j], size[i:j])]]
        if size[i:j].max() > _SPAN:
            value *= powers(int(_POWERS[-1]) * BASE, int(size[i:j].max()) // _SPAN + 1)[place // _SPAN]
            place %= _SPAN
        value *= _POWERS[place]
        out[i:j] = np.add.reduceat(value, begin)
        i = j
    return mix(out + size.astype(np.uint64))


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if shorter."""
    n = min(length, len(words))
    if not n:
        return words[:0]
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + words[i : len(words) - n + 1 + i] + np.uint64(i + 1))
    return out


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each piece hold about ``max_bytes``.

    A single longer text makes a piece of its own.
    """
    for batch in batches:
        total = text_bytes(batch.column(column))[1]
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(total, total[i] + max_bytes, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
