"""Finding and collapsing stretches of a text that repeat with a fixed period.

A *run* is a stretch of words that equals itself moved by its period, and that no neighbouring
word extends. Long periods are found scale by scale, each twice as long as the last but one.
At each scale a hash of the words that follow selects some positions, and since it depends on
nothing else, a run selects the same ones in every period. So two neighbouring selected
positions with equal contexts are one period apart and propose it; the words themselves
then decide. Short periods would select nearly every position. They are found by comparing
the text with itself at each distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.words import SPACED, Words, mix, pieces, split

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this one are found by direct comparison.
SHORT = 8

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    fill = values[-1:].repeat(-len(values) % width)
    blocks = np.concatenate([values, fill]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return pick(behind[:last], ahead[width - 1 : width - 1 + last])


def _selected(context: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some ``width`` neighbouring ones."""
    least = _slide(context, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(context == _slide(np.concatenate([edge, least, edge]), width, np.maximum))


def _joined(first: np.ndarray, second: np.ndarray, at: int) -> np.ndarray:
    """Hashes of contexts that begin like ``first`` and go on, ``at`` words later, like ``second``."""
    n = len(second) - at
    return mix(first[:n] * np.uint64(0x9E3779B97F4A7C15) + second[at:])


def _proposals(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, periods) of neighbouring equal contexts, for all periods above ``SHORT``.

    At each scale, contexts of ``size`` words serve the periods above ``above`` and up to ``size``. A third
    of ``size`` as the width of selection leaves room for two selected periods in every run.
    """
    two = _joined(words, words, 1)
    four = _joined(two, two, 2)
    eight = _joined(four, four, 4)
    scales = [(12, _joined(eight, four, 8)), (16, _joined(eight, eight, 8))]
    above = SHORT
    while LEAST_PERIODS * (above + 1) <= longest:
        size, context = scales.pop(0)
        at = _selected(context, size // 3)
        at = at[np.argsort(context[at], kind="stable")]
        gap = np.diff(at)
        near = np.flatnonzero((context[at[1:]] == context[at[:-1]]) & (gap > above) & (gap <= size))
        yield at[near], gap[near]
        scales.append((2 * size, _joined(context, context, size)))
        above = size


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First word and end of the stretch around ``at`` that keeps the period."""
    stop, step = at, 64
    while stop + period < len(words):
        more = words[stop : stop + step]
        moved = words[stop + period : stop + period + step]
        differ = np.flatnonzero(more[: len(moved)] != moved)
        if len(differ):
            stop += int(differ[0])
            break
        stop, step = stop + len(moved), 2 * step
    start, step = at, 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, stop + period


def _is_least(words: np.ndarray, start: int, stop: int, period: int) -> bool:
    """Whether a stretch of two periods or more has no shorter one, which would divide it."""
    rest, prime = period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime:
            prime += 1
            continue
        shorter = period // prime
        if np.array_equal(words[start : stop - shorter], words[start + shorter : stop]):
            return False
        while rest % prime == 0:
            rest //= prime
    return True


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows of (start, length, period) of all runs, by start and period.

    ``words`` holds a hash for each word. Texts can be searched together if a value
    of its own ends each one; ``longest`` is then the most words in one text.
    """
    found = []
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        turn = np.flatnonzero(same[1:] != same[:-1])
        start, stop = turn[::2], turn[1::2] + period
        long = stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period)
        found += [(a, b - a, period) for a, b in zip(start[long].tolist(), stop[long].tolist(), strict=True)]
    if len(words) > LEAST_WORDS:
        for at, periods in _proposals(words, min(longest or len(words), len(words) - 1)):
            for period in np.unique(periods).tolist():
                where, i = np.sort(at[periods == period]), 0
                while i < len(where):
                    start, stop = _extent(words, int(where[i]), period)
                    if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                        found.append((start, stop - start, period))
                    i = int(np.searchsorted(where, stop - period))
    least = [r for r in found if _is_least(words, r[0], r[0] + r[1], r[2])]
    return np.array(sorted(least, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _kept_texts(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    edge = np.zeros(len(words.data) + 1, np.int8)
    start, end = words.start[kept], words.end[kept]
    text = np.searchsorted(words.first, np.flatnonzero(kept), "right")
    gap = end[:-1][text[1:] == text[:-1]]  # white space follows, as another word of the text does
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    inside[gap] = True
    data = words.data.copy()
    data[gap] = ord(" ")
    ends = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, buffers)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Finds the periodic runs of each text and leaves one period of each.

    ``docs`` has ``id`` (bigint) and ``text``; other columns are left out. Words are runs of anything but ASCII white space and
    count from 0. Result, one row per input row: ``id``, ``n_words``, ``runs`` (``start``,
    ``length`` and smallest ``period`` in words, by start and period; runs may overlap) and ``collapsed``, the
    words that lie in no run, or in its first period only, joined by one space. NULL, empty and blank
    texts have no words and collapse to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split(batch.column("text"), SPACED)
            count = np.diff(words.first)
            ends = mix(np.arange(1, len(count) + 1, dtype=np.uint64))
            shift = np.arange(len(count))  # each earlier text has one end
            runs = find_runs(np.insert(words.hash, words.first[1:], ends), int(max(count, default=0)))
            text = np.searchsorted(words.first[1:] + shift, runs[:, 0], "left")
            start = runs[:, 0] - text
            size = len(words.hash) + 1
            again = np.bincount(start + runs[:, 2], minlength=size) - np.bincount(start + runs[:, 1], minlength=size)
            found = pa.StructArray.from_arrays(
                [pa.array(start - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
            )
            parts = np.searchsorted(text, np.arange(len(count) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(count), pa.ListArray.from_arrays(pa.array(parts), found),
                 _kept_texts(words, np.cumsum(again)[:-1] == 0)],
                ["id", "n_words", "runs", "collapsed"],
            )

    return docs.select("id", "text").mapInArrow(run, f"id bigint, n_words bigint, runs array<{RUN}>, collapsed string")
