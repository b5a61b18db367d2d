"""Removing long passages that occur more than once in a corpus, exact to the byte.

Every string of ``LENGTH`` bytes is known by the smallest hash among the shorter strings
inside it. Equal long strings have equal smallest hashes, and neighbouring ones mostly
share theirs, so a text falls into few *runs*. A run whose whole text occurs twice is
repeated from end to end. Only runs that share their smallest hash with a different
one (where a repeat begins or ends) are compared string by string, side by side in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import discard, stored
from strata.llm.words import BASE, BYTE_VALUES, mix, pieces, powers, text_bytes

#: Bytes of a passage that counts as repeated, and of the strings hashed inside it.
LENGTH, INNER = 400, 100
#: Up to this many stretches (some 50 MB) are broadcast to the texts; more are shuffled.
BROADCAST_STRETCHES = 1_000_000

#: Runs of one smallest hash are compared within one task up to so many bytes; more are dealt string by string.
TASK_BYTES = 2_000_000

_INVERSE = pow(BASE, -1, 1 << 64)


class Hashes:
    """Hashes of any stretch of a text, from sums taken once."""

    forward = powers(BASE, 1 << 16)
    backward = powers(_INVERSE, 1 << 16)

    def __init__(self, text: np.ndarray):
        if len(text) >= len(Hashes.forward):
            Hashes.forward, Hashes.backward = (powers(b, 2 * len(text)) for b in (BASE, _INVERSE))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[text] * Hashes.forward[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * Hashes.backward[start] + (stop - start).astype(np.uint64))


def runs_of(text: np.ndarray) -> list[np.ndarray]:
    """(smallest hash, hash of the whole run, first start, last start, holds it twice) of each run."""
    last = len(text) - LENGTH
    if last < 0:
        return [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 2 + [np.zeros(0, bool)]
    hashes, width = Hashes(text), LENGTH - INNER + 1
    at = np.arange(len(text) - INNER + 1)
    inner = hashes.of(at, at + INNER)
    padded = np.full(-(-len(inner) // width) * width, ~np.uint64(0))
    padded[: len(inner)] = inner
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: last + 1], ahead[width - 1 : width + last])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    final = np.concatenate([first[1:] - 1, [last]])
    key = least[first]
    twice = np.array(
        [np.count_nonzero(inner[a : b + width] == k) > 1 for a, b, k in zip(first, final, key, strict=True)], bool
    )
    return [key, hashes.of(first, final + LENGTH), first, final, twice]


def _with_stretches(docs: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    """Texts with their stretches, as an array of the other columns."""
    columns = [c for c in stretches.columns if c != "id"]
    grouped = stretches.groupBy("id").agg(F.collect_set(F.struct(*columns)).alias("stretches"))
    few = stretches.count() <= BROADCAST_STRETCHES
    return docs.join(F.broadcast(grouped) if few else grouped, "id", how)


def _merged(stretches: DataFrame) -> DataFrame:
    """Joins stretches of a text whose strings cover it without a gap."""
    place = Window.partitionBy("id").orderBy("first", "final")
    covered = F.max("final").over(place.rowsBetween(Window.unboundedPreceding, -1)) + LENGTH
    parted = F.when(F.col("first") <= covered, 0).otherwise(1)
    numbered = stretches.withColumn("parted", parted).withColumn("part", F.sum("parted").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "part").agg(F.min("first").alias("first"), F.max("final").alias("final")).drop("part")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, key, first, run): the bytes of each stretch."""
    for batch in pieces(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        stretches = batch.column("stretches")
        key, first, final = stretches.flatten().flatten()
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(stretches).to_numpy(zero_copy_only=False))
        start, stop = (offsets[row] + x.to_numpy() for x in (first, final))
        runs = pa.array([data[a : b + LENGTH].tobytes() for a, b in zip(start, stop, strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), key, first, runs], ["id", "key", "first", "run"])


def _strings(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all long strings in the runs, the number of each one's run and its place there."""
    size = pc.binary_length(runs).to_numpy(zero_copy_only=False).astype(np.int64)
    count, start = size - LENGTH + 1, np.cumsum(size) - size
    run = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    text = Hashes(np.frombuffer(b"".join(runs.to_pylist()), np.uint8))
    at = place + start[run]
    return text.of(at, at + LENGTH), run, place


def _ranges(run: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices at which unbroken stretches of places begin and end."""
    broken = np.flatnonzero((np.diff(run) != 0) | (np.diff(place) != 1))
    return np.concatenate([[0], broken + 1])[: len(run)], np.concatenate([broken, [len(run) - 1]])[: len(broken) + bool(len(run))]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings that occur twice among runs of the same key; rows come sorted by key."""
    for batch in _whole_keys(batches):
        string, run, place = _strings(batch["run"].combine_chunks())
        _, kind, count = np.unique(string, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[kind] > 1)
        begin, end = _ranges(run[again], place[again])
        of, first = run[again][begin], batch["first"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (batch["id"].to_numpy()[of], first[of] + place[again][begin], first[of] + place[again][end])],
            ["id", "first", "final"],
        )


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cuts sorted rows into tables of about ``TASK_BYTES``, none of which parts the rows of a key."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([*held, *([batch] if batch else [])]) if held or batch else None
        if table is None:
            return
        key = table["key"].to_numpy()
        borders = np.concatenate([np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)] if batch is None else []]).astype(int)
        total = np.cumsum([0, *pc.binary_length(table["run"]).to_pylist()])
        at = 0
        while len(borders := borders[borders > at]):
            fitting = np.searchsorted(total[borders], total[at] + TASK_BYTES, "right")
            stop = int(borders[max(fitting - 1, 0)])
            yield table.slice(at, stop - at)
            at = stop
        held = table.slice(at).to_batches()


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the runs as a row."""
    for batch in pieces(batches, "run", 200_000):
        string, run, place = _strings(batch.column("run"))
        ids, first = (batch.column(c).to_numpy() for c in ("id", "first"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[run]), pa.array(first[run] + place), pa.array(string.view(np.int64))], ["id", "first", "string"]
        )


def remove_repeats(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Removes every byte of a ``LENGTH``-byte string that also starts elsewhere in the corpus.

    ``docs`` has ``id`` (bigint, unique) and ``text``. Texts are taken as UTF-8 bytes; a repeat
    may lie in the same text and may overlap itself, and is judged on the input, so all copies
    go. Result: ``id``, ``n_bytes``, ``removed`` (ranges of bytes) and ``kept`` (the other bytes,
    binary since a cut may split a character). NULL counts as empty; shorter texts stay whole.
    Runs of more than ``task_bytes`` with one smallest hash are spread over several tasks, which
    changes no result.
    """
    docs = docs.select("id", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            found = [runs_of(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            key, whole, first, final, twice = (np.concatenate(x) for x in zip(*found, strict=True))
            ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
            columns = [ids, key.view(np.int64), whole.view(np.int64), first, final, twice]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "key", "whole", "first", "final", "twice"])

    runs = stored(
        docs.mapInArrow(find, "id bigint, key bigint, whole bigint, first bigint, final bigint, twice boolean"), "repeat-runs"
    )
    alike = runs.groupBy("key", "whole").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("id", "first", "final")).alias("one")
    )
    kinds = alike.groupBy("key").agg(F.count("*").alias("kinds"), F.max("twice").alias("any_twice"))
    unlike = kinds.where("kinds > 1 OR any_twice").select("key")
    sized = alike.join(unlike, "key", "left_semi").select("key", "one.*")
    compared = stored(sized, "repeat-borders")
    large = compared.groupBy("key").agg(F.sum(F.col("final") - F.col("first") + LENGTH).alias("bytes")).where(F.col("bytes") > task_bytes)
    large = stored(large.select("key"), "repeat-frequent")
    repeated = runs.join(alike.where("copies > 1").select("key", "whole"), ["key", "whole"], "left_semi")

    row = "id bigint, key bigint, first bigint, run binary"
    small = _with_stretches(docs, compared.join(large, "key", "left_anti"), "inner").mapInArrow(_cut_out, row)
    again = small.repartition("key").sortWithinPartitions("key").mapInArrow(_compared, "id bigint, first bigint, final bigint")
    if not large.isEmpty():
        runs_of_large = _with_stretches(docs, compared.join(large, "key", "left_semi"), "inner").mapInArrow(_cut_out, row)
        each = runs_of_large.mapInArrow(_dealt, "id bigint, first bigint, string bigint")
        twice = each.groupBy("string").agg(F.count("*").alias("places")).where("places > 1").select("string")
        single = each.join(twice, "string", "left_semi").select("id", "first", F.col("first").alias("final"))
        again = again.unionByName(single)
    stretches = stored(_merged(repeated.select("id", "first", "final").unionByName(again)), "repeat-stretches")
    discard(runs)
    discard(compared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            removed, kept = [], []
            stretches = batch.column("stretches")
            ends = np.cumsum([0, *pc.list_value_length(stretches).fill_null(0).to_pylist()])
            first, final = (f.to_numpy(zero_copy_only=False) for f in stretches.flatten().flatten())
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                size = len(text) + 2
                edge = np.bincount(first[a:b] + 1, minlength=size) - np.bincount(final[a:b] + LENGTH + 1, minlength=size)
                gone = np.cumsum(edge) > 0
                turn = np.flatnonzero(gone[1:] != gone[:-1])
                removed.append([{"start": int(a), "stop": int(b)} for a, b in zip(turn[::2], turn[1::2], strict=True)])
                kept.append(text[~gone[1:-1]].tobytes())
            ranges = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), ranges, pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    return _with_stretches(docs, stretches, "left").mapInArrow(
        cut, "id bigint, n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary"
    )
