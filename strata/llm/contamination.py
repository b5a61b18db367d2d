"""Finding and removing passages of test items in a training corpus.

The words of all items are put into one generalised suffix automaton. A
document's words are streamed through it while the length of the longest match
that ends at each word is tracked: a match of at least ``window`` words marks its
words as leaked. Only stretches whose neighbouring word pairs all occur in some
item can hold a match, and NumPy finds those for a whole batch at once, so the
automaton sees a small part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.automaton import SuffixAutomaton
from strata.llm.words import ALPHANUMERIC_FOLDED, Words, pieces, split

#: Words of test items in one automaton (some 100 MB); more items take more passes.
WORDS_AT_ONCE = 300_000

ADDED = "n_words bigint, n_hit bigint, item_ids array<string>, hits array<struct<start:bigint,stop:bigint>>, clean_text string"


class Items:
    """An automaton of test items and the windows that count as a leak."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        items = [(i, w) for i, w in items if len(w)]
        words = np.concatenate([w for _, w in items]) if items else np.zeros(0, np.uint64)
        self.vocabulary = np.unique(words)
        self.shortest = min([window, *(len(w) for _, w in items)])
        coded = [(i, np.searchsorted(self.vocabulary, w)) for i, w in items]
        pairs = [w[:-1] * len(self.vocabulary) + w[1:] for _, w in coded]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        self.automaton = SuffixAutomaton({tuple(w.tolist()): 0 for _, w in coded})
        #: by state: the windows that end there, as length and items
        self.windows: dict[int, dict[int, set[str]]] = {}
        following = self.automaton.next
        for item, w in coded:
            size = min(window, len(w))
            for at in range(len(w) - size + 1):
                state = 0
                for code in w[at : at + size].tolist():
                    state = following[state][code]
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all words, and the first and last word of each stretch worth streaming."""
        size = len(self.vocabulary)
        if not size or not len(words.hash):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = np.minimum(np.searchsorted(self.vocabulary, words.hash), size - 1)
        known = self.vocabulary[codes] == words.hash
        joined = np.zeros(len(codes) + 1, bool)
        both = np.flatnonzero(known[:-1] & known[1:])
        if len(self.pairs):
            pair = codes[both] * size + codes[both + 1]
            near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[both[self.pairs[near] == pair] + 1] = True
        joined[words.first[:-1]] = False  # a stretch ends with its document
        first, last = np.flatnonzero(known & ~joined[:-1]), np.flatnonzero(known & ~joined[1:])
        long = last - first + 1 >= self.shortest
        return codes, first[long], last[long]

    def leaks(self, codes: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows, and the items that the windows are from."""
        following, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        ranges, found, state, matched = [], set(), 0, 0
        for i, code in enumerate(codes):
            while code not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][code]
            matched += 1
            at = state
            while at > 0:
                for size, items in self.windows.get(at, {}).items():
                    if size <= matched:
                        ranges.append((i + 1 - size, i + 1))
                        found |= items
                at = link[at]
        return ranges, found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' words in blocks of bounded size, read one after another."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        words = split(pa.array([row[1]]), ALPHANUMERIC_FOLDED).hash
        block.append((row[0] or "", words))
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Adds what each document shares with the test items.

    ``docs`` has a column ``text``, ``items`` has ``item_id`` and ``text``. Words are
    runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
    lower-cased. Any ``window`` consecutive words of an item count as a leak; an
    item of fewer words counts as a whole.

    Added are ``n_words``, ``n_hit`` (words inside leaks), ``item_ids`` (sorted),
    ``hits`` (ranges of word numbers) and ``clean_text`` (the text without leaks);
    columns of these names are replaced. NULL and empty texts have no words and
    stay as they are. Empty items match nothing; items with the same text are all
    reported; without items nothing is found.
    """
    added = StructType.fromDDL(ADDED)
    docs = docs.drop(*added.names)
    names, context = docs.columns, docs.sparkSession.sparkContext
    schema = StructType([*docs.schema.fields, *added.fields])
    place = names.index("text")

    for number, block in enumerate(_item_blocks(items)):
        sent = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent, again=number > 0) -> Iterator[pa.RecordBatch]:
            known = Items(sent.value, window)
            for batch in pieces(batches, place):
                before = batch.columns[len(names) :] if again else None
                new = _match(batch.column(place), known, before)
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *new], [*names, *added.names])

        docs = docs.mapInArrow(run, schema)
    return docs


def _match(texts: pa.Array, known: Items, before: list[pa.Array] | None) -> list[pa.Array]:
    words = split(texts, ALPHANUMERIC_FOLDED)
    codes, first, last = known.stretches(words)
    ranges = [[(h["start"], h["stop"]) for h in hits] for hits in before[3].to_pylist()] if before else [[] for _ in texts]
    items = [set(i) for i in before[2].to_pylist()] if before else [set() for _ in texts]
    for doc, a, b in zip(np.searchsorted(words.first, first, "right") - 1, first, last, strict=True):
        found, of = known.leaks(codes[a : b + 1].tolist())
        start = int(a - words.first[doc])
        ranges[doc] += [(start + x, start + y) for x, y in merged(found)]
        items[doc] |= of
    ranges = [merged(r) for r in ranges]
    clean = texts.to_pylist() if any(ranges) else None
    for doc, hits in enumerate(ranges):
        if hits:
            clean[doc] = _without(words, doc, hits)
    return [
        pa.array(np.diff(words.first)),
        pa.array([sum(y - x for x, y in r) for r in ranges], pa.int64()),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.array(
            [[{"start": x, "stop": y} for x, y in r] for r in ranges],
            pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
        ),
        pa.array(clean, pa.string()) if clean else texts.cast(pa.string()),
    ]


def _without(words: Words, doc: int, hits: list[tuple[int, int]]) -> str:
    """A document's text without the words of some ranges and what lies between them."""
    at, kept = words.offsets[doc], []
    for start, stop in hits:
        kept.append(words.data[at : words.start[words.first[doc] + start]].tobytes())
        at = words.end[words.first[doc] + stop - 1]
    kept.append(words.data[at : words.offsets[doc + 1]].tobytes())
    return b"".join(kept).decode()


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Documents without leaked passages, in the same columns.

    Documents of which more than ``max_share`` of the words leaked are dropped.
    """
    names = {c: c if c == "text" else f"given_{c}" for c in docs.columns}  # apart from the columns that the search adds
    found = find_leaks(docs.withColumnsRenamed(names), items, window)
    kept = found.where(F.col("n_hit") <= F.col("n_words") * max_share)
    return kept.select(*(F.col("clean_text" if c == "text" else name).alias(c) for c, name in names.items()))
