"""Quality rules for documents, from their own text and from lines that many share.

Lines (without regard to case and spacing) are hashed, and the documents of each host
that hold a line are counted over the whole corpus. Lines above the limit are page
furniture and removed; a document that loses most of its words with them is depleted and
rejected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tables import stored
from strata.llm.words import SPACED, pieces, shingles, split

#: A line held by more than this share of a host's different texts is page furniture, ...
MOST_SHARE = 0.1
#: ... unless so few hold it that chance or some near copies explain it.
MOST_DOCUMENTS = 5
#: Share of a document's words that must be left without such lines.
LEAST_LEFT = 0.5

#: Up to this many texts with shared lines (some 50 MB) are broadcast; more are joined by a shuffle.
BROADCAST_DOCUMENTS = 500_000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
ADDED = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "lines array<struct<line:bigint,words:bigint>>"
)

#: The seed of Spark's own xxhash64, so that Spark finds the hashed lines again.
SEED = 42


def repeated_words(words: np.ndarray, length: int = 3) -> int:
    """How many words stand in a run of ``length`` words that occurs twice or more."""
    if len(words) < length:
        return 0
    _, place, count = np.unique(shingles(words, length), return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(words), bool)
    for i in range(length):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _measure(texts: pa.Array) -> list[pa.Array]:
    words = split(texts, SPACED)
    data, offsets = words.data, words.offsets
    letters = (SPACED[data] > 0) & (data & 0xC0 != 0x80)
    chars, symbols = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (letters, SYMBOLS[data]))
    repeats, doubled, lines = [], [], []
    for doc, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        text = data[offsets[doc] : offsets[doc + 1]].tobytes()
        rows = [row for row in text.split(b"\n") if row and not row.isspace()]
        doubled.append(len(rows) - len(set(rows)))
        repeats.append(repeated_words(words.hash[a:b]))
        count: dict[int, int] = {}
        for row in rows:
            parts = row.lower().split()
            line = xxhash.xxh64_intdigest(b" ".join(parts), SEED)
            count[line] = count.get(line, 0) + len(parts)
        lines.append(count)
    ends = np.cumsum([0, *map(len, lines)])
    flat = pa.StructArray.from_arrays(
        [_signed([k for c in lines for k in c]), pa.array([n for c in lines for n in c.values()], pa.int64())], ["line", "words"]
    )
    return [
        pa.array(np.diff(words.first)), pa.array(chars), pa.array(symbols), pa.array(doubled, pa.int64()),
        pa.array(repeats, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """Replaces the column ``text`` by counts of its words, symbols, lines and repeats."""
    added = StructType.fromDDL(ADDED)
    docs = docs.drop(*added.names)
    place = docs.columns.index("text")
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, place):
            kept = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*kept, *_measure(batch.column(place))], [*names, *added.names])

    return docs.mapInArrow(run, StructType([*docs.drop("text").schema.fields, *added.fields]))


def without_lines(text: Column, lines: Column) -> Column:
    """A text without the lines whose hashes, as ``measure`` gives them, are listed."""

    def stays(row: Column) -> Column:
        folded = F.translate(row, string.ascii_uppercase, string.ascii_lowercase)
        return ~F.array_contains(lines, F.xxhash64(F.trim(F.regexp_replace(folded, r"\s+", " "))))

    return F.when(F.size(lines) > 0, F.array_join(F.filter(F.split(text, "\n"), stays), "\n")).otherwise(text)


def judge_quality(docs: DataFrame, host_column: str = "source", most_documents: int = MOST_DOCUMENTS,
                  least_left: float = LEAST_LEFT, most_share: float = MOST_SHARE) -> DataFrame:
    """Measures documents, removes page furniture and decides which documents to keep.

    ``docs`` has ``text`` and ``host_column``, and is read twice. In the result, ``text``
    lacks the lines that more than ``most_share`` of the host's different texts hold, and
    more than ``most_documents``. Added are the counts of ``measure`` for the whole text,
    ``n_shared_words`` (in the removed lines), ``base_failed`` (fewer than 50 words, or more
    than half of them in repeated runs of three) and ``kept``. NULL and empty texts have no
    words and fail. Rows without a host count as one host; exact copies count as one
    document, so copies alone do not make a line common. Columns named like the added ones, or
    ``lines``, are left out.
    """
    key = ["_host", "_content"]
    counts = [c for c in StructType.fromDDL(ADDED).names if c != "lines"]
    docs = docs.drop(*counts, "lines", "n_shared_words", "base_failed", "kept").withColumns({"_host": F.coalesce(host_column, F.lit("")), "_content": F.xxhash64("text")})
    measured = stored(measure(docs.select(*key, "text")), "quality-measures")
    lines = measured.select(*key, F.explode("lines").alias("l")).select(*key, "l.*").distinct()
    hosts = measured.where("n_words > 0").groupBy("_host").agg(F.count_distinct("_content").alias("all_texts"))
    common = lines.groupBy("_host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > most_documents)
    common = common.join(hosts, "_host").where(F.col("texts") > F.col("all_texts") * most_share).select("_host", "line")
    shared = lines.join(common, ["_host", "line"]).groupBy(key).agg(
        F.sum("words").alias("n_shared_words"), F.collect_list("line").alias("_shared")
    )
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    left = F.col("n_words") - F.col("n_shared_words")
    shared = stored(shared, "quality-shared")
    # measuring texts again costs less than a shuffle of all of them to their first measures
    again = measure(docs.withColumn("_whole", F.col("text")))
    few = shared.count() <= BROADCAST_DOCUMENTS
    found = again.join(F.broadcast(shared) if few else shared, key, "left").fillna(0, ["n_shared_words"])
    clean = without_lines(F.col("_whole"), F.col("_shared")).alias("text")
    kept = ~failed & (left >= F.col("n_words") * least_left)
    return found.select(
        *(clean if c == "text" else c for c in docs.columns if c not in key), *counts, "n_shared_words",
        failed.alias("base_failed"), kept.alias("kept"),
    )
