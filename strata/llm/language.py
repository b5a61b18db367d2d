"""Language identification of whole texts, and of the spans of mixed ones.

A word's script (by the lead bytes of its characters) narrows the languages it may
belong to; each of these gets the word's log-likelihood under a model of three
letters in a row. The Viterbi algorithm then labels all words of a text at once: it
takes the labels of highest total score, where each change of language costs
``SWITCH_COST``, so that a name does not make a span but a quotation does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.words import byte_table, pieces, text_bytes

#: Hash slots of the letter model.
SLOTS = 1 << 16
#: Labelled documents that the model learns from, at most.
SAMPLE_DOCUMENTS = 20_000
SWITCH_COST = 12.0
#: Bytes of text labelled at a time; slots, scores and labels take some 25 times as much memory.
PIECE_BYTES = 2_000_000
#: Words are runs of ASCII letters and of characters beyond ASCII.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)


def _scripts() -> np.ndarray:
    """Script by lead byte: 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian to Arabic,
    5 Syriac and South Asian, 6 South-East Asian to Ethiopic, 7 kana and ideographs, 8 Hangul."""
    script = np.zeros(256, np.uint8)
    script[[b for b in range(128) if chr(b).isalpha()]] = 1
    for low, high, number in (
        (0xC3, 0xCA, 1), (0xCE, 0xCF, 2), (0xD0, 0xD3, 3), (0xD4, 0xDB, 4), (0xDC, 0xE0, 5), (0xE1, 0xE1, 6),
        (0xE3, 0xE9, 7), (0xEA, 0xED, 8),
    ):
        script[low : high + 1] = number
    return script


SCRIPT = _scripts()


@dataclass
class Model:
    """Log-probabilities by hash slot and language, and each script's languages."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash slots of three letters in a row, where words start and end, offsets and bytes."""
    data, offsets = text_bytes(texts)
    letters = LETTERS[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters > 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    code = letters.astype(np.uint32)
    before, earlier = np.zeros_like(code), np.zeros_like(code)
    before[1:], earlier[2:] = code[:-1], code[:-2]
    before[start] = 0
    earlier[start] = 0
    earlier[start[end - start > 1] + 1] = 0
    slot = ((code * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77) + earlier * np.uint32(0xC2B2AE3D)) >> 16)
    return slot, start, end, offsets, data


def learn(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """A model from ``text`` and ``lang`` of about ``sample`` documents.

    The sample is repeatable: texts whose hashes lie below a bound that follows from the
    number of labelled rows. Copies count once, and rows without text or language not at
    all. Without any labelled text, the model knows no language and calls every text ``und``.
    Counting runs on the executors, and only a count for each language and hash slot reaches the driver.
    """
    used = labelled.where("lang IS NOT NULL").select("text", "lang")
    bound = min(1.0, sample / max(used.count(), 1)) * (1 << 32)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < bound
    used = used.where(F.col("text").isNotNull() & chosen).dropDuplicates(["text", "lang"]).repartition(16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                slot, start, end, _, data = _letters(batch.column("text").filter(pa.array(langs == lang)))
                inside = LETTERS[data] > 0
                letters = np.bincount(slot[inside], minlength=SLOTS)
                scripts = np.bincount(SCRIPT[data][inside], minlength=16)
                both = np.concatenate([letters, scripts])
                at = np.flatnonzero(both)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(both[at])], ["lang", "slot", "n"]
                )

    counted = used.mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    if rows.empty:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((16, 0), bool))
    languages = sorted(rows["lang"].unique())
    table = np.zeros((SLOTS + 16, len(languages)))
    table[rows["slot"], np.searchsorted(np.array(languages, dtype=object), rows["lang"])] = rows["n"]
    letters, scripts = table[:SLOTS] + 0.1, table[SLOTS:]
    share = scripts / np.maximum(scripts[1:].sum(axis=0), 1)
    return Model(languages, np.log(letters / letters.sum(axis=0)).astype(np.float32), share >= 0.02)


def _word_scores(model: Model, slot: np.ndarray, start: np.ndarray, end: np.ndarray, data: np.ndarray) -> np.ndarray:
    total = np.zeros((len(start), len(model.languages)), np.float32)
    if not len(start):
        return total
    edges = np.stack([start, end], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == len(data) else edges
    for i in range(len(model.languages)):
        total[:, i] = np.add.reduceat(model.scores[:, i][slot], edges)[::2]
    script = np.maximum.reduceat(SCRIPT[data], edges)[::2]
    allowed = model.allowed[script]
    return np.where(allowed | ~allowed.any(axis=1, keepdims=True), total, total - 1000)


def _labels(scores: np.ndarray, first: np.ndarray, cost: float) -> np.ndarray:
    """The best language of each word; all texts are followed side by side."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    back = np.zeros(scores.shape, np.int16)
    out = np.zeros(len(scores), np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1 if len(size) else 1), "right")
    for step, n in enumerate(active):
        now = value[:n]
        top = now.max(axis=1, keepdims=True)
        stay = now >= top - cost
        back[begin[:n] + step] = np.where(stay, own, now.argmax(axis=1)[:, None])
        value[:n] = np.where(stay, now, top - cost) - top + scores[begin[:n] + step]
    label = value.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        at = begin[: active[step]] + step
        out[at] = label[: active[step]]
        label[: active[step]] = back[at, label[: active[step]]]
    return out


ADDED = "lang_pred string, score double, spans array<struct<start:bigint,stop:bigint,lang:string>>"


def identify(docs: DataFrame, model: Model, cost: float = SWITCH_COST) -> DataFrame:
    """Adds the language of each ``text``.

    ``lang_pred`` is the language of most letters (ties: the first by name), or
    ``und`` if the text is NULL or has no letter. ``score`` is that language's share of
    the letters, 0 for ``und``. ``spans`` lists the stretches of one language as
    positions of UTF-8 bytes. Columns of these names are replaced.
    """
    added = StructType.fromDDL(ADDED)
    docs = docs.drop(*added.names)
    names = docs.columns
    place = names.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, place, PIECE_BYTES):
            new = _identified(batch.column(place), sent.value, cost)
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*names, *added.names])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def _identified(texts: pa.Array, model: Model, cost: float) -> list[pa.Array]:
    slot, start, end, offsets, data = _letters(texts)
    first = np.searchsorted(start, offsets)
    label = _labels(_word_scores(model, slot, start, end, data), first, cost) if model.languages else np.zeros(len(start), np.int16)
    letters = end - start
    names, scores, spans = [], [], []
    for doc, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        own, size = label[a:b], letters[a:b]
        text = data[offsets[doc] : offsets[doc + 1]]
        if a == b or not model.languages or not _has_letter(text):
            names.append("und")
            scores.append(0.0)
            spans.append([])
            continue
        share = np.bincount(own, weights=size, minlength=len(model.languages))
        names.append(model.languages[share.argmax()])
        scores.append(float(share.max() / share.sum()))
        turn = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [b - a]])
        spans.append(
            [
                {"start": int(start[a + x] - offsets[doc]), "stop": int(end[a + y - 1] - offsets[doc]),
                 "lang": model.languages[own[x]]}
                for x, y in zip(turn[:-1], turn[1:], strict=True)
            ]
        )
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())]))
    return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)]


def _has_letter(text: np.ndarray) -> bool:
    return bool(((text | 32) - 97 < 26).any()) or any(map(str.isalpha, text.tobytes().decode()))
