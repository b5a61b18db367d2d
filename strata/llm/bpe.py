"""Byte-pair encoding and decoding of whole texts, exact to the token id.

The encoding of a word is found by dynamic programming over its prefixes
instead of by merging pairs. Every prefix has exactly one encoding, so it has a
unique last token. That token ends where the prefix ends (a suffix automaton of
the vocabulary lists all such tokens), and it stands next to the last token of
the prefix before it without the merge rules ever joining or moving the border
between the two (a test on the pair). Following the last tokens back from the
end of the word gives its encoding, in time linear in its length.

The automaton and the merge tables are built once, sent to the executors as a
broadcast (their size is that of the vocabulary file), and each Python worker
remembers the encodings of recent words.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from strata.llm.automaton import SuffixAutomaton
from strata.llm.words import pieces

#: Words remembered by each worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 250_000
#: Longer words are encoded anew each time, which bounds the memory in bytes as well.
REMEMBERED_LENGTH = 32
#: Tested pairs of tokens remembered by each worker.
REMEMBERED_PAIRS = 500_000

#: Characters that ``str.split`` takes for white space, but Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes words, given as symbols, by the merge rules of a vocabulary.

    ``rules`` lists (left id, right id, id of the joined token) by priority.
    """

    def __init__(self, tokens: dict[tuple[int, ...], int], rules: list[tuple[int, int, int]]):
        self.automaton = SuffixAutomaton(tokens)
        self.size = {i: len(s) for s, i in tokens.items()}
        self.rank = {(a, b): k for k, (a, b, _) in enumerate(rules)}
        self.made = {c: (k, a, b) for k, (a, b, c) in reversed(list(enumerate(rules)))}
        self.beside: dict[tuple[int, int], bool] = {}

    def stays(self, left: int, right: int) -> bool:
        """Whether the border between two neighbouring tokens survives merging.

        Goes back in time from the finished tokens: at each step the token made
        last is taken apart, and the two parts that then touch the border must
        not have had a rule of higher priority than the merge that parted them.
        Of equal merges the one further left came first.
        """
        a, b, until = left, right, float("inf")
        while True:
            joined = self.rank.get((a, b))
            if joined is not None and joined < until:
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a and (not made_b or made_a[0] > made_b[0]):
                until, a = made_a[0], made_a[2]
            elif made_b:
                until, b = made_b[0] + 0.5, made_b[1]
            else:
                return True

    def encode(self, symbols: list[int]) -> list[int]:
        auto, beside = self.automaton, self.beside
        if len(beside) > REMEMBERED_PAIRS:
            beside.clear()
        following, link, length, whole, up = auto.next, auto.link, auto.length, auto.whole, auto.up
        last: list[int] = []
        state = matched = 0
        for i, symbol in enumerate(symbols):
            while symbol not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][symbol]
            matched += 1
            at = state if whole[state] >= 0 and matched >= length[state] else up[state]
            while True:
                token = whole[at]
                before = i - length[at]
                if before < 0:
                    break
                pair = (last[before], token)
                fits = beside.get(pair)
                if fits is None:
                    fits = beside[pair] = self.stays(*pair)
                if fits:
                    break
                at = up[at]
            last.append(token)
        out, i = [], len(symbols) - 1
        while i >= 0:
            out.append(last[i])
            i -= self.size[last[i]]
        return out[::-1]


class Vocabulary:
    """A byte-pair tokenizer read from the text of a ``tokenizer.json`` file.

    Normalisation may hold NFC, one replacement of white space and lower-casing;
    words are split by one pattern and mapped byte by byte. Anything else in
    the file is refused.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        steps = (spec["normalizer"] or {"normalizers": []}).get("normalizers") or [spec["normalizer"]]
        kinds = [s["type"] for s in steps if s]
        split, mapped = spec["pre_tokenizer"]["pretokenizers"]
        model = spec["model"]
        if (
            kinds != ["NFC", "Replace", "Lowercase"]
            or (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True)
            or (mapped["type"], mapped["use_regex"], mapped["add_prefix_space"]) != ("ByteLevel", False, False)
            or (model["type"], model["dropout"], model["ignore_merges"]) != ("BPE", None, False)
            or spec["decoder"]
        ):
            raise ValueError("this kind of tokenizer file is not supported")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.suffix = model["end_of_word_suffix"] or ""
        vocabulary = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.tokens = [""] * (1 + max(*vocabulary.values(), *self.special.values()))
        for token, i in chain(vocabulary.items(), self.special.items()):
            self.tokens[i] = token
        self.byte = {c: b for b, c in enumerate(byte_characters())}
        sequences = {self.symbols(t): i for t, i in vocabulary.items() if t not in self.special}
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.encoder = WordEncoder(sequences, rules)
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def symbols(self, token: str) -> tuple[int, ...]:
        """Bytes of a token; the last one of a word is 256 higher."""
        ends = bool(self.suffix) and token.endswith(self.suffix) and len(token) > len(self.suffix)
        out = [self.byte[c] for c in (token[: -len(self.suffix)] if ends else token)]
        if ends:
            out[-1] += 256
        return tuple(out)

    def _normal(self, text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            # lower-casing goes character by character: no special form ends a word
            text = text.replace("Σ", "σ")
        return text.lower()

    def _word(self, word: str) -> bytes:
        found = self.known_words.get(word)
        if found is None:
            symbols = list(word.encode())
            if self.suffix:
                symbols[-1] += 256
            found = np.array(self.encoder.encode(symbols), np.int32).tobytes()
            if len(word) <= REMEMBERED_LENGTH:
                self.known_words[word] = found
        return found

    def _remember(self, chunks: set[str]) -> list[str]:
        """Encodes chunks (text without white space) not met before; returns those too long to be kept."""
        if len(self.known) + len(chunks) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.known_words) > REMEMBERED_WORDS:
            self.known_words.clear()
        new = chunks.difference(self.known)
        for chunk in new:
            self.known[chunk] = b"".join(map(self._word, self.word.findall(self._normal(chunk))))
        return [chunk for chunk in new if len(chunk) > REMEMBERED_LENGTH]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        parts, at = [], 0
        if any(s in text for s in self.special):
            for m in regex.finditer("|".join(map(regex.escape, self.special)), text):
                parts += [self._piece(text[at : m.start()]), np.array([self.special[m[0]]], np.int32).tobytes()]
                at = m.end()
        parts.append(self._piece(text[at:]))
        return np.frombuffer(b"".join(parts), np.int32)

    def _piece(self, text: str) -> bytes:
        # no word holds white space, so chunks between it can be encoded one by one
        chunks = text.split() if not _SEPARATORS.search(text) else regex.split(r"\p{White_Space}+", text)
        long = self._remember(set(chunks))
        ids = b"".join(map(self.known.__getitem__, chunks))
        for chunk in long:
            del self.known[chunk]
        return ids


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(description) -> Vocabulary:
    """This worker's vocabulary of a broadcast, built at first use."""
    key = hash(description.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(description.value)
    return _loaded[key]


def _description(df: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Adds the token ids of each whole text, without special tokens around it.

    ``tokenizer`` is the path of a ``tokenizer.json`` file on the driver. A text
    that holds the string of a special token gets that token. NULL counts as
    empty and gives an empty list. All columns are kept; one named
    ``ids_column`` is replaced.
    """
    description = _description(df, tokenizer)
    df = df.drop(ids_column)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(description)
        place = names.index(text_column)
        for batch in pieces(batches, place):
            ids = [vocabulary.encode(t or "") for t in batch.column(place).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), flat)], [*names, ids_column])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(ids_column, ArrayType(IntegerType()))]))


def decode(df: DataFrame, tokenizer: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Adds the decoded text of each list of token ids, special tokens included.

    The vocabulary has no decoder, so its tokens are joined by one space. NULL
    and empty lists give an empty text. All columns are kept; one named
    ``text_column`` is replaced.
    """
    description = _description(df, tokenizer)
    df = df.drop(text_column)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(_tokens(description.value))
        place = names.index(ids_column)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = part.column(place).fill_null(pa.scalar([], part.column(place).type))
                text = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *pc.list_value_length(ids).to_pylist()]), pa.int32()),
                    tokens.take(ids.flatten()),
                )
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pc.binary_join(text, " ")], [*names, text_column]
                )

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(text_column, StringType())]))


def _tokens(description: str) -> list[str]:
    spec = json.loads(description)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [""] * (1 + max(ids.values()))
    for token, i in ids.items():
        out[i] = token
    return out
