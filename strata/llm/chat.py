"""Formatting conversations for training, with shared beginnings stored once.

Conversations that begin with the same turns form a prefix tree. They are sorted by
their turns, which is the order of a depth-first walk, and every task walks its part:
the turns that a conversation shares with the one before it are neither encoded nor
written again. New tokens get the positions that follow the shared beginning, and attend
to the stretches of the pack that hold it. Packs are of bounded size, and each repeats the
beginnings it needs, so that a pack can be trained on alone.

A turn's marks and its text are encoded apart, so a turn has the same tokens wherever it
stands, and the loss mask begins and ends between tokens. The tokenizer must be reversible,
as byte-level ones are; names of special tokens inside texts are ordinary text.

The template is ``[INST] user [/INST] assistant</s>``; other roles stand between
``[TURN role]`` and ``[/TURN]``. Control strings inside texts are broken by a backslash,
which ``parse`` takes out again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens and conversations of a pack; a longer conversation is a pack of its own.
PACK_TOKENS = 60_000
PACK_CONVERSATIONS = 2_000

_CONTROL = re.compile(r"([\[<])(?=/?INST\]|TURN |/TURN\]|/s>)")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>"
    r"|\[TURN (?P<role>(?:[^\\\]]|\\.)*)\] (?P<other>.*?) \[/TURN\]",
    re.DOTALL,
)

PACKED = (
    "pack string, id bigint, start bigint, position bigint, tokens array<int>, "
    "attends array<struct<start:bigint,stop:bigint>>, loss array<struct<start:bigint,stop:bigint>>"
)
READ = "id bigint, formatted string, turns array<struct<role:string,text:string>>, loss_text string"


def escape(text: str) -> str:
    """A text that holds no control string."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn in the template: the mark before its text, the text and the mark after it."""
    before, after = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}.get(
        role, ("[TURN " + escape(role).replace("]", "\\]") + "] ", " [/TURN]")
    )
    return before, escape(text), after


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    out, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        if turn["role"] is not None:
            out.append((unescape(turn["role"]), unescape(turn["other"])))
        else:
            role = "user" if turn["user"] is not None else "assistant"
            out.append((role, unescape(turn[role])))
        at = turn.end()
    return out


@lru_cache(maxsize=1)
def _tokenizer(description: str) -> Tokenizer:
    """This worker's tokenizer, built at first use."""
    tokenizer = Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _description(df: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def pack_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Packs conversations (``conv_id``, ``turn``, ``role``, ``text``) for training.

    ``tokenizer`` is the path of a reversible ``tokenizer.json`` file on the driver. One row per
    conversation: its ``pack``, the ``tokens`` that it adds there at ``start``, the ``position`` of the first of
    them, the earlier stretches of the pack that it ``attends`` to, and the stretches of new assistant text that
    count for the ``loss``, all counted in tokens. NULL roles and texts count as empty; turns with the same number are
    ordered by role and text; equal conversations add no tokens. Any role and text is allowed; other columns are ignored.
    """
    description = _description(conversations, tokenizer)
    clean = conversations.select(
        F.col("conv_id").alias("id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    whole = clean.groupBy("id").agg(turns.alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    walk = whole.withColumn("path", path).repartitionByRange("path", "id").sortWithinPartitions("path", "id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(description.value).encode
        part, number, size, count = TaskContext.get().partitionId(), 0, 0, 0
        above: list[tuple[str, str]] = []  # the turns above the place reached in the tree
        encoded: list[list[list[int]]] = []  # the tokens of their marks and texts
        places: list[tuple[int, int]] = []  # where the pack holds them
        for frame in frames:
            rows = []
            for conversation, turns in zip(frame["id"], frame["turns"], strict=True):
                turns = [(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(turns), len(above)) and turns[shared] == above[shared]:
                    shared += 1
                del encoded[shared:], places[shared:]
                above = turns
                encoded += [[encode(t, add_special_tokens=False).ids for t in format_turn(*turn)] for turn in turns[shared:]]
                added = sum(len(ids) for turn in encoded[shared:] for ids in turn)
                if count and (count >= PACK_CONVERSATIONS or size + added > PACK_TOKENS):
                    number, size, count, places = number + 1, 0, 0, []
                attends = [{"start": a, "stop": b} for a, b in places]
                start, new, loss = size, [], []
                for (role, _), (before, text, after) in zip(turns[len(places) :], encoded[len(places) :], strict=True):
                    if role == "assistant":
                        loss.append({"start": size + len(before), "stop": size + len(before) + len(text)})
                    new += before + text + after
                    places.append((size, start + len(new)))
                    size = start + len(new)
                position = sum(s["stop"] - s["start"] for s in attends)
                rows.append((f"{part}-{number}", conversation, start, position, new, attends, loss))
                count += 1
            yield pd.DataFrame(rows, columns=["pack", "id", "start", "position", "tokens", "attends", "loss"])

    return walk.select("id", "turns").mapInPandas(run, PACKED)


def read_packs(packed: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation read back from the tokens of its pack: text, turns and the text under the loss mask."""
    description = _description(packed, tokenizer)

    def run(pack: pd.DataFrame) -> pd.DataFrame:
        decode = _tokenizer(description.value).decode
        pack = pack.sort_values("start", kind="stable")
        tokens = np.concatenate([np.asarray(t, np.int64) for t in pack["tokens"]])
        masked = {s["start"]: s["stop"] for spans in pack["loss"] for s in spans}
        starts = sorted(masked)
        rows = []
        for conversation, start, new, attends in zip(pack["id"], pack["start"], pack["tokens"], pack["attends"], strict=True):
            seen = [(s["start"], s["stop"]) for s in attends] + [(start, start + len(new))]
            formatted = decode(np.concatenate([tokens[a:b] for a, b in seen]).tolist(), skip_special_tokens=False)
            loss = [
                unescape(decode(tokens[s : masked[s]].tolist(), skip_special_tokens=False))
                for a, b in seen for s in starts[bisect_left(starts, a) : bisect_left(starts, b)]
            ]
            turns = [{"role": r, "text": t} for r, t in parse(formatted)]
            rows.append((conversation, formatted, turns, "".join(loss)))
        return pd.DataFrame(rows, columns=["id", "formatted", "turns", "loss_text"])

    return packed.groupBy("pack").applyInPandas(run, READ)
