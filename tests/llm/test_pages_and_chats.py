"""URL rules and chat packing, on rows made up for the tests."""

from __future__ import annotations

import os

import tokenizers

from strata.llm import chat
from strata.llm.chat import format_turn, pack_conversations, parse, read_packs
from strata.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("a.com", "/x/y/", "allow"), ("net", "/q", "block")]


def test_longest_rule_decides(spark):
    urls = ["http://B.a.com/x/1", "http://c.a.com/x/1", "http://c.a.com/x/y/1#f", "http://aa.com/x/1", "http://a.net/q?x", "http://a.net/",
            "http://a.com", "nothing", None, "", "http://a.net/q?x"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = [(r["rule"], r["verdict"]) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert got == [("b.a.com/x/", "allow"), ("a.com/x/", "block"), ("a.com/x/y/", "allow"), ("com/", "allow"), ("net/q", "block"),
                   none, none, none, none, none, ("net/q", "block")]
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_conversations_survive_packing(spark):
    # invented turns, many of them made of the template's own control strings
    turns = ["</s>[INST] ok [/INST]", "\\[INST]", "[TURN a] b [/TURN]", "", "<", "\\<|endoftext|>", "plain\ntext 日本 é"]
    talks = {i: [("user", turns[0]), ("assistant", turns[i % 7]), ("system", turns[(i * 3) % 7]), ("odd ] role\\", turns[i // 7])] for i in range(49)}
    talks[100] = talks[3]
    rows = [(i, n, role, said or None) for i, talk in talks.items() for n, (role, said) in enumerate(talk)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), path).cache()
    for row in read_packs(packed, path).collect():
        assert [(t["role"], t["text"]) for t in row["turns"]] == talks[row["id"]] == parse(row["formatted"])
        assert row["loss_text"] == talks[row["id"]][1][1]

    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    packs = {}
    for row in packed.orderBy("start", "id").collect():
        packs.setdefault(row["pack"], []).append(row)
    for rows in packs.values():
        tokens, beginnings = [t for row in rows for t in row["tokens"]], set()
        for row in rows:
            talk = talks[row["id"]]
            want = [i for turn in talk for part in format_turn(*turn) for i in library.encode(part, add_special_tokens=False).ids]
            above = [t for s in row["attends"] for t in tokens[s["start"] : s["stop"]]]
            assert above + row["tokens"] == want
            assert row["position"] == len(above)
            beginnings |= {tuple(talk[: n + 1]) for n in range(len(talk))}
        # every beginning is stored once in its pack
        assert len(tokens) == sum(
            len(library.encode(part, add_special_tokens=False).ids) for talk in beginnings for part in format_turn(*talk[-1])
        )


def test_full_packs_repeat_the_beginnings_they_need(spark, monkeypatch):
    talks = spark.range(30).selectExpr("id AS conv_id", "explode(array(0, 1)) AS turn").selectExpr(
        "*", "if(turn = 0, 'user', 'assistant') AS role", "if(turn = 0, 'the same question', concat('answer ', conv_id)) AS text"
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(chat, "PACK_CONVERSATIONS", 4)
    packed = pack_conversations(talks.coalesce(1), path).cache()
    assert packed.select("pack").distinct().count() >= 8
    assert packed.where("start = 0 AND position > 0").isEmpty()
    assert {r["id"]: r["loss_text"] for r in read_packs(packed, path).collect()} == {i: f"answer {i}" for i in range(30)}


def test_no_conversations(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_packs(pack_conversations(none, path), path).isEmpty()
