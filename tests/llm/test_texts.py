"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.components import connected
from strata.llm.contamination import find_leaks, remove_leaks
from strata.llm.language import identify, learn
from strata.llm.licences import find_licences, known_licences, whole_texts
from strata.llm.pseudonyms import permuted_pair, pseudonymise
from strata.llm.quality import judge_quality
from strata.llm.repeats import LENGTH, remove_repeats
from strata.llm.similarity_join import keep_one_of_each, near_members, similar_groups

WORDS = [f"w{i * i % 97}x{i}" for i in range(400)]


def text(start: int, count: int, *changed: int) -> str:
    """Words from a fixed list, with some replaced."""
    return " ".join(f"changed{start}.{i}" if i in changed else WORDS[(start + i) % 400] for i in range(count))


#: Odd rows of every kind: NULL, empty, blank, very short, repeated and very long texts.
TEXTS = [
    None, "", " \n\t ", "one", "one", text(0, 60), text(0, 60), text(0, 60, 30), text(0, 60, 5, 30), text(0, 60, 2, 20, 40),
    text(100, 200), text(100, 200, 7), text(100, 200, 7, 90), text(100, 200, 150), "a b " * 400, "a b " * 401,
    "x" * 3000, text(50, 5000), "Été déjà vu. " * 3 + text(0, 60),
]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "id long, text string, size string")


@pytest.mark.parametrize(("length", "percent", "task_grams"), [(3, 90, 10**6), (1, 60, 10**6), (5, 80, 400)])
def test_similar_groups_match_all_pairs(docs, length, percent, task_grams):
    sets = {}
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # smallest label spreads until nothing changes
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["id"]: (r["size"], r["group_id"]) for r in similar_groups(docs, length, percent, task_grams).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_of_each_group_stays(docs):
    kept = keep_one_of_each(docs.withColumnRenamed("id", "doc_id"))
    assert kept.columns == ["doc_id", "text", "size"]
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 1, 2, 3, 5, 10, 17} <= ids and not {4, 6, 7, 11} & ids
    assert keep_one_of_each(docs.withColumnRenamed("id", "doc_id").limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["id"]: r["label"] for r in connected(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_leaks_match_every_window(spark, docs):
    items = spark.createDataFrame(
        [(1, text(20, 15)), (2, text(110, 12)), (3, "one"), (4, None), (5, ""), (6, text(20, 15))], "item_id long, text string"
    )
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for i, t in [(1, text(20, 15)), (2, text(110, 12)), (3, "one"), (6, text(20, 15))]:
        words = split(t)
        size = min(10, len(words))
        for k in range(len(words) - size + 1):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(i))
    for row in find_leaks(docs, items).collect():
        words, hit, found = split((row["text"] or "").lower()), set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(found))
    clean = remove_leaks(docs, items)
    assert clean.columns == docs.columns and find_leaks(clean, items).agg(F.max("n_hit")).first()[0] == 0
    assert find_leaks(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("task_bytes", [2_000_000, 2000])
def test_repeats_match_every_string(docs, task_bytes):
    assert_repeats_removed(TEXTS, remove_repeats(docs, task_bytes))


def assert_repeats_removed(texts, result):
    """Holds the result against every string of the texts."""
    data = [(t or "").encode() for t in texts]
    count = Counter(b[p : p + LENGTH] for b in data for p in range(len(b) - LENGTH + 1))
    rows = result.collect()
    assert sorted(row["id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        b = data[row["id"]]
        gone = set()
        for p in range(len(b) - LENGTH + 1):
            if count[b[p : p + LENGTH]] > 1:
                gone |= set(range(p, p + LENGTH))
        assert bytes(row["kept"]) == bytes(c for i, c in enumerate(b) if i not in gone)
        assert sum(r["stop"] - r["start"] for r in row["removed"]) == len(gone)


def test_frequent_repeats_may_begin_and_end_within_characters(spark):
    shared = "日本語の文章。" * 2 + "".join(chr(0x4E00 + i * i % 997) for i in range(300))
    data = [f"{chr(0x3042 + i)}{shared[i:]}{chr(0x30A2 + i)}" for i in range(8)]  # made-up texts of three-byte characters
    docs = spark.createDataFrame(list(enumerate(data)), "id long, text string")
    assert_repeats_removed(data, remove_repeats(docs, task_bytes=500))


def test_encoding_equals_the_tokenizer(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    extra = docs.limit(1).withColumn("text", F.lit("It's <|endoftext|> ΣΑΣ ½ aaaaaaaaaaaa\x1c日本́"))
    for row in bpe.decode(bpe.encode(docs.unionByName(extra), path), path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL")
    found = identify(documents.where("doc_id % 4 = 2"), learn(documents.where("doc_id % 4 <> 2")))
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_mixed_and_empty_texts_have_spans(spark):
    rows = [("abab baba " * 9, "x"), ("zyzy yzyz " * 9, "y"), (None, "x"), ("zz", None)]
    model = learn(spark.createDataFrame(rows, "text string, lang string"))
    mixed = spark.createDataFrame([("abab " * 20 + "yzyz " * 30,), (None,), ("12 !",), ("",)], "text string")
    got = [(r["lang_pred"], len(r["spans"])) for r in identify(mixed, model).collect()]
    assert got == [("y", 2), ("und", 0), ("und", 0), ("und", 0)]


def test_pseudonyms_keep_format_and_links(spark):
    # invented values: two e-mail addresses, a phone and two card numbers, dates and an address
    said = ["a.b7@x.org, a.b7@x.org c.d8@x.org", "+1 (619) 555-0053", "4418452524842581 4418452524842582",
            "1987-02-28 2021-02-30 31/12/1999", "10.0.0.1 999.1.1.1", None, "", "no 12.5 kg in 2024"]
    rows = pseudonymise(spark.createDataFrame(list(enumerate(said)), "id long, text string"), "key").collect()
    new = {r["id"]: r["text"] for r in rows}
    one, two, three = re.findall(r"[a-z]\.[a-z]\d@x\.org", new[0])
    assert one == two != three and "a.b7@" not in new[0]
    assert re.fullmatch(r"\+1 \(619\) 5\d\d-\d{4}", new[1]) and new[1] != said[1]
    card, unchecked = new[2].split()
    digits = [int(c) for c in reversed(card)]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10 and card != said[2][:16]
    assert unchecked == "4418452524842582" and "2021-02-30" in new[3] and "1987-02-28" not in new[3]
    assert "999.1.1.1" in new[4] and "10.0.0.1" not in new[4].split()
    assert (new[5], new[6], new[7]) == (None, "", said[7])
    pairs = spark.range(13 * 17).select(permuted_pair(F.floor(F.col("id") / 17), F.col("id") % 17, 13, 17, "k").alias("p"))
    assert pairs.distinct().count() == 13 * 17


def test_phone_numbers_with_any_area_code(spark):
    # invented phone numbers
    said = ["+1 (136) 555-7479", "(017) 555-7713", "012-555-0142", "+44 (20) 7946 0958", "+44 (0)20 7946 0958",
            "+33 1 23 45 67 89", "212 555 0123 213 555 0144", "+12 34 56"]
    rows = pseudonymise(spark.createDataFrame([(f"call {v}, now",) for v in said], "text string"), "key").collect()
    for old, new in zip(said, rows, strict=True):
        assert new["n_personal"] == (2 if old.startswith("212") else 1)
        assert re.sub(r"\d", "9", new["text"]) == re.sub(r"\d", "9", f"call {old}, now") and old not in new["text"]


def test_dates_that_start_with_the_month(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1999-01-01', DATE'2000-12-31')) AS day")
    texts = days.select(F.date_format("day", "MM/dd/yyyy").alias("text")).union(days.select(F.date_format("day", "dd/MM/yyyy")))
    texts = texts.distinct().withColumn("old", F.col("text"))
    rows = pseudonymise(texts, "key").collect()
    assert len({r["text"] for r in rows}) == len(rows)
    late = [r for r in rows if int(r["old"][3:5]) > 12]
    assert late and all(int(r["text"][3:5]) > 12 >= int(r["text"][:2]) for r in late)
    assert sum(r["text"] == r["old"] for r in rows) < 5


def test_shared_lines_deplete_documents(spark):
    menu = "home news " * 40
    rows = [(i, f"{menu}\n{text(i, 20)}", "h") for i in range(6)] + [(9, text(0, 90), "h"), (10, None, None), (11, menu, "other")]
    got = {r["doc_id"]: r for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), most_documents=5).collect()}
    assert got[9]["kept"] and not got[10]["kept"] and got[10]["n_words"] == 0
    assert {got[i]["n_shared_words"] for i in range(6)} == {80} and got[11]["n_shared_words"] == 0


def test_the_line_limit_grows_with_the_host(spark):
    menu = "home news " * 40
    small = [(i, f"{menu}\n{text(i, 20)}", "small") for i in range(8)]
    large = [(100 + i, f"{menu}\n{text(i, 20)}" if i < 8 else text(i, 60), "large") for i in range(100)]
    got = judge_quality(spark.createDataFrame(small + large, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in got if r["n_shared_words"]} == set(range(8))


def test_shared_lines_leave_the_text(spark):
    menus = ["Été  HOME\tnews\r", " Été home news", "Été Home News \x0b"]
    rows = [(i, f"{menus[i % 3]}\n{text(i, 60)}\n\n{menus[0]}", "h") for i in range(9)] + [(9, "a\n\nb\n", "h"), (10, None, "h")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    got = judge_quality(docs).collect()
    assert len(got) == 12 and {r["n_shared_words"] for r in got if r["doc_id"] < 9} == {6}
    assert {r["doc_id"]: r["text"] for r in got} == {i: f"{text(i, 60)}\n" for i in range(9)} | {9: "a\n\nb\n", 10: None}


def test_licences_in_any_spelling(spark):
    rows = [(1, "Copyright 2020 A. Person\nreleased under the MIT  licence"), (2, "Text.\nLicensed under CC BY-NC 4.0.\nMore."),
            (3, None), (4, "The MIT License is short."), (5, "")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark))
    got = {r["doc_id"]: (r["licences"], r["whole"]) for r in found.collect()}
    assert got == {1: (["MIT"], True), 2: (["CC-BY-NC-4.0"], False), 3: ([], False), 4: ([], False), 5: ([], False)}


def test_whole_licences_however_wrapped(spark):
    # invented owner
    rows = []
    for licence, whole in whole_texts():
        lines = [x if re.search(r"copyright (\(c|\[)", x, re.I) else textwrap.fill(x, 37, break_long_words=False)
                 for x in whole.split("\n")]
        rows += [(licence, f"Copyright (c) 2020 A. Person\nAll rights reserved.\n\n{t}") for t in (whole, "\n".join(lines))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, licence string, text string")
    found = {r["doc_id"]: (r["licences"], r["whole"]) for r in find_licences(docs, known_licences(spark)).collect()}
    assert {rows[i][0] for i, got in found.items() if got != ([rows[i][0]], True)} == set()
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0"} <= {x for x, _ in rows}


def test_members_of_a_region_reach_each_other():
    draw = np.random.default_rng(3)
    for percent, common in ((90, 300), (80, 60), (60, 20)):
        base = draw.integers(0, 10**9, common)
        sets = [np.unique(np.where(draw.random(common) < draw.choice([0.01, 0.03, 0.08, 0.2]), draw.integers(0, 40, common), base)) for _ in range(60)]
        start = np.cumsum([0, *map(len, sets)])
        got = near_members(start, np.concatenate(sets), np.array([len(s) for s in sets]), percent)
        want = np.arange(60)
        for _ in sets:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets[:i]):
                    if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                        want[i] = want[j] = min(want[i], want[j])
        assert got.tolist() == want.tolist()
