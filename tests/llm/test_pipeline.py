"""The corpus pipeline on a small landing folder, and columns and rows that operators must bear. All texts are made up."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.contamination import remove_leaks
from strata.llm.language import identify, learn
from strata.llm.pseudonyms import pseudonym
from strata.llm.quality import judge_quality
from strata.llm.similarity_join import _shared_parts, shingle_sets
from strata.llm.url_rules import judge_urls

ENGLISH = "the river runs past the old mill and the children of the village play there when summer comes number"
GERMAN = "der fluss fließt an der alten mühle vorbei und die kinder des dorfes spielen dort wenn der sommer kommt nummer"
ITEM = "which planet of our system has the most moons and how many of them were known before the year 1900"


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline(spark, tmp_path, labelled):
    pipeline = pytest.importorskip("corpus_pipeline")
    number = " ".join(str(i * i) for i in range(20))
    texts = [f"{ENGLISH} {number}", f"{ENGLISH} {number} end", f"{GERMAN} {number[::-1]}", None, "", "123 456",
             f"{ENGLISH[::2]} first second third {ITEM} {GERMAN}", f"{GERMAN} write to me@example.com"]
    rows = [(i, t, "en" if t and "the" in t else "de", f"s{i}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("lang", F.col("lang") if labelled else F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    if not labelled:  # no language can be known, so no document has a known one
        assert got == {}
        return
    assert set(got) == {0, 2, 6, 7}
    assert ITEM not in got[6]["text"] and "first second third" in got[6]["text"]
    assert "@example.com" in got[7]["text"] and " me@" not in got[7]["text"]
    assert all(r["n_chars"] == len(r["text"]) and r["token_ids"] for r in got.values())


def test_texts_without_any_known_language(spark):
    docs = spark.createDataFrame([("some words", None), (None, "en")], "text string, lang string")
    assert {(r["lang_pred"], r["score"]) for r in identify(docs, learn(docs)).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("step,limit", [("language", 80), ("near copies", 50)])
def test_memory_for_a_large_batch_of_texts(spark, monkeypatch, step, limit):
    docs = spark.createDataFrame([(1, ENGLISH, "en"), (2, GERMAN, "de")], "id long, text string, lang string")
    model = learn(docs)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run = identify(docs, model) if step == "language" else shingle_sets(docs, 5, 80)
    texts = [" ".join([ENGLISH, GERMAN, str(i)] * 10) for i in range(3_000)]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    try:
        rows = sum(piece.num_rows for piece in run(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and peak < limit


def _peaks(plan) -> list[int]:
    """Bytes that each aggregation of an executed plan took at its peak."""
    own = [plan.metrics().apply("peakMemory").value()] if plan.nodeName() == "HashAggregate" else []
    below = plan.children()
    return own + [x for i in range(below.size()) for x in _peaks(below.apply(i))]


def test_memory_for_counting_the_parts_of_many_sets(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # 600,000 parts in one task, of which 0 to 9 stand in two sets
        each = spark.range(0, 600_010, 1, 1).selectExpr("id", "xxhash64(id % 600000) AS region")
        shared = _shared_parts(each)
        rows = shared.collect()
        peaks = _peaks(shared._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted((r["pivot"], r["most"], r["members"]) for r in rows) == [(i, i + 600_000, 2) for i in range(10)]
    assert 0 < max(peaks) < 50_000_000


def test_a_number_keeps_its_pseudonym_however_it_is_written(spark):
    written = [("4111111111111111", "4111 1111 1111 1111"), ("212-555-0143", "212 555 0143"), ("(212) 555-0143", "212-555-0143")]
    rows = spark.createDataFrame(written, "a string, b string")
    for r in rows.select("a", "b", pseudonym(F.col("a"), "k").alias("x"), pseudonym(F.col("b"), "k").alias("y")).collect():
        assert r["x"] != r["a"] and len(r["x"]) == len(r["a"]) and len(r["y"]) == len(r["b"])
        assert [c for c in r["x"] if c.isdigit()] == [c for c in r["y"] if c.isdigit()]


def test_columns_named_like_results(spark):
    page = spark.createDataFrame([("http://a.com/x", 777)], "url string, found int")
    rules = spark.createDataFrame([("a.com", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(page, rules).select("found", "verdict").first() == (777, "block")
    docs = spark.createDataFrame([("one two three", "h", 777, 5)], "text string, source string, n_shared_words int, n_words int")
    assert judge_quality(docs).select("n_words", "n_shared_words").first() == (3, 0)
    items = spark.createDataFrame([(1, "four")], "item_id long, text string")
    assert remove_leaks(docs, items).first() == docs.first()


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words by plain loops."""
    def split(t: str) -> list[str]:
        return "".join(" " if c in "\t\n\v\f\r" else c for c in t).split(" ")
    text = text or ""
    words = [w for w in split(text) if w]
    lines = [line for line in text.split("\n") if any(split(line))]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)


def test_base_counts_of_quality(spark):
    texts = [None, "", " \n\t", "a b c a b c a", "x y\nx y\n x y\n\n\nx y\r\nx y", "é # * ü\n<a|b>\n<a|b>", "one " * 60, "w x y \x1c z " * 3]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in judge_quality(docs).collect()}
    assert got == {i: base_counts(t) for i, t in enumerate(texts)}
