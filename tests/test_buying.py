"""Scores of people and pairs of products, on small rows with ties, repeats and missing values."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.buying import bought_together, score_persons

TOTALS = "customer_unique_id string, last_purchase date, order_count bigint, total_paid double"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.lists(st.integers(1, 6), min_size=1, max_size=25))
def test_scores_count_the_fifths_below(spark, counts):
    totals = spark.createDataFrame([(str(i), None, n, n / 100) for i, n in enumerate(counts)], TOTALS)
    for row in score_persons(totals).collect():
        lower = sum(n < row.order_count for n in counts)
        assert row.frequency_score == row.value_score == 1 + 5 * lower // len(counts)


def test_no_persons_no_scores(spark):
    assert score_persons(spark.createDataFrame([], TOTALS)).count() == 0


def test_pairs_of_a_basket_count_once(spark):
    lines = [("o1", "a"), ("o1", "b"), ("o1", "b"), ("o1", "B"), ("o2", "b"), ("o2", "a"), ("o3", "a"), ("o4", None), (None, "a"), (None, "b")]
    baskets = {}
    for order, product in lines:
        if order and product:
            baskets.setdefault(order, set()).add(product)
    alone = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {(*pair, n, alone[pair[0]], alone[pair[1]], n * len(baskets) / (alone[pair[0]] * alone[pair[1]])) for pair, n in pairs.items()}
    got = bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert bought_together(spark.createDataFrame([], "order_id string, product_id string")).count() == 0
