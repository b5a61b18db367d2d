"""Exact search for the highest inner products, with most candidates ruled out by pivots.

By the triangle inequality, two vectors are at least as far apart as their distances to any
third one, a *pivot*, differ. Distance and lengths determine the inner product, so a table of
distances to many pivots bounds every score from above without a look at the vectors.
Candidates are scored in the order of their bounds, and the search ends when the best
scores found exceed the next bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Pivots beside the origin: those vectors whose ids have the smallest hashes.
PIVOTS = 24
#: Queries and candidates that one task compares (some 20 MB of 64 components).
QUERIES, CANDIDATES = 16_384, 16_384
#: Rounding allowance of a bound, as a share of the squared lengths.
SLACK = 1e-6


def _whole(vectors: DataFrame, scale: float) -> DataFrame:
    """(id, vector) with components ``floor(scale * x)``, one row for each id."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    values = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    present = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    return present.select("id", values.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), size)
    out = np.zeros((len(vectors), width), np.int64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
    return out


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    one, other = one.astype(np.float64), other.astype(np.float64)
    squares = (one**2).sum(1)[:, None] + (other**2).sum(1)
    return np.sqrt(np.maximum(squares - 2 * one @ other.T, 0))


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """For each query the rows of its ``k`` best items and their scores, and how many scores were computed."""
    table, near = _distances(pivots, items), _distances(queries, pivots)
    size, query_size = ((m.astype(np.float64) ** 2).sum(1) for m in (items, queries))
    rows, scores, computed = [], [], 0
    for at, query in enumerate(queries):
        least = np.abs(table - near[at][:, None]).max(0)
        both = size + query_size[at]
        bound = (both - least**2) / 2 + SLACK * both + 1
        bound[ids == query_ids[at]] = -np.inf
        order = np.argsort(-bound)
        order = order[: len(order) - np.count_nonzero(np.isneginf(bound))]
        found, score, done, step = order[:0], query[:0], 0, 16 * k
        while done < len(order) and (len(found) < k or bound[order[done]] >= score[-1]):
            more = order[done : done + step]
            found, score = np.concatenate([found, more]), np.concatenate([score, items[more] @ query])
            best = np.lexsort([ids[found], -score])[:k]
            found, score, done, step = found[best], score[best], done + len(more), 2 * step
        rows.append(found)
        scores.append(score)
        computed += done
    return rows, scores, computed


def _dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Each row in one of ``parts``, once for each part of the other side."""
    spread = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
    return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(other, spread)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query.

    ``vectors`` has ``id`` (bigint) and ``vector`` (an array of numbers); ``is_query`` chooses
    the queries by ``id``. Components are taken as ``floor(scale * x)``, so scores are
    whole numbers, which must fit 64 bits. Result: ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores
    are ranked by the smaller id, and a query never finds its own id. Rows without id or vector, or with a
    missing, infinite or NaN component, take no part. Of several rows with one id, the
    smallest vector counts. A shorter vector counts as if it ended in zeros.

    Both sides are dealt into parts of bounded size and every pair of parts is one task, so the
    work grows with queries times candidates, but no task does.
    """
    points = stored(_whole(vectors.select("id", "vector"), scale), "search-points")
    queries = points.where(is_query)
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    count, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    query_parts, parts = -(-queries.count() // QUERIES) or 1, -(-count // CANDIDATES) or 1
    pivots = np.concatenate([np.zeros((1, width), np.int64), _matrix(chosen["vector"].combine_chunks(), width)])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        wanted, items = (_matrix(side["vector"].combine_chunks(), width) for side in (asked, held))
        query_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        rows, scores, _ = best_matches(wanted, query_ids, items, ids, pivots, k)
        columns = [np.repeat(query_ids, [len(r) for r in rows]), ids[np.concatenate([[], *rows]).astype(int)],
                   np.concatenate([[], *scores]).astype(np.int64)]
        return pa.table(dict(zip(["query_id", "id", "score"], columns, strict=True)))

    asked = _dealt(queries, "query_part", query_parts, "part", parts).groupBy("query_part", "part")
    held = _dealt(points, "part", parts, "query_part", query_parts).groupBy("query_part", "part")
    found = asked.cogroup(held).applyInArrow(compare, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

