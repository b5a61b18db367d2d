"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import discard, stored


def connected(links: DataFrame) -> DataFrame:
    """(id, label): each linked id with the smallest id it can reach.

    ``links`` has ``a`` and ``b`` with ``a < b``. Each round points every id
    at the smallest id beside it, so long chains halve and every component
    ends as a star around its smallest member. The links are never collected:
    each round's result is stored, and rounds end when only stars are left.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(), "component-links"
    )
    while not _only_stars(edges):
        # every larger neighbour of an id is tied to the smallest id beside it
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        # then each id's smaller neighbours, and the id, are tied to the smallest of them
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).unionByName(
            low.select("v", F.col("m").alias("u"))
        )
        previous, edges = edges, stored(small.where("u < v").distinct(), "component-links")
        discard(previous)
    ids = edges.select(F.col("v").alias("id"), F.col("u").alias("label"))
    return ids.unionByName(edges.select(F.col("u").alias("id"), F.col("u").alias("label")).distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether each id is either tied to one smaller id and nothing else, or to larger ids only."""
    ends = edges.select(F.col("v").alias("id"), F.lit(1).alias("smaller")).unionByName(
        edges.select(F.col("u").alias("id"), F.lit(0).alias("smaller"))
    )
    ties = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("all"))
    return ties.where("smaller > 0 AND all > 1").isEmpty()
