"""Judging URLs by allow and block rules for hosts and paths.

A rule's host is written backwards (``com.example/en/``), so that everything the rule
fits is one interval of sorted keys, and rules nest like brackets. URLs and rule borders
are sorted together and swept once: the innermost open rule is the one that decides.
The sort is split by ranges of keys, so neither a busy host nor a busy rule gathers in
one task; all that passes between the parts is the rule open at each border.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _open_rules(rules: DataFrame) -> DataFrame:
    """(at, rule): the innermost open rule from each rule border on; NULL for none."""
    labels = F.reverse(F.split("host", r"\."))
    start = F.encode(F.concat(F.array_join(labels, "."), F.col("path")), "UTF-8")
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("name"), "verdict"
    )
    borders = rules.select(
        F.explode(
            F.array(
                F.struct(start.alias("at"), F.lit(1).alias("step"), rule.alias("opened")),
                # no UTF-8 text holds the byte FF, so this sorts behind all keys of the rule
                F.struct(F.concat(start, F.unhex(F.lit("FF"))).alias("at"), F.lit(-1).alias("step"), F.lit(None).alias("opened")),
            )
        ).alias("border")
    ).select("border.*")
    depth = borders.withColumn("depth", F.sum("step").over(Window.orderBy("at")))
    # when a rule ends, the last one opened at the depth that is left goes on
    stack = Window.partitionBy("depth").orderBy("at")
    return depth.select("at", F.when(F.col("depth") > 0, F.last("opened", True).over(stack)).alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages with a column ``url``.

    ``rules`` has ``host``, ``path`` (from ``/`` on) and ``verdict``. A rule fits its host
    and all subdomains if the path starts with the rule's; the longest rule decides, and
    a URL that no rule fits gets a NULL rule and the ``default`` verdict. If a rule is
    given with both verdicts, it blocks. Columns of the added names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))

    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    keys = (
        pages.select("host", "path").distinct().where("path <> ''")
        .select("host", "path", F.explode(domains).alias("domain"))
        .select("host", "path", F.encode(F.concat("domain", "path"), "UTF-8").alias("at"), F.lit(1).alias("kind"))
    )
    borders = _open_rules(rules).withColumn("kind", F.lit(0)).withColumn("border", F.lit(True))
    swept = keys.unionByName(borders, allowMissingColumns=True)
    swept = stored(
        swept.repartitionByRange("at", "kind").withColumn("part", F.spark_partition_id()), "url-sweep"
    )
    order = F.struct("at", "kind")
    carried = swept.where("border").groupBy("part").agg(F.max_by(F.struct("rule"), order).alias("last"))
    parts = swept.select("part").distinct().join(carried, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.last("last", True).over(before).alias("carried"))
    within = Window.partitionBy("part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        swept.withColumn("last", F.last(F.when(F.col("border"), F.struct("rule")), True).over(within))
        .where("border IS NULL")
        .join(F.broadcast(parts), "part")
        .groupBy("host", "path")
        .agg(F.max(F.coalesce("last", "carried")["rule"]).alias("found"))
    )
    return pages.alias("page").join(found.alias("of"), ["host", "path"], "left").select(
        *(F.col(f"page.`{c}`") for c in pages.columns), F.col("of.found.name").alias("rule"), F.coalesce("of.found.verdict", F.lit(default)).alias("verdict")
    )
