"""A Merkle manifest: one root for a whole dataset, and a proof for each of its records.

The records of a series are the leaves of a hash tree, in order. Two neighbouring nodes
become the digest of both, a last one without a neighbour the digest of itself, until one
is left. The roots of all series are combined the same way. A record's *witness* lists the
siblings on its way to the root, so anyone who knows the root can check the record alone.

Leaves are appended one by one to the open subtrees of a block. A leaf's witness begins
empty and grows whenever a sibling of one of its subtrees is complete. Blocks are aligned:
each holds a power of two of leaves, so its root is a node of the whole tree. Many tasks build
blocks at once, and their roots are then appended in the same way, as leaves of the
tree above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Levels of the tree that one task builds at a time, from 4,096 leaves.
LEVELS = 12

#: A record's siblings from the leaf up. A level without a sibling has an empty digest.
WITNESS = "array<struct<digest:string,before:boolean>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record. Each value is its UTF-8 byte count, a colon and its text; NULL is a dash."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def proof_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: s["digest"]), ""), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its siblings; any other leaf gives another root."""

    def parent(node: Column, sibling: Column) -> Column:
        pair = F.when(sibling["before"], F.concat(sibling["digest"], node)).otherwise(F.concat(node, sibling["digest"]))
        return F.sha2(pair, 256)

    return F.aggregate(witness, leaf, parent)


def append_all(leaves: Sequence[str], levels: int | None = None) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Root and witnesses of the tree over ``leaves``, appended one by one.

    With ``levels``, the tree is part of a larger one and reaches exactly that height.
    """
    witnesses: list[list[tuple[str, bool]]] = [[] for _ in leaves]
    trees: list[tuple[int, int, str]] = []  # height, first leaf and root of the open subtrees, lower to the right

    def append(height: int, first: int, root: str, stop: int) -> None:
        while trees and trees[-1][0] == height:
            _, before, left = trees.pop()
            for witness in witnesses[before:first]:
                witness.append((root, False))
            for witness in witnesses[first:stop]:
                witness.append((left, True))
            height, first, root = height + 1, before, hashlib.sha256((left + root).encode()).hexdigest()
        trees.append((height, first, root))

    for i, leaf in enumerate(leaves):
        append(0, i, leaf, i + 1)
    while len(trees) > 1 or trees[0][0] < (levels or 0):
        height, first, root = trees.pop()  # complete, but the last of its level: no sibling will come
        for witness in witnesses[first:]:
            witness.append(("", False))
        append(height + 1, first, hashlib.sha256(root.encode()).hexdigest(), len(leaves))
    return trees[0][2], witnesses


def _build_block(block: pa.Table, levels: int) -> pa.Table:
    """Adds witnesses and root to one block of nodes."""
    block = block.sort_by("place")
    whole = block["total"][0].as_py() <= 1 << levels
    root, witnesses = append_all(block["node"].to_pylist(), None if whole else levels)
    siblings = pa.StructArray.from_arrays(
        [pa.array([s[i] for w in witnesses for s in w], t) for i, t in ((0, pa.string()), (1, pa.bool_()))], ["digest", "before"]
    )
    ends = pa.array(accumulate(map(len, witnesses), initial=0), pa.int32())
    return (
        block.drop_columns(["node", "block"])
        .append_column("witness", pa.ListArray.from_arrays(ends, siblings))
        .append_column("root", pa.array([root] * len(block)))
    )


def _with(rows: DataFrame, found: DataFrame, *keys: str) -> DataFrame:
    """Rows with what was found for their series, NULL being one, and their other keys."""
    names = {k: f"found_{k}" for k in ("series", *keys)}
    match = F.col("series").eqNullSafe(F.col("found_series"))
    for key in keys:
        match &= F.col(key) == F.col(names[key])
    return rows.join(found.withColumnsRenamed(names), match).drop(*names.values())


def _numbered(nodes: DataFrame) -> DataFrame:
    """Adds each node's ``place`` in its series, by ``key``, and the series' ``total``.

    The rows are dealt by ranges, so a series may spread over any number of tasks. Each
    task numbers its own part; the parts' sizes, one row for each, give where a part begins.
    """
    order = ["series", "key", "node"]
    dealt = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    at = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    at = at.withColumn("part", F.shiftright("at", 33))
    series = Window.partitionBy("series")
    parts = (
        at.groupBy("series", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
        .withColumn("total", F.sum("held").over(series))
        .withColumn("offset", F.sum("held").over(series.orderBy("part")) - F.col("held"))
    )
    return _with(at, parts, "part").select(
        "series", "record", "node", (F.col("at") - F.col("first") + F.col("offset")).alias("place"), "total"
    )


def _trees(nodes: DataFrame, record: str, levels: int) -> DataFrame:
    """(series, record, place, total, witness, root) of the trees over numbered nodes."""
    schema = f"series string, record {record}, place bigint, total bigint, witness {WITNESS}, root string"
    blocks = nodes.withColumn("block", F.shiftright("place", levels)).groupBy("series", "block")
    built = stored(blocks.applyInArrow(lambda block: _build_block(block, levels), schema), "manifest-blocks")
    if built.where(F.col("total") > 1 << levels).isEmpty():
        return built
    built = built.withColumn("block", F.shiftright("place", levels))
    roots = built.where(F.col("place") % (1 << levels) == 0).select(
        "series", F.lit(None).cast("int").alias("record"), F.col("root").alias("node"), F.col("block").alias("place"),
        F.ceil(F.col("total") / (1 << levels)).alias("total"),
    )
    above = _trees(roots, "int", levels).select(
        "series", F.col("place").alias("block"), F.col("witness").alias("further"), F.col("root").alias("top")
    )
    return _with(built, above, "block").select(
        "series", "record", "place", "total", F.concat("witness", "further").alias("witness"), F.col("top").alias("root")
    )


def manifest(records: DataFrame, leaf: str, key: str, series: str, levels: int = LEVELS) -> DataFrame:
    """Adds ``subroot`` (of the record's series), ``root`` (of all) and ``witness`` to records.

    ``leaf`` names the column of record digests, as ``record_digest`` makes them. Records are
    ordered by ``key`` within their ``series`` (a string), and series by their UTF-8 bytes; NULL
    comes first in both, as a series of its own. Records with equal keys are ordered by
    their digests, and repeated ones are leaves of their own. Columns named like the
    new ones are replaced. An empty table gives an empty result. Pass narrow records, without texts.
    """
    new = ("subroot", "root", "witness")
    names = [c for c in records.columns if c not in new]
    rows = records.select(
        F.col(series).alias("series"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*names).alias("record")
    )
    rows = stored(rows, "manifest-leaves")
    trees = _trees(_numbered(rows), rows.schema["record"].dataType.simpleString(), levels)
    subroots = trees.where("place = 0").select(
        F.lit(None).cast("string").alias("series"), F.col("series").alias("key"), F.col("root").alias("node"),
        F.struct("series").alias("record"),
    )
    tops = _trees(_numbered(subroots), "struct<series:string>", levels).select(
        "record.series", F.col("witness").alias("further"), F.col("root").alias("top")
    )
    return _with(trees, tops).select(
        "record.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "further").alias("witness")
    )
