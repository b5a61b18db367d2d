"""Exact n-gram Jaccard join of a whole corpus by pivots and regions.

A document is the set of its distinct word n-grams. Sets form a metric space
under the size of their symmetric difference, and the join rests on it:

1. Documents with equal sets form one class; only its smallest id goes on.
2. A pair within reach differs in at most ``t`` n-grams. The n-gram universe
   is cut into more than ``t`` blocks, so some blocks hold equal parts of both
   sets, and documents with an equal part form a *region*. Documents near
   a border stand in many regions, so no pair is separated. A passage or line
   that many documents share puts nobody into a region, because a block draws
   its n-grams from all over the text.
3. Each region has a *pivot*, its smallest id. A region that fits one task is joined there, and a
   larger one is divided: the pivot moves to the region's consensus, the set of n-grams that
   more than half of the members hold, and a member is kept as the few n-grams in which
   it differs from it.
4. Let ``d`` be a member's distance from the pivot. Two members that differ from
   it in disjoint n-grams are exactly ``d + d'`` apart, and by the triangle
   inequality no two members are further apart. So one member, the best placed
   one, is linked to all that such a pair could link.
5. All remaining pairs share a difference from the pivot. Inside a task, each remaining member is
   compared with those that share one. In a larger region, members with a common
   difference form the next regions, which hold half of the members at most and are joined
   the same way, recursively.

Groups of near copies so end after a few steps per member, not after all pairs.
Pivots are chosen inside regions, not for the whole corpus, because unrelated
texts all lie at a distance close to 1 from any pivot: a window wide enough to
lose no pair would then copy the whole corpus into every region.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected
from strata.llm.tables import discard, stored
from strata.llm.words import SPACED_FOLDED, mix, pieces, shingles, split

#: Up to this many rows of one or two ids (16 MB) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: A region of up to this many n-grams (8 MB) is joined within one task.
TASK_GRAMS = 1_000_000
#: Bytes of text split at a time; words, n-grams and parts take many times as much memory.
PIECE_BYTES = 1_000_000
#: Most parts stand in one set only, so a task that counts them remembers each; it takes one of so many shares of them.
PART_SHARES = 4


def size_levels(longest: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(smallest size, next level's smallest size, differences) of each size level.

    A pair belongs to the level of its smaller set; the larger one has at most
    ``100 / percent`` times its size. Levels without room for a difference are
    left out: equal sets are one class already.
    """
    low = 1
    while low <= longest:
        high = low + low // 2 + 1
        small = high - 1
        differ = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
        if differ:
            yield low, high, differ
        low = high


def part_hashes(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """One hash for each part of the set, for every level it may meet, and how many
    of them any set within reach shares at least.

    ``grams`` is sorted and distinct; blocks are ranges of hash values. Empty parts
    are left out. There are ``spare`` more blocks than differences and one more, so
    a pair with equal parts only where they are empty has more than ``spare`` empty
    parts on both sides. Such sets also give their first n-grams, as many as two
    sets within reach cannot all lack.
    """
    n, out, fewest = len(grams), [], len(grams) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    smallest_partner = -(-n * percent // 100)
    for low, high, differ in size_levels(n, percent):
        if high <= smallest_partner:
            continue
        spare = differ // 4 + 2
        blocks = differ + 1 + spare
        edges = np.arange(1, blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks)
        at = np.concatenate([[0], np.searchsorted(grams, edges), [n]])
        full = np.flatnonzero(at[1:] > at[:-1])
        part = mix(sums[at[full + 1]] - sums[at[full]]) + full.astype(np.uint64)
        out.append(mix(part + np.uint64(low << 32)))
        fewest = min(fewest, max(1, spare + 1 - (blocks - len(full))))
        if blocks - len(full) > spare:
            out.append(mix(grams[: n - smallest_partner + 1] + np.uint64(low)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64), fewest


def _list_array(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def shingle_sets(docs: DataFrame, length: int, percent: int | None = None) -> DataFrame:
    """(id, size, low, high, fewest, values): each text's set of word n-grams.

    ``low`` and ``high`` are a 128-bit digest of the set. ``values`` holds the
    hashes of the parts if ``percent`` is given, of which a set within reach shares
    at least ``fewest``, else the n-gram hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE_BYTES):
            words = split(batch.column("text"), SPACED_FOLDED)
            sets = [
                np.unique(shingles(words.hash[a:b], length))
                for a, b in zip(words.first[:-1], words.first[1:], strict=True)
            ]
            digest = [(mix(s).sum(dtype=np.uint64), mix(s * np.uint64(3)).sum(dtype=np.uint64)) for s in sets]
            parts = [part_hashes(s, percent) if percent else (s, 0) for s in sets]
            digest = np.array(digest, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.array([fewest for _, fewest in parts], pa.int64()),
                    _list_array([values for values, _ in parts]),
                ],
                ["id", "size", "low", "high", "fewest", "values"],
            )

    return docs.mapInArrow(run, "id bigint, size bigint, low bigint, high bigint, fewest bigint, values array<bigint>")


def _if_few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_members(start: np.ndarray, grams: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """For each member of a region, the first member that it reaches by links.

    Member ``i`` holds ``grams[start[i]:start[i + 1]]``, its set or the difference of its set from one that
    is the same for all, and ``size[i]`` is the size of its set.
    """
    count = len(size)
    member = np.repeat(np.arange(count), np.diff(start))
    _, gram, holders = np.unique(grams, return_inverse=True, return_counts=True)
    common = 2 * holders > count
    held = np.zeros((count, np.count_nonzero(common)), bool)
    inside = common[gram]
    held[member[inside], (np.cumsum(common) - 1)[gram[inside]]] = True
    lacking, lacked = np.nonzero(~held)
    # differences from the consensus: what few others hold, and what most others hold
    member = np.concatenate([member[~inside], lacking])
    gram = np.concatenate([gram[~inside], np.flatnonzero(common)[lacked]])
    room = np.bincount(member, minlength=count) * (100 + percent) - size * (100 - percent)
    best = int(np.argmin(room))
    label = np.where(room + room[best] <= 0, best, np.arange(count))
    label[best] = best
    holder = member[np.argsort(gram, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(gram, minlength=len(holders)))])
    own = gram[np.argsort(member, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(member, minlength=count))])
    for i in np.flatnonzero(room + room[best] > 0):
        mine = own[first[i] : first[i + 1]]
        width = ends[mine + 1] - ends[mine]
        at = np.arange(width.sum()) + np.repeat(ends[mine] - np.cumsum(width) + width, width)
        shared = np.bincount(holder[at], minlength=count)
        linked = 2 * (100 + percent) * shared >= room + room[i]
        linked[i] = True
        reached = np.unique(label[linked])
        if len(reached) > 1:
            label[np.isin(label, reached)] = reached[0]
    least = np.full(count, count)
    np.minimum.at(least, label, np.arange(count))
    return least[label]


def _joined(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is linked inside each region; a region is one task's work."""

    def join(region: pa.Table) -> pa.Table:
        region = region.sort_by("id")
        sets = region["differ"].combine_chunks()
        start = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))])
        ids = region["id"].to_numpy()
        reached = near_members(start, sets.flatten().to_numpy(), region["size"].to_numpy().astype(np.int64), percent)
        more = np.flatnonzero(reached != np.arange(len(ids)))
        return pa.table({"a": ids[reached[more]], "b": ids[more]})

    return members.groupBy("region").applyInArrow(join, "a bigint, b bigint").where("a < b")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(region, id, size, differ): how the sets of ids differ from those of their pivots."""
    pivots = sets.join(_if_few(pairs.select(F.col("pivot").alias("id")).distinct()), "id", "left_semi")
    both = sets.join(_if_few(pairs), "id").join(pivots.toDF("pivot", "center"), "pivot")
    return both.select(F.col("pivot").alias("region"), "id", F.size("values").alias("size"), _differ("values", "center"))


def _differ(one: str, other: str) -> Column:
    return F.concat(F.array_except(one, other), F.array_except(other, one)).alias("differ")


def _centered(members: DataFrame, percent: int) -> DataFrame:
    """Members seen from their region's consensus instead of its first pivot.

    ``room`` is negative for members near the consensus; two members with
    disjoint differences are within reach if the sum of theirs is at most 0.
    """
    held = members.select("region", F.explode("differ").alias("gram")).groupBy("region", "gram").count()
    consensus = (
        held.join(members.groupBy("region").agg(F.count("*").alias("members")), "region")
        .where("2 * count > members")
        .groupBy("region")
        .agg(F.collect_list("gram").alias("center"))
    )
    none = F.array().cast("array<bigint>")
    return (
        members.join(consensus, "region", "left")
        .withColumn("center", F.coalesce("center", none))
        .select("region", "id", "size", _differ("differ", "center"))
        .withColumn("room", F.size("differ") * (100 + percent) - F.col("size") * (100 - percent))
    )


def _links(members: DataFrame) -> DataFrame:
    """Links of each region's best placed member, all proven by the triangle inequality."""
    best = members.groupBy("region").agg(F.min(F.struct("room", "id")).alias("best"))
    return (
        members.join(best, "region")
        .where("room + best.room <= 0 AND id <> best.id")
        .select(F.least("id", "best.id").alias("a"), F.greatest("id", "best.id").alias("b"))
    )


def _next_regions(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Members with a common difference, where they are not connected yet.

    A member can only be within reach of another if they share so many
    differences that their joint ``room`` falls to 0. So it may leave out that
    many of them, less one, and leaves out those that most members have. By the
    triangle inequality a distant member has partners at a similar distance only,
    so their ``room`` lies in a window below its own, and it shares most of its
    differences with them. Regions with the same members are taken once.
    """
    labelled = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    unconnected = (
        labelled.groupBy("region")
        .agg(F.min("room").alias("least_room"), F.min("label").alias("least"), F.max("label").alias("most"))
        .where("least < most")
        .select("region", "least_room")
    )
    window = F.col("size") * (2 * (100 - percent) * 100) / percent
    least_room = F.greatest("least_room", F.floor(F.col("room") - window))
    shared = F.ceil((F.col("room") + least_room) / (2 * (100 + percent)))
    unjoined = (
        labelled.join(unconnected, "region")
        .withColumn("left_out", F.greatest(shared, F.lit(1)) - 1)
        .where("left_out < size(differ)")
        .select("region", "id", "label", "left_out", F.explode("differ").alias("gram"))
    )
    holders = unjoined.groupBy("region", "gram").agg(F.count("*").alias("holders")).where("holders > 1")
    # rare differences come first, so those that nobody shares never stand for a member
    order = F.sort_array(F.collect_list(F.struct("holders", "gram")))
    kept = F.slice("order", F.lit(1), F.greatest(F.size("order") - F.col("left_out"), F.lit(0)).cast("int"))
    each = (
        unjoined.join(holders, ["region", "gram"])
        .groupBy("region", "id", "label", "left_out").agg(order.alias("order"))
        .select("region", "id", "label", F.explode(kept).alias("kept"))
        .select("region", "id", "label", "kept.gram")
    )
    regions = (
        each.groupBy("region", "gram")
        .agg(
            F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("members"),
            F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("content"),
        )
        .where("least < most")
        .groupBy("members", "first", "content")
        .agg(F.min(F.struct("region", "gram")).alias("kept"))
        .select("kept.region", "kept.gram")
    )
    chosen = each.join(regions, ["region", "gram"]).select("region", "id", "gram")
    return members.join(chosen, ["region", "id"]).select(
        F.xxhash64("region", "gram").alias("region"), "id", "size", "differ"
    )


def _divided(regions: DataFrame, percent: int, task_grams: int) -> DataFrame:
    """Links of regions that are too large for a task."""
    links = None
    while True:
        members = stored(_centered(regions, percent), "similar-centered")
        discard(regions)
        found = _links(members)
        labels = connected(found if links is None else found.unionByName(links))
        parts = stored(_next_regions(members, labels, percent), "similar-regions")
        discard(members)
        large = stored(
            parts.groupBy("region").agg(F.sum(F.size("differ")).alias("grams")).where(F.col("grams") > task_grams).select("region"),
            "similar-large",
        )
        links = labels.select(F.col("label").alias("a"), F.col("id").alias("b")).unionByName(
            _joined(parts.join(large, "region", "left_anti"), percent)
        )
        if large.isEmpty():
            return links
        links, regions = stored(links, "similar-links"), stored(parts.join(large, "region", "left_semi"), "similar-regions")
        discard(parts)


def _shared_parts(each: DataFrame) -> DataFrame:
    """(region, pivot, most, members): smallest and largest id and number of the rows of each region with several ids."""
    shares = (each.where(F.pmod("region", F.lit(PART_SHARES)) == i) for i in range(PART_SHARES))
    ends = F.min("id").alias("pivot"), F.max("id").alias("most"), F.count("*").alias("members")
    return reduce(DataFrame.unionByName, (share.groupBy("region").agg(*ends).where("pivot < most") for share in shares))


def _regions(parts: DataFrame) -> DataFrame:
    """(id, pivot, size) of the members of all regions that may hold a link.

    A region with two members is known from its smallest and largest id. Only larger ones
    are looked up again, so no region is gathered anywhere.
    """
    each = parts.select("id", F.explode("values").alias("region"))
    held = stored(_shared_parts(each), "similar-parts-shared")
    larger = each.join(_if_few(held.where("members > 2").select("region", "pivot")), "region").select("id", "pivot")
    both = held.where("members = 2").select(F.explode(F.array("pivot", "most")).alias("id"), "pivot")
    pairs = larger.unionByName(both).groupBy("id", "pivot").agg(F.count("*").alias("shared"))
    member = Window.partitionBy("id")
    pairs = stored(
        pairs.join(parts.select("id", "size", "fewest"), "id")
        .withColumn("shared", F.sum("shared").over(member))
        .withColumn("least", F.min("pivot").over(member))
        .where("shared >= fewest")
        .select("id", "pivot", "size", "least"),
        "similar-pairs",
    )
    discard(held)
    # a region whose members all stand in one earlier region adds nothing
    regions = pairs.groupBy("pivot").agg(
        F.sum("size").alias("grams"), F.count("*").alias("members"), F.min("least").alias("from"), F.max("least").alias("to")
    )
    regions = regions.where("members > 1 AND (from < to OR from = pivot)").select("pivot", "grams")
    return pairs.join(regions, "pivot").select("id", "pivot", "grams")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, task_grams: int = TASK_GRAMS) -> DataFrame:
    """Groups documents by links of Jaccard similarity ``percent`` or more.

    ``docs`` has ``id`` (bigint) and ``text``. Words are runs of anything but
    ASCII white space, with A-Z lower-cased; a text of fewer than ``length``
    words is one n-gram. Returns one row per input row: ``id``, ``size`` (of
    the set), ``class_id`` (smallest id with an equal set) and ``group_id``
    (smallest id reachable by links). NULL, empty and blank texts have size 0
    and are linked with nothing. Repeated rows are kept; a row without an id
    gets NULL for both groups. An empty table gives an empty result. Regions of more than
    ``task_grams`` n-grams are divided over several tasks, which changes no result.
    """
    docs = docs.select("id", "text")
    every = stored(shingle_sets(docs, length, percent), "similar-parts")
    classes = stored(
        every.where("size > 0 AND id IS NOT NULL").groupBy("low", "high").agg(F.min("id").alias("class_id")),
        "similar-classes",
    )
    small = every.select("id", "size", "low", "high")
    classed = stored(
        small.join(classes, ["low", "high"], "left").select(
            "id", "size", F.when(F.expr("size > 0 AND id IS NOT NULL"), F.col("class_id")).otherwise(F.col("id")).alias("class_id")
        ),
        "similar-classed",
    )
    copies = classed.where("id <> class_id").select("id").distinct()
    parts = every.where("size > 0 AND id IS NOT NULL").join(_if_few(copies), "id", "left_anti")
    pairs = stored(_regions(parts), "similar-members")
    discard(every)
    texts = docs.join(_if_few(pairs.select("id").distinct()), "id", "left_semi")
    sets = stored(shingle_sets(texts, length).select("id", "size", F.col("values").alias("differ")), "similar-sets")
    small, large = (pairs.where(F.col("grams") > task_grams if big else F.col("grams") <= task_grams) for big in (False, True))
    links = _joined(sets.join(_if_few(small.select("id", F.col("pivot").alias("region"))), "id"), percent)
    if not large.isEmpty():
        sets_of = sets.select("id", F.col("differ").alias("values"))
        regions = stored(_differences(large.select("id", "pivot"), sets_of), "similar-regions")
        links = links.unionByName(_divided(regions, percent, task_grams))
    labels = connected(links)
    discard(sets)
    return (
        classed.join(labels.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("id", "size", "class_id", F.coalesce("label", "class_id").alias("group_id"))
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 5,
                     percent: int = 80) -> DataFrame:
    """Drops all but the smallest id of each group of near duplicates.

    All columns are kept. Rows without an id, and all rows that repeat a kept
    id, stay.
    """
    groups = similar_groups(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), length, percent
    )
    dropped = groups.where("id <> group_id").select("id").distinct()
    return docs.join(_if_few(dropped.withColumnRenamed("id", id_column)), id_column, "left_anti").select(docs.columns)
