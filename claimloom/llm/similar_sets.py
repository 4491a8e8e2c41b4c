"""Which members of a group of sets are connected by similarity, found without a row per pair.

A group that fits one block is settled by one matrix product. In a larger one, every member is first compared
with the most central member, which settles a crowd of near copies in linear time. A loose member with few bucket
mates, as in a long chain of revisions, is compared with those alone. Where many stay loose, as shared boilerplate
makes them, those go that have too many items of their own to resemble anyone. The loose ones that remain are
compared with all members, a pair of blocks at a time, so no link is lost.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.ragged import iter_rows, run_starts
from claimloom.llm.scratch import ScratchDir
from claimloom.operators.joins import semi_join, lookup

MEMBER_BYTES = 4096
MATRIX_COLUMNS = 4096
LINKS_PER_BATCH = 10_000

# Meeting a bucket mate costs about this many times as much as meeting a member of a full block.
MATE_COST = 8


@dataclass(frozen=True)
class Similarity:
    """How sets are stored, and whether two are similar given the size of their intersection and their own sizes.

    `holds` is plain arithmetic, so it works on arrays and on columns alike.
    """

    item_type: type[np.unsignedinteger]
    holds: Callable[..., np.ndarray | Column]

    def matrix(self, stored: Sequence[bytes]) -> np.ndarray:
        """Whether each of the sets is similar to each other one."""
        sets = [np.frombuffer(items, self.item_type) for items in stored]
        sizes = np.array([len(items) for items in sets])
        return self.holds(
            _intersection_sizes(sets, sizes), sizes[:, None], sizes[None, :]
        )


def find_spanning_edges(
    members: DataFrame, similarity: Similarity, block_members: int, scratch: ScratchDir
) -> DataFrame:
    """Links (`node`, `other`) that connect exactly what all similar pairs inside the groups would connect.

    A member has its `group`, `node`, `items` and `centrality`. A block holds about `block_members` of them;
    a member of more than `MEMBER_BYTES` counts as several. Members may also have `buckets`, of which similar ones
    share at least one; `centrality` is then the total size of a member's buckets.
    """
    weight = greatest(length("items") / MEMBER_BYTES, lit(1.0)) / block_members
    members = scratch.table(members.withColumn("blocks", weight))
    groups = members.groupBy("group").agg(
        F.sum("blocks").alias("blocks"),
        F.max(struct("centrality", "node"))["node"].alias("node"),
    )
    crowds = scratch.table(groups.where("blocks > 1").drop("blocks"))
    whole = members.join(crowds, "group", "left_anti")
    links = _link_tiles(whole.withColumns({"low": lit(0), "high": lit(0)}), similarity)
    if crowds.isEmpty():
        return links
    crowded = scratch.table(_compare_with_centres(members, crowds, similarity))
    stars = crowded.where("settled").select("node", col("centre").alias("other"))
    if "buckets" in members.columns:
        crowded = _regroup_outliers_by_bucket(crowded, block_members, scratch)
    return links.union(stars).union(
        _link_tiles(
            _tiles(_prune_unmatchable_members(crowded, similarity, scratch)), similarity
        )
    )


def _compare_with_centres(
    members: DataFrame, crowds: DataFrame, similarity: Similarity
) -> DataFrame:
    """The members of the crowds, with their `centre` and whether they are `settled` by being similar to it."""

    @arrow_udf("boolean")
    def similar(items: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(items.to_pylist(), others.to_pylist())
        return pa.array(
            [bool(similarity.matrix(pair)[0, 1]) for pair in pairs], pa.bool_()
        )

    centres = members.join(crowds, ["group", "node"]).groupBy("group")
    centres = centres.agg(
        F.min("node").alias("centre"), F.min("items").alias("centre_items")
    )
    crowded = lookup(members, centres, ["group"], "inner")
    return crowded.withColumn("settled", similar("items", "centre_items")).drop(
        "centre_items"
    )


def _regroup_outliers_by_bucket(
    crowded: DataFrame, block_members: int, scratch: ScratchDir
) -> DataFrame:
    """Take loose members with few mates out of their crowd. Each of their buckets becomes a group of its own."""
    member = ["group", "node"]
    bucket = explode("buckets").alias("bucket")
    loose = lookup(
        crowded.where("NOT settled"), crowded.groupBy("group").count(), ["group"]
    )
    has_few_mates = F.size("buckets") * block_members + col(
        "centrality"
    ) * MATE_COST < col("count")
    outliers = scratch.table(loose.where(has_few_mates).select(*member, "buckets"))
    if outliers.isEmpty():
        return crowded
    mates = semi_join(
        crowded.select(*member, bucket),
        outliers.select("group", bucket),
        ["group", "bucket"],
    )
    mates = mates.join(
        outliers.select(*member, lit(True).alias("outlier")), member, "left"
    )
    # The other mates stay in the crowd as well, and are compared with each other there.
    regrouped = {"group": xxhash64("group", "bucket"), "settled": isnull("outlier")}
    in_buckets = (
        crowded.join(mates, member).withColumns(regrouped).drop("bucket", "outlier")
    )
    return scratch.table(
        crowded.join(outliers, member, "left_anti").unionByName(in_buckets)
    )


def _prune_unmatchable_members(
    crowded: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Where loose members fill several blocks, drop those that all their shared items could not make similar to any."""
    loose = (
        crowded.where("NOT settled")
        .groupBy("group")
        .agg(F.sum("blocks").alias("loose"))
        .where("loose > 1")
    )
    if loose.isEmpty():
        return crowded
    width = np.dtype(similarity.item_type).itemsize
    size = (length("items") / width).cast("long")
    places = sequence(lit(1), length("items"), lit(width))
    items = transform(places, lambda at: substring("items", at, width))
    held = lookup(crowded, loose, ["group"], "left_semi").select(
        "group", "node", explode(items).alias("item")
    )
    holders = held.groupBy("group", "item").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    own = (
        holders.where("holders = 1")
        .groupBy("group", "node")
        .agg(count("*").alias("own"))
    )
    shared = size - coalesce("own", lit(0))
    return scratch.table(
        crowded.join(own, ["group", "node"], "left").where(
            similarity.holds(shared, size, shared)
        )
    )


def _tiles(crowded: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks, `low` and `high`, that holds it and is not all settled."""

    def blocks_of(chosen: Column) -> Column:
        return ceil(F.sum(when(chosen, col("blocks")).otherwise(0))).cast("int")

    settled = col("settled")
    loose_blocks = col("loose_blocks")
    settled_blocks = col("settled_blocks")
    counts = crowded.groupBy("group").agg(
        blocks_of(~settled).alias("loose_blocks"),
        blocks_of(settled).alias("settled_blocks"),
    )
    draw = xxhash64("node")
    block = when(settled, loose_blocks + pmod(draw, settled_blocks)).otherwise(
        pmod(draw, loose_blocks)
    )
    partners = when(settled, loose_blocks).otherwise(loose_blocks + settled_blocks)
    return (
        lookup(crowded, counts.where(loose_blocks > 0), ["group"], "inner")
        .withColumn("partner", explode(sequence(lit(0), partners - 1)))
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
    )


def _link_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Link each member of a tile to the smallest one that it is connected with in there."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(batches), key=lambda row: row[:3]):
            *_, nodes, sets = zip(*tile)
            roots = _component_roots(similarity.matrix(sets))
            yield from (
                (node, nodes[root])
                for node, root in zip(nodes, roots)
                if node != nodes[root]
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batched(links(batches), LINKS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(ends, pa.int64()) for ends in zip(*found)], ["node", "other"]
            )

    tile = ["group", "low", "high"]
    dealt = (
        tiles.select(*tile, "node", "items")
        .repartition(*tile)
        .sortWithinPartitions(*tile, "node")
    )
    return dealt.mapInArrow(link, "node long, other long")


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """The incidence matrix of sets and shared items, times its transpose. The diagonal means nothing."""
    items = np.concatenate(sets)
    order = np.argsort(items)
    holders = np.diff(run_starts(items[order]), append=len(items))
    shared = holders > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[order[np.repeat(shared, holders)]]
    columns = np.repeat(np.arange(shared.sum()), holders[shared])

    common = np.zeros((len(sets), len(sets)))
    for first in range(0, shared.sum(), MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [first, first + MATRIX_COLUMNS])
        incidence = np.zeros((len(sets), columns[end - 1] - first + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - first] = 1
        common += incidence @ incidence.T
    return common


def _component_roots(adjacent: np.ndarray) -> np.ndarray:
    """For each node of a small graph, the first node that it is connected with."""
    roots = np.full(len(adjacent), -1)
    for root in range(len(adjacent)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacent[frontier].any(axis=0) & (roots < 0))
    return roots
