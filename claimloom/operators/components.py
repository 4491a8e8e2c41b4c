"""Connected components of members related, directly or transitively, by shared links.

Members that share a link are connected as a tree rather than pairwise, so a link shared by millions
costs one edge per member. The graph is then contracted level by level: each task merges its edges
into stars, and stars that share a node form the next, smaller graph. Centres are chosen by a hash
seeded with the level, so a chain shrinks by a constant factor in each iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    nullif,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from claimloom.operators.joins import lookup
from claimloom.session import truncate_lineage

EDGES_PER_TASK = 500_000
SALT_BUCKETS_PER_LINK = 4096


def find_connected_groups(
    df: DataFrame, member_col: str, link_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per distinct member with `group_id` (its component's smallest member) and `group_size`.

    Null links create no edges, and null members are ignored.
    """
    pairs = df.select(col(member_col).alias("node"), col(link_col).alias("link"))
    pairs = truncate_lineage(pairs.where(col("node").isNotNull()).distinct())
    centres = _find_component_centres(_build_edges(pairs), edges_per_task)
    components = centres.groupBy("centre").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    assignments = (
        pairs.select("node")
        .distinct()
        .join(lookup(centres, components, ["centre"]), "node", "left")
    )
    return assignments.select(
        col("node").alias(member_col),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_edges(pairs: DataFrame) -> DataFrame:
    """Connect each member of a link to its salt bucket's minimum, and each bucket minimum to the link's minimum."""
    salted_window = Window.partitionBy(
        "link", pmod(xxhash64("node"), lit(SALT_BUCKETS_PER_LINK))
    )
    # Only a link's bucket minimums share a partition of this window; every other member gets its own.
    bucket_min_window = Window.partitionBy("link", nullif("node", "other"))
    return (
        pairs.where("link IS NOT NULL")
        .withColumn("other", F.min("node").over(salted_window))
        .select("node", F.min("other").over(bucket_min_window).alias("other"))
        .where("node <> other")
    )


def _find_component_centres(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Map each node in `edges` to a `centre` that uniquely identifies its connected component."""
    levels = []
    while True:
        stars = truncate_lineage(_contract_edges(edges, len(levels), edges_per_task))
        levels.append(stars.select("node", "centre"))
        centre_edges = stars.where(size("centres") > 1).select(
            explode("centres").alias("node"), col("centre").alias("other")
        )
        centre_edges = centre_edges.where("node <> other")
        edge_count = centre_edges.count()
        if not edge_count:
            break
        edges = centre_edges.distinct().repartitionByRange(
            math.ceil(edge_count / edges_per_task), "node", "other"
        )

    centres = levels.pop()
    for level_df in reversed(levels):
        parent_centres = centres.select(
            col("node").alias("centre"), col("centre").alias("above")
        )
        centres = lookup(level_df, parent_centres, ["centre"]).select(
            "node", coalesce("above", "centre").alias("centre")
        )
    return centres


def _contract_edges(edges: DataFrame, level: int, edges_per_task: int) -> DataFrame:
    """Contract edges into stars. Return each node's `centres` (one per edge chunk) and lowest-ranked `centre`."""

    def hash_rank(node: str) -> Column:
        return xxhash64(node, lit(level))

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_task:
                yield _build_local_stars(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _build_local_stars(pd.concat(chunk))

    node_type = edges.schema["node"].dataType.simpleString()
    # Sort the input so that a retried task produces the same chunks, and therefore the same stars.
    stars = (
        edges.sortWithinPartitions("node", "other")
        .withColumns({"node_rank": hash_rank("node"), "other_rank": hash_rank("other")})
        .mapInPandas(contract_partition, f"node {node_type}, centre {node_type}")
    )
    lowest_ranked = array_min(
        transform(
            "centres", lambda centre: struct(hash_rank(centre), centre.alias("centre"))
        )
    )
    return (
        stars.groupBy("node")
        .agg(collect_set("centre").alias("centres"))
        .withColumn("centre", lowest_ranked["centre"])
    )


def _build_local_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a chunk of edges to the lowest-ranked node in its local component."""
    codes, nodes = pd.factorize(np.concatenate([edges["node"], edges["other"]]))
    ranks = np.empty(len(nodes), dtype=np.int64)
    ranks[codes] = np.concatenate([edges["node_rank"], edges["other_rank"]])
    rank_order = np.argsort(ranks, kind="stable")
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[codes].reshape(2, -1)

    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "centre": nodes[parent]})
