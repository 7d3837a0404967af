"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).

Large-star and small-star steps alternate until every component is a star rooted at its smallest node. The number of
steps is logarithmic in the length of the longest chain. A node's neighbours are only ever aggregated to their minimum,
so high-degree nodes do not overload any task. Before each step, every batch of edges is contracted locally, which
immediately resolves components contained in a single batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.plans.joins import skew_join
from tiffin.sources.scratch import materialize

# Approximate number of edges that a task contracts at a time.
LINKS_PER_BATCH = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every node connected to a smaller one, given undirected integer edges `(a, b)`."""
    directed_edges = (
        edges.filter("a != b")
        .selectExpr("bigint(greatest(a, b)) as high", "bigint(least(a, b)) as low")
        .distinct()
    )
    directed_edges = materialize(_contract_edges(directed_edges), "links")
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _contract_edges(_small_star(_large_star(directed_edges))), "links"
        )
    return directed_edges.selectExpr("high as node", "low as root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into stars, each rooted at the smallest node of its local component."""
    batch_size = LINKS_PER_BATCH

    def build_stars(batches):
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("high", "low")
                for batch in batches
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        node_indices = node_indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while ((edge_roots := roots[node_indices])[0] != edge_roots[1]).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_leaf = nodes[roots] != nodes
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(contract_partition, "high bigint, low bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = skew_join(edges, min_neighbours, "high", "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) as (node, points_down)"
    )
    unconverged = (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points_down) and count(*) > 1 as tangled"))
        .filter("tangled")
    )
    return unconverged.isEmpty()
