"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the minimum hash in its neighbourhood and merges nodes that
share a label. On average the graph shrinks by a constant factor per iteration, so the iteration
count is logarithmic even for long chains, and no node ever collects its entire component.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket
from kithstar.graph.numbering import EDGE_COLUMNS, NumberedGraph, add_reverse_edges
from kithstar.operators.skew import find_hot_keys, skew_join
from kithstar.operators.triangles import VERTEX_COLUMNS, find_triangles
from kithstar.sources.scratch import ScratchTable, broadcast_if_small, materialize, save

# Small graphs are labelled in batches of about this many edges.
_EDGES_PER_BATCH = 100_000


def relabel_edges(
    edges: DataFrame, labels: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map both endpoints of each edge through the (node, label) table and drop self-loops."""
    for endpoint in EDGE_COLUMNS:
        labelled = skew_join(
            edges, labels.withColumnRenamed("node", endpoint), [*group_cols, endpoint]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges.filter(F.col("src") != F.col("dst"))


def component_labels(edges: ScratchTable, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (node, label) for every endpoint of the numeric, undirected (src, dst) edges.

    Two nodes share a label if and only if they are connected. `group_cols` partitions the edges
    into independent graphs.
    """
    ordered_endpoints = [
        F.least(*EDGE_COLUMNS).alias("src"),
        F.greatest(*EDGE_COLUMNS).alias("dst"),
    ]
    mappings, checkpoint = [], None
    while edges.rows or not mappings:
        mappings.append(save(_compute_contraction_labels(edges, group_cols)))
        contracted = relabel_edges(edges.frame, mappings[-1].join_side, group_cols)
        edges = checkpoint = save(
            contracted.select(*group_cols, *ordered_endpoints).distinct(),
            replacing=checkpoint,
        )

    # Compose the mappings in reverse, smallest first. A component that converged early is rehashed
    # once per skipped iteration so that its label cannot collide with later ones.
    labels = mappings.pop().frame
    fallback_label = F.col("next")
    for mapping in reversed(mappings):
        fallback_label = F.xxhash64(fallback_label)
        labels = skew_join(
            mapping.frame.withColumnRenamed("label", "next"),
            labels.withColumnRenamed("node", "next"),
            [*group_cols, "next"],
            "left",
        ).select(
            *group_cols, "node", F.coalesce("label", fallback_label).alias("label")
        )
    return materialize(labels)


def _compute_contraction_labels(
    edges: ScratchTable, group_cols: Sequence[str]
) -> DataFrame:
    """Label each node with the minimum hash within two hops, so a star contracts in one step."""
    arcs = add_reverse_edges(edges.frame)
    # On a single long, xxhash64 is a permutation, so distinct node ids never collide.
    min_hash = F.min(F.least(F.xxhash64("src"), F.xxhash64("dst"))).alias("label")
    one_hop_labels = broadcast_if_small(
        arcs.groupBy(*group_cols, "dst").agg(min_hash), 2 * edges.rows
    )
    return (
        skew_join(arcs, one_hop_labels, [*group_cols, "dst"])
        .groupBy(*group_cols, F.col("src").alias("node"))
        .agg(F.min("label").alias("label"))
    )


def friend_components(adjacency: DataFrame) -> DataFrame:
    """Return each user's connected component in the friendship graph."""
    graph = NumberedGraph.of_friendships(adjacency)
    return graph.name_groups(component_labels(graph.edges), "component")


def friend_circles(adjacency: DataFrame) -> DataFrame:
    """Return the connected components of each user's ego network, excluding the user.

    A triangle adds one edge to the ego network of each of its vertices. Most ego networks are
    small and are labelled after a single shuffle. Those of hubs use distributed contraction.
    """
    graph = NumberedGraph.of_friendships(adjacency)
    ego_edges = [
        F.struct(
            *(
                F.col(c).alias(n)
                for c, n in zip(rotation, ["ego", *EDGE_COLUMNS], strict=True)
            )
        )
        for rotation in (
            VERTEX_COLUMNS[start:] + VERTEX_COLUMNS[:start] for start in range(3)
        )
    ]
    triangles = find_triangles(graph.edges.frame.toDF("user_a", "user_b"))
    labels = _circle_labels(save(triangles.select(F.inline(F.array(*ego_edges)))))

    members = graph.arcs().toDF("ego", "node").join(labels, ["ego", "node"], "left")
    for node_col, user_col in (("ego", "user_id"), ("node", "friend_id")):
        members = skew_join(
            members, graph.nodes.join_side.toDF(node_col, user_col), node_col
        )
    circles = (
        members.filter(F.isnotnull("label"))
        .groupBy("ego", "label")
        .agg(F.min("friend_id").alias("name"), F.count("*").alias("size"))
    )
    return skew_join(members, circles, ["ego", "label"], "left").select(
        "user_id",
        "friend_id",
        F.coalesce("name", "friend_id").alias("circle_id"),
        F.coalesce("size", F.lit(1)).alias("circle_size"),
    )


def _circle_labels(edges: ScratchTable) -> DataFrame:
    """Return (ego, node, label) for each endpoint of (ego, src, dst), with one graph per ego."""
    hubs = find_hot_keys(edges.frame, "ego")
    non_hub_edges = (
        edges.frame
        if hubs is None
        else skew_join(edges.frame, hubs, "ego", "left_anti")
    )
    batches = non_hub_edges.withColumn(
        "batch", hash_bucket(edges.rows // _EDGES_PER_BATCH + 2, "ego")
    )
    schema = "ego bigint, node bigint, label bigint"
    labels = materialize(batches.groupBy("batch").applyInArrow(_label_batch, schema))
    if hubs is None:
        return labels
    hub_edges = save(skew_join(edges.frame, hubs, "ego", "left_semi"))
    return labels.unionByName(component_labels(hub_edges, ["ego"]))


def _label_batch(edges: pa.Table) -> pa.Table:
    """Label a batch of whole ego networks using minimum-neighbour hooking and pointer jumping."""
    egos, ego_idx = np.unique(edges["ego"].to_numpy(), return_inverse=True)
    nodes, node_idx = np.unique(
        np.concatenate([edges[column] for column in EDGE_COLUMNS]), return_inverse=True
    )
    members, endpoints = np.unique(
        np.tile(ego_idx, 2) * len(nodes) + node_idx, return_inverse=True
    )
    root = np.arange(len(members))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    ego_idx, node_idx = np.divmod(members, len(nodes))
    return pa.table(
        {"ego": egos[ego_idx], "node": nodes[node_idx], "label": nodes[node_idx[root]]}
    )
