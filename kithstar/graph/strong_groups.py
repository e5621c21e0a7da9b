"""Strongly connected components (SCCs) of the directed friend-list graph.

Users connected by reciprocal links are already mutually reachable, so their components are first
contracted to single nodes. The remaining small graph of one-way links is decomposed by labelling
each node with the smallest node that reaches it and the smallest node it reaches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS
from kithstar.graph.components import component_labels, relabel_edges
from kithstar.graph.numbering import EDGE_COLUMNS, NumberedGraph
from kithstar.operators import friends
from kithstar.operators.skew import skew_join, union_by_name
from kithstar.sources.scratch import (
    ScratchTable,
    broadcast_if_small,
    materialize,
    read_scratch_tables,
    save,
)


def strongly_connected_groups(adjacency: DataFrame) -> DataFrame:
    """Return the `group_id` and `group_size` of each user's strongly connected component."""
    graph = NumberedGraph.of_links(adjacency)
    reciprocal_edges = friends.reciprocated_pairs(graph.edges.frame.toDF(*LINK_COLUMNS))
    self_loops = graph.nodes.frame.select("node", "node")
    components = component_labels(
        save(reciprocal_edges.union(self_loops).toDF(*EDGE_COLUMNS))
    )

    arcs = save(
        _trim_sources_and_sinks(
            materialize(relabel_edges(graph.edges.frame, components).distinct())
        )
    )
    label_tables = []
    while arcs.rows:
        labels = _propagate_min_labels(arcs.frame)
        label_tables.append(labels)
        arcs = save(
            _trim_sources_and_sinks(_filter_unresolved_arcs(arcs.frame, labels.frame)),
            replacing=arcs,
        )

    if label_tables:
        # A node that reaches, and is reached by, the same node belongs to that node's SCC.
        resolved = read_scratch_tables(label_tables).filter(
            F.col("upstream") == F.col("downstream")
        )
        scc_labels = resolved.select(F.col("node").alias("label"), "upstream")
        components = skew_join(components, scc_labels, "label", "left").select(
            "node", F.coalesce("upstream", "label").alias("label")
        )
    return graph.name_groups(components, "group")


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Drop arcs that start at a source node or end at a sink, as they cannot be on a cycle."""
    nodes_with_incoming = arcs.select(F.col("dst").alias("src")).distinct()
    nodes_with_outgoing = arcs.select(F.col("src").alias("dst")).distinct()
    return skew_join(
        skew_join(arcs, nodes_with_incoming, "src", "left_semi"),
        nodes_with_outgoing,
        "dst",
        "left_semi",
    )


def _filter_unresolved_arcs(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep arcs between unresolved nodes with equal labels; no others are in a remaining SCC."""
    unresolved = labels.filter(F.col("upstream") != F.col("downstream"))
    labelled = skew_join(arcs, unresolved.withColumnRenamed("node", "src"), "src")
    join_keys = ["dst", "upstream", "downstream"]
    return skew_join(
        labelled, unresolved.toDF(*join_keys), join_keys, "left_semi"
    ).select(*EDGE_COLUMNS)


def _propagate_min_labels(arcs: DataFrame) -> ScratchTable:
    """Return each node's minimum ancestor (`upstream`) and descendant (`downstream`).

    Both include the node itself. Labels propagate one arc per iteration, and each node also adopts
    its label's label (pointer jumping), so long chains converge in few iterations.
    """
    bidirectional_arcs = arcs.select(F.lit(True).alias("along"), *EDGE_COLUMNS).union(
        arcs.select(F.lit(False), *reversed(EDGE_COLUMNS))
    )
    nodes = bidirectional_arcs.select(F.col("src").alias("node")).distinct()
    directions = F.explode(F.lit([True, False])).alias("along")
    state = save(nodes.select(directions, "node", F.col("node").alias("mark")))
    while state.metrics.get("changed", True):
        labels = state.frame.select("along", "node", "mark")
        lookup = broadcast_if_small(labels.toDF("along", "src", "mark"), state.rows)
        shortcuts = labels.toDF("along", "dst", "src")
        propagated = skew_join(
            bidirectional_arcs.unionByName(shortcuts), lookup, ["along", "src"]
        )
        candidates = [
            labels.withColumn("before", F.col("mark")),
            propagated.withColumnRenamed("dst", "node"),
        ]
        state = save(
            union_by_name(candidates)
            .groupBy("along", "node")
            .agg(F.min("mark").alias("mark"), F.min("before").alias("before")),
            replacing=state,
            changed=F.count_if(F.col("mark") < F.col("before")),
        )
    node_labels = state.frame.groupBy("node").agg(
        F.max_by("mark", "along").alias("upstream"),
        F.min_by("mark", "along").alias("downstream"),
    )
    return save(node_labels, replacing=state)
