"""Approximate betweenness centrality by sampling shortest paths between random user pairs.

A user's betweenness is the probability of lying on a random shortest path, so a few thousand paths
estimate it for all users regardless of graph size (Riondato and Kornaropoulos, 2016). Paths between
friends have no interior nodes, so non-adjacent pairs are sampled directly, however rare they are.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket, hash_uniform
from kithstar.graph.chains import sample_shortest_paths
from kithstar.graph.components import component_labels
from kithstar.graph.numbering import NumberedGraph
from kithstar.operators.lists import ShardedLists
from kithstar.operators.ranking import index_bucket
from kithstar.operators.skew import skew_join, union_by_name, with_preceding_aggregates
from kithstar.sources.scratch import ScratchTable, broadcast_if_small, materialize, save


def approx_betweenness(adjacency: DataFrame, samples: int = 2500) -> DataFrame:
    """Estimate each user's betweenness centrality, normalised to [0, 1].

    The standard error of a value b is at most sqrt(b / samples). Users who lie on no shortest
    path between other users score exactly 0.
    """
    graph = NumberedGraph.of_friendships(adjacency)
    degrees = save(graph.degrees())
    arcs = skew_join(graph.arcs().toDF("src", "node"), degrees.join_side, "node")
    neighbours = ShardedLists.build(arcs, "src", F.struct("node", "degree")).stored()

    sample = _sample_paths(
        degrees.frame.withColumn("label", F.lit(0)), neighbours, samples
    )
    if sample.chains.rows < sample.drawn / 2:
        # Most sampled pairs were disconnected, so resample within connected components.
        labelled_nodes = materialize(
            degrees.frame.join(component_labels(graph.edges), "node")
        )
        sample = _sample_paths(labelled_nodes, neighbours, samples)

    num_other_nodes = graph.nodes.rows - 1
    weight = sample.population / max(
        sample.drawn * num_other_nodes * (num_other_nodes - 1), 1
    )
    visits_by_node = sample.chains.frame.select(
        F.explode("between").alias("node")
    ).groupBy("node")
    return graph.per_user(
        visits_by_node.agg((weight * F.count("*")).alias("betweenness"))
    ).fillna(0)


@dataclass(frozen=True)
class _PathSample:
    """Shortest paths for `drawn` pairs sampled from `population` ordered non-adjacent pairs."""

    chains: ScratchTable
    population: float
    drawn: int


def _sample_paths(
    labelled_nodes: DataFrame, neighbours: ShardedLists, samples: int
) -> _PathSample:
    """Sample non-adjacent node pairs that share a label and find a shortest path for each.

    `labelled_nodes` has columns (node, degree, label). Source nodes are sampled in proportion to
    their non-neighbour count, and each target is selected by its `rank` among those non-neighbours.
    """
    label_sizes = labelled_nodes.groupBy("label").agg(F.count("*").alias("size"))
    bucket = index_bucket("node")
    ranked = with_preceding_aggregates(
        labelled_nodes, ["label"], bucket, ["node"], position=(F.sum, F.lit(1))
    )
    num_non_neighbours = F.col("size") - 1 - F.col("degree")
    node_index = save(
        skew_join(ranked.fillna(0), label_sizes, "label"),
        population=F.sum(num_non_neighbours * 1.0),
    )
    population = node_index.metrics["population"] or 0.0

    expected_draws = num_non_neighbours * (samples / max(population, 1))
    draws = save(
        node_index.frame.withColumn(
            "draws", F.floor(expected_draws + hash_uniform("node"))
        )
        .filter(F.col("draws") > 0)
        .withColumn("number", F.explode(F.sequence(F.lit(1), "draws")))
        .withColumn("draw", F.xxhash64("node", "number"))
        .withColumn("rank", hash_bucket(num_non_neighbours, "draw"))
    )
    sources = draws.frame.select("draw", F.lit(0).alias("side"), "node", "degree")
    endpoints = sources.unionByName(
        _resolve_target_nodes(draws, node_index, neighbours)
    )
    return _PathSample(
        sample_shortest_paths(endpoints, neighbours), population, draws.rows
    )


def _resolve_target_nodes(
    draws: ScratchTable, node_index: ScratchTable, neighbours: ShardedLists
) -> DataFrame:
    """Map each draw's rank to its target node (side 1), skipping the source and its neighbours."""
    sources = draws.frame.select(F.col("node").alias("src")).distinct()
    adjacent = neighbours.fan_out(sources, "src", "friend", draws.rows).select(
        "src", "friend.node"
    )
    excluded = union_by_name([adjacent, sources.withColumn("node", F.col("src"))])
    excluded_positions = materialize(
        skew_join(excluded, node_index.join_side.select("node", "position"), "node")
    )
    ranked = with_preceding_aggregates(
        excluded_positions, ["src"], index_bucket("node"), ["node"], n=(F.sum, F.lit(1))
    )
    non_neighbours_before = F.col("position") - F.zeroifnull("n")
    target_positions = (
        ranked.join(
            draws.join_side.selectExpr("node AS src", "draw", "label", "rank"), "src"
        )
        .groupBy("draw", "label", "rank")
        .agg(
            (F.col("rank") + F.count_if(non_neighbours_before <= F.col("rank"))).alias(
                "position"
            )
        )
    )
    targets = node_index.frame.join(
        broadcast_if_small(target_positions, draws.rows), ["label", "position"]
    )
    return targets.select("draw", F.lit(1).alias("side"), "node", "degree")
