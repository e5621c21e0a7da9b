"""Encode string user ids as numeric node ids to make downstream graph operations cheaper."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.operators import friends
from kithstar.operators.ranking import add_global_index
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import ScratchTable, save

EDGE_COLUMNS = ["src", "dst"]


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each (src, dst) edge and its reverse."""
    return friends.symmetrize_pairs(edges, EDGE_COLUMNS, EDGE_COLUMNS)


def find_collision_free_hash(
    df: DataFrame, column: str
) -> Callable[[Column | str], Column]:
    """Return a salted hash function that has no collisions on a column of distinct ids.

    The hash assigns numeric ids without a join.
    """
    salt = 0
    while (
        not df.groupBy(F.xxhash64(F.lit(salt), column))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        salt += 1
    return lambda id_col: F.xxhash64(F.lit(salt), id_col)


@dataclass(frozen=True)
class NumberedGraph:
    """A graph with numeric ids: `nodes` holds (node, user_id) and `edges` distinct (src, dst).

    Node ids are assigned from 0 in user id order, so results derived from them are deterministic.
    """

    nodes: ScratchTable
    edges: ScratchTable

    @classmethod
    def of_friendships(cls, adjacency: DataFrame) -> Self:
        """Build an undirected graph of all users, with one edge per friendship and src < dst."""
        return cls._number(
            friends.distinct_user_ids(adjacency), friends.friendships(adjacency)
        )

    @classmethod
    def of_links(cls, adjacency: DataFrame) -> Self:
        """Build a directed graph of all users from their friend lists, excluding self-loops."""
        links = friends.explode_friend_lists(adjacency).filter(
            F.col("user_id") != F.col("friend_id")
        )
        return cls._number(friends.distinct_user_ids(adjacency), links.distinct())

    @classmethod
    def of_pairs(cls, pairs: DataFrame) -> Self:
        """Build a graph from a two-column DataFrame of distinct id pairs, inferring the nodes."""
        ids = pairs.select(F.explode(F.array(*pairs.columns)).alias("user_id"))
        return cls._number(ids.distinct(), pairs)

    @classmethod
    def _number(cls, users: DataFrame, pairs: DataFrame) -> Self:
        nodes = add_global_index(users, ["user_id"], "node")
        edges = pairs
        for user_col, node_col in zip(pairs.columns, EDGE_COLUMNS, strict=True):
            edges = skew_join(edges, nodes.join_side.toDF(node_col, user_col), user_col)
        return cls(nodes, save(edges.select(*EDGE_COLUMNS)))

    def arcs(self) -> DataFrame:
        """Return every edge in both directions."""
        return add_reverse_edges(self.edges.frame)

    def degrees(self) -> DataFrame:
        """Return (node, degree) for every node with at least one edge."""
        return (
            self.arcs()
            .groupBy(F.col("src").alias("node"))
            .agg(F.count("*").alias("degree"))
        )

    def per_user(self, values: DataFrame) -> DataFrame:
        """Map per-node values to one row per user, with nulls for nodes missing from `values`."""
        return self.nodes.frame.join(values, "node", "left").drop("node")

    def name_groups(self, labels: DataFrame, prefix: str) -> DataFrame:
        """Convert (node, label) to (user_id, <prefix>_id, <prefix>_size).

        A group's id is its smallest user id. Unlabelled users form singleton groups.
        """
        members = self.per_user(labels)
        groups = (
            members.filter(F.isnotnull("label"))
            .groupBy("label")
            .agg(F.min("user_id").alias("name"), F.count("*").alias("size"))
        )
        return skew_join(members, groups, "label", "left").select(
            "user_id",
            F.coalesce("name", "user_id").alias(f"{prefix}_id"),
            F.coalesce("size", F.lit(1)).alias(f"{prefix}_size"),
        )
