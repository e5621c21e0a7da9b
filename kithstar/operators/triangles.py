"""Triangle enumeration: finding sets of three users who are all friends with each other.

Each friendship is oriented from the lower-degree user to the higher-degree one. Out-degree is then
at most sqrt(2 * friendships) and hubs have almost no outgoing edges, so adjacency lists stay short
and each triangle is found exactly once (Chiba and Nishizeki, 1985).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import PAIR_COLUMNS
from kithstar.operators.skew import skew_join

VERTEX_COLUMNS = ["low", "middle", "high"]


def orient_by_degree(pairs: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Orient each friendship as a (low, high) edge, ordering its users by degree and then by id.

    `group_keys` names the columns that split the friendships into separate graphs.
    """
    return oriented_edges_with_degree(pairs, group_keys).drop("low_degree")


def oriented_edges_with_degree(
    pairs: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the edges of `orient_by_degree`, with the source vertex's degree as `low_degree`."""
    degrees = (
        pairs.select(*group_keys, F.explode(F.array(*PAIR_COLUMNS)).alias("user_id"))
        .groupBy(*group_keys, "user_id")
        .count()
    )
    for endpoint in PAIR_COLUMNS:
        pairs = skew_join(
            pairs,
            degrees.toDF(*group_keys, endpoint, f"{endpoint}_degree"),
            [*group_keys, endpoint],
        )
    a_is_low = F.col("user_a_degree") <= F.col("user_b_degree")
    user_a, user_b = map(F.col, PAIR_COLUMNS)
    return pairs.select(
        *group_keys,
        F.when(a_is_low, user_a).otherwise(user_b).alias("low"),
        F.when(a_is_low, user_b).otherwise(user_a).alias("high"),
        F.least("user_a_degree", "user_b_degree").alias("low_degree"),
    )


def with_common_successors(
    base_edges: DataFrame, edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `apexes` to each (low, high) in `base_edges`: the array of their common successors in `edges`."""
    successors = edges.groupBy(*group_keys, "low").agg(F.collect_list("high"))
    joined = base_edges
    for endpoint in ("low", "high"):
        joined = skew_join(
            joined,
            successors.toDF(*group_keys, endpoint, f"above_{endpoint}"),
            [*group_keys, endpoint],
        )
    common_successors = F.array_intersect("above_low", "above_high")
    return joined.select(*base_edges.columns, common_successors.alias("apexes"))


def find_triangles(pairs: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each triangle in the (user_a, user_b) friendships once, as (low, middle, high)."""
    edges = orient_by_degree(pairs, group_keys)
    return (
        with_common_successors(edges, edges, group_keys)
        .select(*group_keys, "low", "high", F.explode_outer("apexes"))
        .toDF(*group_keys, *VERTEX_COLUMNS)
        .filter(F.isnotnull("high"))
    )


def triangles_per_user(pairs: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return (user_id, triangle_count) for each user in at least one triangle."""
    vertices = find_triangles(pairs, group_keys).select(
        *group_keys, F.explode(F.array(*VERTEX_COLUMNS)).alias("user_id")
    )
    return vertices.groupBy(*group_keys, "user_id").agg(
        F.count("*").alias("triangle_count")
    )
