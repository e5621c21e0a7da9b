"""Maximal clique enumeration: fully connected groups of users that cannot be extended.

Each clique is found from its lowest-degree member, using only the edges among that user's
higher-degree neighbours. A user has at most sqrt(2 * friendships) such neighbours, and a hub has
very few, so Spark can run a small, independent search per user.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched
from math import comb

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.operators import friends
from kithstar.operators.triangles import with_common_successors, orient_by_degree
from kithstar.sources.scratch import materialize

_ROWS_PER_BATCH = 10_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def friend_cliques(adjacency: DataFrame, min_size: int = 5) -> DataFrame:
    """Return all maximal cliques of at least `min_size` users, with `members` sorted ascending."""
    if min_size < 3:
        raise ValueError("min_size must be at least 3")
    oriented_edges = orient_by_degree(materialize(friends.friendships(adjacency)))
    triangle_count = F.array_size("apexes")
    neighbourhoods = (
        with_common_successors(oriented_edges, oriented_edges)
        .groupBy("low")
        .agg(
            F.collect_list(
                F.when(triangle_count > 0, F.struct("high", "apexes"))
            ).alias("rows"),
            F.sum(triangle_count).alias("ties"),
        )
        .filter(F.col("ties") >= comb(min_size - 1, 2))
    )

    def find_local_cliques(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cliques = (
                {"low": low.as_py(), "others": other_members}
                for low, rows in zip(batch["low"], batch["rows"], strict=True)
                for other_members in _maximal_cliques(rows.as_py(), min_size - 1)
            )
            for rows in batched(cliques, _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows))

    local_cliques = materialize(
        neighbourhoods.mapInArrow(
            find_local_cliques, "low string, others array<string>"
        )
    )
    # A clique that a lower-degree user extends is not maximal; it appears as that user's `others`.
    non_maximal = local_cliques.select(
        F.sort_array("others").alias("members")
    ).distinct()
    return (
        local_cliques.select(
            F.sort_array(F.array_append("others", F.col("low"))).alias("members")
        )
        .join(non_maximal, "members", "left_anti")
        .withColumn("member_count", F.array_size("members"))
    )


def _maximal_cliques(rows: list[dict], min_size: int) -> Iterator[list[str]]:
    """Yield the maximal cliques in one user's neighbourhood using Bron-Kerbosch with pivoting."""
    neighbours: dict[str, set[str]] = defaultdict(set)
    for row in rows:
        neighbours[row["high"]].update(row["apexes"])
        for apex in row["apexes"]:
            neighbours[apex].add(row["high"])

    stack = [([], set(neighbours), set())]
    while stack:
        clique, candidates, excluded = stack.pop()
        if len(clique) + len(candidates) < min_size:
            continue
        candidate_degree = {
            user: len(neighbours[user] & candidates) for user in candidates | excluded
        }
        if all(candidate_degree[user] == len(candidates) - 1 for user in candidates):
            if all(candidate_degree[user] < len(candidates) for user in excluded):
                yield [*clique, *candidates]
            continue
        pivot = max(candidate_degree, key=candidate_degree.get)
        for user in candidates - neighbours[pivot]:
            stack.append(
                (
                    [*clique, user],
                    candidates & neighbours[user],
                    excluded & neighbours[user],
                )
            )
            candidates.remove(user)
            excluded.add(user)
