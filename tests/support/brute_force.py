"""Naive reference implementations of the graph algorithms, written from their definitions."""

from collections import Counter
from collections.abc import Iterable

import numpy as np

Graph = dict[str, set[str]]


def build_link_graph(adjacency: Iterable[tuple]) -> Graph:
    """Build a directed graph from adjacency rows, dropping self-loops and unknown users."""
    links: Graph = {}
    for user, entries in adjacency:
        if user:
            links.setdefault(user, set()).update(entries or [])
    return {user: (entries & links.keys()) - {user} for user, entries in links.items()}


def build_friend_graph(adjacency: Iterable[tuple]) -> Graph:
    """Build the undirected friendship graph from reciprocal links."""
    links = build_link_graph(adjacency)
    return {
        user: {e for e in entries if user in links[e]}
        for user, entries in links.items()
    }


def bfs_distances(graph: Graph, source: str) -> dict[str, int]:
    """Return the hop count from `source` to every reachable user, nearest first."""
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in graph[user]:
            if neighbour not in distances:
                distances[neighbour] = distances[user] + 1
                queue.append(neighbour)
    return distances


def connected_components(graph: Graph) -> list[tuple]:
    """Return (user, smallest member, size) for each user's strongly connected component."""
    reach = {user: bfs_distances(graph, user) for user in graph}
    members = {
        user: [other for other in reach[user] if user in reach[other]] for user in graph
    }
    return [
        (user, min(component), len(component)) for user, component in members.items()
    ]


def ego_network_components(graph: Graph) -> list[tuple]:
    """Return (user, friend, smallest member, size) for the components among each user's friends."""
    return [
        (user, *row)
        for user, friends in graph.items()
        for row in connected_components(
            {friend: graph[friend] & friends for friend in friends}
        )
    ]


def pagerank(graph: Graph, damping: float = 0.85) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    index = {user: position for position, user in enumerate(graph)}
    transition = np.zeros((len(graph), len(graph)))
    for user, targets in graph.items():
        for target in targets or graph:
            transition[index[target], index[user]] = 1 / len(targets or graph)
    scores = np.linalg.solve(
        np.eye(len(graph)) - damping * transition, np.full(len(graph), 1 - damping)
    )
    return dict(zip(graph, scores, strict=True))


def core_numbers(graph: Graph) -> dict[str, int]:
    """Compute each user's core number by k-core peeling."""
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        cores.update(dict.fromkeys(remaining, k))
        k += 1
        while low_degree := {
            user for user in remaining if len(graph[user] & remaining) < k
        }:
            remaining -= low_degree
    return cores


def k_truss(graph: Graph, min_support: int) -> list[tuple]:
    """Prune edges below `min_support` until convergence and return (user_a, user_b, support)."""
    while True:
        pruned = {
            a: {b for b in graph[a] if len(graph[a] & graph[b]) >= min_support}
            for a in graph
        }
        if pruned == graph:
            return [
                (a, b, len(graph[a] & graph[b]))
                for a in graph
                for b in graph[a]
                if a < b
            ]
        graph = pruned


def maximal_cliques(graph: Graph, min_size: int) -> list[list[str]]:
    """Find maximal cliques of at least `min_size` users by extending every clique in ID order."""
    cliques = []
    queue = [([user], friends) for user, friends in graph.items()]
    for members, common in queue:
        if not common and len(members) >= min_size:
            cliques.append(members)
        candidates = (user for user in common if user > members[-1])
        queue += [([*members, user], common & graph[user]) for user in candidates]
    return cliques


def modularity(graph: Graph, community: dict[str, str]) -> float:
    """Return the fraction of intra-community edges minus the fraction expected by chance."""
    edge_communities = [(community[a], community[b]) for a in graph for b in graph[a]]
    volumes = Counter(a for a, _ in edge_communities)
    coverage = sum(a == b for a, b in edge_communities) / len(edge_communities)
    return coverage - sum(
        (volume / len(edge_communities)) ** 2 for volume in volumes.values()
    )


def betweenness(graph: Graph) -> dict[str, float]:
    """Compute exact normalised betweenness centrality with Brandes' algorithm."""
    totals = dict.fromkeys(graph, 0.0)
    for source in graph:
        depth = bfs_distances(graph, source)
        predecessors = {a: [b for b in graph[a] if depth[b] < depth[a]] for a in depth}
        path_counts, dependency = {}, Counter()
        for user in depth:
            path_counts[user] = (
                sum(path_counts[pred] for pred in predecessors[user]) or 1
            )
        for user in reversed(depth):
            for pred in predecessors[user]:
                dependency[pred] += (
                    path_counts[pred] / path_counts[user] * (1 + dependency[user])
                )
            if user != source and dependency[user]:
                totals[user] += dependency[user] / ((len(graph) - 1) * (len(graph) - 2))
    return totals
