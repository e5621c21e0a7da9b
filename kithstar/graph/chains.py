"""Sample one shortest path uniformly at random for each of many node pairs.

Balanced bidirectional BFS (Borassi and Natale, 2019) expands the cheaper side of each pair, so it
visits a small part of the graph. Each step writes only its new BFS level: narrow rows with the
shortest-path count from that side's endpoint (`ways`) and one `parent` sampled in proportion to its
path count. Paths are reconstructed from the parent pointers at the end.

A hub's adjacency list is not expanded while the other side is cheaper. Once both sides reach hubs,
their lists are first probed for a meeting node, and each hub pair is intersected once for all draws.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket, hash_uniform
from kithstar.operators.lists import ShardedLists
from kithstar.operators.ranking import index_bucket
from kithstar.operators.skew import skew_join, union_by_name, with_preceding_aggregates
from kithstar.session import get_hub_threshold
from kithstar.sources.scratch import (
    ScratchTable,
    materialize,
    read_scratch_tables,
    save,
)

# A side with at most this many frontier edges is expanded even if it is the more expensive one.
_CHEAP_EXPANSION_COST = 64

# Compact the working set when active draws shrink by this factor, so later steps read only those.
_THINNING = 8

# Per-hop penalty on the log-scale sampling key, so a shorter path is always preferred.
_HOP_COST = 1e4

_SIDES = (0, 1)
_VISIT_KEY = ["draw", "side", "node"]


def sample_shortest_paths(
    endpoints: DataFrame, neighbours: ShardedLists
) -> ScratchTable:
    """Return (draw, between) with the interior nodes of one shortest path per connected pair.

    `endpoints` has columns (draw, side, node, degree) for sides 0 and 1, which must not be
    adjacent. Entries of `neighbours` are (node, degree) structs.
    """
    hub_threshold = get_hub_threshold(endpoints.sparkSession)
    is_stalled = F.expr(
        f"is_open AND least(sides[0].widest, sides[1].widest) > {hub_threshold}"
    )
    metrics = {"open": F.count_if("is_open"), "stalled": F.count_if(is_stalled)}

    levels = [
        save(
            endpoints.selectExpr(
                "*", "0 AS step", "1d AS ways", "bigint(NULL) AS parent"
            )
        )
    ]
    initial_level = levels[0].frame.selectExpr(
        "*", "0 AS newest", "0 AS before", "double(NULL) AS lot"
    )
    states = [save(_summarise_search_state(initial_level), **metrics)]
    hub_meetings = []
    working_set, num_working_draws = [levels[0]], states[0].rows
    while num_active_draws := states[-1].metrics["open"]:
        active_draws = states[-1].join_side.filter("is_open")
        if num_active_draws < num_working_draws / _THINNING:
            active_nodes = _filter_active_nodes(
                read_scratch_tables(working_set), active_draws
            ).select(levels[0].frame.columns)
            working_set, num_working_draws = [save(active_nodes)], num_active_draws
        visited = read_scratch_tables(working_set)
        row_count = sum(table.rows for table in working_set)
        if states[-1].metrics["stalled"]:
            frontier = _filter_active_nodes(
                visited, active_draws.filter(is_stalled)
            ).filter("step = newest")
            hub_meetings.append(
                save(_connect_hub_frontiers(save(frontier), neighbours, hub_threshold))
            )
            active_draws = save(
                active_draws.join(hub_meetings[-1].frame, "draw", "left_anti")
            ).join_side
        step = len(levels)
        levels.append(
            save(
                _expand_frontier(
                    _filter_active_nodes(visited, active_draws),
                    neighbours,
                    row_count,
                    step,
                )
            )
        )
        working_set.append(levels[-1])
        states.append(
            save(
                _summarise_search_state(levels[-1].frame, _carried(active_draws, step)),
                **metrics,
            )
        )

    connected = read_scratch_tables(states).filter("meeting IS NOT NULL")
    meetings = connected.selectExpr(
        "draw", "array(meeting, meeting) AS tips", "meeting"
    )
    return save(
        _reconstruct_paths(
            union_by_name([meetings, *(table.frame for table in hub_meetings)]),
            levels[1:],
        )
    )


def _carried(state: DataFrame, step: int) -> DataFrame:
    """Carry each side's state forward. Expanded sides get their costs from the new level."""
    return _explode_sides(state).selectExpr(
        "draw",
        "side",
        "if(grows, NULL, cost) AS cost",
        "if(grows, NULL, widest) AS widest",
        f"if(grows, {step}, newest) AS newest",
        "if(grows, newest, before) AS before",
    )


def _summarise_search_state(level: DataFrame, *carried_states: DataFrame) -> DataFrame:
    """Aggregate to one row per draw with its `meeting` node (if any), `is_open` flag and `sides`.

    Each side holds its expansion `cost`, its maximum frontier degree (`widest`), and the steps that
    produced its latest level (`newest`) and its previous level (`before`).
    """
    aggregations = {"cost": "sum", "widest": "max", "newest": "max", "before": "max"}
    sides = [
        F.struct(
            *(
                F.expr(f"{func}(if(side = {side}, {col}, NULL)) AS {col}")
                for col, func in aggregations.items()
            )
        )
        for side in _SIDES
    ]
    return (
        union_by_name(
            [
                level.selectExpr("*", "degree AS cost", "degree AS widest"),
                *carried_states,
            ]
        )
        .groupBy("draw")
        .agg(F.min_by("node", "lot").alias("meeting"), F.array(*sides).alias("sides"))
        .selectExpr(
            "*",
            "meeting IS NULL AND sides[0].cost + sides[1].cost IS NOT NULL AS is_open",
        )
    )


def _explode_sides(state: DataFrame) -> DataFrame:
    """Explode the state to one row per (draw, side); `grows` flags the sides to expand next."""
    should_expand = (
        f"own.cost <= greatest(array_min(sides.cost), {_CHEAP_EXPANSION_COST}) AS grows"
    )
    exploded = state.selectExpr("draw", "sides", "posexplode(sides) AS (side, own)")
    return exploded.selectExpr("draw", "side", "own.*", should_expand)


def _filter_active_nodes(visited: DataFrame, state: DataFrame) -> DataFrame:
    """Keep each side's frontier, plus the previous level of any side being expanded."""
    joined = visited.join(_explode_sides(state), ["draw", "side"])
    return joined.filter("step = newest OR grows AND step = before")


def _expand_frontier(
    active_nodes: DataFrame, neighbours: ShardedLists, row_count: int, step: int
) -> DataFrame:
    """Return the next BFS level. Nodes reached by both sides get a sampling key in `lot`."""
    parents = active_nodes.filter("grows AND step = newest").selectExpr(
        "draw", "side", "node AS parent", "ways"
    )
    reached = neighbours.fan_out(parents, "parent", "next", row_count).select(
        "*", "next.*"
    )
    visited = active_nodes.selectExpr(*_VISIT_KEY, "degree", "ways AS known")
    parent_sampling_key = _weighted_sampling_key(F.col("ways"), *_VISIT_KEY, "parent")
    sides = [
        F.struct(
            F.expr(f"max(if(side = {side}, known, NULL)) AS known"),
            F.expr(f"sum(if(side = {side}, ways, NULL)) AS ways"),
            F.expr(f"min_by(parent, if(side = {side}, ticket, NULL)) AS parent"),
        )
        for side in _SIDES
    ]
    path_count = F.expr(
        "own.ways * coalesce(sides[1 - side].known, sides[1 - side].ways)"
    )
    meeting_sampling_key = _weighted_sampling_key(path_count, *_VISIT_KEY) + F.expr(
        f"if(sides[1 - side].known IS NULL, {_HOP_COST}, 0)"
    )
    return (
        union_by_name([visited, reached.withColumn("ticket", parent_sampling_key)])
        .groupBy("draw", "node", "degree")
        .agg(F.array(*sides).alias("sides"))
        .selectExpr("*", "posexplode(sides) AS (side, own)", f"{step} AS step")
        .filter("own.known IS NULL AND own.ways IS NOT NULL")
        .select(
            *_VISIT_KEY,
            "degree",
            "step",
            "own.ways",
            "own.parent",
            meeting_sampling_key.alias("lot"),
        )
    )


def _connect_hub_frontiers(
    frontier: ScratchTable, neighbours: ShardedLists, hub_threshold: int
) -> DataFrame:
    """Return (draw, tips, meeting) for frontiers one or two hops apart, without expanding hubs.

    A path runs from a side 0 frontier node (`tip`) via `meeting` to a side 1 frontier node, which
    may be `meeting` itself. There are three cases: neither, one or both frontier nodes are hubs.
    """
    frontier_nodes = frontier.frame.selectExpr(
        "draw", "side", "node AS tip", "degree", "ways", "1 AS hops"
    )
    hubs = frontier_nodes.filter(F.col("degree") > hub_threshold)
    non_hubs = frontier_nodes.filter(F.col("degree") <= hub_threshold)
    zero_hop_cols = {"at": F.expr("struct(tip AS node, degree)"), "hops": F.lit(0)}
    one_hop = neighbours.fan_out(non_hubs, "tip", "at", frontier.rows)
    reached = materialize(
        union_by_name(
            [one_hop, frontier_nodes.filter("side = 1").withColumns(zero_hop_cols)]
        )
    )

    def join_opposite_side(
        left: DataFrame, right: DataFrame, *join_keys: str
    ) -> DataFrame:
        opposite = right.selectExpr(
            "draw", "1 - side AS side", *join_keys, "struct(tip, ways, hops) AS other"
        )
        return left.join(opposite, ["draw", "side", *join_keys]).selectExpr(
            "*", "other.tip AS other_tip"
        )

    pair_cols = ["tip", "other_tip"]
    hub_pairs = join_opposite_side(hubs.filter("side = 0"), hubs)
    common_neighbours = neighbours.shared_entries(
        hub_pairs.select(*pair_cols).distinct(), pair_cols, "at"
    )
    common_neighbours = materialize(common_neighbours.select(*pair_cols, "at.node"))
    candidates = [
        join_opposite_side(reached.filter("side = 0"), reached, "at"),
        neighbours.listing(join_opposite_side(reached, hubs), "other_tip", "at"),
        skew_join(hub_pairs, common_neighbours.groupBy(*pair_cols).count(), pair_cols),
    ]
    path_count = F.expr("ways * other.ways * coalesce(count, 1)")
    sampling_key = _weighted_sampling_key(
        path_count, "draw", *pair_cols, "at"
    ) + _HOP_COST * F.expr("hops + other.hops")
    rank = hash_bucket(F.col("count"), "draw", "tip").alias("rank")
    path = F.struct("side", *pair_cols, F.col("at.node").alias("meeting"), rank)
    sampled = (
        union_by_name(candidates)
        .groupBy("draw")
        .agg(F.min_by(path, sampling_key).alias("chain"))
    )

    # For hub-to-hub paths, sample the meeting node from the hubs' common neighbours.
    ranked = with_preceding_aggregates(
        common_neighbours,
        pair_cols,
        index_bucket("node"),
        ["node"],
        rank=(F.sum, F.lit(1)),
    )
    resolved = sampled.select("draw", "chain.*").join(
        ranked.fillna(0), [*pair_cols, "rank"], "left"
    )
    return resolved.selectExpr(
        "draw",
        "if(side = 0, array(tip, other_tip), array(other_tip, tip)) AS tips",
        "coalesce(meeting, node) AS meeting",
    )


def _reconstruct_paths(meetings: DataFrame, levels: list[ScratchTable]) -> DataFrame:
    """Follow parent pointers from both `tips` to the endpoints. Parents are in earlier levels."""
    partial_paths = meetings.selectExpr(
        "draw", "posexplode(tips) AS (side, node)", "array(meeting) AS trail"
    )
    for level in reversed(levels):
        partial_paths = partial_paths.join(
            level.join_side, _VISIT_KEY, "left"
        ).selectExpr(
            "draw",
            "side",
            "coalesce(parent, node) AS node",
            "array_append(trail, node) AS trail",
        )
    interior_nodes = F.array_except(
        F.flatten(F.collect_list("trail")), F.collect_list("node")
    )
    return partial_paths.groupBy("draw").agg(interior_nodes.alias("between"))


def _weighted_sampling_key(weight: Column, *seed_cols: str) -> Column:
    """Return a sampling key whose probability of being the minimum is proportional to `weight`."""
    return F.log(-F.log(hash_uniform(*seed_cols)) / weight)
