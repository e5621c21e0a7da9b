"""Nearest neighbours by inner product, from inverted lists of randomly rotated one-bit codes.

Each query first probes its most promising lists to get a lower bound: the k-th best exact score so
far. A second pass probes only the lists that can reach this bound. Scores are estimated from the
packed bits, and computed exactly only if their upper confidence bound also reaches it.

Lists are stored in shards of bounded size (the `shelf` column), and queries are routed to the
shards. A shard is shuffled once per pass, and only if a query probes it. How much is pruned depends
on the data: if the vectors are not clustered, neighbours lie in nearly every list.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket
from kithstar.llm import one_bit
from kithstar.llm.batches import limit_arrow_batches
from kithstar.llm.vector_index import (
    MAX_PRODUCTS_PER_BATCH,
    Lists,
    OneBitIndex,
    add_vector_keys,
)
from kithstar.llm.vectors import split_by_length, to_matrix
from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.skew import semi_join, skew_join
from kithstar.sources.scratch import broadcast_if_small, materialize, save

# Error margin of a score estimate, in standard errors. A true neighbour at the top-k boundary is
# missed about once in 160 times, and nearer ones far less often.
CONFIDENCE = 2.5
RECALL = 0.99
PILOT_QUERIES = 128
# Maximum number of rotated vector coordinates per shard.
TILE_COORDINATES = 1 << 21

_CANDIDATES_PER_NEIGHBOUR = 8
# A shard with more queries than this per entry slot is replicated to additional tasks.
_QUERIES_PER_SLOT = 8
_MIN_SHELVES, _MIN_SHELF_SHARE = 16, 512
_QUERIES_PER_BATCH = 256
_ENTRIES_PER_BATCH = 1024
_SHARD_KEY = ["length", "shelf"]
_MATCH_SCHEMA = "query string, key string, first_id bigint, score double, reach double"

# Maps (lists, query vectors, score bounds) to a queries x lists mask of the lists to probe.
_ListSelector = Callable[[Lists, np.ndarray, np.ndarray], np.ndarray]


def nearest_neighbours(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    confidence: float = CONFIDENCE,
    recall: float = RECALL,
    tile_coordinates: int = TILE_COORDINATES,
    estimates: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate top k by inner product as (query_id, rank, vec_id, score).

    Scores are exact, in double precision; ties go to the smaller id, nulls last. Queries follow the
    rules of `build_index`, and every query row gets its own results, even with a null or duplicate
    id. Candidates are all rows of the same dimension, by default excluding one row with the query's
    own id and vector. If there are fewer than k candidates, all are returned.

    Up to `PILOT_QUERIES` queries probe every list that could contain a neighbour. All queries then
    use the probe radius (`reach`) that the pilots needed to achieve the target `recall`; at 1, no
    such list is skipped. `estimates` accumulates the number of estimated scores.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall in (0, 1]")
    limit_arrow_batches(queries.sparkSession)
    depth = k + exclude_self
    search = _NeighbourSearch(
        index.lists, index.rotation, depth, confidence, tile_coordinates, estimates
    )
    sharded = search.shelve(index.entries)

    def select_initial_lists(
        lists: Lists, vectors: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        list_scores = np.where(lists.sizes > 0, lists.prospects(vectors)[0], -np.inf)
        order = np.argsort(-list_scores, axis=1)
        entries_before = np.cumsum(lists.sizes[order], axis=1) - lists.sizes[order]
        probe_mask = np.empty(order.shape, bool)
        np.put_along_axis(
            probe_mask,
            order,
            entries_before < _CANDIDATES_PER_NEIGHBOUR * depth,
            axis=1,
        )
        return probe_mask

    def select_within(radius: float) -> _ListSelector:
        return (
            lambda lists, vectors, bounds: lists.needed_reach(vectors, bounds) <= radius
        )

    keyed_queries = add_vector_keys(queries, vec_id, vector).withColumnRenamed(
        "key", "query"
    )
    distinct_queries = materialize(
        keyed_queries.drop("vec_id").dropDuplicates(["query"])
    )
    unbounded = distinct_queries.withColumn("bound", F.lit(-np.inf))
    initial_matches = materialize(
        search.visit(sharded, unbounded, select_initial_lists)
    )
    kth_score = (
        F.when(F.count("*") == depth, F.min("score")).otherwise(-np.inf).alias("bound")
    )
    bounded = materialize(
        distinct_queries.join(initial_matches.groupBy("query").agg(kth_score), "query")
    )

    radius = 1.0
    if recall < 1:
        pilot_matches = search.visit(
            sharded, bounded.orderBy("query").limit(PILOT_QUERIES), select_within(1)
        )
        radius_quantile = F.expr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY greatest(reach, 0))"
        )
        radius = (pilot_matches.agg(radius_quantile).first()[0] or 0) + 1e-9
    matches = (
        search.visit(sharded, bounded, select_within(radius))
        .union(initial_matches)
        .drop("reach")
        .distinct()
    )
    return _expand_matches_to_rows(
        keyed_queries, materialize(matches), index.members, k, exclude_self
    )


def _expand_matches_to_rows(
    queries: DataFrame,
    matches: DataFrame,
    members: DataFrame,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Expand matches between deduplicated vectors into the top k rows for each query row."""
    depth = k + exclude_self
    by_id = F.asc_nulls_last("vec_id")
    matched_members = top_k_per_group(
        semi_join(members, matches, "key"), ["key"], [by_id], depth
    )
    candidates = skew_join(matches, matched_members.drop("place"), "key")
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("place", "key", "vec_id", "score"))
    )
    top_matches = top_k_per_group(
        candidates, ["query"], [F.desc("score"), by_id], depth
    )
    top_matches = top_matches.groupBy("query").agg(sorted_matches.alias("nearest"))

    def is_self_match(row: Column) -> Column:
        return (row["key"] == F.col("query")) & row["vec_id"].eqNullSafe(
            F.col("query_id")
        )

    self_rank = (
        F.get(F.filter("nearest", is_self_match), 0)["place"]
        if exclude_self
        else F.lit(0)
    )
    other_matches = F.filter(
        "nearest", lambda row: ~row["place"].eqNullSafe(F.col("own_place"))
    )
    return (
        skew_join(
            queries.select(F.col("vec_id").alias("query_id"), "query"),
            top_matches,
            "query",
        )
        .withColumn("own_place", self_rank)
        .select("query_id", F.posexplode(F.slice(other_matches, 1, k)))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Runs search passes over the shards. Serialized to tasks, so it holds no index DataFrames."""

    lists: dict[int, Lists]
    rotation: one_bit.Rotation
    depth: int
    confidence: float
    tile_coordinates: int
    estimates: Accumulator | None

    def shelve(self, entries: DataFrame) -> DataFrame:
        """Add each entry's shard id as `shelf`. Lists are contiguous and may span several shards."""
        capacities = {dimension: self._places(dimension) for dimension in self.lists}
        layout = [
            (dimension, list_id, int(end - size), int(size), capacities[dimension])
            for dimension, lists in self.lists.items()
            for list_id, (end, size) in enumerate(
                zip(lists.sizes.cumsum(), lists.sizes)
            )
        ]
        schema = "length int, list int, start bigint, size bigint, places bigint"
        list_ranges = broadcast_if_small(
            entries.sparkSession.createDataFrame(layout, schema), len(layout)
        )
        shard_id = F.floor(
            (F.col("start") + hash_bucket(F.col("size"), "key")) / F.col("places")
        )
        joined = entries.join(list_ranges, ["length", "list"])
        return joined.select(*entries.columns, shard_id.alias("shelf"))

    def visit(
        self, sharded: DataFrame, queries: DataFrame, selector: _ListSelector
    ) -> DataFrame:
        """Probe the selected lists for each query's top entries scoring at least its bound.

        `queries` has the columns (query, length, vector, bound).
        """

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dimension, batch in split_by_length(batches):
                if dimension in self.lists:
                    yield from self._route(batch, dimension, selector)

        def search_shard(entries: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return _IndexShard(
                self, entries, shard_queries["length"][0].as_py()
            ).search(shard_queries)

        schema = (
            f"{queries.schema.toDDL()}, shelf bigint, room bigint, lists array<int>"
        )
        probes = materialize(queries.mapInArrow(route_queries, schema))
        num_salts = F.ceil(F.count("*") / F.max("room")).alias("lanes")
        probed_shards = save(probes.groupBy(*_SHARD_KEY).agg(num_salts))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        query_salt = hash_bucket(F.col("lanes"), "query")
        entries, shard_queries = (
            skew_join(df, probed_shards.join_side, _SHARD_KEY)
            .withColumn("lane", salt)
            .drop("lanes")
            for df, salt in ((sharded, all_salts), (probes, query_salt))
        )
        cogrouped = entries.groupBy(*_SHARD_KEY, "lane").cogroup(
            shard_queries.groupBy(*_SHARD_KEY, "lane")
        )
        ranking_order = [F.desc("score"), F.asc_nulls_last("first_id"), "key"]
        matches = cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)
        return top_k_per_group(matches, ["query"], ranking_order, self.depth).drop(
            "place"
        )

    def _places(self, dimension: int) -> int:
        """Return the shard capacity in entries. Small indexes get smaller shards for parallelism."""
        target_size = max(
            int(self.lists[dimension].sizes.sum()) // _MIN_SHELVES, _MIN_SHELF_SHARE
        )
        return max(
            1, min(target_size, self.tile_coordinates // self.rotation.bits(dimension))
        )

    def _route(
        self, batch: pa.RecordBatch, dimension: int, selector: _ListSelector
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per query and shard, holding the ids of the lists to probe."""
        lists = self.lists[dimension]
        capacity = self._places(dimension)
        ends = np.cumsum(lists.sizes)
        splits = np.union1d(ends - lists.sizes, np.arange(0, ends[-1], capacity))
        splits = splits[splits < ends[-1]]
        segment_lists = np.searchsorted(ends, splits, side="right")
        segment_shards = splits // capacity

        chunk_size = max(
            1,
            MAX_PRODUCTS_PER_BATCH
            // max(len(splits), len(ends), segment_shards[-1] * dimension),
        )
        for offset in range(0, len(batch), chunk_size):
            chunk = batch[offset : offset + chunk_size]
            probe_mask = selector(
                lists, to_matrix(chunk["vector"], dimension), chunk["bound"].to_numpy()
            )
            query_idx, segment_idx = np.nonzero(probe_mask[:, segment_lists])
            shard_ids = segment_shards[segment_idx]
            starts = np.flatnonzero(
                np.diff(query_idx, prepend=-1) | np.diff(shard_ids, prepend=-1)
            )
            list_ids = segment_lists[segment_idx].astype(np.int32)
            yield (
                chunk.take(query_idx[starts])
                .append_column("shelf", shard_ids[starts])
                .append_column(
                    "room", np.full(len(starts), _QUERIES_PER_SLOT * capacity)
                )
                .append_column(
                    "lists",
                    pa.ListArray.from_arrays(np.r_[starts, len(segment_idx)], list_ids),
                )
            )


class _IndexShard:
    """The entries of one shard, sorted by inverted list."""

    def __init__(
        self, search: _NeighbourSearch, entries: pa.Table, dimension: int
    ) -> None:
        self._search = search
        self._lists = search.lists[dimension]
        self._length = dimension
        self._entries = entries = entries.sort_by("list")
        self._vectors = to_matrix(entries["vector"], dimension)
        words = entries["code"].combine_chunks().flatten().to_numpy()
        self._codes = words.view(np.uint64).reshape(
            -1, search.rotation.bits(dimension) // 64
        )
        self._ids = entries["first_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self._numbers, self._along, self._scale, self._spread = (
            entries[name].to_numpy() for name in ("list", "along", "scale", "spread")
        )

    def search(self, queries: pa.Table) -> pa.Table:
        """Return each query's top entries in the lists that it probes."""
        return pa.concat_tables(
            map(self._search_for, queries.to_batches(_QUERIES_PER_BATCH))
        )

    def _search_for(self, batch: pa.RecordBatch) -> pa.Table:
        depth = self._search.depth
        probed_lists = batch["lists"]
        queries = to_matrix(batch["vector"], self._length)
        bounds = batch["bound"].to_numpy()
        rotated = self._search.rotation(queries)
        top_scores = np.repeat(bounds[:, None], depth, axis=1)
        list_ids = probed_lists.flatten().to_numpy()
        probe_query_idx = np.repeat(
            np.arange(len(queries)), probed_lists.value_lengths()
        )

        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))]
        for list_id in np.unique(list_ids):
            active = probe_query_idx[list_ids == list_id]
            inverted_list = self._lists[list_id : list_id + 1]
            radius = inverted_list.needed_reach(queries[active], bounds[active])[:, 0]
            start, end = np.searchsorted(self._numbers, [list_id, list_id + 1])
            for offset in range(start, end, _ENTRIES_PER_BATCH):
                rows = slice(offset, min(offset + _ENTRIES_PER_BATCH, end))
                scores = self._rerank(
                    inverted_list,
                    rows,
                    queries[active],
                    rotated[active],
                    top_scores[active],
                )
                top_scores[active] = _merge_top_k(top_scores[active], scores)
                i, j = np.nonzero(
                    (scores >= top_scores[active, :1]) & (scores > -np.inf)
                )
                matches.append((active[i], offset + j, scores[i, j], radius[i]))

        query_idx, entry_idx, score, radius = map(
            np.concatenate, zip(*matches, strict=True)
        )
        order = np.lexsort((self._ids[entry_idx], -score, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < depth
        ]
        top_entries = self._entries.select(["key", "first_id"]).take(entry_idx[order])
        query_keys = batch["query"].take(query_idx[order])
        columns = [query_keys, *top_entries.columns, score[order], radius[order]]
        return pa.table(columns, ["query", "key", "first_id", "score", "reach"])

    def _rerank(
        self,
        inverted_list: Lists,
        rows: slice,
        queries: np.ndarray,
        rotated: np.ndarray,
        top_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a queries x rows matrix of exact scores for one list.

        Pairs whose upper confidence bound cannot reach the top k are skipped and score -inf.
        """
        projection = queries @ inverted_list.axes.T
        residual = rotated - projection * self._search.rotation(inverted_list.axes)
        estimate = (
            one_bit.approx_sign_inner_products(residual, self._codes[rows])
            * self._scale[rows]
        )
        estimate += projection * self._along[rows]
        std_error = np.linalg.norm(residual, axis=1, keepdims=True) * self._spread[rows]
        tolerance = inverted_list.slack(np.linalg.norm(queries, axis=1, keepdims=True))
        margin = self._search.confidence * std_error + tolerance
        if self._search.estimates is not None:
            self._search.estimates.add(estimate.size)

        i, j = np.nonzero(
            estimate + margin >= _merge_top_k(top_scores, estimate - margin)[:, :1]
        )
        scores = np.full(estimate.shape, -np.inf)
        chunk_size = MAX_PRODUCTS_PER_BATCH // self._length + 1
        for offset in range(0, len(i), chunk_size):
            query = i[offset : offset + chunk_size]
            row = j[offset : offset + chunk_size]
            # Sum from left to right, so that a score is identical wherever it is computed.
            scores[query, row] = np.cumsum(
                queries[query] * self._vectors[rows][row], axis=1
            )[:, -1]
        return scores


def _merge_top_k(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Merge `scores` into each row's top k, keeping the width of `top_scores`, smallest value first."""
    return np.partition(np.hstack([top_scores, scores]), scores.shape[1], axis=1)[
        :, scores.shape[1] :
    ]
