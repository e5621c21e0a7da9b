"""An inverted file (IVF) index with one-bit quantisation for inner-product search.

A coarse quantiser gives each inverted list a unit centroid, and each vector is assigned to the
centroid with the largest inner product. The projection onto the centroid is stored exactly. Only
the residual is quantised, so estimates are most accurate when the query and vector are close.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_uniform
from kithstar.llm import one_bit
from kithstar.llm.batches import limit_arrow_batches
from kithstar.llm.vectors import (
    split_by_length,
    is_finite_vector,
    to_matrix,
    to_vectors,
)
from kithstar.sources.scratch import materialize, save

# Size limit (vectors x dimensions) for the sample used to fit the centroids.
SAMPLE_COORDINATES = 1 << 23
# Maximum number of inner products (vectors x lists) that a task computes at once.
MAX_PRODUCTS_PER_BATCH = 1 << 20

_SAMPLE_PER_LIST = 32
_MIN_LIST_SIZE = 64
_KMEANS_ITERATIONS = 8
_ROUNDING_TOLERANCE = 1e-7
_TABLES = ("entries", "members")
_ENCODED_SCHEMA = "list int, along double, radius double, code array<bigint>, scale double, spread double"


@dataclass(frozen=True)
class Lists:
    """Centroids (`axes`), `sizes` and bounds of the inverted lists for one vector length.

    An entry's projection onto its centroid is between `low` and `high`, and its residual norm is
    at most `radius`.
    """

    axes: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray

    def __getitem__(self, numbers: slice) -> "Lists":
        return Lists(*(values[numbers] for values in vars(self).values()))

    def prospects(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on the projection and residual scores, each as queries x lists."""
        projections = queries @ self.axes.T
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        residual = np.sqrt(np.maximum(norms**2 - projections**2, 0)) * self.radius
        slack = self.slack(norms)
        return (
            np.maximum(projections * self.low, projections * self.high) + slack,
            residual + slack,
        )

    def needed_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the fraction of the residual bound needed to reach each score threshold.

        The result is queries x lists. Above 1, no entry in the list can reach the threshold.
        """
        projection_bound, residual_bound = self.prospects(queries)
        return (thresholds[:, None] - projection_bound) / residual_bound

    def slack(self, norms: np.ndarray) -> np.ndarray:
        """Return a strict upper bound on score rounding error for queries with these norms."""
        magnitude = np.abs(self.low) + np.abs(self.high) + self.radius
        return _ROUNDING_TOLERANCE * norms * magnitude + np.finfo(float).tiny


@dataclass(frozen=True)
class OneBitIndex:
    """Distinct vectors (`entries`), a (key, vec_id) mapping (`members`) and `lists` by length."""

    entries: DataFrame
    members: DataFrame
    lists: dict[int, Lists]
    rotation: one_bit.Rotation


def add_vector_keys(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (vec_id, key, length, vector) for valid rows. Equal vectors share a 128-bit key."""
    doubles = F.col(vector_col).cast("array<double>")
    key = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), doubles)) for salt in range(2))
    )
    valid_df = df.filter(
        is_finite_vector(vector_col) & F.exists(vector_col, lambda x: x != 0)
    )
    keyed_df = valid_df.select(
        F.col(id_col).cast("long"), key, F.size(vector_col), vector_col
    )
    return keyed_df.toDF("vec_id", "key", "length", "vector")


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = one_bit.MIN_BITS,
    seed: int = 0,
    sample_coordinates: int = SAMPLE_COORDINATES,
) -> OneBitIndex:
    """Index every row with a non-null, non-zero vector of finite values.

    The number of lists is roughly the square root of the distinct vector count. Centroids are
    fitted on a sample of 32 vectors per list, with fewer lists if the sample would exceed
    `sample_coordinates`. Duplicate vectors share one entry, so they are searched only once.

    Vectors of different lengths are indexed separately. Rows with null or duplicate integer ids
    are all included. Other columns are ignored, and the index may be empty.
    """
    limit_arrow_batches(df.sparkSession)
    keyed_df = add_vector_keys(df, id_col, vector_col)
    rotation = one_bit.Rotation(min_bits, seed)
    distinct = save(
        keyed_df.groupBy("key", "length").agg(
            F.min("vec_id").alias("first_id"), F.any_value("vector").alias("vector")
        )
    )
    centroids = _fit_centroids(distinct.frame, sample_coordinates, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in split_by_length(batches):
            chunk_size = max(
                1,
                MAX_PRODUCTS_PER_BATCH
                // max(len(centroids[length]), rotation.bits(length)),
            )
            for start in range(0, len(batch), chunk_size):
                yield _encode(
                    batch[start : start + chunk_size], centroids[length], rotation
                )

    schema = f"{distinct.frame.schema.toDDL()}, {_ENCODED_SCHEMA}"
    entries_df = save(
        distinct.frame.mapInArrow(encode, schema), replacing=distinct
    ).frame
    members_df = materialize(keyed_df.select("key", "vec_id"))
    return OneBitIndex(
        entries_df, members_df, _compute_list_stats(entries_df, centroids), rotation
    )


def write_index(index: OneBitIndex, path: str) -> None:
    """Write the index to a new directory.

    `rotation` is written last, so a partially written index cannot be read.
    """
    spark = index.entries.sparkSession
    for name in _TABLES:
        getattr(index, name).write.parquet(f"{path}/{name}")
    centroids = [
        (length, lists.axes.tobytes()) for length, lists in index.lists.items()
    ]
    spark.createDataFrame(centroids, "length int, axes binary").write.parquet(
        f"{path}/axes"
    )
    spark.createDataFrame([asdict(index.rotation)]).write.parquet(f"{path}/rotation")


def read_index(spark: SparkSession, path: str) -> OneBitIndex:
    """Read an index written by `write_index`, collecting only its centroids and list statistics."""
    rotation = one_bit.Rotation(
        **spark.read.parquet(f"{path}/rotation").first().asDict()
    )
    entries_df, members_df = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
    rows = spark.read.parquet(f"{path}/axes").collect()
    centroids = {
        length: np.frombuffer(packed).reshape(-1, length) for length, packed in rows
    }
    return OneBitIndex(
        entries_df, members_df, _compute_list_stats(entries_df, centroids), rotation
    )


def _fit_centroids(
    df: DataFrame, sample_coordinates: int, seed: int
) -> dict[int, np.ndarray]:
    hashed_df = df.select(
        "length", "vector", hash_uniform(F.lit(seed), "key").alias("draw")
    )
    count = F.count("*")
    target_size = _SAMPLE_PER_LIST * F.least(F.sqrt(count), count / _MIN_LIST_SIZE)
    length_stats = save(
        hashed_df.groupBy("length").agg(
            target_size.alias("wanted"),
            count.alias("count"),
            F.min("draw").alias("first"),
        ),
        coordinates=F.sum(F.col("wanted") * F.col("length")),
    )
    budget_ratio = min(
        1, sample_coordinates / (length_stats.metrics["coordinates"] or 1)
    )
    fraction = F.greatest(budget_ratio * F.col("wanted") / F.col("count"), "first")
    sample_df = hashed_df.join(length_stats.join_side, "length").filter(
        F.col("draw") <= fraction
    )
    sorted_sample = (
        sample_df.select(hashed_df.columns).toArrow().sort_by("draw").combine_chunks()
    )
    return {
        length: _spherical_k_means(to_matrix(batch["vector"], length))
        for length, batch in split_by_length(sorted_sample.to_batches())
    }


def _spherical_k_means(sample: np.ndarray) -> np.ndarray:
    directions = sample / np.abs(sample).max(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    centroids = directions[: math.ceil(len(sample) / _SAMPLE_PER_LIST)].copy()
    blocks = np.array_split(
        directions, math.ceil(len(sample) * len(centroids) / MAX_PRODUCTS_PER_BATCH)
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for block in blocks:
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > _ROUNDING_TOLERANCE)
    return centroids


def _encode(
    batch: pa.RecordBatch, centroids: np.ndarray, rotation: one_bit.Rotation
) -> pa.RecordBatch:
    vectors = to_matrix(batch["vector"], centroids.shape[1])
    products = vectors @ centroids.T
    list_ids = products.argmax(axis=1).astype(np.int32)
    projections = products.max(axis=1)
    residuals = vectors - projections[:, None] * centroids[list_ids]
    codes, scale, spread = one_bit.encode(rotation(residuals))
    new_columns = {
        "list": list_ids,
        "along": projections,
        "radius": np.linalg.norm(residuals, axis=1),
        "code": to_vectors(codes.view(np.int64)),
        "scale": scale,
        "spread": spread,
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | new_columns
    )


def _compute_list_stats(
    entries_df: DataFrame, centroids: dict[int, np.ndarray]
) -> dict[int, Lists]:
    aggs = [F.count("*"), F.min("along"), F.max("along"), F.max("radius")]
    stats = {
        length: np.zeros((len(aggs), len(matrix)))
        for length, matrix in centroids.items()
    }
    for length, list_id, *values in (
        entries_df.groupBy("length", "list").agg(*aggs).collect()
    ):
        stats[length][:, list_id] = values
    return {
        length: Lists(centroids[length], sizes.astype(np.int64), *bounds)
        for length, (sizes, *bounds) in stats.items()
    }
