"""Embedding whitening without forming the covariance matrix.

Forming it would square the condition number and lose precision in the low-variance directions that
whitening amplifies. Instead, this uses tall-skinny QR (TSQR): each task reduces its centred rows,
block by block, to an R factor, and a tree reduction merges the factors. Only the final one, with a
row per dimension, is collected. It has the centred data's singular values and right singular
vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.llm.batches import limit_arrow_batches
from kithstar.llm.bidiagonal import EPSILON, Bidiagonal
from kithstar.llm.columns import pack_row
from kithstar.llm.vectors import is_finite_vector, to_matrix, to_vectors
from kithstar.sources.scratch import materialize, save

# Maximum matrix entries a task holds while merging R factors, unless two factors alone exceed it.
MAX_MERGE_ENTRIES = 1 << 20


@dataclass(frozen=True)
class WhiteningModel:
    """The `mean` and principal components of `count` vectors, in descending order of variance.

    `directions` is dimensions x components, with orthonormal columns. `deviations` holds the
    components' standard deviations, and `explained` their explained variance ratios.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    vector_col: str = "embedding",
    max_merge_entries: int = MAX_MERGE_ENTRIES,
) -> WhiteningModel:
    """Fit the top `n_components` principal components (default: all) using population variance.

    Vectors that are null or contain a null or non-finite value are skipped. Shorter vectors,
    including empty ones, are zero-padded to the longest. Rows are not deduplicated.

    Zero-variance directions cannot be whitened and are dropped, so constant or empty input has no
    components. Tied variances get an arbitrary orthonormal basis of their subspace. Each
    direction's largest-magnitude entry is positive.
    """
    vectors_df = df.filter(is_finite_vector(vector_col)).select(
        F.col(vector_col).cast("array<double>")
    )
    count, mean, r_factor = _centred_r_factor(
        vectors_df.toDF("vector"), max_merge_entries
    )
    bidiagonal = Bidiagonal(r_factor)
    values = bidiagonal.singular_values()
    magnitude = max(
        values.max(initial=0), math.sqrt(count) * np.abs(mean).max(initial=0)
    )
    leading = values[values > 8 * EPSILON * len(values) * magnitude][:n_components]

    directions = bidiagonal.right_vectors(leading)
    for direction in directions.T:
        direction *= np.sign(direction[np.abs(direction).argmax()])
    explained = (
        np.square(leading / bidiagonal.scale)
        / np.square(values / bidiagonal.scale).sum()
    )
    return WhiteningModel(
        count, mean, directions, leading / math.sqrt(count or 1), explained
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    ridge: float = 0.0,
    keep_axes: bool = False,
) -> DataFrame:
    """Add or replace the `whitened` column, with one value per component.

    `ridge` is the fraction of the largest variance added to every variance, which limits the
    amplification of noise-dominated directions. With `keep_axes`, the result is rotated back to the
    original axes (ZCA), giving the whitening that stays closest to the input vectors.

    The result is null for vectors that `fit_whitening` would skip or that exceed the model's
    dimension. All rows are preserved, and no shuffle is needed.
    """
    projection = model.directions / _regularized_scales(model, ridge)
    if keep_axes:
        projection = projection @ model.directions.T
    return _apply_affine_transform(
        df, vector_col, "whitened", model.mean, projection, 0.0
    )


def unwhiten(
    df: DataFrame,
    model: WhiteningModel,
    whitened_col: str = "whitened",
    ridge: float = 0.0,
    keep_axes: bool = False,
) -> DataFrame:
    """Add or replace the `restored` column by inverting a `whiten` call with the same options.

    If components were dropped, the result is the closest reconstruction from the remaining ones.
    Nulls and vector lengths are handled as in `whiten`.
    """
    inverse = (model.directions * _regularized_scales(model, ridge)).T
    if keep_axes:
        inverse = model.directions @ inverse
    return _apply_affine_transform(
        df, whitened_col, "restored", 0.0, inverse, model.mean
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity."""
    vectors_df = whitened_df.select(F.col("whitened").alias("vector")).dropna()
    count, _, r_factor = _centred_r_factor(materialize(vectors_df), MAX_MERGE_ENTRIES)
    covariance = r_factor.T @ r_factor / (count or 1)
    return float(np.abs(covariance - np.eye(len(r_factor))).max(initial=0))


def component_scores(
    df: DataFrame,
    n_components: int,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the whitened score for each input row and principal component.

    The output is (vec_id, component, n, deviation, whitened, explained, identity_error).

    Values are rounded down to multiples of 1 / `scale`. The model is fitted on the `n` distinct
    quantised vectors, so a heavily duplicated vector cannot become the leading component.
    `deviation` is the exact squared distance from their mean, with distance measured in units of
    1 / (n * `scale`); it is null on 64-bit overflow. Vectors are handled as in `fit_whitening`; ids
    may be null or duplicated, and other columns are ignored.
    """
    quantized = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    points_df = (
        df.filter(is_finite_vector(vector_col))
        .select(id_col, quantized)
        .toDF("vec_id", "point")
    )
    distinct_df = materialize(points_df.select("point").distinct())
    model = fit_whitening(distinct_df, n_components, "point")
    error = identity_error(whiten(distinct_df, model, "point"))

    deviations_df = points_df.withColumn(
        "deviation", _sum_squared_deviations(distinct_df, model.count)
    )
    scores_df = whiten(deviations_df, model, "point").select(
        "*", F.posexplode("whitened")
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return scores_df.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write the model to a new single-row Parquet table."""
    arrays = {
        name: [np.ravel(values)]
        for name, values in vars(model).items()
        if name != "count"
    }
    spark.createDataFrame(pa.table({"count": [model.count], **arrays})).write.parquet(
        path
    )


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Read a model written by `write_whitening`."""
    count, *arrays = spark.read.parquet(path).first()
    mean, directions, deviations, explained = map(np.array, arrays)
    directions = directions.reshape(len(mean), len(deviations))
    return WhiteningModel(count, mean, directions, deviations, explained)


def incremental_r_factor(blocks: Iterable[np.ndarray], dimension: int) -> np.ndarray:
    """Compute the R factor of the stacked blocks by incremental QR, keeping few rows in memory.

    Each update refactorises R, so small blocks are buffered until they total `dimension` rows.
    """
    buffer = [np.zeros((0, dimension))]
    pending_rows = 0
    for block in blocks:
        buffer.append(block)
        pending_rows += len(block)
        if pending_rows >= dimension:
            buffer = [np.linalg.qr(np.vstack(buffer), mode="r")]
            pending_rows = 0
    return np.linalg.qr(np.vstack(buffer), mode="r") if pending_rows else buffer[0]


def _regularized_scales(model: WhiteningModel, ridge: float) -> np.ndarray:
    if not 0 <= ridge < math.inf:
        raise ValueError("The ridge must be a finite number, 0 or more")
    return np.hypot(
        model.deviations, math.sqrt(ridge) * model.deviations.max(initial=0)
    )


def _apply_affine_transform(
    df: DataFrame,
    vector_col: str,
    name: str,
    origin: np.ndarray | float,
    matrix: np.ndarray,
    offset: np.ndarray | float,
) -> DataFrame:
    """Add (vector - origin) @ matrix + offset as `name`; null for invalid or oversized vectors."""
    limit_arrow_batches(df.sparkSession)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_vectors((to_matrix(vectors, len(matrix)) - origin) @ matrix + offset)

    is_valid = is_finite_vector(vector_col) & (F.size(vector_col) <= len(matrix))
    projected = F.when(
        is_valid, project(F.when(is_valid, F.col(vector_col).cast("array<double>")))
    )
    return df.select(pack_row(df, name), projected.alias(name)).select("row.*", name)


def _centred_r_factor(
    vectors_df: DataFrame, max_merge_entries: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vectors' count and mean, and the square R factor of the centred vectors."""
    limit_arrow_batches(vectors_df.sparkSession)
    count, *sums = _column_sums(vectors_df, F.array_prepend("vector", 1.0)) or [0]
    mean = np.array(sums) / (count or 1)
    dimension = len(sums)
    if not dimension:
        return int(count), mean, np.zeros((0, 0))

    def factor_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["vector"], dimension) - mean for batch in batches)
        yield pa.record_batch(
            {"vector": to_vectors(incremental_r_factor(blocks, dimension))}
        )

    def merge_factors(factors: pa.Table) -> pa.Table:
        r_factor = np.linalg.qr(to_matrix(factors["vector"], dimension), mode="r")
        block = factors["block"][: len(r_factor)]
        return pa.table({"vector": to_vectors(r_factor), "block": block})

    reduced_df = vectors_df.mapInArrow(factor_partition, "vector array<double>")
    saved = save(
        reduced_df.withColumn("block", F.spark_partition_id()), last=F.max("block")
    )
    factors_df = saved.frame
    max_block_id = saved.metrics["last"]
    fan_in = max(2, max_merge_entries // dimension**2)
    while max_block_id:
        grouped = factors_df.withColumn("block", F.expr(f"block div {fan_in}")).groupBy(
            "block"
        )
        factors_df = grouped.applyInArrow(
            merge_factors, "vector array<double>, block bigint"
        )
        max_block_id //= fan_in
    r_factor = to_matrix(factors_df.toArrow()["vector"], dimension)
    saved.free()
    return int(count), mean, np.pad(r_factor, [(0, dimension - len(r_factor)), (0, 0)])


def _column_sums(df: DataFrame, vector_col: Column | str) -> list:
    """Return the sum of each dimension, or None for a dimension with integer overflow."""
    exploded_df = df.select(F.posexplode(vector_col))
    return [
        total
        for _, total in sorted(
            exploded_df.groupBy("pos").agg(F.try_sum("col")).collect()
        )
    ]


def _sum_squared_deviations(points_df: DataFrame, count: int) -> Column:
    def scale_and_centre(x: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(F.zeroifnull(x), F.lit(count)), total)

    def add_square(acc: Column, x: Column) -> Column:
        return F.try_add(acc, F.try_multiply(x, x))

    deviations = F.zip_with(
        "point",
        F.lit(_column_sums(points_df, "point")).cast("array<bigint>"),
        scale_and_centre,
    )
    return F.aggregate(deviations, F.lit(0).cast("long"), add_square)
