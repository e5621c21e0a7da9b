"""Baseline rating model: the global mean plus a user offset (bias) and a business offset.

The offsets minimise squared error with L2 regularisation of strength `penalty`. This gives a sparse
linear system with one equation per user and business. It is solved by conjugate gradients, which,
unlike alternating least squares, does not slow down when a very active user reviews a very popular
business.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.graph.blocks import Arrays, BlockGraph, sum_per_node, tell_all
from kithstar.graph.numbering import (
    EDGE_COLUMNS,
    add_reverse_edges,
    find_collision_free_hash,
)
from kithstar.learning.holdout import split_reviews, write_report
from kithstar.operators import ratings
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import ScratchTable, materialize, save

# Users and businesses share one id space in the linear system, distinguished by a prefix.
_NODE_PREFIXES = {"user_id": "u", "business_id": "b"}

# Floor for the relative tolerance: errors in smaller values are measured against this instead.
_MIN_SCALE = 1e-4
# Nodes with a larger diagonal entry are hubs, whose residuals greatly overstate their error.
_HIGH_DEGREE_THRESHOLD = 10_000


@dataclass(frozen=True)
class OffsetModel:
    """The global mean and an `offset` per `node` (a prefixed user or business id)."""

    mean: float
    offsets: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, penalty: float, tolerance: float = 1e-3) -> Self:
        """Fit the model to reviews that have a user, a business and finite stars.

        Each mean plus offset has a relative error of at most `tolerance`.
        """
        endpoints = reviews.select(
            F.explode(F.array(*map(_prefixed_node_id, _NODE_PREFIXES))).alias("name"),
            "stars",
        )
        totals = save(
            endpoints.groupBy("name").agg(*ratings.count_and_sum()),
            mean=F.sum("star_sum") / F.sum("review_count"),
            ends=F.zeroifnull(F.sum("review_count")),
            largest=F.max(F.abs("star_sum")),
        )
        scale_midpoint = (ratings.MIN_STARS + ratings.MAX_STARS) / 2
        mean = totals.metrics["mean"] if totals.rows else scale_midpoint
        return cls(mean, _solve_offsets(reviews, totals, mean, penalty, tolerance))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by `write`."""
        mean = spark.read.parquet(f"{path}/mean").first().mean
        return cls(mean, spark.read.parquet(f"{path}/offsets"))

    def write(self, path: str) -> None:
        """Save the model to a new directory."""
        one_row = self.offsets.sparkSession.range(1, numPartitions=1)
        mean = one_row.select(F.lit(self.mean).alias("mean"))
        mean.write.parquet(f"{path}/mean")
        self.offsets.write.parquet(f"{path}/offsets")

    def with_offset(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the offset for each row's `user_id` or `business_id`, using 0 for unseen ids."""
        joined = skew_join(
            df.withColumn("node", _prefixed_node_id(column)),
            self.offsets,
            "node",
            "left",
        )
        return joined.select(*df.columns, F.zeroifnull("offset").alias(name))

    def predict(self, visits: DataFrame) -> DataFrame:
        """Add `predicted_stars`, clamped to the star range, to rows with a user and a business."""
        with_offsets = self.with_offset(visits, "user_id", "leniency")
        with_offsets = self.with_offset(with_offsets, "business_id", "merit")
        stars = ratings.clamp_stars(self.mean + F.col("leniency") + F.col("merit"))
        return with_offsets.select(*visits.columns, stars.alias("predicted_stars"))


def bias_adjusted_ratings(reviews: DataFrame, penalty: float = 5) -> DataFrame:
    """Return each business's raw mean rating and its rating adjusted for reviewer bias."""
    valid_reviews = ratings.filter_valid_reviews(reviews).filter(F.isnotnull("user_id"))
    model = OffsetModel.fit(valid_reviews, penalty)
    with_offsets = model.with_offset(
        ratings.average_rating(valid_reviews), "business_id", "adjusted_stars"
    )
    return with_offsets.withColumn(
        "adjusted_stars", model.mean + F.col("adjusted_stars")
    )


def predict_review_stars(
    reviews: DataFrame, output_path: str, penalty: float = 2, tolerance: float = 0.02
) -> DataFrame:
    """Fit on the training split, save the `model`, and predict stars for the holdout set.

    The `report` compares the model's RMSE with the baseline of always predicting the training mean.
    """
    training, holdout = split_reviews(reviews)
    OffsetModel.fit(training, penalty, tolerance).write(f"{output_path}/model")
    model = OffsetModel.load(reviews.sparkSession, f"{output_path}/model")
    predictions = materialize(model.predict(holdout))

    predictions_by_metric = {
        "model_rmse": F.col("predicted_stars"),
        "training_mean_rmse": F.lit(model.mean),
    }
    rmse_exprs = [
        F.sqrt(F.avg((F.col("stars") - pred) ** 2)).alias(name)
        for name, pred in predictions_by_metric.items()
    ]
    write_report(
        predictions.agg(F.count("*").alias("held_out_rows"), *rmse_exprs), output_path
    )
    return predictions


def _prefixed_node_id(column: str) -> Column:
    return F.concat(F.lit(_NODE_PREFIXES[column]), column)


def _solve_offsets(
    reviews: DataFrame,
    totals: ScratchTable,
    mean: float,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the offsets using Jacobi-preconditioned conjugate gradients.

    Each iteration writes one table with every node's `offset`, `residual`, search `direction` and
    `image` (the system matrix times the direction). Metrics collected during the write give both
    coefficients for the next iteration. The edges stay in their blocks throughout.
    """
    hash_id = find_collision_free_hash(totals.frame, "name")
    nodes = totals.frame.select(
        "name",
        hash_id("name").alias("node"),
        (F.col("review_count") + penalty).alias("diagonal"),
        (F.col("star_sum") - mean * F.col("review_count")).alias("excess"),
    )
    edges = reviews.select(
        *(hash_id(_prefixed_node_id(column)) for column in _NODE_PREFIXES)
    ).toDF(*EDGE_COLUMNS)
    weighted_edges = add_reverse_edges(
        edges.groupBy(*EDGE_COLUMNS).agg(F.count("*").alias("review_count"))
    )
    graph = BlockGraph.build(nodes.drop("name"), weighted_edges, totals.metrics["ends"])
    max_hub_reviews = _max_reviews_to_hubs(graph)

    metrics = {name: F.sum(name) for name in ("fit", "curvature", "cross", "bend")}
    metrics |= {name: F.max(name) for name in ("worst", "worst_quiet", "busy_shift")}
    metrics |= {"smallest": F.min("smallest")}
    state = graph.update(None, _init_solver_state)
    checkpoint = None
    alpha = 0.0
    beta = 0.0
    scale = max(1.0, totals.metrics["largest"] or 0.0)
    while True:
        messages = graph.send(state, partial(_take_solver_step, alpha, beta, scale))
        next_state = graph.update(
            messages, partial(_compute_step_statistics, mean), list(metrics)
        )
        checkpoint = save(next_state, replacing=checkpoint, **metrics)
        state = checkpoint.frame
        stats = checkpoint.metrics
        if not checkpoint.rows:
            break
        allowed_error = tolerance / (1 + tolerance) * max(stats["smallest"], _MIN_SCALE)
        if not _error_bound(stats, max_hub_reviews, penalty) > allowed_error:
            break
        alpha = stats["fit"] / stats["curvature"]
        scale = stats["worst"]
        beta = (alpha * stats["bend"] - stats["cross"]) / stats["curvature"]
    solution = graph.rows(
        graph.send(state, lambda own: ({"offset": own["offset"]}, {})),
        lambda block, own, _: {"node": block["node"], "offset": own["offset"]},
        "node bigint, offset double",
    )
    return nodes.join(solution, "node").select(F.col("name").alias("node"), "offset")


def _max_reviews_to_hubs(graph: BlockGraph) -> float:
    """Return the maximum number of reviews connecting any single node to hubs."""

    def count_hub_reviews(block: Arrays, _: Arrays, heard: Arrays) -> dict:
        hub_reviews = sum_per_node(
            block, block["review_count"] * heard["busy"][block["src"]]
        )
        return {"ties": [hub_reviews.max()]}

    hub_flags = graph.update(
        None, lambda block, *_: {"busy": block["diagonal"] > _HIGH_DEGREE_THRESHOLD}
    )
    return (
        graph.rows(graph.send(hub_flags, tell_all), count_hub_reviews, "ties double")
        .groupBy()
        .max()
        .first()[0]
    )


def _error_bound(
    stats: dict[str, float], max_hub_reviews: float, penalty: float
) -> float:
    """Return an upper bound on the absolute error of any offset.

    The matrix is diagonally dominant by `penalty`, so no error exceeds the largest residual divided
    by `penalty`. However, a hub's residual grows with its review count. Shifting each hub by its
    residual over its diagonal would cancel those residuals and add at most `max_hub_reviews` such
    shifts to any residual, which gives a second bound.
    """
    max_hub_shift = stats["busy_shift"]
    return min(
        stats["worst"] / penalty,
        max_hub_shift
        + (stats["worst_quiet"] + max_hub_reviews * max_hub_shift) / penalty,
    )


def _init_solver_state(block: Arrays, *_: Arrays) -> Arrays:
    zeros = dict.fromkeys(
        ["offset", "direction", "image"], np.zeros(len(block["node"]))
    )
    return zeros | {"residual": block["excess"], "diagonal": block["diagonal"]}


def _take_solver_step(
    stride: float, turn: float, unit: float, own: Arrays
) -> tuple[Arrays, Arrays]:
    """Take one step; return the new state and the next search direction to send to neighbours.

    `stride` and `turn` are the conjugate gradient coefficients alpha and beta. Any direction is
    valid as long as all nodes use the same one, so it is rounded to float32, after dividing by
    `unit` to keep it in range. Offsets and residuals stay in double precision.
    """
    residual = own["residual"] - stride * own["image"]
    prev_direction = own["direction"].astype(float)
    message = {
        "direction": (
            (residual / own["diagonal"] + turn * prev_direction) / unit
        ).astype(np.float32)
    }
    return (
        message
        | {"offset": own["offset"] + stride * prev_direction, "residual": residual},
        message,
    )


def _compute_step_statistics(
    mean: float, block: Arrays, own: Arrays, heard: Arrays
) -> Arrays:
    """Add the matrix-vector product (`image`) and the block's partial solver metrics."""
    diagonal = block["diagonal"]
    residual = own["residual"]
    direction = own["direction"].astype(float)
    neighbour_direction = heard["direction"].astype(float)
    matvec = diagonal * direction + sum_per_node(
        block, block["review_count"] * neighbour_direction[block["src"]]
    )
    is_hub = diagonal > _HIGH_DEGREE_THRESHOLD
    return own | {
        "diagonal": diagonal,
        "image": matvec,
        "fit": np.sum(residual * direction),
        "curvature": np.sum(direction * matvec),
        "cross": np.sum(residual * matvec / diagonal),
        "bend": np.sum(matvec * matvec / diagonal),
        "worst": np.max(np.abs(residual)),
        "worst_quiet": np.max(np.abs(residual[~is_hub]), initial=0),
        "busy_shift": np.max(np.abs(residual[is_hub] / diagonal[is_hub]), initial=0),
        "smallest": np.min(np.abs(mean + own["offset"])),
    }
