"""Segment reviewers by k-means clustering of their star rating distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.learning.holdout import write_report
from kithstar.operators.ratings import MAX_STARS, MIN_STARS, STAR_LEVELS
from kithstar.sources.scratch import materialize, save
from kithstar.sources.tables import write_table

SHARE_COLUMNS = [f"share_{level}" for level in STAR_LEVELS]

# Spark requires an iteration limit; this one is high enough that only convergence ends the fit.
_NO_LIMIT = 2**31 - 1


def star_shares(reviews: DataFrame) -> DataFrame:
    """Return each user's fraction of reviews at each star level (1 to 5, rounded down)."""
    shares = [
        (F.count_if(F.floor("stars") == level) / F.count("*")).alias(name)
        for level, name in zip(STAR_LEVELS, SHARE_COLUMNS, strict=True)
    ]
    valid_reviews = reviews.filter(
        F.isnotnull("user_id") & F.col("stars").between(MIN_STARS, MAX_STARS)
    )
    return valid_reviews.groupBy("user_id").agg(*shares)


def reviewer_segments(
    reviews: DataFrame, output_path: str, segments: int = 8, attempts: int = 3
) -> DataFrame:
    """Write each user's star shares and segment to `segments`, and sizes and means to `report`.

    Users with identical shares are grouped into one weighted point. K-means can converge to a poor
    local optimum, so it runs `attempts` times and the model with the lowest cost is used.
    """
    user_shares = materialize(star_shares(reviews))
    points = save(user_shares.groupBy(*SHARE_COLUMNS).count())
    if points.rows > 1:
        assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
        k_means = KMeans(
            k=min(segments, points.rows),
            # With few points, the default k-means|| init can find too few centres and Spark fails.
            initMode="random",
            maxIter=_NO_LIMIT,
            tol=0.005,
            weightCol="count",
            predictionCol="segment",
        )
        vectors = assembler.transform(points.frame)
        models = [k_means.setSeed(seed).fit(vectors) for seed in range(attempts)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(assembler.transform(user_shares)).drop(
            "features"
        )
    else:
        assignments = user_shares.withColumn("segment", F.lit(0))

    assignments = write_table(assignments, f"{output_path}/segments")
    metrics = [
        F.count("*").alias("user_count"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    ]
    write_report(assignments.groupBy("segment").agg(*metrics), output_path)
    return assignments
