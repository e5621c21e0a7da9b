"""Jobs that read review and business text files and write rating reports as TSV.

Malformed lines are skipped; with `strict` they fail the job before any output is overwritten.
"""

from pyspark.sql import DataFrame, SparkSession

from kithstar.operators import localities, ratings
from kithstar.operators.localities import DEFAULT_LOCALITY
from kithstar.operators.ranking import DEFAULT_K, order_by_key
from kithstar.sources.filesystem import validate_no_path_overlap
from kithstar.sources.scratch import materialize
from kithstar.sources.text import read_businesses, read_reviews, write_tsv


def top_rated_businesses_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    ranking_path: str,
    output_path: str,
    k: int = DEFAULT_K,
    strict: bool = False,
) -> DataFrame:
    """Write the k top-rated businesses with address and categories, sorted by id.

    The ranking itself (id and mean rating, in rank order) is written to `ranking_path` first.
    """
    output_paths = [ranking_path, output_path]
    reviews, businesses = _read_inputs(
        spark, reviews_path, businesses_path, output_paths, strict
    )
    top_k = materialize(ratings.top_ratings(ratings.average_rating(reviews), k))
    write_tsv(ratings.top_ratings(top_k, k), ranking_path, mode="overwrite")
    return _write_top_k(
        ratings.attach_top_business_details(top_k, businesses), output_path
    )


def locality_user_ratings_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    output_path: str,
    locality: str = DEFAULT_LOCALITY,
    strict: bool = False,
) -> DataFrame:
    """Write the user id and stars of every review of a business in `locality`, sorted by user."""
    reviews, businesses = _read_inputs(
        spark, reviews_path, businesses_path, [output_path], strict
    )
    local_reviews = localities.local_reviews(reviews, businesses, locality)
    # Sorting samples its input first, so materialize it to avoid parsing and joining twice.
    result = materialize(ratings.project_ratings(local_reviews, "user_id"))
    write_tsv(order_by_key(result, "user_id"), output_path, mode="overwrite")
    return result


def top_rated_in_locality_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    output_path: str,
    locality: str = DEFAULT_LOCALITY,
    k: int = DEFAULT_K,
    strict: bool = False,
) -> DataFrame:
    """Write the k top-rated businesses in `locality` with their details, sorted by id."""
    reviews, businesses = _read_inputs(
        spark, reviews_path, businesses_path, [output_path], strict
    )
    top_k = localities.top_rated_in_locality(reviews, businesses, locality, k)
    return _write_top_k(top_k, output_path)


def _read_inputs(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    output_paths: list[str],
    strict: bool,
) -> tuple[DataFrame, DataFrame]:
    validate_no_path_overlap(spark, [reviews_path, businesses_path], output_paths)
    on_malformed = "fail" if strict else "drop"
    return (
        read_reviews(spark, reviews_path, on_malformed),
        read_businesses(spark, businesses_path, on_malformed),
    )


def _write_top_k(top_k: DataFrame, output_path: str) -> DataFrame:
    """Materialize the top k rows, then write them as a single file sorted by id."""
    result = (
        materialize(top_k.repartition(1))
        .coalesce(1)
        .sortWithinPartitions(*top_k.columns)
    )
    write_tsv(result, output_path, mode="overwrite")
    return result
