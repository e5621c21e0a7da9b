"""Streaming jobs over parsed reviews or raw review lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.operators import directory, localities, ratings
from kithstar.operators.ranking import DEFAULT_K, top_k
from kithstar.operators.skew import drop_copies
from kithstar.sources.scratch import save
from kithstar.sources.tables import FILES_PER_BATCH
from kithstar.sources.text import parse_reviews
from kithstar.streaming.sinks import OutputConfig, ResultTable, StreamJob

_RATING_SCHEMA = "business_id string, review_count bigint, avg_stars double"
RATINGS = ResultTable("ratings", _RATING_SCHEMA, ["business_id"])
TOP_RATED = ResultTable("top_rated", f"place int, {_RATING_SCHEMA}", ["place"])
_TOP_CANDIDATES = ResultTable("head", TOP_RATED.schema, TOP_RATED.keys)

# Number of extra candidates retained to replace businesses that drop out of the top k.
CANDIDATE_BUFFER_SIZE = 1000


def ingest_reviews(
    spark: SparkSession, input_path: str, output: OutputConfig
) -> StreamJob:
    """Parse incoming text files and append valid, deduplicated reviews to the `reviews` output.

    Malformed lines go to `quarantine` unchanged.
    """
    lines_df = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH).text(
        input_path
    )
    parsed = parse_reviews(lines_df.toDF("raw_line"))
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct.
    valid_df = parsed.valid.withColumn("stars", F.col("stars") + 0.0)
    job = output.append(drop_copies(valid_df, valid_df.columns), "reviews")
    return job.alongside(output.append(parsed.malformed, "quarantine", "text"))


def top_rated_businesses(
    reviews: DataFrame,
    output: OutputConfig,
    k: int = DEFAULT_K,
    reserves: int = CANDIDATE_BUFFER_SIZE,
) -> StreamJob:
    """Publish the top k businesses by rating after each micro-batch.

    State holds a count and a sum for every business, since any of them may enter the top k later.
    Each micro-batch writes the top `k + reserves` candidates. All other businesses rank below the
    last candidate, so the next micro-batch ranks only the candidates and the businesses it updates.
    The full ratings table is rescanned only when fewer than k remain at or above that cutoff.
    """
    spark = reviews.sparkSession
    sort_order = ratings.ranking_order()
    rank_key = F.struct("avg_stars", "business_id")

    def publish_top_k(updates_df: DataFrame, batch_id: int) -> DataFrame:
        def upsert_ratings(df: DataFrame) -> DataFrame:
            unchanged_df = df.join(updates_df, "business_id", "left_anti")
            return updates_df.union(unchanged_df.select(updates_df.columns))

        prev_candidates_df = output.read_batch(spark, _TOP_CANDIDATES, batch_id - 1)
        candidates_df = upsert_ratings(prev_candidates_df)
        if cutoff_row := prev_candidates_df.agg(F.min(rank_key)).first()[0]:
            cutoff = F.struct(
                *(
                    F.lit(value).alias(name)
                    for name, value in cutoff_row.asDict().items()
                )
            )
            candidates_df = candidates_df.filter(rank_key >= cutoff)
            if candidates_df.count() < k:
                candidates_df = upsert_ratings(output.read(spark, RATINGS))
        output.write_batch(
            top_k(candidates_df, sort_order, k + reserves), _TOP_CANDIDATES, batch_id
        )
        top_k_df = output.read_batch(spark, _TOP_CANDIDATES, batch_id).filter(
            F.col("place") <= k
        )
        output.write_batch(top_k_df, TOP_RATED, batch_id)
        return updates_df

    job = output.revise(ratings.average_rating(reviews), RATINGS, publish_top_k)
    return StreamJob(job.queries, lambda: output.read(spark, TOP_RATED))


def locality_ratings(
    reviews: DataFrame,
    businesses: DataFrame,
    output: OutputConfig,
    locality: str = localities.DEFAULT_LOCALITY,
) -> StreamJob:
    """Append incoming reviews of businesses in `locality` to the `ratings` output."""
    local_businesses_df = localities.businesses_in_locality(businesses, locality)
    business_ids = save(directory.distinct_business_ids(local_businesses_df))
    local_reviews_df = ratings.filter_valid_reviews(reviews).join(
        business_ids.join_side, "business_id", "left_semi"
    )
    return output.append(
        local_reviews_df.select("user_id", "business_id", "stars"), "ratings"
    )
