"""Ingestion and export jobs that convert between text formats and typed Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar import schemas
from kithstar.functions.text import is_blank
from kithstar.operators import friends, localities, ratings
from kithstar.sources import text
from kithstar.sources.filesystem import validate_no_path_overlap
from kithstar.sources.tables import write_table

# Delimiters that would corrupt a line's fields or a list's entries if they appeared in a value.
_FIELD_DELIMITER_PATTERN = r"[\t\n\r]"
_LIST_DELIMITER_PATTERN = r"[\t\n\r,]"


def load_adjacency(
    spark: SparkSession, adjacency_path: str, table_path: str
) -> DataFrame:
    """Load friend-list text files into a typed table, one row per line with a non-blank user id."""
    validate_no_path_overlap(spark, [adjacency_path], [table_path])
    adjacency = text.read_adjacency(spark, adjacency_path)
    return write_table(adjacency.filter(~is_blank("user_id")), table_path, "overwrite")


def load_reviews(
    spark: SparkSession,
    reviews_path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load review text files into a typed table and quarantine malformed lines unchanged."""
    validate_no_path_overlap(spark, [reviews_path], [table_path, quarantine_path])
    parsed = text.parse_reviews(text.read_lines(spark, reviews_path))
    return _ingest_parsed_rows(parsed, table_path, quarantine_path, strict)


def load_businesses(
    spark: SparkSession,
    businesses_path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load business text files into a typed table and quarantine malformed lines unchanged."""
    validate_no_path_overlap(spark, [businesses_path], [table_path, quarantine_path])
    parsed = text.parse_businesses(text.read_lines(spark, businesses_path))
    return _ingest_parsed_rows(parsed, table_path, quarantine_path, strict)


def _ingest_parsed_rows(
    parsed: text.ParseResult, table_path: str, quarantine_path: str, strict: bool
) -> DataFrame:
    table = write_table(
        parsed.rows("fail" if strict else "drop"), table_path, "overwrite"
    )
    # A strict load would already have failed on a malformed line, so skip the second scan.
    malformed = parsed.malformed.limit(0) if strict else parsed.malformed
    malformed.write.mode("overwrite").text(quarantine_path)
    return table


def save_ratings(
    reviews: DataFrame, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Write each business's mean rating as TSV.

    Ids containing a tab or line break cannot be represented and are dropped. Returns the output
    read back, as a downstream job would see it.
    """
    spark = reviews.sparkSession
    validate_no_path_overlap(spark, [reviews], [output_path])
    exportable = reviews.filter(~F.col("business_id").rlike(_FIELD_DELIMITER_PATTERN))
    avg_ratings = ratings.average_rating(exportable).select("business_id", "avg_stars")
    text.write_tsv(avg_ratings, output_path, mode="overwrite" if overwrite else "error")
    return text.read_ratings(spark, output_path)


def export_friend_lists(
    adjacency: DataFrame,
    output_path: str,
    overwrite: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write one merged, sorted line per user with friends, in the friend jobs' input format.

    Ids containing a tab, comma or line break cannot be represented and are dropped.
    """
    validate_no_path_overlap(adjacency.sparkSession, [adjacency], [output_path])
    edges = friends.explode_friend_lists(friends.drop_friendless(adjacency))
    exportable = edges.filter(
        ~F.concat("user_id", "friend_id").rlike(_LIST_DELIMITER_PATTERN)
    )
    friend_lists = friends.collect_friend_lists(exportable).orderBy("user_id")
    mode = "overwrite" if overwrite else "error"
    text.write_tsv(friend_lists, output_path, mode=mode, single_file=single_file)
    return text.read_lines(adjacency.sparkSession, output_path)


def store_reviews_by_locality(
    reviews: DataFrame,
    businesses: DataFrame,
    locality_names: DataFrame,
    table_path: str,
) -> DataFrame:
    """Write the reviews of every listed locality to a table partitioned by locality."""
    validate_no_path_overlap(
        reviews.sparkSession, [reviews, businesses, locality_names], [table_path]
    )
    locality_reviews = localities.reviews_by_locality(
        reviews, businesses, locality_names
    )
    # Rebalancing coalesces a small locality into one file and splits a large one across tasks.
    keyed_reviews = locality_reviews.withColumn(
        "locality_key", _locality_partition_key(F.col("locality"))
    )
    keyed_reviews.hint("rebalance", "locality_key").write.parquet(
        table_path, mode="overwrite", partitionBy="locality_key"
    )
    return read_reviews_by_locality(reviews.sparkSession, table_path)


def read_reviews_by_locality(
    spark: SparkSession, table_path: str, locality: str | None = None
) -> DataFrame:
    """Read the `store_reviews_by_locality` table, optionally pruned to one locality's partition."""
    schema = f"locality string, {schemas.REVIEWS_SCHEMA}, locality_key string"
    reviews = spark.read.schema(schema).parquet(table_path)
    if locality is not None:
        reviews = reviews.filter(
            F.col("locality_key") == _locality_partition_key(F.lower(F.lit(locality)))
        )
    return reviews.drop("locality_key")


def _locality_partition_key(locality: Column) -> Column:
    """Hash a locality of any script or length to a fixed-length ASCII partition value."""
    return F.sha2(locality, 256)
