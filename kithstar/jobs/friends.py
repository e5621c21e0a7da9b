"""Jobs that read friend-list text files and write mutual-friend text files.

Output lines are "user_a,user_b", a tab and the list or count. The result is materialized before
the output directory is overwritten, so a run that fails on its input keeps the previous output.
"""

from pyspark.sql import DataFrame, SparkSession

from kithstar.functions.ids import PAIR_COLUMNS
from kithstar.operators import mutual
from kithstar.operators.ranking import DEFAULT_K
from kithstar.sources.filesystem import validate_no_path_overlap
from kithstar.sources.scratch import materialize
from kithstar.sources.text import read_adjacency, write_tsv


def mutual_friends_job(
    spark: SparkSession, adjacency_path: str, output_path: str, user1: str, user2: str
) -> DataFrame:
    """Write the mutual friends of two users; the output is empty unless they list each other."""
    validate_no_path_overlap(spark, [adjacency_path], [output_path])
    result = mutual.mutual_friends(read_adjacency(spark, adjacency_path), user1, user2)
    return _write_result(materialize(result), output_path)


def mutual_friends_batch_job(
    spark: SparkSession, adjacency_path: str, requests_path: str, output_path: str
) -> DataFrame:
    """Process a Parquet table of (user1, user2) requests in one pass over the friend lists."""
    validate_no_path_overlap(spark, [adjacency_path, requests_path], [output_path])
    result = mutual.mutual_friends_for_pairs(
        read_adjacency(spark, adjacency_path), spark.read.parquet(requests_path)
    )
    return _write_result(materialize(result), output_path)


def top_mutual_friend_pairs_job(
    spark: SparkSession, adjacency_path: str, output_path: str, k: int = DEFAULT_K
) -> DataFrame:
    """Write the top k friend pairs by mutual-friend count, in descending order."""
    validate_no_path_overlap(spark, [adjacency_path], [output_path])
    result = mutual.top_mutual_friends(read_adjacency(spark, adjacency_path), k)
    return _write_result(result, output_path)


def _write_result(result: DataFrame, output_path: str) -> DataFrame:
    write_tsv(result, output_path, pair_key=PAIR_COLUMNS, mode="overwrite")
    return result
