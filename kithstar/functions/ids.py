"""Column expressions for user ids and user pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_COLUMNS = ["user_a", "user_b"]
LINK_COLUMNS = ["user_id", "friend_id"]


def is_valid_id(column: str) -> Column:
    """Check that the id is neither null nor empty."""
    return F.col(column) != ""


def unordered_pair(first: str, second: str) -> list[Column]:
    """Return two ids as `user_a` and `user_b`, in lexicographic order."""
    return [
        F.least(first, second).alias("user_a"),
        F.greatest(first, second).alias("user_b"),
    ]
