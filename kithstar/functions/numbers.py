"""Numeric predicates and deterministic pseudo-random numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def hash_bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns to a deterministic bucket in [0, `num_buckets`)."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets))


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform pseudo-random number in the open interval (0, 1).

    Unlike `rand`, the result is deterministic across task retries.
    """
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
