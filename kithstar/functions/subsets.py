"""Subsets of short arrays of distinct values. Each subset is sorted in ascending order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each subset is encoded as a bitmask that must fit in a positive 64-bit integer.
MAX_ELEMENTS = 62

_CHAIN_STEPS = 16


def subset_count(array_col: str, min_size: Column, max_size: Column) -> Column:
    """Count the subsets of a non-empty array within the inclusive size range, as a double."""

    def add_binomial_term(acc: Column, size: Column) -> Column:
        binomial = acc["ways"] * (F.size(array_col) - size + 1) / size
        total = acc["total"] + F.when(
            size.between(min_size, max_size), binomial
        ).otherwise(0.0)
        return F.struct(binomial.alias("ways"), total.alias("total"))

    initial = F.struct(F.lit(1.0).alias("ways"), F.lit(0.0).alias("total"))
    return F.aggregate(
        F.sequence(F.lit(1), F.size(array_col)), initial, add_binomial_term
    )["total"]


def with_subsets(
    df: DataFrame, array_col: str, min_size: Column, max_size: Column, name: str
) -> DataFrame:
    """Explode an array of 1 to `MAX_ELEMENTS` values into one row per subset in the size range.

    Bitmasks are built one element at a time and pruned as soon as they cannot meet the size limits,
    so the cost scales with the output size rather than with the full power set.
    """

    def extend_masks(acc: Column, index: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), index)
        candidates = F.concat(acc, F.transform(acc, lambda mask: mask + bit))
        return F.filter(
            candidates,
            lambda mask: F.bit_count(mask).between(min_size - index, max_size),
        )

    indices = F.sequence(F.size(array_col) - 1, F.lit(0))
    masks = F.aggregate(indices, F.array(F.lit(0).cast("long")), extend_masks)
    subset = F.filter(
        F.sort_array(array_col), lambda _, index: F.getbit("_mask", index) == 1
    )
    return (
        df.withColumn("_mask", F.explode(masks)).withColumn(name, subset).drop("_mask")
    )


def sample_prefix_subsets(array_col: str, num_permutations: int) -> Column:
    """Return the distinct prefix subsets of permutations of a non-empty array, plus the full set.

    Permutations are hash-based and consistent across rows, so similar arrays share large subsets.
    """
    lengths = F.sequence(F.lit(1), F.least(F.size(array_col), F.lit(_CHAIN_STEPS)))

    def permute(seed: Column) -> Column:
        keyed = F.transform(
            array_col, lambda x: F.struct(F.xxhash64(seed, x), x.alias("one"))
        )
        return F.sort_array(keyed)["one"]

    def get_prefixes(permutation: Column) -> Column:
        return F.transform(
            lengths, lambda length: F.sort_array(F.slice(permutation, 1, length))
        )

    permutations = F.transform(F.sequence(F.lit(1), F.lit(num_permutations)), permute)
    return F.array_union(
        F.flatten(F.transform(permutations, get_prefixes)),
        F.array(F.sort_array(array_col)),
    )
