"""Read and write delimited text formats with no header, quoting or escaping.

    friend lists   user<TAB>friend,friend,...
    reviews        review::user::business::stars
    businesses     business::address::categories
    saved ratings  business<TAB>mean

Spark's CSV source would interpret quotes and read empty fields as null, so lines are read as text
and split. Extra trailing fields are ignored. The parsers also support streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kithstar.functions.ids import is_valid_id
from kithstar.functions.text import (
    is_blank,
    null_to_empty,
    parse_decimal,
    strip_padding,
)

TAB = "\t"
FIELD_SEPARATOR = "::"
LIST_SEPARATOR = ","

OnMalformed = Literal["fail", "drop"]


class MalformedLineError(ValueError):
    """Raised when a line does not match the expected format and `on_malformed` is "fail"."""


@dataclass(frozen=True)
class ParseResult:
    """Parsed input, split into valid typed rows and malformed `raw_line` values."""

    valid: DataFrame
    malformed: DataFrame

    def rows(self, on_malformed: OnMalformed) -> DataFrame:
        """Return the valid rows. "fail" eagerly validates all lines before output is written."""
        if on_malformed not in ("fail", "drop"):
            raise ValueError(
                f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}"
            )
        if on_malformed == "fail" and (line := self.malformed.first()) is not None:
            raise MalformedLineError(f"Malformed line: {line.raw_line!r}")
        return self.valid


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a `raw_line` column. Fails if the path does not exist."""
    return spark.read.text(path).toDF("raw_line")


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse each line with a valid user ID into a row, keeping non-empty friend IDs unchanged."""
    # Extract the ID separately so that a user filter can discard lines without splitting them.
    user_id = F.substring_index("raw_line", TAB, 1).alias("user_id")
    raw_friends = null_to_empty(F.get(F.split("raw_line", TAB, 3), 1))
    friends = F.array_remove(F.split(raw_friends, LIST_SEPARATOR), "").alias("friends")
    return (
        lines.filter(~is_blank("raw_line"))
        .select(user_id, friends)
        .filter(is_valid_id("user_id"))
    )


def parse_reviews(lines: DataFrame) -> ParseResult:
    """Parse reviews, requiring four fields and a finite star rating. IDs are left unchanged."""
    columns = {
        "review_id": _field(0),
        "user_id": _field(1),
        "business_id": _field(2),
        "stars": parse_decimal(_field(3)),
    }
    return _split_valid_and_malformed(
        _split_fields(lines, FIELD_SEPARATOR, columns), required="stars"
    )


def parse_businesses(lines: DataFrame) -> ParseResult:
    """Parse businesses, requiring three fields. Fields may be empty and are left unchanged."""
    columns = {
        "business_id": _field(0),
        "full_address": _field(1),
        "categories": _field(2),
    }
    return _split_valid_and_malformed(
        _split_fields(lines, FIELD_SEPARATOR, columns), required="categories"
    )


def parse_ratings(lines: DataFrame) -> ParseResult:
    """Parse saved ratings, requiring two fields and a finite average. IDs are trimmed."""
    columns = {
        "business_id": strip_padding(_field(0)),
        "avg_stars": parse_decimal(_field(1)),
    }
    return _split_valid_and_malformed(
        _split_fields(lines, TAB, columns), required="avg_stars"
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read friend-list files as (user_id, friends)."""
    return parse_adjacency(read_lines(spark, path))


def read_reviews(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read review files as (review_id, user_id, business_id, stars)."""
    return parse_reviews(read_lines(spark, path)).rows(on_malformed)


def read_businesses(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read business files as (business_id, full_address, categories)."""
    return parse_businesses(read_lines(spark, path)).rows(on_malformed)


def read_ratings(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read a directory of saved average ratings as (business_id, avg_stars)."""
    return parse_ratings(read_lines(spark, path)).rows(on_malformed)


def join_array_columns(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {name: F.array_join(name, LIST_SEPARATOR) for name in array_cols}
    )


def write_tsv(
    df: DataFrame,
    path: str,
    pair_key: Sequence[str] = (),
    mode: str = "error",
    single_file: bool = False,
) -> None:
    """Write the DataFrame as tab-separated lines, preserving row order.

    Arrays are joined with commas, as are the `pair_key` columns, which become the first field.
    Nulls and empty arrays are written as empty fields, keeping their delimiter. `single_file`
    coalesces to one partition and is intended for small results.
    """
    fields = {name: null_to_empty(F.col(name).cast("string")) for name in df.columns}
    key = [F.concat_ws(LIST_SEPARATOR, *map(fields.pop, pair_key))] if pair_key else []
    lines = join_array_columns(df).select(F.concat_ws(TAB, *key, *fields.values()))
    (lines.coalesce(1) if single_file else lines).write.mode(mode).text(path)


def _field(position: int) -> Column:
    return F.get("fields", position)


def _split_fields(
    lines: DataFrame, separator: str, columns: dict[str, Column]
) -> DataFrame:
    parsed_df = lines.withColumn("fields", F.split("raw_line", separator)).withColumns(
        columns
    )
    # The generator blocks predicate pushdown, which would repeat the split for each filter.
    return parsed_df.select(F.inline(F.array(F.struct("raw_line", *columns))))


def _split_valid_and_malformed(parsed_df: DataFrame, required: str) -> ParseResult:
    is_valid = F.col(required).isNotNull()
    return ParseResult(
        valid=parsed_df.filter(is_valid).drop("raw_line"),
        malformed=parsed_df.filter(~is_valid).select("raw_line"),
    )
