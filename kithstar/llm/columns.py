"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression each time a lambda references it, which is quadratic for an
    array built from a long text. Binding it to a lambda argument evaluates it only once.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all columns except `exclude_cols` into a `row` struct, to be unpacked with `row.*`.

    Nesting the caller's columns avoids name collisions with an operator's intermediate columns.
    """
    excluded = {name.lower() for name in exclude_cols}
    escaped_cols = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return F.struct(*(F.col(f"`{name}`") for name in escaped_cols)).alias("row")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_size(text: Column | str) -> Column:
    """Return the size of the text in UTF-8 bytes, or 0 for null."""
    return F.octet_length(null_to_empty(text)).cast("long")
