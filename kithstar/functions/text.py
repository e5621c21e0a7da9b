"""Column expressions for cleaning, matching and parsing text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kithstar.functions.numbers import is_finite

# The space character and all ASCII control characters below it.
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_CATEGORY_LIST_PATTERN = r"(?s)\AList\((.*)\)\z"
_POSTAL_AREA_PATTERN = r", ([A-Z]{2} [0-9]{5})(-[0-9]{4})?\z"


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and other control characters."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    A plain cast would also accept "NaN", "Infinity", "4d" and hexadecimal numbers.
    """
    stripped = strip_padding(text)
    number = stripped.try_cast("double")
    return F.when(stripped.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def contains_ignore_case(text: Column | str, term: str) -> Column:
    """Check whether the text contains `term` as a literal substring, ignoring case.

    Word boundaries are ignored because address parts can run together ("Ste 4Palo Alto").
    """
    return F.lower(text).contains(F.lower(F.lit(term)))


def match_key(text: Column | str) -> Column:
    """Normalise text to lowercase letters and digits, to match inconsistently formatted values."""
    return F.regexp_replace(F.lower(null_to_empty(text)), r"[^\p{L}\p{Nd}]+", "")


def split_categories(categories: Column | str) -> Column:
    """Split a "List(A, B)" string into untrimmed items. Any other string yields one empty item."""
    return F.split(F.regexp_extract(F.trim(categories), _CATEGORY_LIST_PATTERN, 1), ",")


def postal_area(address: Column | str) -> Column:
    """Extract the trailing state and ZIP code ("CA 94301") without the ZIP+4 suffix, or null."""
    return F.nullif(
        F.regexp_extract(strip_padding(address), _POSTAL_AREA_PATTERN, 1), F.lit("")
    )
