"""Test the text and time expressions on single values, and the parsers on generated lines.

All addresses and malformed lines are synthetic.
"""

import math
import re
from datetime import UTC, date, datetime
from itertools import product

from kithstar import schemas
from kithstar.functions import text, times
from kithstar.sources.text import parse_businesses, parse_reviews
from tests.support.compare import assert_rows_equal
from tests.support.datasets import frame


def assert_expression_results(spark, expression, expected):
    df = frame(spark, "value string", [(value,) for value in expected])
    assert dict(df.select("value", expression("value")).collect()) == expected


def test_strip_padding_trims_only_spaces_and_control_characters(spark):
    assert_expression_results(
        spark, text.strip_padding, {"\t\x01 a b\n": "a b", " a": " a", None: None}
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"4": 4.0, " 4.5\t": 4.5, "-1.": -1.0, "+.5E1": 5.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "4,5",
        "4d",
        "0x1p2",
        "4 4",
        "4 ",
        None,
    ]
    assert_expression_results(spark, text.parse_decimal, valid | dict.fromkeys(invalid))


def test_locality_matches_as_case_insensitive_literal_substring(spark):
    expected = {
        "Ste 4ST. ÉVE, XD": True,
        "stx éve": False,
        "St.  Éve": False,
        None: None,
    }
    assert_expression_results(
        spark, lambda address: text.contains_ignore_case(address, "St. Éve"), expected
    )


def test_postal_area_matches_only_at_end_of_address(spark):
    valid = {"Troy, NY 12180": "NY 12180", "Troy, NY 12180-0001 \t": "NY 12180"}
    invalid = [
        "Troy, ny 12180",
        "Troy NY 12180",
        "Troy, NY 121800",
        "Troy, NY 12180, rear",
        None,
    ]
    assert_expression_results(spark, text.postal_area, valid | dict.fromkeys(invalid))


def test_match_keys_keep_letters_and_digits_of_any_script(spark):
    assert_expression_results(
        spark, text.match_key, {"12 Añ-St.|Зоря": "12añstзоря", " _ ": "", None: ""}
    )


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        (datetime(year, 12, 31, 23, 59, 59, 999_999, UTC),) for year in (1969, 2024)
    ]
    dates = frame(spark, "at timestamp", timestamps).select(times.utc_date("at"))
    assert_rows_equal(dates, [(date(1969, 12, 31),), (date(2024, 12, 31),)])


def test_every_short_line_is_parsed_or_marked_malformed(spark):
    lines = [
        "".join(parts) for parts in product(["", ":", "::", "4", " ", "e"], repeat=6)
    ]
    df = frame(spark, schemas.LINES_SCHEMA, [(line,) for line in lines])

    def to_business(fields):
        return tuple(fields[:3]) if len(fields) >= 3 else None

    def to_review(fields):
        is_number = len(fields) >= 4 and re.fullmatch(" *4+(e4+)? *", fields[3])
        is_finite = is_number and math.isfinite(float(fields[3]))
        return (*fields[:3], float(fields[3])) if is_finite else None

    for parse, reference_parse in (
        (parse_businesses, to_business),
        (parse_reviews, to_review),
    ):
        rows = [(line, reference_parse(line.split("::"))) for line in lines]
        assert_rows_equal(parse(df).valid, [row for _, row in rows if row])
        assert_rows_equal(
            parse(df).malformed, [(line,) for line, row in rows if not row]
        )
