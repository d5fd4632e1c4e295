"""Strict parsers for the ids, numbers, dates and URLs of crawled pages. Malformed values parse to null."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    regexp_extract,
    split,
    translate,
    when,
)

# Accepted formats. A cast alone would also accept padding, fractions, NaN and Infinity.
INTEGER = r"\A[+-]?[0-9]+\z"
UNSIGNED_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

DATE_PARTS = ("year", "month", "day")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Values that overflow `data_type` become null."""
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite, unsigned decimal number with an optional exponent."""
    number = text.try_cast("double")
    return when(text.rlike(UNSIGNED_NUMBER_PATTERN) & (number < float("inf")), number)


def parse_date_parts(text: Column | str) -> dict[str, Column]:
    """Parse each part of a `year-month-day` string independently, without calendar validation."""
    parts = split(text, "-")
    return {
        name: parse_integer(get(parts, index), "int")
        for index, name in enumerate(DATE_PARTS)
    }


def parse_date(text: Column | str) -> Column:
    """Parse a `year-month-day` string, returning null unless it is a valid date in the years 1 to 9999."""
    year, month, day = parse_date_parts(text).values()
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return when(
        in_range, format_string("%04d-%02d-%02d", year, month, day).try_cast("date")
    )


def site(url: Column | str) -> Column:
    """Extract a URL's host, lowercasing ASCII letters only. The scheme is optional; null gives an empty string."""
    host = regexp_extract(null_to_empty(url), r"(?s)\A(?:.*?://)?([^/:?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))
