"""Column expressions for parsing and formatting numbers and for cleaning response bodies."""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    printf,
    regexp_replace,
    sequence,
    transform,
    when,
)

INTEGER = r"\A[+-]?[0-9]++\z"
NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Code points outside category C added in Unicode 14.0 to 15.1. Java 17 recognizes none of them
# and Java 21 only some, so exempting them pins "unassigned" to Unicode 15.1 on both.
ASSIGNED_SINCE_UNICODE_13 = """
    061D 0870-088E 0898-089F 08B5 08C8-08D2 0C3C 0C5D 0CDD 0CF3 0ECE 170D 1715 171F 180F
    1AC1-1ACE 1B4C 1B7D-1B7E 1DFA 20C0 2C2F 2C5F 2E53-2E5D 2FFC-2FFF 31EF 9FFD-9FFF A7C0-A7C1
    A7D0-A7D1 A7D3 A7D5-A7D9 A7F2-A7F4 FBC2 FD40-FD4F FDCF FDFE-FDFF 10570-1057A 1057C-1058A
    1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 10780-10785
    10787-107B0 107B2-107BA 10EFD-10EFF 10F70-10F89 11070-11075 110C2 1123F-11241 116B9
    11740-11746 11AB0-11ABF 11B00-11B09 11F00-11F10 11F12-11F3A 11F3E-11F59 12F90-12FF2 1342F
    13440-13455 16A70-16ABE 16AC0-16AC9 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132
    1B155 1CF00-1CF2D 1CF30-1CF46 1CF50-1CFC3 1D1E9-1D1EA 1D2C0-1D2D3 1DF00-1DF1E 1DF25-1DF2A
    1E030-1E06D 1E08F 1E290-1E2AE 1E4D0-1E4F9 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE
    1F6DC-1F6DF 1F774-1F776 1F77B-1F77F 1F7D9 1F7F0 1F979 1F9CC 1FA75-1FA77 1FA7B-1FA7C
    1FA87-1FA88 1FAA9-1FAAF 1FAB7-1FABD 1FABF 1FAC3-1FAC5 1FACE-1FACF 1FAD7-1FADB 1FAE0-1FAE8
    1FAF0-1FAF8 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
"""
_NEWER = re.sub(r"\s*(\w+)\s*", r"\\x{\1}", ASSIGNED_SINCE_UNICODE_13)

# Characters in the service's responses that an XML parser rejects, in the order they are stripped.
LEADING_DOTS = r"^\.+"
UNPRINTABLE = rf"[\p{{C}}&&[^{_NEWER}]]"

FLOAT_DIGITS = 9


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `data_type`; return null for any other input."""
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional exponent and surrounding spaces; null if invalid."""
    return when(text.rlike(NUMBER), finite_or_null(text.try_cast("double")))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) <= sys.float_info.max, value)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_leading_dots(body: Column) -> Column:
    """Remove leading dots from a response body."""
    return when(body.startswith("."), regexp_replace(body, LEADING_DOTS, "")).otherwise(
        body
    )


def strip_unprintable(body: Column) -> Column:
    """Remove Unicode 15.1 category C characters, including tabs, line breaks and BOMs."""
    return regexp_replace(body, UNPRINTABLE, "")


def clean_payload(body: Column) -> Column:
    """Strip leading dots and unprintable characters from a response body."""
    return strip_unprintable(strip_leading_dots(body))


def shortest_float_text(value: Column) -> Column:
    """Format a 32-bit float as the shortest decimal that round-trips, such as 10.0, 7.3 or 1.0E7.

    A string cast does this, except that before Java 19 it can add a redundant digit in scientific
    notation. Those rare values use the lowest precision that round-trips.
    """

    def format_scientific(precision: Column) -> Column:
        return printf(format_string("%%.%dE", precision), value)

    candidates = transform(sequence(lit(1), lit(FLOAT_DIGITS - 1)), format_scientific)
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("float") == value), 0
    )
    normalized = regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    cast_text = value.cast("string")
    return when(cast_text.contains("E"), normalized).otherwise(cast_text)
