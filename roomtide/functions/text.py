"""Tokenization and parsing for the sensor text formats.

Each ``parse_`` function returns null for an invalid token, so a malformed line never fails
its batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName, as_column
from roomtide.functions.numbers import finite_or_null

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Java's \d is ASCII only. Possessive quantifiers prevent backtracking on very long tokens.
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{0,6}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def split_tokens(text: ColumnOrName) -> Column:
    """Split the text on single spaces, preserving empty tokens."""
    return F.split(text, " ", -1)


def parse_integer(token: ColumnOrName, max_digits: int) -> Column:
    """Parse an optionally signed integer of up to ``max_digits`` ASCII digits as a long."""
    is_integer = is_full_match(token, rf"[+-]?\d{{1,{max_digits}}}")
    return F.when(is_integer, as_column(token).try_cast("long"))


def parse_number(token: ColumnOrName) -> Column:
    """Parse a finite decimal with an optional sign and exponent as a double.

    Tokens such as ``nan``, ``1e999`` and ``20.5f`` are invalid.
    """
    number = as_column(token).try_cast("double")
    return F.when(is_full_match(token, _NUMBER_PATTERN), finite_or_null(number))


def parse_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Parse a valid, zero-padded ``YYYY-MM-DD`` and ``HH:MM:SS.ffffff`` as a UTC timestamp.

    The decimal point is required but fractional digits are optional: gateways strip trailing
    zeros, so whole-second times end with just the decimal point.
    """
    days = F.unix_date(as_column(date).try_cast("date")).cast("long")
    hour, minute, second = (
        F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    micros = F.rpad(F.substring(time, 10, 6), 6, "0").try_cast("int")
    seconds = ((days * 24 + hour) * 60 + minute) * 60 + second
    is_valid_format = is_full_match(date, _DATE_PATTERN) & is_full_match(
        time, _TIME_PATTERN
    )
    return F.when(is_valid_format, F.timestamp_micros(seconds * 1_000_000 + micros))
