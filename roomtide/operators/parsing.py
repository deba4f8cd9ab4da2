"""Parse text lines into typed columns, for batch and streaming DataFrames.

A record has the format ``date time key measurement voltage``. Logs and message payloads contain
plain records, while landed files prefix each record with the sensor type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.domain import TEMPERATURE
from roomtide.functions import ColumnOrName
from roomtide.functions.labels import first_matching_label
from roomtide.functions.text import (
    parse_integer,
    parse_number,
    parse_time,
    split_tokens,
)
from roomtide.operators.readings import filter_temperatures

RECORD_TOKENS = 5
LANDED_TOKENS = 6
READING_COLUMNS = ["sensor_type", "ts", "sensor_key", "measurement", "voltage"]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that later filters do not recompute them.

    Predicate pushdown copies projected expressions into the filter, which would split and parse a
    line again for every check. The optimizer does not inline expressions from a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_tokens(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add ``tokens`` and ``token_count``."""
    return with_columns_no_pushdown(df, tokens=split_tokens(text)).withColumn(
        "token_count", F.size("tokens")
    )


def token_at(index: int) -> Column:
    """Return the element of ``tokens`` at a zero-based index, or null if out of range."""
    return F.get("tokens", index)


def _record_fields(offset: int) -> dict[str, Column]:
    return {
        "ts": parse_time(token_at(offset), token_at(offset + 1)),
        "sensor_key": token_at(offset + 2),
        "measurement": parse_number(token_at(offset + 3)),
        "voltage": parse_number(token_at(offset + 4)),
    }


def record_error_conditions() -> dict[str, Column]:
    """Return the validation error conditions for a parsed record, in evaluation order."""
    return {
        "bad_time": F.col("ts").isNull(),
        "bad_measurement": F.col("measurement").isNull(),
        "bad_voltage": F.col("voltage").isNull(),
    }


def parse_records(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse the record at the start of ``text`` into columns. Invalid fields are null."""
    return with_columns_no_pushdown(with_tokens(df, text), **_record_fields(0))


def parse_valid_records(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse the record at the start of ``text`` and drop rows where it is invalid."""
    return parse_records(df, text).dropna(subset=["ts", "measurement", "voltage"])


def parse_message_records(messages: DataFrame) -> DataFrame:
    """Parse messages, keeping those whose payload is UTF-8 and starts with a valid record."""
    return parse_valid_records(
        messages, F.try_validate_utf8(F.col("payload").cast("string"))
    )


def parse_landed(lines: DataFrame) -> DataFrame:
    """Parse the sensor type and record fields of each landed ``line``. Invalid fields are null."""
    sensor_type = parse_integer(token_at(0), max_digits=9).cast("int")
    return with_columns_no_pushdown(
        with_tokens(lines, "line"), sensor_type=sensor_type, **_record_fields(1)
    )


def landed_rejection_reason(strict: bool) -> Column:
    """Return the rejection reason for a parsed landed line, or null if it is valid.

    Strict mode requires exactly six tokens. Lenient mode ignores any after the sixth.
    """
    token_count = F.col("token_count")
    return first_matching_label(
        token_count=(
            token_count != LANDED_TOKENS if strict else token_count < LANDED_TOKENS
        ),
        bad_type=F.col("sensor_type").isNull(),
        **record_error_conditions(),
    )


def validate_landed(lines: DataFrame, strict: bool) -> DataFrame:
    """Parse landed lines and add a rejection ``reason``, which is null for valid lines."""
    return parse_landed(lines).withColumn("reason", landed_rejection_reason(strict))


def prefilter_temperature_lines(lines: DataFrame) -> DataFrame:
    """Filter landed lines by substring to avoid parsing those that cannot be temperatures."""
    return lines.filter(F.col("line").contains(f"-{TEMPERATURE} "))


def parse_landed_temperatures(lines: DataFrame, strict: bool) -> DataFrame:
    """Parse the valid temperature readings from landed lines."""
    return filter_temperatures(
        filter_accepted(validate_landed(prefilter_temperature_lines(lines), strict))
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that have no rejection ``reason``."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the rejected rows for quarantine, with the given columns and the ``reason``."""
    return validated.filter(F.col("reason").isNotNull()).select(*columns, "reason")
