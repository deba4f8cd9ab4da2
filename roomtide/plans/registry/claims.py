"""Parse and validate sensor id claims in location files. Each line is ``sensor x y``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import FIRST_SENSOR_ID, LAST_SENSOR_ID
from roomtide.functions.labels import first_matching_label
from roomtide.functions.text import parse_integer, parse_number, trim_whitespace
from roomtide.operators.parsing import (
    filter_accepted,
    with_columns_no_pushdown,
    filter_rejected,
    token_at,
    with_tokens,
)
from roomtide.operators.readings import with_sensor_id
from roomtide.sources.tables import Tables

LOCATION_TOKENS = 3


def parse_locations(lines: DataFrame) -> DataFrame:
    """Parse each line into ``sensor_id``, ``x`` and ``y``, with null for invalid values."""
    has_expected_token_count = F.col("token_count") == LOCATION_TOKENS
    claimed_id = F.when(
        has_expected_token_count, parse_integer(token_at(0), max_digits=18)
    )
    return with_columns_no_pushdown(
        with_tokens(lines, trim_whitespace("line")),
        sensor_id=claimed_id,
        x=parse_number(token_at(1)),
        y=parse_number(token_at(2)),
    )


def _is_out_of_range() -> Column:
    return ~F.col("sensor_id").between(FIRST_SENSOR_ID, LAST_SENSOR_ID)


def validate_locations(lines: DataFrame, **priority_checks: Column) -> DataFrame:
    """Parse location lines and add a rejection ``reason``, which is null for valid claims."""
    reason = first_matching_label(
        **priority_checks,
        malformed_line=F.col("sensor_id").isNull(),
        id_out_of_range=_is_out_of_range(),
    )
    return parse_locations(lines).withColumn("reason", reason)


def select_first_claims(validated_lines: DataFrame) -> DataFrame:
    """Return the first valid claim for each sensor, ordered by file name and line number."""
    return (
        filter_accepted(validated_lines)
        .groupBy("sensor_id")
        .agg(F.min(F.struct("file_name", "line_no", "x", "y")).alias("claim"))
        .select("sensor_id", "claim.*")
    )


def get_rejected_lines(
    validated_lines: DataFrame, accepted_claims: DataFrame
) -> DataFrame:
    """Return every line that is not an accepted claim, with its rejection reason."""
    rejected_lines = validated_lines.join(
        accepted_claims, ["file_name", "line_no"], "left_anti"
    )
    return filter_rejected(
        rejected_lines.fillna({"reason": "repeated_id"}), "file_name", "line_no", "line"
    )


def find_invalid_ids(lines: DataFrame) -> DataFrame:
    """Return one row per duplicate or out-of-range sensor id."""
    return (
        parse_locations(lines)
        .filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("is_repeated", F.col("claim_count") > 1)
        .withColumn("out_of_range", _is_out_of_range())
        .filter(F.col("is_repeated") | F.col("out_of_range"))
    )


def invalid_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensor ids in the location files that are duplicated or outside 1 to 100,000."""
    return find_invalid_ids(Tables(spark, data_dir).location_lines)


def find_unclaimed_ids(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Return unclaimed sensor ids with their reading count and latest reading timestamp."""
    claimed_ids = parse_locations(lines).select("sensor_id").distinct()
    all_ids = lines.sparkSession.range(FIRST_SENSOR_ID, LAST_SENSOR_ID + 1).toDF(
        "sensor_id"
    )
    activity = (
        with_sensor_id(readings)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("reading_count"), F.max("ts").alias("last_ts"))
    )
    return (
        all_ids.join(claimed_ids, "sensor_id", "left_anti")
        .join(activity, "sensor_id", "left")
        .fillna({"reading_count": 0})
    )


def unassigned_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor ids that no location file claims, along with any reading activity."""
    tables = Tables(spark, data_dir)
    return find_unclaimed_ids(tables.location_lines, tables.readings)
