"""Merge a newer set of location files into the sensor registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.labels import first_matching_label
from roomtide.functions.numbers import finite_or_null
from roomtide.plans.registry.claims import (
    validate_locations,
    get_rejected_lines,
    select_first_claims,
)
from roomtide.sources import schemas
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, conform_to_schema, overwrite_table


def _parse_space_id() -> Column:
    """Extract the space id from a ``location_<space id>.txt`` file name, or null if no match."""
    return F.regexp_extract(
        "file_name", r"\Alocation_([0-9]{1,18})\.txt\z", 1
    ).try_cast("long")


def compare_with_registry(
    claims: DataFrame, sensors: DataFrame, surveyed_spaces: DataFrame
) -> DataFrame:
    """Return the merge ``outcome`` and current location of each claimed or registered sensor."""
    registered = sensors.join(
        surveyed_spaces.withColumn("is_surveyed", F.lit(True)), "space_id", "left"
    )
    old_locations = registered.select(
        "sensor_id",
        "is_surveyed",
        F.col("space_id").alias("old_space_id"),
        finite_or_null("x").alias("old_x"),
        finite_or_null("y").alias("old_y"),
    )
    is_claimed = F.col("file_name").isNotNull()
    has_same_coordinates = F.col("x").eqNullSafe(F.col("old_x")) & F.col(
        "y"
    ).eqNullSafe(F.col("old_y"))
    outcome = first_matching_label(
        removed=~is_claimed & F.col("is_surveyed"),
        unsurveyed=~is_claimed,
        added=F.col("old_space_id").isNull(),
        rehoused=_parse_space_id() != F.col("old_space_id"),
        shifted=~has_same_coordinates,
        unchanged=has_same_coordinates,
    )
    return claims.join(old_locations, "sensor_id", "full").select(
        "sensor_id",
        outcome.alias("outcome"),
        F.coalesce(_parse_space_id(), "old_space_id").alias("space_id"),
        F.when(is_claimed, F.col("x")).otherwise(F.col("old_x")).alias("x"),
        F.when(is_claimed, F.col("y")).otherwise(F.col("old_y")).alias("y"),
        "old_space_id",
        "file_name",
        "line_no",
    )


def update_registry(lines: DataFrame, sensors: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``sensor_outcomes``, ``sensor_changes``, ``location_quarantine`` and ``sensors``.

    ``out_dir`` must differ from the source directory, so an interrupted run cannot lose the registry.
    """
    validated_lines = validate_locations(
        lines, unknown_file_name=_parse_space_id().isNull()
    )
    surveyed_spaces = lines.select(_parse_space_id().alias("space_id")).distinct()
    registry_diff = compare_with_registry(
        select_first_claims(validated_lines), sensors, surveyed_spaces
    )

    outcome = F.col("outcome")
    outcomes = overwrite_table(registry_diff, out_dir, "sensor_outcomes")
    overwrite_table(
        outcomes.filter(~outcome.isin("unchanged", "unsurveyed")),
        out_dir,
        "sensor_changes",
    )
    overwrite_table(
        get_rejected_lines(validated_lines, outcomes), out_dir, "location_quarantine"
    )
    overwrite_table(
        conform_to_schema(outcomes.filter(outcome != "removed"), schemas.SENSORS),
        out_dir,
        "sensors",
    )
    return outcomes.drop("file_name", "line_no")


def merge_location_survey(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge new location files into the sensor registry and report the outcome for each sensor.

    A claimed sensor is ``added``, ``rehoused`` (new space), ``shifted`` (new coordinates in the
    same space) or ``unchanged``. An unclaimed sensor is ``removed`` only if its space has a file.
    Otherwise it is retained as ``unsurveyed``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, other_than=data_dir)
    return update_registry(tables.location_lines, tables.sensors, out_dir)
