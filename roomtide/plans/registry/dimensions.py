"""Build the sensor and space dimension tables from location files and export them as text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import POSTCODES, PRIVACY_CLASSES
from roomtide.functions.numbers import finite_or_null
from roomtide.operators.joins import lookup_join
from roomtide.operators.sequences import with_row_number
from roomtide.plans.registry.claims import (
    validate_locations,
    get_rejected_lines,
    select_first_claims,
)
from roomtide.sources import schemas
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, conform_to_schema, overwrite_table
from roomtide.sources.text_files import read_listing, write_listing

LISTING_NAME = "sensor_locations"


def _seeded_choice(
    attribute: str, choices: Sequence[int] | Sequence[str], seed: int
) -> Column:
    """Pick uniformly from ``choices`` by hashing the seed, attribute name and file name.

    This keeps a space's value stable when other files are added or removed.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}/{attribute}/"), "file_name"))
    hash_value = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
    return F.get(F.lit(list(choices)), (hash_value % len(choices)).cast("int")).alias(
        attribute
    )


def build_spaces(lines: DataFrame, seed: int) -> DataFrame:
    """Build one space per file, numbered from 1 in name order, with pseudorandom attributes."""
    return with_row_number(
        lines.select("file_name").distinct(), [], ["file_name"], "position"
    ).select(
        (F.col("position") + 1).alias("space_id"),
        "file_name",
        _seeded_choice("municipality", POSTCODES, seed),
        _seeded_choice("privacy", PRIVACY_CLASSES, seed),
    )


def build_sensor_locations(sensors: DataFrame, spaces: DataFrame) -> DataFrame:
    """Join each sensor to every listing of its space. Non-finite coordinates become null."""
    joined = lookup_join(
        sensors, conform_to_schema(spaces, schemas.SPACES), ["space_id"]
    )
    return joined.withColumns({"x": finite_or_null("x"), "y": finite_or_null("y")})


def rebuild_registry(lines: DataFrame, spaces: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``sensors``, ``spaces``, ``location_quarantine`` and the listing in ``out_dir``.

    ``spaces`` has one row per location file. If you know the real attributes, pass your own
    DataFrame with the schema that ``build_spaces`` returns.
    """
    spaces = overwrite_table(spaces, out_dir, "spaces")
    validated_lines = validate_locations(lines)
    assignments = lookup_join(
        select_first_claims(validated_lines),
        spaces.select("file_name", "space_id"),
        ["file_name"],
    )
    sensors = overwrite_table(assignments, out_dir, "sensors")
    overwrite_table(
        get_rejected_lines(validated_lines, sensors), out_dir, "location_quarantine"
    )

    locations = build_sensor_locations(sensors, spaces)
    write_listing(locations, f"{out_dir}/{LISTING_NAME}")
    return locations.select(
        "sensor_id", "space_id", "file_name", "x", "y", "municipality", "privacy"
    )


def build_dimensions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Build the sensor table, the space table and the location listing from the location files.

    Each file is a space, and a sensor belongs to the first file that claims it. The files contain
    no municipality or privacy class, so both are generated from the seed.
    """
    lines = Tables(spark, data_dir).location_lines
    return rebuild_registry(
        lines, build_spaces(lines, seed), output_folder(spark, out_dir)
    )


def export_sensor_locations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the registry as lines of ``space sensor x y municipality privacy``.

    Returns the rows as read back from the written text.
    """
    tables = Tables(spark, data_dir)
    path = f"{output_folder(spark, out_dir)}/{LISTING_NAME}"
    write_listing(build_sensor_locations(tables.sensors, tables.spaces), path)
    return read_listing(spark, path)
