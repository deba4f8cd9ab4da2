"""Map sensors onto the place hierarchy: space, municipality and city.

A space can be listed multiple times, and each listing counts. Duplicate listings are aggregated
into a ``listing_count`` before joining, so they act as a weight instead of causing join fan-out.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.arguments import validate_choices
from roomtide.domain import (
    CITY,
    CITY_ID,
    MUNICIPALITY,
    PLACE_LEVELS,
    PRIVACY_CLASSES,
    SPACE,
)
from roomtide.operators.joins import lookup_join


def with_space(df: DataFrame, sensors: DataFrame, how: str = "inner") -> DataFrame:
    """Add each sensor's ``space_id``. Unmatched sensors are dropped unless ``how`` is "left"."""
    return lookup_join(df, sensors.select("sensor_id", "space_id"), ["sensor_id"], how)


def _count_listings(spaces: DataFrame, *attributes: str) -> DataFrame:
    return spaces.groupBy("space_id", *attributes).agg(
        F.count("*").alias("listing_count")
    )


def with_municipality(df: DataFrame, spaces: DataFrame) -> DataFrame:
    """Join each row to every ``municipality`` that lists its space, dropping unlisted spaces."""
    return lookup_join(df, _count_listings(spaces, "municipality"), ["space_id"])


def with_listing(df: DataFrame, spaces: DataFrame) -> DataFrame:
    """Join each row to every distinct ``municipality`` and ``privacy`` pair listed for its space."""
    return lookup_join(
        df, _count_listings(spaces, "municipality", "privacy"), ["space_id"]
    )


def weight_by_listing_count(summaries: DataFrame) -> DataFrame:
    """Multiply ``reading_count`` and ``value_sum`` by ``listing_count``."""
    additive_cols = ("reading_count", "value_sum")
    return summaries.withColumns(
        {name: F.col(name) * F.col("listing_count") for name in additive_cols}
    )


def filter_by_privacy(
    spaces: DataFrame, classes: Iterable[str] = PRIVACY_CLASSES
) -> DataFrame:
    """Return the listings whose ``privacy`` exactly matches one of the given classes."""
    return spaces.filter(
        F.col("privacy").isin(*validate_choices("privacy", classes, PRIVACY_CLASSES))
    )


def _explode_levels(levels: Iterable[str]) -> Column:
    return F.explode(F.lit(list(validate_choices("levels", levels, PLACE_LEVELS))))


def _place_id() -> Column:
    level = F.col("place_level")
    return (
        F.when(level == SPACE, F.col("space_id"))
        .when(level == MUNICIPALITY, F.col("municipality"))
        .when(level == CITY, CITY_ID)
    )


def explode_listing_levels(df: DataFrame, levels: Iterable[str]) -> DataFrame:
    """Explode rows already joined to a listing by level, adding ``place_level`` and ``place_id``."""
    return df.withColumn("place_level", _explode_levels(levels)).withColumn(
        "place_id", _place_id()
    )


def explode_place_levels(
    df: DataFrame, spaces: DataFrame, levels: Iterable[str]
) -> DataFrame:
    """Explode each row into one per place it rolls up to, adding ``place_level`` and ``place_id``.

    A row rolls up to the city, its space if any, and each municipality that lists that space. All
    levels are computed in a single pass. ``listing_count`` is 1 except for municipalities.
    """
    listings = _count_listings(spaces, "municipality").withColumn(
        "place_level", F.lit(MUNICIPALITY)
    )
    exploded = df.withColumn("place_level", _explode_levels(levels))
    return (
        lookup_join(exploded, listings, ["space_id", "place_level"], "left")
        .fillna({"listing_count": 1})
        .withColumn("place_id", _place_id())
        .filter(F.col("place_id").isNotNull())
    )
