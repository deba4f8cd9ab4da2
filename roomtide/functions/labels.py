"""Column expressions that map values to display labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.domain import DAYTIME, DAYTIME_THRESHOLD, NIGHTTIME, TYPE_NAMES
from roomtide.functions import ColumnOrName, as_column
from roomtide.functions.numbers import TOLERANCE


def type_name(sensor_type: ColumnOrName) -> Column:
    """Return the display name of a sensor type, or null if the type is unknown."""
    return F.get(F.lit(list(TYPE_NAMES)), sensor_type)


def day_or_night(
    mean: ColumnOrName, threshold: float | Column = DAYTIME_THRESHOLD
) -> Column:
    """Classify a mean temperature as daytime or nighttime, preserving nulls.

    The label is nighttime if the mean is more than ``TOLERANCE`` below the threshold.
    """
    is_night = threshold - as_column(mean) > TOLERANCE
    return F.when(is_night, NIGHTTIME).when(~is_night, DAYTIME)


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining = conditions.items()
    label = F.when(condition, name)
    for name, condition in remaining:
        label = label.when(condition, name)
    return label


def all_matching_labels(**conditions: Column) -> Column:
    """Return the names of all true conditions as an array."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*labels))
