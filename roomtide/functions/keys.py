"""Parse ``<sensor id>-<type>`` sensor keys, such as ``7-0``. Malformed keys have no id or type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName, as_column
from roomtide.functions.text import is_full_match

_KEY_PATTERN = r"\d{1,18}+-\d"


def is_well_formed(key: ColumnOrName) -> Column:
    """Check whether the key matches the ``<sensor id>-<type>`` format."""
    return is_full_match(key, _KEY_PATTERN)


def has_type_suffix(key: ColumnOrName, sensor_type: int) -> Column:
    """Check a well-formed key's type suffix. Unlike a regex, this supports predicate pushdown."""
    return as_column(key).endswith(f"-{sensor_type}")


def extract_sensor_id_unchecked(key: ColumnOrName) -> Column:
    """Extract the sensor id from a key known to be well formed, ignoring leading zeros."""
    return F.substring_index(key, "-", 1).try_cast("long")


def parse_sensor_id(key: ColumnOrName) -> Column:
    """Return the sensor id, or null if the key is malformed."""
    return F.when(is_well_formed(key), extract_sensor_id_unchecked(key))


def parse_sensor_type(key: ColumnOrName) -> Column:
    """Return the sensor type, or null if the key is malformed."""
    return F.when(is_well_formed(key), F.substring(key, -1, 1).try_cast("int"))
