"""Recent mean temperature at each sensor's position, used as input to the floor jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.periods import filter_trailing_period
from roomtide.operators.readings import filter_temperatures


def compute_recent_means(
    readings: DataFrame, sensors: DataFrame, period: timedelta
) -> DataFrame:
    """Compute ``mean_value`` per registered sensor with temperatures in the trailing period."""
    recent = filter_trailing_period(filter_temperatures(readings), period)
    means = recent.groupBy("sensor_id").agg(F.avg("measurement").alias("mean_value"))
    return means.join(sensors, "sensor_id")
