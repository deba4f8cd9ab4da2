"""Allowed lateness and watermark delay for event-time jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE, SECOND, to_micros, micros_between
from roomtide.streaming.job import StreamJob

# A reading is on time if its event time is at most this long before or after its arrival time.
MAX_CLOCK_GAP = 10 * MINUTE

# One on-time reading can be MAX_CLOCK_GAP ahead and the next equally far behind. This delay ensures
# the watermark never drops an on-time reading, regardless of batch boundaries.
WATERMARK_DELAY = 2 * MAX_CLOCK_GAP + SECOND


def filter_on_time(
    job: StreamJob, df: DataFrame, arrival_col: str = "arrived_at"
) -> DataFrame:
    """Return a stream's on-time rows and append the others to the job's ``set_aside`` table."""
    is_on_time = F.abs(micros_between("ts", arrival_col)) <= to_micros(MAX_CLOCK_GAP)
    job.append("set_aside", df.filter(~is_on_time))
    return df.filter(is_on_time)
