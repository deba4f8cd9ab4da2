"""Grouped pandas processing for large numbers of inherently small groups."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from roomtide.session import task_count


def apply_to_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a pandas function to each group.

    The partition count is set explicitly because Spark would otherwise coalesce partitions by
    size, and this work costs far more per byte than a shuffle read.
    """
    num_partitions = task_count(df.sparkSession)
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInPandas(func, schema)
    )
