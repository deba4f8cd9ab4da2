"""Exact percentiles for groups of any size, without a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.numbers import floor_div
from roomtide.operators.joins import lookup_join
from roomtide.operators.sequences import (
    sequence_by_keys,
    with_preceding_aggregates,
    total,
)
from roomtide.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    resolution: int = 64,
) -> DataFrame:
    """Return one row per group with its ``value_count`` and the named percentiles (1 to 100).

    Uses the nearest-rank method: percentile P is the value at rank ceil(P * n / 100) in ascending
    order. Keys must not be null and values must be finite.

    The first pass builds a histogram per group to find the bucket containing each target rank.
    The second pass counts and sorts only the distinct values in those buckets. Both passes use
    map-side aggregation, so raw readings are not shuffled.

    A bucket's relative width is about 1 / ``resolution``. This affects only performance: use a
    higher resolution when a group's values are tightly clustered.
    """
    bucket = (F.signum(value_col) * F.log1p(F.abs(value_col)) * resolution).cast("int")
    bucketed = df.select(*keys, value_col, bucket.alias("_bucket"))
    bucket_keys = [*keys, "_bucket"]
    rank_conditions = {
        name: floor_div(F.col("value_count") * percentile + 99, 100).between(
            F.col("_before") + 1, F.col("_before") + F.col("count")
        )
        for name, percentile in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    target_buckets = materialize(
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_bucket")) - F.col("count"),
        )
        .withColumn("value_count", F.sum("count").over(group_window))
        .filter(F.array_contains(F.array(*rank_conditions.values()), True))
        .drop("count")
    )

    candidates = (
        lookup_join(bucketed, target_buckets, bucket_keys)
        .groupBy(*bucket_keys, value_col, "_before", "value_count")
        .count()
    )
    ranked = with_preceding_aggregates(
        sequence_by_keys(candidates, bucket_keys, [value_col]),
        bucket_keys,
        _in_bucket=total("count"),
    ).withColumn("_before", F.col("_before") + F.col("_in_bucket"))
    return ranked.groupBy(*keys, "value_count").agg(
        *(
            F.max(F.when(has_rank, F.col(value_col))).alias(name)
            for name, has_rank in rank_conditions.items()
        )
    )
