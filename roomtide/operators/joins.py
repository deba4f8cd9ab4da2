"""Unions, and joins between a large, skewed table and a smaller lookup table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.session import task_count

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_SALT = "_salt"


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union tables or streams by column name, keeping duplicates. Missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for stored tables, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough. Use for joins without skew."""
    return (
        F.broadcast(table) if estimated_bytes(table) <= BROADCAST_LIMIT_BYTES else table
    )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join batch or streaming facts to a stored lookup table, handling skewed join keys.

    A table within the broadcast limit is broadcast to avoid shuffling the facts. A larger one is
    replicated once per salt, so a key with a third of the facts gets a third of the tasks.
    ``how`` must be a join type that drops unmatched rows of the lookup table.
    """
    if estimated_bytes(table) <= BROADCAST_LIMIT_BYTES:
        return facts.join(F.broadcast(table), keys, how)
    num_salts = task_count(facts.sparkSession) // 3 + 2
    salted_facts = facts.withColumn(_SALT, F.spark_partition_id() % num_salts)
    salted_table = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_facts.join(salted_table, [*keys, _SALT], how).drop(_SALT)
