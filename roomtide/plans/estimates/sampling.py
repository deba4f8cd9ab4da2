"""Fixed-size stratified sampling, so charts represent low- and high-volume spaces equally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.functions.numbers import uniform_hash
from roomtide.operators.joins import lookup_join
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

# Oversampling margin: the expected candidate count per stratum is twice the sample size plus this.
SPARE_CANDIDATES = 100


def _take_smallest_hashes(
    readings: DataFrame, strata: list[str], size: int
) -> DataFrame:
    hash_rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy("lot", "reading_id")
    )
    return materialize(
        readings.withColumn("place", hash_rank).filter(F.col("place") <= size)
    )


def stratified_sample(
    readings: DataFrame, strata: list[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` readings uniformly from each stratum, or all of them if it has fewer.

    Selects the readings with the smallest seeded hash of their id (``lot``), so the sample does not
    depend on partitioning or retries. The hash cutoff is estimated from each stratum's count, and
    only candidates under it are shuffled. Falls back to ranking all rows if a stratum has too few.
    """
    counts = materialize(
        readings.groupBy(*strata).agg(F.count("*").alias("stratum_count"))
    )
    target_size = F.least("stratum_count", F.lit(size))
    population = lookup_join(
        readings.select(*strata, "reading_id", "ts", "measurement"), counts, strata
    )
    population = population.withColumn("lot", uniform_hash(seed, "reading_id"))

    is_candidate = F.col("lot") * F.col("stratum_count") <= 2 * size + SPARE_CANDIDATES
    sampled = _take_smallest_hashes(population.filter(is_candidate), strata, size)
    if sampled.count() < counts.agg(F.zeroifnull(F.sum(target_size))).first()[0]:
        sampled = _take_smallest_hashes(population, strata, size)

    row_number = F.row_number().over(
        Window.partitionBy(*strata).orderBy("ts", "reading_id")
    )
    return sampled.select(
        *strata,
        row_number.alias("draw_no"),
        "reading_id",
        "ts",
        "measurement",
        "stratum_count",
        (F.col("stratum_count") / target_size).alias("weight"),
    )


def sample_readings_by_space(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a fixed-size random sample of readings per space and sensor type.

    ``weight`` is the number of readings that each sampled row represents.
    """
    tables = Tables(spark, data_dir)
    readings_with_space = with_space(
        filter_valid_readings(tables.readings), tables.sensors
    )
    return stratified_sample(
        readings_with_space, ["space_id", "sensor_type"], size, seed
    )
