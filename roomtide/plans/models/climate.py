"""Model the relationship between temperature and humidity in each space."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import HUMIDITY, PLAUSIBLE_RANGE, TEMPERATURE
from roomtide.functions.keys import has_type_suffix
from roomtide.functions.numbers import clamp
from roomtide.operators.joins import lookup_join
from roomtide.operators.periods import in_last_day, get_latest_time
from roomtide.operators.places import with_space
from roomtide.operators.readings import is_plausible, filter_by_key_type
from roomtide.operators.summaries import hour_start
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, overwrite_table

MIN_TRAINING_POINTS = 24
MIN_TEMPERATURE_SPAN = 1e-6

# Added to both variances to keep the covariance matrix invertible for spaces with constant values.
VARIANCE_FLOOR = 0.01

# A bivariate normal exceeds this squared Mahalanobis distance with probability 0.001.
ANOMALY_SCORE = 13.8


def compute_hourly_climate(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Average plausible ``temperature`` and ``humidity`` values per known sensor and clock hour."""

    def plausible_value(sensor_type: int) -> Column:
        is_of_type = has_type_suffix("sensor_key", sensor_type)
        return F.when(is_of_type & is_plausible(sensor_type), F.col("measurement"))

    temperature = plausible_value(TEMPERATURE)
    humidity = plausible_value(HUMIDITY)
    hourly_climate = (
        filter_by_key_type(readings, TEMPERATURE, HUMIDITY)
        .groupBy("sensor_id", hour_start())
        .agg(F.avg(temperature).alias("temperature"), F.avg(humidity).alias("humidity"))
    )
    return with_space(hourly_climate, sensors)


def _drop_incomplete_hours(hourly_climate: DataFrame) -> DataFrame:
    return hourly_climate.dropna(subset=["temperature", "humidity"])


def fit_humidity_regressions(hourly_climate: DataFrame) -> DataFrame:
    """Fit a linear regression of humidity on temperature for each space with sufficient data."""
    return (
        _drop_incomplete_hours(hourly_climate)
        .groupBy("space_id")
        .agg(
            F.count("*").alias("training_count"),
            F.regr_slope("humidity", "temperature").alias("slope"),
            F.regr_intercept("humidity", "temperature").alias("intercept"),
            (F.max("temperature") - F.min("temperature")).alias("temperature_span"),
        )
        .filter(F.col("training_count") >= MIN_TRAINING_POINTS)
        .filter(F.col("temperature_span") > MIN_TEMPERATURE_SPAN)
    )


def estimate_humidity(hourly_climate: DataFrame, regressions: DataFrame) -> DataFrame:
    """Predict humidity for the sensor-hours that have a temperature but no humidity."""
    missing_humidity = hourly_climate.filter(
        F.col("temperature").isNotNull() & F.col("humidity").isNull()
    )
    prediction = F.col("intercept") + F.col("slope") * F.col("temperature")
    estimate = clamp(prediction, *PLAUSIBLE_RANGE[HUMIDITY]).alias("estimated_humidity")
    return lookup_join(missing_humidity, regressions, ["space_id"]).select(
        "sensor_id", "hour_start", "space_id", "temperature", "training_count", estimate
    )


def humidity_from_temperature(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Impute missing humidity from temperature using a linear regression per space.

    Overwrites the ``humidity_lines`` table with each space's slope and intercept.
    """
    tables = Tables(spark, data_dir)
    hourly_climate = materialize(
        compute_hourly_climate(tables.readings, tables.sensors)
    )
    regressions = overwrite_table(
        fit_humidity_regressions(hourly_climate),
        output_folder(spark, out_dir),
        "humidity_lines",
    )
    return estimate_humidity(hourly_climate, regressions)


def fit_climate_baselines(hourly_climate: DataFrame) -> DataFrame:
    """Compute the mean and covariance of temperature and humidity for spaces with enough points."""
    return (
        _drop_incomplete_hours(hourly_climate)
        .groupBy("space_id")
        .agg(
            F.count("*").alias("training_count"),
            F.avg("temperature").alias("usual_temperature"),
            F.avg("humidity").alias("usual_humidity"),
            (F.var_pop("temperature") + VARIANCE_FLOOR).alias("temperature_variance"),
            (F.var_pop("humidity") + VARIANCE_FLOOR).alias("humidity_variance"),
            F.covar_pop("temperature", "humidity").alias("covariance"),
        )
        .filter(F.col("training_count") >= MIN_TRAINING_POINTS)
    )


def score_climates(hourly_climate: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each complete sensor-hour by squared Mahalanobis distance from its space's baseline."""
    temperature_delta = F.col("temperature") - F.col("usual_temperature")
    humidity_delta = F.col("humidity") - F.col("usual_humidity")
    slope = F.col("covariance") / F.col("temperature_variance")
    residual_variance = F.col("humidity_variance") - slope * F.col("covariance")
    score = (
        temperature_delta**2 / F.col("temperature_variance")
        + (humidity_delta - slope * temperature_delta) ** 2 / residual_variance
    )
    return (
        lookup_join(_drop_incomplete_hours(hourly_climate), baselines, ["space_id"])
        .withColumn("score", score)
        .select(
            "sensor_id", "hour_start", "space_id", "temperature", "humidity", "score"
        )
        .withColumn("is_anomaly", F.col("score") > ANOMALY_SCORE)
    )


def climate_anomaly_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute joint temperature and humidity anomaly scores per sensor for the last 24 hours.

    Baselines are fitted per space on earlier hours and overwrite the ``normal_climates`` table.
    """
    tables = Tables(spark, data_dir)
    hourly_climate = materialize(
        compute_hourly_climate(tables.readings, tables.sensors)
    )
    is_recent = in_last_day(get_latest_time(tables.readings))
    baselines = fit_climate_baselines(hourly_climate.filter(~is_recent))
    baselines = overwrite_table(
        baselines, output_folder(spark, out_dir), "normal_climates"
    )
    return score_climates(hourly_climate.filter(is_recent), baselines)
