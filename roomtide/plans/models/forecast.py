"""Day-ahead forecasts of each space's hourly temperature.

A forecast is the space's recent level plus an hour-of-day seasonal component (``swing``). For
hours with few observations, the seasonal component is shrunk toward the citywide average.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY, hour_of_day, to_micros, micros_between
from roomtide.operators.joins import lookup_join
from roomtide.operators.periods import in_last_day, get_latest_time
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_plausible_temperatures
from roomtide.operators.summaries import hourly_means
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, overwrite_table

MIN_TRAINING_HOURS = 24

# Weight of the citywide seasonal prior, as an equivalent number of the space's own observations.
CITY_WEIGHT = 0.5

# Half-life of an observation's weight in the level, measured back from the space's latest hour.
LEVEL_HALF_LIFE = 3 * DAY


def fit_daily_cycles(hourly_df: DataFrame) -> DataFrame:
    """Fit each space's ``baseline``, ``level`` and ``swing`` per ``hour_of_day`` from hourly means.

    The input has one row per space and calendar hour, so window partitions stay small.
    """
    space_window = Window.partitionBy("space_id")
    age = micros_between(
        "hour_start", F.max("hour_start").over(space_window)
    ) / to_micros(LEVEL_HALF_LIFE)
    space_stats = materialize(
        hourly_df.withColumns(
            {
                "baseline": F.avg("mean_value").over(space_window),
                "recency": F.pow(0.5, age),
            }
        )
        .groupBy("space_id", "baseline", hour_of_day("hour_start").alias("hour_of_day"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(F.col("mean_value") - F.col("baseline")).alias("swing_sum"),
            F.sum("recency").alias("recency"),
            F.sum(F.col("recency") * F.col("mean_value")).alias("recent_sum"),
        )
    )
    city_seasonality = space_stats.groupBy("hour_of_day").agg(
        (F.sum("swing_sum") / F.sum("hours")).alias("city_swing")
    )
    smoothed_sum = F.col("swing_sum") + F.col("city_swing") * CITY_WEIGHT
    seasonality = smoothed_sum / (F.col("hours") + CITY_WEIGHT)
    deseasonalized = F.col("recent_sum") - F.col("recency") * F.col("swing")
    return (
        space_stats.groupBy("space_id", "baseline")
        .agg(F.sum("hours").alias("training_hours"))
        .filter(F.col("training_hours") >= MIN_TRAINING_HOURS)
        .withColumn("hour_of_day", F.explode(F.lit(list(range(24)))))
        .join(space_stats.drop("baseline"), ["space_id", "hour_of_day"], "left")
        .join(city_seasonality, "hour_of_day", "left")
        .fillna(0)
        .withColumn("swing", seasonality)
        .withColumn(
            "level",
            F.sum(deseasonalized).over(space_window)
            / F.sum("recency").over(space_window),
        )
        .select("space_id", "hour_of_day", "baseline", "level", "swing")
    )


def forecast_hours(hourly_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``forecast`` columns to rows keyed by ``space_id`` and ``hour_start``."""
    keyed_df = hourly_df.withColumn("hour_of_day", hour_of_day("hour_start"))
    joined_df = lookup_join(keyed_df, model, ["space_id", "hour_of_day"])
    return joined_df.select(
        *hourly_df.columns,
        "baseline",
        (F.col("level") + F.col("swing")).alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error (MAE) of the forecast and of the baseline."""
    return forecasts.agg(
        F.count("*").alias("hour_count"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def forecast_space_temperature(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Forecast each space's hourly temperature a day ahead, holding out the last 24 hours.

    The baseline is the unweighted mean of the training hours. Overwrites the ``forecast_model``
    table with the model and ``forecast_errors`` with the forecast and baseline errors.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    space_readings = with_space(
        filter_plausible_temperatures(tables.readings), tables.sensors
    )
    hourly_df = materialize(hourly_means(space_readings, "space_id"))
    is_test = in_last_day(get_latest_time(tables.readings))

    model = overwrite_table(
        fit_daily_cycles(hourly_df.filter(~is_test)), out_dir, "forecast_model"
    )
    actuals = hourly_df.filter(is_test).withColumnRenamed("mean_value", "actual")
    forecasts = forecast_hours(actuals, model)
    overwrite_table(forecast_errors(forecasts), out_dir, "forecast_errors")
    return forecasts
