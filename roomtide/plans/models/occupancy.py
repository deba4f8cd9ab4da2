"""Predict whether a space is occupied without using a movement sensor."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import DAYTIME_THRESHOLD, HUMIDITY, LIGHT, MOVEMENT, TEMPERATURE
from roomtide.functions.clock import hour_of_day, is_weekend
from roomtide.operators.periods import in_last_day, get_latest_time
from roomtide.operators.places import with_space
from roomtide.operators.readings import is_plausible, filter_valid_readings
from roomtide.operators.summaries import hour_start
from roomtide.plans.models.logistic import LogisticModel, evaluate_classifier
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, overwrite_table

# Imputed humidity, in percent, for hours without a plausible reading.
TYPICAL_HUMIDITY = 50.0


def _features() -> dict[str, Column]:
    hour_angle = hour_of_day("hour_start") * (math.tau / 24)
    return {
        "brightness": F.col("brightness"),
        "temperature": F.coalesce("temperature", F.lit(DAYTIME_THRESHOLD)),
        "humidity": F.coalesce("humidity", F.lit(TYPICAL_HUMIDITY)),
        "time_sine": F.sin(hour_angle),
        "time_cosine": F.cos(hour_angle),
        "weekend": is_weekend("hour_start").cast("double"),
    }


def build_occupancy_features(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build features for each space and hour with light readings. No feature uses movement.

    The ``occupied`` label indicates whether movement was detected. It is null for hours without
    movement readings, which are the hours a trained model is intended to score.
    """
    value = F.col("measurement")

    def is_type(sensor_type: int) -> Column:
        return F.col("sensor_type") == sensor_type

    def plausible_mean(sensor_type: int) -> Column:
        return F.avg(F.when(is_type(sensor_type) & is_plausible(sensor_type), value))

    return (
        with_space(filter_valid_readings(readings), sensors)
        .groupBy("space_id", hour_start())
        .agg(
            F.avg(F.when(is_type(LIGHT), F.log1p(F.greatest(value, F.lit(0))))).alias(
                "brightness"
            ),
            plausible_mean(TEMPERATURE).alias("temperature"),
            plausible_mean(HUMIDITY).alias("humidity"),
            F.max(F.when(is_type(MOVEMENT), value > 0)).alias("occupied"),
        )
        .filter(F.col("brightness").isNotNull())
        .withColumns(_features())
    )


def predict_occupancy(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict occupancy from light, temperature, humidity and time, holding out the last 24 hours.

    Overwrites the ``occupancy_model`` table with the model and ``occupancy_quality`` with its
    holdout metrics.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    examples = materialize(
        build_occupancy_features(tables.readings, tables.sensors).dropna(
            subset="occupied"
        )
    )
    is_test = in_last_day(get_latest_time(tables.readings))

    model = LogisticModel.fit(examples.filter(~is_test), list(_features()), "occupied")
    overwrite_table(model.to_table(spark), out_dir, "occupancy_model")
    predictions = examples.filter(is_test).select(
        "space_id", "hour_start", "occupied", model.probability().alias("probability")
    )
    overwrite_table(
        evaluate_classifier(predictions, "occupied"), out_dir, "occupancy_quality"
    )
    return predictions
