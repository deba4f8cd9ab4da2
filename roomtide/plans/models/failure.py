"""Predict which sensors are likely to fail within the next week.

Each sensor gets a feature snapshot as of now and as of the same time on each earlier day. Features
are point-in-time correct: they use only the self-tests, readings and inactivity known at that time.
The maintenance log provides the failure status and the label (failure within the following week).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY, to_micros, micros_between
from roomtide.functions.numbers import floor_div, is_finite
from roomtide.operators.joins import union_all
from roomtide.operators.periods import get_latest_time
from roomtide.operators.places import with_space
from roomtide.operators.readings import with_sensor_id
from roomtide.operators.sequences import with_row_number
from roomtide.plans.models.logistic import LogisticModel, evaluate_classifier
from roomtide.plans.quality.faults import is_implausible
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, overwrite_table

HORIZON_DAYS = 7
HISTORY_DAYS = 90

FAILURE = "failure"
REPAIR_EVENTS = ("repair", "battery_replacement")

# Voltages above this level carry no additional information about battery health.
HEALTHY_VOLTAGE = 2.6

# Values outside these ranges are error codes, not measurements.
_VOLTS = (0.0, 5.0)
_RETRIES = (0, 100)
_TEST_ERROR = (0.0, 50.0)

# Weights are constrained to be non-negative, so each feature can only increase the risk.
_FEATURE_COLUMNS = [
    "low_voltage",
    "voltage_sag",
    "log_retries",
    "retry_rise",
    "log_test_error",
    "test_error_rise",
    "fault_share",
    "log_silence",
    "gap_share",
]
_REPORT_COLUMNS = [
    "has_failed",
    "as_of",
    "last_heard",
    "voltage",
    "retries",
    "test_error",
    "fault_share",
]


def _null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    return F.when(value.between(*bounds), value)


def aggregate_sensor_days(
    readings: DataFrame, checks: DataFrame, log: DataFrame, now: Column
) -> DataFrame:
    """Aggregate each sensor's activity into 24-hour buckets ending ``days_ago`` days before ``now``.

    History older than ``HISTORY_DAYS`` is collapsed into a single bucket.
    """
    is_faulty = ~is_finite("measurement") | F.coalesce(is_implausible(), F.lit(False))
    reading_events = with_sensor_id(readings).select(
        "sensor_id",
        F.col("ts").alias("heard"),
        _null_if_out_of_range(F.col("voltage"), _VOLTS).alias("rest_voltage"),
        is_faulty.cast("double").alias("fault_share"),
    )
    check_events = checks.select(
        "sensor_id",
        F.col("checked_at").alias("heard"),
        _null_if_out_of_range(F.col("load_voltage"), _VOLTS).alias("load_voltage"),
        _null_if_out_of_range(F.col("retries"), _RETRIES).alias("retries"),
        _null_if_out_of_range(F.abs("test_error"), _TEST_ERROR).alias("test_error"),
    )
    maintenance_events = log.filter(F.col("kind").isin(FAILURE, *REPAIR_EVENTS)).select(
        "sensor_id",
        F.when(F.col("kind") == FAILURE, F.col("happened_at")).alias("failed"),
        F.when(F.col("kind") != FAILURE, F.col("happened_at")).alias("mended"),
    )
    time_cols = ["heard", "failed", "mended"]
    metric_cols = [
        "rest_voltage",
        "load_voltage",
        "retries",
        "test_error",
        "fault_share",
    ]
    age_days = floor_div(micros_between(F.coalesce(*time_cols), now), to_micros(DAY))
    return (
        union_all(reading_events, check_events, maintenance_events)
        .groupBy("sensor_id", F.least(age_days, F.lit(HISTORY_DAYS)).alias("days_ago"))
        .agg(
            *(F.max(c).alias(c) for c in time_cols),
            *(F.avg(c).alias(c) for c in metric_cols),
        )
    )


def build_daily_features(sensor_days: DataFrame, now: Column) -> DataFrame:
    """Build features and the ``fails`` label for each sensor and day since it was first seen.

    Feature windows reset after a repair, because pre-repair values are no longer predictive.
    """
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.greatest(F.max("days_ago"), F.lit(0)))
    )
    day_spine = sensor_days.groupBy("sensor_id").agg(day_offsets.alias("days_ago"))
    sensor_window = Window.partitionBy("sensor_id").orderBy(F.desc("days_ago"))
    repair_window = Window.partitionBy("sensor_id", "last_mended").orderBy(
        F.desc("days_ago")
    )

    def latest_value(name: str) -> Column:
        return F.last(name, ignorenulls=True).over(repair_window)

    def recent_avg(name: str) -> Column:
        two_day_avg = F.avg(name).over(repair_window.rangeBetween(-1, 0))
        return F.coalesce(two_day_avg, latest_value(name), F.lit(0.0))

    def baseline_avg(name: str) -> Column:
        return F.avg(name).over(repair_window.rangeBetween(-14, -4))

    def log_change(name: str) -> Column:
        return F.zeroifnull(F.log1p(recent_avg(name)) - F.log1p(baseline_avg(name)))

    voltage_cols = ["load_voltage", "rest_voltage"]
    voltage = F.coalesce(*map(latest_value, voltage_cols))
    is_repaired = F.coalesce(F.col("last_mended") >= F.col("last_failed"), F.lit(False))
    history = {
        f"last_{name}": F.max(name).over(sensor_window)
        for name in ("heard", "failed", "mended")
    }
    history["as_of"] = F.timestamp_micros(
        F.unix_micros(now) - F.col("days_ago") * to_micros(DAY)
    )
    history["fails"] = (
        F.count("failed").over(sensor_window.rangeBetween(1, HORIZON_DAYS)) > 0
    )
    features = {
        "has_failed": F.col("last_failed").isNotNull() & ~is_repaired,
        "voltage": voltage,
        "low_voltage": F.greatest(HEALTHY_VOLTAGE - voltage, F.lit(0.0)),
        "voltage_sag": F.coalesce(
            *(baseline_avg(c) - latest_value(c) for c in voltage_cols), F.lit(0.0)
        ),
        "log_retries": F.log1p(recent_avg("retries")),
        "retry_rise": log_change("retries"),
        "log_test_error": F.log1p(recent_avg("test_error")),
        "test_error_rise": log_change("test_error"),
        "log_silence": F.log1p(
            F.zeroifnull(micros_between("last_heard", "as_of")) / to_micros(DAY)
        ),
        "gap_share": F.avg(F.isnull("heard").cast("int")).over(
            repair_window.rangeBetween(-6, 0)
        ),
        **{name: recent_avg(name) for name in ("retries", "test_error", "fault_share")},
    }
    snapshots = day_spine.join(
        sensor_days, ["sensor_id", "days_ago"], "left"
    ).withColumns(history)
    return snapshots.withColumns(features).select(
        "sensor_id", "days_ago", *history, *features
    )


def evaluate_on_holdout(operational: DataFrame) -> DataFrame:
    """Backtest a model trained as of a week ago on the last week, against a voltage-only baseline."""
    train_df = operational.filter(F.col("days_ago") >= 2 * HORIZON_DAYS)
    model = LogisticModel.fit(train_df, _FEATURE_COLUMNS, "fails", rising_only=True)
    holdout_df = operational.filter(F.col("days_ago") == HORIZON_DAYS)

    def evaluate_ranking(ranking: str, score: Column) -> DataFrame:
        metrics = evaluate_classifier(
            holdout_df.withColumn("probability", score), "fails"
        )
        return metrics.select(F.lit(ranking).alias("ranking"), "*")

    baseline = evaluate_ranking(
        "voltage", -F.coalesce("voltage", F.lit(_VOLTS[1]))
    ).drop("brier_score")
    return union_all(evaluate_ranking("model", model.probability()), baseline)


def predict_sensor_failure(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rank operational sensors by their risk of failing within the next week.

    The model is trained on the voltage, retries, anomalous values and reporting gaps that preceded
    logged failures. Ties are broken by voltage, the only signal until a failure has been logged.
    Failed sensors are included with a null risk and rank. Overwrites the ``failure_model`` table
    with the model and ``failure_model_test`` with its holdout metrics for the last week.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    readings = tables.readings
    checks = tables.health_checks
    log = tables.maintenance_log
    now = F.greatest(
        get_latest_time(readings),
        get_latest_time(checks, "checked_at"),
        get_latest_time(log, "happened_at"),
    )
    snapshots = materialize(
        build_daily_features(
            materialize(aggregate_sensor_days(readings, checks, log, now)), now
        )
    )

    # Failures were not recorded before the maintenance log began, so earlier labels are unreliable.
    is_covered_by_log = F.col("as_of") >= log.agg(F.min("happened_at")).scalar()
    operational = materialize(
        snapshots.filter(is_covered_by_log & ~F.col("has_failed"))
    )
    overwrite_table(evaluate_on_holdout(operational), out_dir, "failure_model_test")
    train_df = operational.filter(F.col("days_ago") >= HORIZON_DAYS)
    model = LogisticModel.fit(train_df, _FEATURE_COLUMNS, "fails", rising_only=True)
    overwrite_table(model.to_table(spark), out_dir, "failure_model")

    risk = F.when(~F.col("has_failed"), model.probability()).alias("failure_risk")
    predictions = snapshots.filter(F.col("days_ago") == 0).select(
        "sensor_id", risk, *_REPORT_COLUMNS
    )
    risk_order = [F.desc("failure_risk"), F.asc_nulls_last("voltage"), "sensor_id"]
    ranked = with_row_number(predictions, [], risk_order, "position")
    rank = F.when(~F.col("has_failed"), F.col("position") + 1).alias("risk_rank")
    return with_space(ranked, tables.sensors, "left").select(
        rank, "space_id", *predictions.columns
    )
