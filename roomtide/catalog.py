"""Catalog of all jobs that run on a directory of stored tables, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roomtide.plans.estimates.sampling import sample_readings_by_space
from roomtide.plans.estimates.sketches import (
    approx_frequent_measurements,
    approx_period_percentiles,
    approx_reporting_sensors,
)
from roomtide.plans.floors.correlation import neighbour_correlation
from roomtide.plans.floors.filling import fill_silent_sensors
from roomtide.plans.floors.heatmap import floor_heatmap
from roomtide.plans.floors.zones import thermal_zones
from roomtide.plans.frequency.episodes import frequent_value_episodes
from roomtide.plans.frequency.municipalities import frequent_values_by_municipality
from roomtide.plans.frequency.snapshots import (
    frequent_bursts_event_time,
    frequent_values_event_time,
    latest_frequent_values,
    sliding_window_totals,
)
from roomtide.plans.ingestion.chain import raw_log_to_statistics
from roomtide.plans.ingestion.log import prepare_log
from roomtide.plans.ingestion.resending import replay_readings_to_topics
from roomtide.plans.ingestion.topics import publish_log_to_topics
from roomtide.plans.maintenance.backfill import backfill_log_merge
from roomtide.plans.maintenance.compaction import compact_readings
from roomtide.plans.maintenance.retention import expire_old_readings
from roomtide.plans.maintenance.rollup import daily_rollup_upsert
from roomtide.plans.models.battery import battery_life_trend
from roomtide.plans.models.calibration import calibrate_sensor_offsets
from roomtide.plans.models.climate import (
    climate_anomaly_scores,
    humidity_from_temperature,
)
from roomtide.plans.models.failure import predict_sensor_failure
from roomtide.plans.models.forecast import forecast_space_temperature
from roomtide.plans.models.occupancy import predict_occupancy
from roomtide.plans.models.profiles import cluster_daily_profiles
from roomtide.plans.models.regimes import detect_regime_changes
from roomtide.plans.models.thresholds import (
    learn_day_night_threshold,
    learned_slot_labels,
)
from roomtide.plans.quality.backlog import ingestion_backlog
from roomtide.plans.quality.faults import (
    faults_by_voltage,
    peer_outliers,
    stuck_sensor_runs,
)
from roomtide.plans.quality.fleet import fleet_coverage, sensor_key_audit
from roomtide.plans.quality.lines import landed_file_audit, rejected_lines
from roomtide.plans.quality.timing import arrival_delay_report, reporting_gaps
from roomtide.plans.registry.claims import invalid_sensor_ids, unassigned_sensor_ids
from roomtide.plans.registry.dimensions import build_dimensions, export_sensor_locations
from roomtide.plans.registry.relocation import merge_location_survey
from roomtide.plans.reports.clipping import clipped_statistics
from roomtide.plans.reports.comparisons import (
    period_over_period_change,
    warmest_and_coldest_spaces,
)
from roomtide.plans.reports.conditions import hourly_space_conditions
from roomtide.plans.reports.ends import earliest_and_latest_readings
from roomtide.plans.reports.open_data import publish_open_data
from roomtide.plans.reports.percentiles import measurement_percentiles
from roomtide.plans.reports.schedules import (
    daytime_periods,
    privacy_slot_contrast,
    slot_label_shifts,
)
from roomtide.plans.reports.statistics import active_places, sensor_statistics
from roomtide.plans.reports.timeslots import (
    city_headline_label,
    classify_timeslots,
    slot_grid,
)
from roomtide.plans.series.alignment import (
    humidity_at_temperature,
    lights_on_while_vacant,
)
from roomtide.plans.series.resampling import (
    resample_to_quarter_hours,
    time_weighted_daily_mean,
)
from roomtide.plans.series.rolling import rolling_hour_statistics
from roomtide.streaming.dashboards import (
    stream_current_readings,
    stream_municipality_statistics,
    stream_slot_labels,
)
from roomtide.streaming.deduplication import stream_deduplicate_messages
from roomtide.streaming.frequency import (
    frequent_temperature_snapshots,
    stream_frequent_values,
)
from roomtide.streaming.landing import land_topic_messages
from roomtide.streaming.lateness import stream_late_readings
from roomtide.streaming.live_dashboard import topics_to_live_dashboard
from roomtide.streaming.movement import (
    stream_movement_light_pairs,
    stream_occupancy_sessions,
)
from roomtide.streaming.preview import batch_preview
from roomtide.streaming.reception import (
    ingest_readings,
    ingest_timeslots,
    receive_into_three_tables,
)
from roomtide.streaming.silence import stream_silent_space_alerts
from roomtide.streaming.spikes import stream_spike_alerts
from roomtide.streaming.switches import stream_day_night_switches
from roomtide.streaming.trailing import stream_trailing_statistics

type Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        prepare_log,
        publish_log_to_topics,
        raw_log_to_statistics,
        replay_readings_to_topics,
    ),
    "Registry": (
        build_dimensions,
        invalid_sensor_ids,
        unassigned_sensor_ids,
        export_sensor_locations,
        merge_location_survey,
    ),
    "Reports": (
        sensor_statistics,
        classify_timeslots,
        slot_grid,
        city_headline_label,
        active_places,
        earliest_and_latest_readings,
        hourly_space_conditions,
        warmest_and_coldest_spaces,
        period_over_period_change,
        measurement_percentiles,
        daytime_periods,
        slot_label_shifts,
        privacy_slot_contrast,
        clipped_statistics,
        publish_open_data,
    ),
    "Frequent values": (
        latest_frequent_values,
        sliding_window_totals,
        frequent_values_event_time,
        frequent_bursts_event_time,
        frequent_values_by_municipality,
        frequent_value_episodes,
    ),
    "Upkeep": (
        compact_readings,
        backfill_log_merge,
        daily_rollup_upsert,
        expire_old_readings,
    ),
    "Quality": (
        rejected_lines,
        landed_file_audit,
        ingestion_backlog,
        sensor_key_audit,
        fleet_coverage,
        arrival_delay_report,
        reporting_gaps,
        stuck_sensor_runs,
        peer_outliers,
        faults_by_voltage,
    ),
    "Time series": (
        time_weighted_daily_mean,
        rolling_hour_statistics,
        resample_to_quarter_hours,
        humidity_at_temperature,
        lights_on_while_vacant,
    ),
    "Floors": (
        neighbour_correlation,
        floor_heatmap,
        thermal_zones,
        fill_silent_sensors,
    ),
    "Estimates": (
        approx_period_percentiles,
        approx_reporting_sensors,
        approx_frequent_measurements,
        sample_readings_by_space,
    ),
    "Models": (
        calibrate_sensor_offsets,
        learn_day_night_threshold,
        learned_slot_labels,
        cluster_daily_profiles,
        forecast_space_temperature,
        battery_life_trend,
        humidity_from_temperature,
        predict_occupancy,
        climate_anomaly_scores,
        detect_regime_changes,
        predict_sensor_failure,
    ),
    "Streams": (
        land_topic_messages,
        receive_into_three_tables,
        ingest_readings,
        ingest_timeslots,
        frequent_temperature_snapshots,
        topics_to_live_dashboard,
        batch_preview,
        stream_frequent_values,
        stream_trailing_statistics,
        stream_municipality_statistics,
        stream_slot_labels,
        stream_current_readings,
        stream_deduplicate_messages,
        stream_late_readings,
        stream_silent_space_alerts,
        stream_occupancy_sessions,
        stream_movement_light_pairs,
        stream_day_night_switches,
        stream_spike_alerts,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
