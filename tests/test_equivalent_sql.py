"""Every job with equivalent SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from fleetlens.plans import calibration_jobs, frame_jobs, health_jobs, ingest_jobs, obd_jobs, quality_jobs, telemetry_jobs, tick_jobs, track_jobs
from fleetlens.streaming import jobs as stream_jobs
from tests.compare import assert_same, duckdb_result

CASES = [
    (ingest_jobs.ingest_imu_log, ingest_jobs.CLEAN_IMU_SQL),
    (ingest_jobs.ingest_lidar_log, ingest_jobs.CLEAN_LIDAR_SQL),
    (ingest_jobs.convert_lidar_returns, ingest_jobs.CARTESIAN_RETURNS_SQL),
    (ingest_jobs.ingest_can_log, ingest_jobs.CLEAN_CAN_SQL),
    (obd_jobs.decode_obd_signals, obd_jobs.DECODED_OBD_SIGNALS_SQL),
    (obd_jobs.filter_obd_responses, obd_jobs.OBD_RESPONSES_SQL),
    (obd_jobs.filter_can_ids, obd_jobs.ALLOWED_CAN_FRAMES_SQL),
    (obd_jobs.can_decode_rejects, obd_jobs.DECODE_REJECT_COUNTS_SQL),
    (obd_jobs.can_id_inventory, obd_jobs.CAN_ID_INVENTORY_SQL),
    (obd_jobs.can_message_rate, obd_jobs.CAN_MESSAGE_RATE_SQL),
    (obd_jobs.hold_obd_signals, obd_jobs.HELD_OBD_SIGNALS_SQL),
    (obd_jobs.obd_signal_staleness, obd_jobs.OBD_SIGNAL_STALENESS_SQL),
    (tick_jobs.imu_tick_mean, tick_jobs.IMU_TICK_MEAN_SQL),
    (tick_jobs.linear_acceleration, tick_jobs.LINEAR_ACCELERATION_SQL),
    (tick_jobs.accel_tilt, tick_jobs.ACCEL_TILT_SQL),
    (tick_jobs.align_ticks, tick_jobs.ALIGN_TICKS_SQL),
    (tick_jobs.cap_points_per_tick, tick_jobs.CAPPED_POINTS_SQL),
    (tick_jobs.lidar_forward_density, tick_jobs.LIDAR_FORWARD_DENSITY_SQL),
    (tick_jobs.cap_loss_report, tick_jobs.CAP_LOSS_SQL),
    (tick_jobs.forward_sector_points, tick_jobs.FORWARD_SECTOR_POINTS_SQL),
    (tick_jobs.imu_rate_check, tick_jobs.IMU_RATE_CHECK_SQL),
    (telemetry_jobs.read_fused_telemetry, telemetry_jobs.FUSED_WITH_FILE_PARTS_SQL),
    (telemetry_jobs.export_fused_telemetry, telemetry_jobs.EXPORT_PERIOD_SUMMARY_SQL),
    (telemetry_jobs.upsert_fused_uploads, telemetry_jobs.MERGED_UPLOADS_SQL),
    (telemetry_jobs.merge_session_registry, telemetry_jobs.SESSION_REGISTRY_SQL),
    (telemetry_jobs.attach_event_time, telemetry_jobs.EVENT_TIMES_SQL),
    (telemetry_jobs.speed_rpm_per_second, telemetry_jobs.SPEED_RPM_PER_SECOND_SQL),
    (telemetry_jobs.vehicle_daily_distance, telemetry_jobs.VEHICLE_DAILY_DISTANCE_SQL),
    (telemetry_jobs.speed_band_time, telemetry_jobs.SPEED_BAND_TIME_SQL),
    (telemetry_jobs.session_trip_summary, telemetry_jobs.SESSION_TRIP_SUMMARY_SQL),
    (telemetry_jobs.dead_reckon, telemetry_jobs.DEAD_RECKONED_POSITION_SQL),
    (telemetry_jobs.sudden_acceleration_episodes, telemetry_jobs.ACCELERATION_EPISODES_SQL),
    (telemetry_jobs.quat_yaw, telemetry_jobs.QUAT_YAW_SQL),
    (telemetry_jobs.quat_normalize, telemetry_jobs.QUAT_NORMALIZE_SQL),
    (telemetry_jobs.quaternion_norm_check, telemetry_jobs.QUATERNION_NORM_CHECK_SQL),
    (telemetry_jobs.upload_file_inventory, telemetry_jobs.UPLOAD_FILE_INVENTORY_SQL),
    (health_jobs.metrics_report, health_jobs.METRICS_REPORT_SQL),
    (health_jobs.stream_rates, health_jobs.STREAM_RATES_SQL),
    (health_jobs.latency_stats, health_jobs.LATENCY_STATS_SQL),
    (health_jobs.latest_gauges, health_jobs.LATEST_GAUGES_SQL),
    (health_jobs.latency_percentiles, health_jobs.LATENCY_PERCENTILES_SQL),
    (health_jobs.queue_depth_report, health_jobs.QUEUE_DEPTH_REPORT_SQL),
    (health_jobs.latency_shift_by_vehicle, health_jobs.LATENCY_SHIFT_SQL),
    (calibration_jobs.sensor_clock_offsets, calibration_jobs.CLOCK_OFFSETS_SQL),
    (health_jobs.delivery_summary, health_jobs.DELIVERY_SUMMARY_SQL),
    (health_jobs.fleet_drop_rate_daily, health_jobs.FLEET_DROP_RATE_DAILY_SQL),
    (quality_jobs.sensor_dropouts, quality_jobs.SENSOR_DROPOUTS_SQL),
    (quality_jobs.late_row_report, quality_jobs.LATE_ROW_REPORT_SQL),
    (quality_jobs.duplicate_row_report, quality_jobs.DUPLICATE_ROW_REPORT_SQL),
    (quality_jobs.session_inventory, quality_jobs.SESSION_INVENTORY_SQL),
    (quality_jobs.lidar_ring_health, quality_jobs.LIDAR_RING_HEALTH_SQL),
    (frame_jobs.align_nearest_imu, frame_jobs.NEAREST_IMU_SQL),
    (frame_jobs.interpolate_imu, frame_jobs.INTERPOLATED_IMU_SQL),
    (frame_jobs.point_cloud_stats, frame_jobs.POINT_CLOUD_STATS_SQL),
    (frame_jobs.imu_drift, frame_jobs.IMU_DRIFT_SQL),
    (health_jobs.firmware_health_report, health_jobs.FIRMWARE_HEALTH_SQL),
    (calibration_jobs.gyro_bias_calibration, calibration_jobs.GYRO_BIAS_SQL),
    (calibration_jobs.gyro_noise_by_time, calibration_jobs.GYRO_NOISE_SQL),
    (calibration_jobs.can_signal_search, calibration_jobs.CAN_SIGNAL_SEARCH_SQL),
    (calibration_jobs.obstacle_map, calibration_jobs.OBSTACLE_MAP_SQL),
    (track_jobs.tracks_by_place, track_jobs.DISTINCT_TRACK_ROWS_SQL),
    (stream_jobs.stream_vehicle_status, telemetry_jobs.VEHICLE_STATUS_SQL),
    (stream_jobs.stream_decode_obd, obd_jobs.DECODED_OBD_SIGNALS_SQL),
    (stream_jobs.stream_ingest_imu_log, ingest_jobs.CLEAN_IMU_SQL),
    (stream_jobs.export_fused_stream, telemetry_jobs.EXPORT_PERIOD_SUMMARY_SQL),
    (stream_jobs.stream_speed_rpm_per_second, telemetry_jobs.SPEED_RPM_PER_SECOND_SQL),
    (stream_jobs.stream_metrics_report, health_jobs.METRICS_REPORT_SQL),
    (stream_jobs.stream_dropout_alerts, quality_jobs.IMU_DROPOUTS_SQL),
    (stream_jobs.stream_sudden_acceleration, telemetry_jobs.ACCELERATION_EPISODES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_equivalent_sql(spark, data_root, dataset, job, sql):
    data_dir = os.path.join(data_root, dataset)
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, sql)
    assert_same(actual, expected)
