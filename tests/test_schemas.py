"""Output column types that are easy to get wrong (partition values, ints, dates, zone-less stamps)."""

import pytest

from fleetlens.plans import health_jobs, obd_jobs, quality_jobs, telemetry_jobs, tick_jobs

EXPECTED = [
    (telemetry_jobs.export_fused_telemetry, "session_id:bigint,period:bigint,rows_written:bigint,first_timestamp_ns:bigint,last_timestamp_ns:bigint"),
    (telemetry_jobs.upload_file_inventory, "source_file:string,session_id:bigint,file_name:string,file_stamp:timestamp_ntz,file_seq:int,rows:bigint,ticks:bigint,copies:double,first_ns:bigint,last_ns:bigint,one_row:boolean"),
    (telemetry_jobs.vehicle_daily_distance, "vehicle_id:bigint,day:date,distance_m:double,drive_s:double,sessions:bigint"),
    (telemetry_jobs.sudden_acceleration_episodes, "session_id:bigint,episode_no:int,start_ns:bigint,end_ns:bigint,rows:bigint,peak:double"),
    (telemetry_jobs.speed_rpm_per_second, "session_id:bigint,window_start:timestamp,window_end:timestamp,avg_speed_mps:double,avg_rpm:double,samples:bigint"),
    (health_jobs.metrics_report, "session_id:bigint,report_no:int,uptime_s:double,lidar_rate:double,imu_rate:double,can_rate:double,fused_rate:double,drops:bigint,latency_avg_us:double,latency_max_us:double"),
    (health_jobs.approx_latency_percentiles, "session_id:bigint,samples:bigint,p50_ns:bigint,p95_ns:bigint,p99_ns:bigint,p99_in_budget:boolean"),
    (obd_jobs.obd_signal_staleness, "session_id:bigint,pid:int,responses:bigint,valid:bigint,longest_gap_ns:bigint,first_valid_ns:bigint"),
    (quality_jobs.session_inventory, "session_id:bigint,vehicle_id:bigint,registered:boolean,imu_rows:bigint,lidar_rows:bigint,lidar_returns_rows:bigint,can_rows:bigint,fused_rows:bigint,log_rows:bigint,first_ns:bigint,last_ns:bigint"),
    (tick_jobs.cap_points_per_tick, "session_id:bigint,vehicle_id:bigint,seq:bigint,timestamp_ns:bigint,tick:bigint,x:double,y:double,z:double,intensity:float,ring_id:int"),
]


@pytest.mark.parametrize("job,schema", EXPECTED, ids=[j.__name__ for j, _ in EXPECTED])
def test_output_types(spark, sf001, job, schema):
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in job(spark, sf001).schema.fields)
    assert got == schema
