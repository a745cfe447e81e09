"""fleetlens: fleet vehicle telemetry analytics on Apache Spark.

Operators decode OBD-II signals from raw CAN frames, reduce IMU and LiDAR
streams onto a common 10 ms tick grid, estimate attitude and dead-reckoned
position, write fused telemetry to Parquet and report on driving events and
sensor health. Everything is expressed as DataFrame jobs so that the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
