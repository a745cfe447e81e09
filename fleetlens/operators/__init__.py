"""DataFrame -> DataFrame operators over the telemetry tables."""
