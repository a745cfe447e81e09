"""Typed scans and writes of the telemetry tables."""
