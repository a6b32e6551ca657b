"""Structured Streaming versions of the telemetry, drift and scoring jobs."""
