"""Readers, loaders and sinks for drive-day telemetry."""
