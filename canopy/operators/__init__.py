"""DataFrame-to-DataFrame operators over the telemetry tables."""
