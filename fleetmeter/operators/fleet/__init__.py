"""Vehicle telemetry and trips."""
