"""Jobs that process vehicle telemetry and trips."""
