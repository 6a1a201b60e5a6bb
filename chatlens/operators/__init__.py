"""Batch jobs over the telemetry tables: reports, audits and analytics."""
