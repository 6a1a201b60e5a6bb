"""Readers for the telemetry tables and generators of synthetic ones."""
