"""Structured Streaming jobs over the message table and the intake feed."""
