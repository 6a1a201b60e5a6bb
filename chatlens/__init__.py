"""chatlens: Spark-native analytics for chat-assistant telemetry.

The library reads five telemetry tables (locale, model, user, conversation,
message) plus an intake feed of new message lines, and offers reports, audits,
cleaning and loading jobs, generators, streaming jobs and statistical models
over them.  Every job is a composition of DataFrame operations, so Catalyst
plans it and the cluster runs it; Python only runs inside Arrow batches where
a built-in function cannot state the rule exactly.
"""

from chatlens.sources.telemetry import Telemetry, read_telemetry

__all__ = ["Telemetry", "read_telemetry"]
