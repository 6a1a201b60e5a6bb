"""Small in-memory telemetry bundles built by the tests."""

from __future__ import annotations

import datetime as dt

from chatlens import schema as S
from chatlens.sources.telemetry import Telemetry


class Frames(Telemetry):
    """A Telemetry bundle over given DataFrames instead of files."""

    def __init__(self, spark, frames):
        super().__init__(spark, "unused")
        self.__dict__.update(frames)

    def replace(self, **frames):
        return Frames(self.spark, {**{k: v for k, v in self.__dict__.items() if k not in ("spark", "root")}, **frames})


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def clean_bundle(spark) -> Frames:
    """A small dataset that satisfies every declared constraint.  Names and
    addresses are made up for the test."""
    locale = spark.createDataFrame([(1, "en-US", "English (US)"), (2, "et-EE", "Eesti")], S.readable(S.LOCALE))
    model = spark.createDataFrame([(1, "m-one", "P"), (2, "m-two", "Q")], S.readable(S.MODEL))
    user = spark.createDataFrame(
        [
            (1, "Ann Example", "ann@example.com", "EE", 1, ts("2025-01-01 00:00:00")),
            (2, "Bo Example", "bo@example.com", "FI", None, ts("2025-01-02 00:00:00")),
            (4, "Bo Example", "bo2@example.com", "DE", 2, ts("2025-01-03 00:00:00")),
        ],
        S.USER,
    )
    conversation = spark.createDataFrame(
        [(1, 1, "First thread", 1, ts("2025-02-01 00:00:00")), (3, 2, None, 2, ts("2025-02-02 00:00:00"))],
        S.CONVERSATION,
    )
    message = spark.createDataFrame(
        [
            (1, 1, "user", 1, "hello", 10, 0, 100, ts("2025-02-01 00:01:00")),
            (2, 1, "assistant", None, "", 20, 30, 4294967295, ts("2025-02-01 00:02:00")),
            (5, 3, "user", None, "hi", 5, 0, 200, ts("2025-02-02 00:01:00")),
        ],
        S.MESSAGE,
    )
    return Frames(spark, {"locale": locale, "model": model, "user": user, "conversation": conversation, "message": message})
