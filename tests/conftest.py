"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sample datasets comes from the TEST_DATA_DIR
environment variable (it contains sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os

import duckdb
import pytest

from chatlens.session import local_session
from chatlens.sources.telemetry import read_telemetry

TABLES = ["chat_locale", "chat_model", "chat_user", "chat_conversation", "chat_message", "message_intake"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="chatlens-tests")
    yield session


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def dataset(request, spark):
    root = os.path.join(data_dir(), request.param)
    return read_telemetry(spark, root), duck_views(root)


@pytest.fixture(scope="session")
def odd(spark):
    root = os.path.join(data_dir(), "odd")
    return read_telemetry(spark, root), duck_views(root)


def normalise(rows):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]


def same_rows(got, expected) -> bool:
    return sorted(map(repr, normalise(got))) == sorted(map(repr, normalise(expected)))
