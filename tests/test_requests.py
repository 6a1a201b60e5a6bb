"""Reports over model calls against SQL on the raw files."""

from __future__ import annotations

import os

import duckdb
import pytest
from conftest import data_dir, same_rows

from chatlens import jobs
from chatlens.operators import requests


@pytest.mark.parametrize("name", ["conversation_model_switches", "model_request_reliability"])
@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_equals_sql(spark, name, sample):
    root = os.path.join(data_dir(), sample)
    con = duckdb.connect()
    for table in ("chat_request", "chat_conversation"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = con.execute(getattr(requests, f"{name.upper()}_SQL")).fetchall()
    assert expected and same_rows(map(tuple, getattr(jobs, name)(spark, root).collect()), expected)
