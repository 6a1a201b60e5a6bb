"""Text, graph, estimate and model jobs against brute-force Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os

import numpy as np
import pytest

from chatlens import schema as S
from chatlens.operators import approx, graph, reports
from chatlens.sources.telemetry import read_telemetry
from tests.conftest import data_dir, same_rows
from tests.frames import clean_bundle, ts

CANON = "WITH v AS (SELECT DISTINCT * FROM chat_message) SELECT * FROM v WHERE id IN (SELECT id FROM v GROUP BY id HAVING count(*) = 1)"


@pytest.fixture(scope="module")
def raw(odd):
    t, con = odd
    return con.execute(CANON).fetchall(), con.execute("SELECT DISTINCT * FROM chat_conversation").fetchall()


def test_graph(odd):
    t, _ = odd
    edges = [(r.src, r.dst) for r in graph.interaction_edges(t).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = [(v, min(g), len(g)) for g in members.values() for v in g]
    assert same_rows([tuple(r) for r in graph.user_interaction_components(t).collect()], expected)

    vs = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            new[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        done = np.abs(new - r).max() < 1e-17
        r = new
        if done:
            break
    rank = {x.user_id: x.rank for x in graph.user_interaction_rank(t).collect()}
    assert set(rank) == set(vs)
    assert max(abs(rank[v] - r[idx[v]]) / r[idx[v]] for v in vs) < 1e-6
    assert abs(sum(rank.values()) - 1) < 1e-9


def test_rank_stores_few_rounds(spark, tmp_path, monkeypatch):
    """Two accounts that write only to each other need about ninety rounds."""
    monkeypatch.setattr("chatlens.session.ensure_checkpoint_dir", lambda _: str(tmp_path))
    conversations = [(k, owner, None, 1, ts("2025-01-01 00:00:00")) for k, owner in enumerate([1, 2, 1])]
    messages = [(k, k, "user", author, "hi", 1, 1, 1, ts("2025-01-01 00:01:00")) for k, author in enumerate([2, 1, 3])]
    t = clean_bundle(spark).replace(
        conversation=spark.createDataFrame(conversations, S.CONVERSATION), message=spark.createDataFrame(messages, S.MESSAGE)
    )
    rank = {r.user_id: r.rank for r in graph.user_interaction_rank(t).collect()}
    first = (1 + 0.85 + 0.85) / (1 - 0.85**2)
    parts = {1: first, 2: 1 + 0.85 * first, 3: 1.0}
    assert rank == pytest.approx({k: x / sum(parts.values()) for k, x in parts.items()}, rel=1e-6)
    assert len(list(tmp_path.rglob("_SUCCESS"))) < 25


def test_rank_without_edges(spark):
    t = clean_bundle(spark)
    assert graph.user_interaction_rank(t).dtypes == [("user_id", "bigint"), ("rank", "double")]
    assert graph.user_interaction_rank(t).collect() == []


@pytest.fixture(scope="module")
def cut_off(spark):
    """The traffic until a day in autumn, and the messages of the four weeks after it."""
    t = read_telemetry(spark, os.path.join(data_dir(), "sf0.01"))
    before = t.with_tables(message=t.message.where("created_at < timestamp_ntz'2025-11-17 00:00:00'").checkpoint())
    later = t.canonical_message().where("created_at >= timestamp_ntz'2025-11-17 00:00:00' and created_at < timestamp_ntz'2025-12-15 00:00:00'")
    return t, before, later.checkpoint()


def test_estimates_within_bounds(odd, raw):
    t, _ = odd
    exact = {r.day: r.active_users for r in reports.daily_active_users(t).collect()}
    est = {r.day: r.active_users for r in approx.approx_daily_active_users(t).collect()}
    assert set(est) == set(exact) and all(abs(est[d] - exact[d]) <= 0.05 * exact[d] + 1 for d in exact)
    sample = approx.sample_messages_by_model(t, 0.2, seed=5)
    assert sample.count() == sample.select("id").distinct().count()
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in approx.sample_messages_by_model(t, 0.2, seed=5).collect())
    n = len(raw[0])
    assert abs(sample.count() - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5 + 1
    top = approx.approx_top_conversations(t).collect()
    counts = collections.Counter(m[1] for m in raw[0])
    assert all(r.messages == counts[r.conversation_id] for r in top)
    assert dt.date(2025, 12, 18) <= min(exact)


def within_rank(values, shares, estimates, error=0.01):
    """Every estimate is one of the values, at the rank its share asks for."""
    n = len(values)
    return all(
        e in values and sum(v < e for v in values) <= (q + error) * n and sum(v <= e for v in values) >= (q - error) * n
        for q, e in zip(shares, estimates)
    )


def test_estimates_by_model_within_bounds(odd):
    t, _ = odd
    model_of = {r.id: r.model_id for r in t.canonical_conversation().collect()}
    messages = [m for m in t.canonical_message().collect() if m.conversation_id in model_of]
    latencies, authors, lengths = (collections.defaultdict(list) for _ in range(3))
    counts = collections.Counter(m.conversation_id for m in messages)
    for conversation, model in model_of.items():
        lengths[model].append(counts[conversation])
    for m in messages:
        if m.latency_ms is not None and 0 <= m.latency_ms <= 4294967295:
            latencies[model_of[m.conversation_id]].append(m.latency_ms)
        if m.role.strip().lower() == "user" and m.author_user_id is not None:
            authors[m.created_at.date().replace(day=1), model_of[m.conversation_id]].append(m.author_user_id)
    shares = [0.5, 0.9, 0.99]
    found = {r.model_id: r for r in approx.approx_latency_percentiles(t).collect()}
    assert found.keys() == latencies.keys()
    assert all(r.messages == len(latencies[k]) and within_rank(latencies[k], shares, r[2:]) for k, r in found.items())
    found = {r.model_id: r for r in approx.approx_conversation_length_quantiles(t).collect()}
    assert found.keys() == lengths.keys()
    assert all(r.conversations == len(lengths[k]) and within_rank(lengths[k], shares, r[2:]) for k, r in found.items())
    found = {(r.month, r.model_id): r.authors for r in approx.approx_distinct_authors_by_model(t).collect()}
    exact = {k: len(set(v)) for k, v in authors.items()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n + 1 for k, n in exact.items())
