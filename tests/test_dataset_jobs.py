"""Jobs that publish whole datasets: what they promise about the tables they leave behind."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import Counter

import pytest
from conftest import data_dir, duck_views, same_rows

from chatlens import jobs
from chatlens import schema as S
from chatlens.operators import reports, requests, transcripts
from chatlens.plans import accounts, archive, facts, nightly, script
from chatlens.sources.telemetry import read_telemetry
from chatlens.sources.versions import current_version
from tests.frames import clean_bundle

STATEMENTS = {
    "peak_concurrent_calls": requests.PEAK_CONCURRENT_CALLS_SQL,
    "reconcile_call_log": requests.RECONCILE_CALL_LOG_SQL,
    "erase_accounts": accounts.ERASE_ACCOUNTS_SQL,
    "archive_old_conversations": archive.ARCHIVE_OLD_CONVERSATIONS_SQL,
    "build_message_facts": facts.BUILD_MESSAGE_FACTS_SQL,
    "nightly_refresh": nightly.NIGHTLY_REFRESH_SQL,
}


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "odd")


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_equals_sql(spark, name, sample):
    root = os.path.join(data_dir(), sample)
    con = duck_views(root)
    con.execute(f"CREATE VIEW chat_request AS SELECT * FROM '{root}/chat_request.parquet'")
    expected = con.execute(STATEMENTS[name]).fetchall()
    assert expected and same_rows(map(tuple, getattr(jobs, name)(spark, root).collect()), expected)


def stop_before_publishing(spark, target):
    """As if the last run had ended just before its version became current."""
    os.remove(f"{current_version(spark, target)}/_PUBLISHED")


def counted(rows) -> Counter:
    return Counter(map(repr, map(tuple, rows.collect())))


def test_calls_over_several_days(spark):
    start = dt.datetime(2025, 5, 1, 23, 0)
    hour = 3_600_000
    rows = [(i, 1, start + dt.timedelta(seconds=i), 70 * hour if i % 9 == 0 else 1500 + i % 700) for i in range(3000)]
    rows += [(5000, 2, start, 0), (5001, 2, start, 2 * hour), (5002, 2, start + dt.timedelta(hours=2), 1), (5002, 2, start + dt.timedelta(hours=2), 1), (5003, 2, start, -1)]
    calls = spark.createDataFrame(rows, "id long, model_id int, started_at timestamp_ntz, latency_ms long")
    expected = {}
    for model in (1, 2):
        own = {(i, a, a + dt.timedelta(milliseconds=ms)) for i, m, a, ms in rows if m == model and ms > 0}
        moments = {a for _, a, _ in own} | {dt.datetime(2025, 5, day) for day in range(1, 8)}
        for moment in sorted(moments):
            n = sum(a <= moment < b for _, a, b in own)
            if n > expected.get((moment.date(), model), (0,))[0]:
                expected[moment.date(), model] = (n, moment)
    found = {(r.day, r.model_id): (r.peak_calls, r.peak_at) for r in requests.peak_concurrent_calls(calls).collect()}
    assert found == expected and len(expected) == 6


def test_erased_accounts_leave_nothing_behind(spark, root, tmp_path):
    target = str(tmp_path / "erased")
    log = jobs.erase_accounts(spark, root, target, user_ids=[1, 2]).collect()
    stop_before_publishing(spark, target)
    again = jobs.erase_accounts(spark, root, target, user_ids=[1, 2]).collect()
    assert log and sorted(map(repr, log)) == sorted(map(repr, again))
    assert jobs.erase_accounts(spark, target, str(tmp_path / "twice"), user_ids=[1, 2]).collect() == []

    before, after = read_telemetry(spark, root), read_telemetry(spark, target)
    gone = {name: {r.id or (r.batch_no, r.line_no) for r in log if r.table_name == name} for name in S.STORED}
    assert all(gone[name] for name in ("chat_user", "chat_conversation", "chat_message", "chat_request", "message_intake"))
    for name in S.STORED:
        key = (lambda r: (r.batch_no, r.line_no)) if name == "message_intake" else (lambda r: r.id)
        kept = Counter(repr(tuple(r)) for r in before.raw(name).collect() if key(r) not in gone[name])
        assert kept == counted(after.raw(name))


def test_archive_and_live_tables_hold_all_rows(spark, root, tmp_path):
    target = str(tmp_path / "live")
    first = jobs.archive_old_conversations(spark, root, target, days=250).collect()
    second = jobs.archive_old_conversations(spark, target, target, days=180).collect()
    assert first and second and not {r.conversation_id for r in first} & {r.conversation_id for r in second}
    assert jobs.archive_old_conversations(spark, target, target, days=180).collect() == []
    at_once = jobs.archive_old_conversations(spark, root, days=180).collect()
    assert sorted(map(tuple, first + second)) == sorted(map(tuple, at_once))
    live, moved = read_telemetry(spark, target), {r.conversation_id for r in at_once}
    for name, (key, _) in archive.MOVED.items():
        assert counted(live.raw(name)) + counted(archive.read_archive(spark, target, name)) == counted(read_telemetry(spark, root).raw(name))
        assert not moved & {r[0] for r in live.raw(name).select(key).distinct().collect()}


@pytest.mark.parametrize("page_size, longest", [(1000, 100_000), (7, 20)])
def test_transcripts(spark, root, page_size, longest):
    t = read_telemetry(spark, root)
    names = {r.id: r.full_name for r in t.canonical_user().collect()}
    titles = {r.id: r.title for r in t.canonical_conversation().collect()}
    turns: dict = {}
    for r in t.canonical_message(with_content=True).collect():
        if r.conversation_id in titles:
            turns.setdefault(r.conversation_id, []).append(r)
    expected = {}
    for conversation, rows in turns.items():
        rows.sort(key=lambda r: (r.created_at, r.id))
        for page, start in enumerate(range(0, len(rows), page_size), start=1):
            own = [(r.id, r.role, names.get(r.author_user_id, "assistant"), r.content, r.created_at) for r in rows[start : start + page_size]]
            expected[conversation, page] = (titles[conversation], own)
    pages = transcripts.conversation_transcripts(t, page_size, longest).collect()
    assert len(pages) == len(expected)
    assert {(r.conversation_id, r.page): (r.title, [tuple(turn) for turn in r.turns]) for r in pages} == expected


def test_nightly_run_can_stop_anywhere(spark, root, tmp_path):
    t, target = read_telemetry(spark, root), str(tmp_path / "nights")
    whole = nightly.nightly_refresh(t, str(tmp_path / "whole")).collect()
    assert nightly.refreshed(t, target) is t
    nightly.nightly_refresh(t.with_tables(intake=t.intake.where("batch_no % 2 = 0")), target, "2025-12-20")
    half = nightly.refreshed(t, target).message.count()
    nightly.nightly_refresh(t, target)
    stop_before_publishing(spark, target)
    assert nightly.refreshed(t, target).message.count() == half  # readers see the first night, whole
    for _ in range(2):
        assert nightly.nightly_refresh(t, target).collect() == whole
    version, at_once = current_version(spark, target), current_version(spark, str(tmp_path / "whole"))
    for name in ("daily_model_usage", *(r.__name__ for r in reports.WINDOWED_REPORTS)):
        night = spark.read.parquet(f"{version}/{name}.parquet")
        if "as_of" in night.columns:
            assert name != "model_usage" or night.where("as_of = '2025-12-20'").count() > 0
            night = night.where("as_of = '2026-01-01'")
        assert counted(night) == counted(spark.read.parquet(f"{at_once}/{name}.parquet"))
    assert nightly.refreshed(t, target).message.count() == t.message.count() + jobs.ingest_message_batches(spark, root).count()


def test_reports_over_message_facts(spark, root, tmp_path):
    t = read_telemetry(spark, root)
    facts.build_message_facts(t, str(tmp_path))
    narrow = facts.MessageFacts(t, str(tmp_path))
    for report in reports.WINDOWED_REPORTS:
        assert report(narrow).collect() == report(t).collect()
    with pytest.raises(ValueError):
        narrow.canonical_message(with_content=True)


def test_seed_and_report(spark, root, tmp_path):
    volumes = {"users": 40, "conversations": 90, "messages": 9000, "as_of": "2025-12-31"}
    found = [jobs.seed_and_report(spark, root, str(tmp_path), **volumes).collect() for _ in range(2)]
    assert found[0] == found[1] and len(found[0]) == 5
    recent = read_telemetry(spark, str(tmp_path)).message.where("created_at >= timestamp_ntz'2025-12-01 00:00:00'").count()
    assert sum(r.messages for r in found[0]) == recent > 0
    version = current_version(spark, f"{tmp_path}/reports")
    assert len([n for n in os.listdir(version) if n.endswith(".parquet")]) == 6


def test_script_restores_every_row(spark, root, tmp_path):
    statements = jobs.export_sql_script(spark, root, str(tmp_path), batch_size=700).collect()
    published = read_telemetry(spark, f"{tmp_path}/dataset")
    signs = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\0"}

    def shown(value) -> str:
        if isinstance(value, str):
            return "'" + "".join(signs.get(c, c) for c in value) + "'"
        return "NULL" if value is None else f"'{value:%Y-%m-%d %H:%M:%S}'" if isinstance(value, dt.datetime) else str(value)

    expected = []
    for name, struct in S.TABLES.items():
        rows = sorted(map(tuple, published.table(name).select(*struct.names).collect()), key=lambda r: r[0])
        for number, start in enumerate(range(0, len(rows), 700), start=1):
            own = rows[start : start + 700]
            values = ",".join(f"({','.join(map(shown, r))})" for r in own)
            expected.append((name, number, len(own), f"INSERT INTO {name}({', '.join(struct.names)}) VALUES {values};"))
    assert sorted(map(tuple, statements)) == sorted(expected)
    version = current_version(spark, str(tmp_path))
    folders = sorted(n for n in os.listdir(version) if n[0].isdigit())
    assert [n[2:] for n in folders] == list(S.TABLES)
    lines = []
    for folder in folders:
        for part in sorted(n for n in os.listdir(f"{version}/{folder}") if n.endswith(".txt")):
            with open(f"{version}/{folder}/{part}", encoding="utf-8", newline="\n") as file:
                lines += file.read().split("\n")[:-1]
    assert lines == [e[3] for e in expected]


def test_statements_stay_in_order(spark, root):
    message = read_telemetry(spark, root).canonical_message(with_content=True)
    found = script.insert_statements(message, "chat_message", 30).collect()
    assert [r.statement_no for r in found] == list(range(1, len(found) + 1))
    assert sum(r.rows for r in found) == message.count() and {r.rows for r in found[:-1]} <= {30}


def test_statements_are_dealt_without_samples(spark):
    locale = clean_bundle(spark).locale.unionByName(spark.createDataFrame([(3, "x", None)], S.readable(S.LOCALE)))
    statements = script.insert_statements(locale, "chat_locale", 2)
    plan = statements._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan
    start = "INSERT INTO chat_locale(id, code, name) VALUES "
    assert [tuple(r)[1:] for r in statements.collect()] == [
        (1, 2, start + "(1,'en-US','English (US)'),(2,'et-EE','Eesti');"),
        (2, 1, start + "(3,'x',NULL);"),
    ]
    assert script.insert_statements(locale.where("id < 0"), "chat_locale", 2).collect() == []
