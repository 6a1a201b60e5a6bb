"""Job entry points: one function per job, taking (spark, root).

``root`` is the folder holding the telemetry tables as Parquet.  Each function
opens the tables, runs the job and returns the result DataFrame (jobs that
write tables return what they wrote, read back).  Dates, windows, volumes and
target folders are keyword arguments with defaults.  Use these from schedulers
or ``python -m chatlens <job> <root> [name=value ...]``.
"""

from __future__ import annotations

import functools
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatlens import schema as S
from chatlens.operators import activity, approx, audits, conversations, graph, models, quality, reports, requests, text, transcripts, usage
from chatlens.plans import accounts, archive, facts, ingest, layout, nightly, publish, script, seed, tables
from chatlens.sources import generate
from chatlens.streaming import jobs as streams
from chatlens.session import scratch_root
from chatlens.sources.telemetry import read_telemetry
from chatlens.sources.versions import publish_tables


def over_tables(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job that opens the telemetry tables in a folder and runs ``operator``
    on them.  Its keyword arguments are those of the operator."""

    @functools.wraps(operator, assigned=("__name__", "__qualname__", "__doc__"))
    def job(spark: SparkSession, root: str, **options) -> DataFrame:
        return operator(read_telemetry(spark, root), **options)

    return job


daily_active_users = over_tables(reports.daily_active_users)
model_usage = over_tables(reports.model_usage)
country_leaderboard = over_tables(reports.country_leaderboard)
power_users = over_tables(reports.power_users)
slowest_conversations = over_tables(reports.slowest_conversations)
recent_messages = over_tables(reports.recent_messages)
check_primary_keys = over_tables(audits.check_primary_keys)
check_unique_keys = over_tables(audits.check_unique_keys)
check_foreign_keys = over_tables(audits.check_foreign_keys)
check_not_null = over_tables(audits.check_not_null)
check_domains = over_tables(audits.check_domains)
check_volumes = over_tables(audits.check_volumes)
violation_rows = over_tables(audits.violation_rows)
user_activity_summary = over_tables(activity.user_activity_summary)
rolling_active_users = over_tables(activity.rolling_active_users)
signup_retention_cohorts = over_tables(activity.signup_retention_cohorts)
new_vs_returning_daily = over_tables(activity.new_vs_returning_daily)
author_sessions = over_tables(activity.author_sessions)
locale_usage = over_tables(activity.locale_usage)
idle_accounts = over_tables(activity.idle_accounts)
hourly_heatmap = over_tables(activity.hourly_heatmap)
conversation_summary = over_tables(conversations.conversation_summary)
conversation_length_histogram = over_tables(conversations.conversation_length_histogram)
conversation_gap_stats = over_tables(conversations.conversation_gap_stats)
daily_new_conversations_by_model = over_tables(conversations.daily_new_conversations_by_model)
messages_before_conversation = over_tables(conversations.messages_before_conversation)
foreign_author_share = over_tables(conversations.foreign_author_share)
assistant_response_gaps = over_tables(conversations.assistant_response_gaps)
top_conversations_per_model = over_tables(conversations.top_conversations_per_model)
monthly_tokens_per_user = over_tables(usage.monthly_tokens_per_user)
daily_tokens_by_provider = over_tables(usage.daily_tokens_by_provider)
model_daily_share = over_tables(usage.model_daily_share)
token_ratio_by_model = over_tables(usage.token_ratio_by_model)
token_rollup = over_tables(usage.token_rollup)
country_model_matrix = over_tables(usage.country_model_matrix)
top_owners_per_country = over_tables(usage.top_owners_per_country)
latency_percentiles_by_model = over_tables(usage.latency_percentiles_by_model)
latency_buckets_by_model = over_tables(usage.latency_buckets_by_model)
latency_outliers = over_tables(usage.latency_outliers)
content_length_by_role_model = over_tables(usage.content_length_by_role_model)


def clean_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    t = read_telemetry(spark, root)
    return quality.write_labelled(quality.labelled_messages(t), scratch_root(spark, "clean_chat_messages"), S.MESSAGE_COLUMNS)


def clean_chat_users(spark: SparkSession, root: str) -> DataFrame:
    t = read_telemetry(spark, root)
    return quality.write_clean(*quality.clean_chat_users(t), scratch_root(spark, "clean_chat_users"))


def clean_chat_conversations(spark: SparkSession, root: str) -> DataFrame:
    t = read_telemetry(spark, root)
    return quality.write_clean(*quality.clean_chat_conversations(t), scratch_root(spark, "clean_chat_conversations"))


conflicting_message_versions = over_tables(quality.conflicting_message_versions)


def intake_rejects(spark: SparkSession, root: str) -> DataFrame:
    rejects = quality.intake_rejects(read_telemetry(spark, root))
    return quality.write_quarantine(rejects, scratch_root(spark, "intake_rejects"))


intake_batch_report = over_tables(quality.intake_batch_report)
assign_message_ids = over_tables(ingest.assign_message_ids)


def ingest_message_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load the intake into a message log over the stored message table."""
    t = read_telemetry(spark, root)
    log = ingest.MessageLog(spark, t.message, scratch_root(spark, "ingest_message_batches"))
    return ingest.ingest_message_batches(t, log)


def merge_daily_model_usage(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily usage table from the message table, then merge the
    intake's accepted lines into it."""
    t = read_telemetry(spark, root)
    target = scratch_root(spark, "merge_daily_model_usage") + "/daily_model_usage"
    ingest.build_daily_usage(t, target)
    return ingest.merge_daily_model_usage(t, target)


def create_chat_schema(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored tables in a fresh database, then create the
    declared schema over them with ``replace`` set."""
    import uuid

    database = f"chatlens_{uuid.uuid4().hex[:12]}"
    location = scratch_root(spark, "create_chat_schema")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/db'")
    for name in S.TABLES:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{root.rstrip('/')}/{name}.parquet'")
    return tables.create_chat_schema(spark, database, replace=True)


def load_chat_messages(spark: SparkSession, root: str, target: str | None = None, mode: str = "overwrite") -> DataFrame:
    target = target or scratch_root(spark, "load_chat_messages") + "/chat_message"
    return tables.load_chat_messages(read_telemetry(spark, root).message, target, mode)


def optimize_message_layout(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return tables.optimize_message_layout(read_telemetry(spark, root).message, target or scratch_root(spark, "optimize_message_layout"))


def publish_report_snapshots(
    spark: SparkSession, root: str, target: str | None = None, as_of: str | None = reports.DEFAULT_AS_OF
) -> DataFrame:
    return tables.publish_report_snapshots(read_telemetry(spark, root), target or scratch_root(spark, "publish_report_snapshots"), as_of)


def _as_declared(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast to the column types that a stored table has."""
    return df.select(*[df[f.name].cast(f.dataType) for f in like.schema.fields])


def generate_locales(spark: SparkSession, root: str) -> DataFrame:
    return _as_declared(generate.generate_locales(spark), read_telemetry(spark, root).raw("chat_locale"))


def generate_models(spark: SparkSession, root: str) -> DataFrame:
    return _as_declared(generate.generate_models(spark), read_telemetry(spark, root).raw("chat_model"))


def generate_users(spark: SparkSession, root: str, **volumes) -> DataFrame:
    """Synthetic accounts; the keyword arguments are the fields of ``SeedConfig``."""
    return generate.generate_users(spark, generate.SeedConfig(**volumes), read_telemetry(spark, root).raw("documents"))


def generate_conversations(spark: SparkSession, root: str, **volumes) -> DataFrame:
    """Synthetic conversations; the keyword arguments are the fields of ``SeedConfig``."""
    return generate.generate_conversations(spark, generate.SeedConfig(**volumes), read_telemetry(spark, root).raw("documents"))


def generate_messages(spark: SparkSession, root: str, **volumes) -> DataFrame:
    """Synthetic messages; the keyword arguments are the fields of ``SeedConfig``."""
    return generate.generate_messages(spark, generate.SeedConfig(**volumes), read_telemetry(spark, root).raw("conversations"))


def seed_chat_dataset(spark: SparkSession, root: str, target: str | None = None, **volumes) -> DataFrame:
    """A synthetic dataset in ``target``, which the other jobs then take as their
    ``root``; the other keyword arguments are the fields of ``SeedConfig``."""
    t = read_telemetry(spark, root)
    target = target or scratch_root(spark, "seed_chat_dataset")
    return seed.seed_chat_dataset(spark, generate.SeedConfig(**volumes), target, t.raw("documents"), t.raw("conversations"))


def stream_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_daily_active_users(spark, read_telemetry(spark, root).root, scratch_root(spark, "stream_daily_active_users"))


def stream_hourly_model_usage(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_hourly_model_usage(spark, read_telemetry(spark, root).root, scratch_root(spark, "stream_hourly_model_usage"))


def stream_latency_alerts(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_latency_alerts(spark, read_telemetry(spark, root).root, scratch_root(spark, "stream_latency_alerts"))


def stream_running_token_totals(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_running_token_totals(spark, read_telemetry(spark, root).root, scratch_root(spark, "stream_running_token_totals"))


def stream_message_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_message_dedupe(spark, read_telemetry(spark, root).root, scratch_root(spark, "stream_message_dedupe"))


def stream_conversation_sessions(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_conversation_sessions(spark, read_telemetry(spark, root).root, scratch_root(spark, "stream_conversation_sessions"))


def stream_intake_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = read_telemetry(spark, root)
    return streams.stream_intake_ingest(spark, t.root, t.message, scratch_root(spark, "stream_intake_ingest"))


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return streams.late_arrivals(read_telemetry(spark, root).message)


content_search = over_tables(text.content_search)
title_word_counts = over_tables(text.title_word_counts)
duplicate_content_groups = over_tables(text.duplicate_content_groups)
near_duplicate_titles = over_tables(text.near_duplicate_titles)
approx_daily_active_users = over_tables(approx.approx_daily_active_users)
approx_latency_percentiles = over_tables(approx.approx_latency_percentiles)
approx_distinct_authors_by_model = over_tables(approx.approx_distinct_authors_by_model)
approx_top_conversations = over_tables(approx.approx_top_conversations)
sample_messages_by_model = over_tables(approx.sample_messages_by_model)
approx_conversation_length_quantiles = over_tables(approx.approx_conversation_length_quantiles)
user_interaction_components = over_tables(graph.user_interaction_components)
user_interaction_rank = over_tables(graph.user_interaction_rank)
latency_regression_fit = over_tables(models.latency_regression_fit)
latency_prediction = over_tables(models.latency_prediction)
usage_segments = over_tables(models.usage_segments)
churn_risk_scores = over_tables(models.churn_risk_scores)
title_topic_clusters = over_tables(models.title_topic_clusters)
daily_message_forecast = over_tables(models.daily_message_forecast)


def conversation_model_switches(spark: SparkSession, root: str) -> DataFrame:
    t = read_telemetry(spark, root)
    return requests.conversation_model_switches(t.raw("chat_request"), t.conversation)


def model_request_reliability(spark: SparkSession, root: str) -> DataFrame:
    return requests.model_request_reliability(read_telemetry(spark, root).raw("chat_request"))


def peak_concurrent_calls(spark: SparkSession, root: str) -> DataFrame:
    return requests.peak_concurrent_calls(read_telemetry(spark, root).raw("chat_request"))


def reconcile_call_log(spark: SparkSession, root: str) -> DataFrame:
    t = read_telemetry(spark, root)
    return requests.reconcile_call_log(t.raw("chat_request"), t.message)


def into_dataset(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job that publishes a changed dataset in ``target``, by default a new folder.

    If ``target`` is the folder that holds the dataset's versions, readers go on
    with the new one.  The other keyword arguments are those of the operator.
    """

    @functools.wraps(operator, assigned=("__name__", "__qualname__", "__doc__"))
    def job(spark: SparkSession, root: str, target: str | None = None, **options) -> DataFrame:
        return operator(read_telemetry(spark, root), target or scratch_root(spark, operator.__name__), **options)

    return job


erase_accounts = into_dataset(accounts.erase_accounts)
merge_duplicate_accounts = into_dataset(accounts.merge_duplicate_accounts)
archive_old_conversations = into_dataset(archive.archive_old_conversations)
publish_consistent_dataset = into_dataset(publish.publish_consistent_dataset)
nightly_refresh = into_dataset(nightly.nightly_refresh)
build_message_facts = into_dataset(facts.build_message_facts)
export_sql_script = into_dataset(script.export_sql_script)
optimize_dataset_layout = into_dataset(layout.optimize_dataset_layout)


def conversation_transcripts(spark: SparkSession, root: str, target: str | None = None, page_size: int = 1000) -> DataFrame:
    """Write all conversations as pages of turns; returns what was written."""
    pages = transcripts.conversation_transcripts(read_telemetry(spark, root), page_size)
    version = publish_tables(spark, target or scratch_root(spark, "conversation_transcripts"), {"transcripts": pages})
    return spark.read.parquet(f"{version}/transcripts.parquet")


def seed_and_report(spark: SparkSession, root: str, target: str | None = None, **volumes) -> DataFrame:
    """Publish a synthetic dataset in ``target``, run the six standing reports over it and write their
    results under ``target/reports``; returns the model usage report.  The other keyword arguments are
    the fields of ``SeedConfig``."""
    target = target or scratch_root(spark, "seed_and_report")
    seed_chat_dataset(spark, root, target, **volumes)
    t, as_of = read_telemetry(spark, target), generate.SeedConfig(**volumes).as_of
    results = {report.__name__: report(t, as_of) for report in reports.WINDOWED_REPORTS}
    version = publish_tables(spark, f"{target}/reports", {**results, "recent_messages": reports.recent_messages(t)})
    return spark.read.parquet(f"{version}/model_usage.parquet")


def publish_pseudonymous_dataset(spark: SparkSession, root: str, target: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish a dataset without personal data.  Without ``secret`` a random one is used and forgotten, so that
    no later run gives the same keys."""
    target = target or scratch_root(spark, "publish_pseudonymous_dataset")
    return publish.publish_pseudonymous_dataset(read_telemetry(spark, root), target, secret or secrets.token_hex(32))
