"""Reports over the log of calls made to the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.canonical import in_u32, norm_role
from chatlens.functions.grouping import event_bucket

SLOT_SECONDS = 600


def conversation_model_switches(requests: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations with turns that another model than their own answered.

    The call with the largest id that names a turn answered it.  Turns of
    unknown conversations are left out.
    """
    call = F.max(F.struct("id", "conversation_id", "model_id", "started_at")).alias("call")
    turns = requests.where("message_id is not null").groupBy("message_id").agg(call).select("call.*")
    # One row for each conversation and model before the join, however busy the conversation.
    turns = turns.groupBy("conversation_id", "model_id").agg(F.count("*").alias("turns"), F.min("started_at").alias("first_at"))
    own = conversations.select(F.col("id").alias("conversation_id"), F.col("model_id").alias("own_model_id")).distinct()
    other = F.col("model_id") != F.col("own_model_id")
    return turns.join(own, "conversation_id").groupBy("conversation_id", "own_model_id").agg(
        F.sum("turns").alias("answered_turns"),
        F.sum(F.when(other, F.col("turns"))).alias("switched_turns"),
        F.count_if(other).alias("other_models"),
        F.min(F.when(other, F.col("first_at"))).alias("first_switch_at"),
    ).where("other_models > 0")


CONVERSATION_MODEL_SWITCHES_SQL = """
WITH turns AS (SELECT DISTINCT ON (message_id) * FROM chat_request WHERE message_id IS NOT NULL ORDER BY message_id, id DESC),
own AS (SELECT DISTINCT * FROM chat_conversation)
SELECT t.conversation_id, o.model_id AS own_model_id, count(*) AS answered_turns,
       count(*) FILTER (t.model_id <> o.model_id) AS switched_turns,
       count(DISTINCT t.model_id) FILTER (t.model_id <> o.model_id) AS other_models,
       min(t.started_at) FILTER (t.model_id <> o.model_id) AS first_switch_at
FROM turns t JOIN own o ON o.id = t.conversation_id
GROUP BY ALL HAVING count(*) FILTER (t.model_id <> o.model_id) > 0
"""


def model_request_reliability(requests: DataFrame) -> DataFrame:
    """Per day and model of a request's first call: requests answered at once,
    after retries, by another model, or never.  Repeated log rows are no retries."""
    calls = requests.select("id", "request_id", "model_id", "started_at", (norm_role("status") == "ok").alias("ok"))
    by_request = calls.groupBy("request_id").agg(
        F.min(F.struct("id", "model_id", "started_at", "ok")).alias("first"),
        F.min(F.when(F.col("ok"), F.struct("id", "model_id"))).alias("answer"),
        F.count_distinct("id").alias("calls"),
    )
    later = ~F.col("first.ok") & F.col("answer").isNotNull()
    return by_request.groupBy(F.to_date("first.started_at").alias("day"), F.col("first.model_id").alias("model_id")).agg(
        F.count("*").alias("requests"),
        F.sum(F.col("calls") - 1).alias("retries"),
        F.count_if(F.col("first.ok")).alias("answered_first"),
        F.count_if(later).alias("answered_later"),
        F.count_if(later & (F.col("answer.model_id") != F.col("first.model_id"))).alias("answered_elsewhere"),
        F.count_if(F.col("answer").isNull()).alias("unanswered"),
    )


MODEL_REQUEST_RELIABILITY_SQL = """
WITH calls AS (SELECT DISTINCT id, request_id, model_id, started_at, lower(trim(status)) = 'ok' AS ok FROM chat_request),
r AS (SELECT arg_min(started_at, id) AS started_at, arg_min(model_id, id) AS model_id, arg_min(ok, id) AS first_ok,
             arg_min(model_id, id) FILTER (ok) AS answered_by, count(*) AS calls
      FROM calls GROUP BY request_id)
SELECT CAST(started_at AS DATE) AS day, model_id, count(*) AS requests, sum(calls - 1) AS retries,
       count(*) FILTER (first_ok) AS answered_first,
       count(*) FILTER (NOT first_ok AND answered_by IS NOT NULL) AS answered_later,
       count(*) FILTER (NOT first_ok AND answered_by <> model_id) AS answered_elsewhere,
       count(*) FILTER (answered_by IS NULL) AS unanswered
FROM r GROUP BY ALL
"""


def peak_concurrent_calls(requests: DataFrame) -> DataFrame:
    """Per day and model, the largest number of calls in progress at once and when it was first reached.

    A call is in progress from its start until ``latency_ms`` later, exclusive.
    It counts on every day that it touches.  Repeated log rows count once, and
    latencies outside the unsigned 32-bit range are skipped.

    Starts and ends are summed per instant, then per slot of ten minutes.  A
    running sum over a model's slots gives the calls that each slot begins with,
    so no task orders all calls of a busy model.
    """
    calls = requests.where(in_u32("latency_ms") & (F.col("latency_ms") > 0)).select("id", "model_id", "started_at", "latency_ms").distinct()
    end = F.timestamp_add("MILLISECOND", F.col("latency_ms"), F.col("started_at"))
    # The number does not change at midnight, but may be a day's largest there.
    nights = F.datediff(end, "started_at")
    midnights = F.transform(
        F.when(nights > 0, F.sequence(F.lit(1), nights)).otherwise(F.array().cast("array<int>")),
        lambda n: F.struct(F.date_add(F.to_date("started_at"), n).cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")),
    )
    ends = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))
    )
    changes = calls.select("model_id", F.inline(F.concat(ends, midnights)))
    changes = changes.groupBy("model_id", "at").agg(F.sum("change").alias("change")).withColumn("slot", event_bucket("at", SLOT_SECONDS))

    earlier = Window.partitionBy("model_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = changes.groupBy("model_id", "slot").agg(F.sum("change").alias("change"))
    slots = slots.select("model_id", "slot", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("model_id", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.join(slots, ["model_id", "slot"]).withColumn("calls", F.col("before") + F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("calls")).alias("calls"), F.date_trunc("MILLISECOND", "at").cast("timestamp_ntz").alias("at"))).alias("peak")
    return running.where("calls > 0").groupBy(F.to_date("at").alias("day"), "model_id").agg(peak).select(
        "day", "model_id", (-F.col("peak.calls")).alias("peak_calls"), F.col("peak.at").alias("peak_at")
    )


PEAK_CONCURRENT_CALLS_SQL = """
WITH calls AS (SELECT DISTINCT id, model_id, started_at AS a, started_at + to_milliseconds(latency_ms) AS b
               FROM chat_request WHERE latency_ms BETWEEN 1 AND 4294967295),
nights AS (SELECT model_id, unnest(generate_series(CAST(a AS DATE) + 1, CAST(b AS DATE), INTERVAL 1 DAY)) AS m FROM calls),
changes AS (SELECT model_id, a AS m, 1 AS change FROM calls UNION ALL SELECT model_id, b, -1 FROM calls
            UNION ALL SELECT model_id, m, 0 FROM nights),
sums AS (SELECT model_id, m, sum(change) AS change FROM changes GROUP BY ALL),
running AS (SELECT model_id, m, sum(change) OVER (PARTITION BY model_id ORDER BY m) AS n FROM sums)
SELECT CAST(m AS DATE) AS day, model_id, max(n) AS peak_calls, arg_min(m, (-n, m)) AS peak_at
FROM running WHERE n > 0 GROUP BY ALL
"""


def reconcile_call_log(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Answers that the log of calls or the message table lacks, or that they record differently.

    The call with the largest id that names a message counts.  Of several
    stored versions of an answer, one that fits the call is enough.
    """
    call = F.max(F.struct("id", "conversation_id", "latency_ms")).alias("call")
    calls = requests.where("message_id is not null").groupBy("message_id").agg(call)
    # The versions of an id are few, and equal ones count once.
    version = F.when(norm_role() == "assistant", F.struct("conversation_id", "latency_ms"))
    stored = messages.groupBy(F.col("id").alias("message_id")).agg(F.collect_set(version).alias("answers"), F.lit(True).alias("found"))
    both = calls.join(stored, "message_id", "full")
    called = F.struct("call.conversation_id", "call.latency_ms")
    finding = (
        F.when(F.col("found").isNull(), "no_message")
        .when(F.col("call").isNull(), F.when(F.size("answers") > 0, "no_call"))
        .when(~F.array_contains("answers", called), "differs")
    )
    return both.select("message_id", finding.alias("finding"), F.col("call.id").alias("call_id")).where("finding is not null")


RECONCILE_CALL_LOG_SQL = """
WITH c AS (SELECT DISTINCT ON (message_id) message_id, id, conversation_id, latency_ms
           FROM chat_request WHERE message_id IS NOT NULL ORDER BY message_id, id DESC),
a AS (SELECT DISTINCT id, conversation_id, latency_ms FROM chat_message WHERE lower(trim(role)) = 'assistant')
SELECT message_id, 'no_message' AS finding, id AS call_id FROM c WHERE message_id NOT IN (SELECT id FROM chat_message)
UNION ALL SELECT DISTINCT id, 'no_call', NULL FROM a WHERE id NOT IN (SELECT message_id FROM c)
UNION ALL SELECT message_id, 'differs', id FROM c
WHERE message_id IN (SELECT id FROM chat_message)
  AND NOT EXISTS (FROM a WHERE a.id = c.message_id AND a.conversation_id = c.conversation_id AND a.latency_ms = c.latency_ms)
"""
