"""Streams over the event log: watching updates, notifying, keeping latest status.

Every micro-batch writes its rows under its own id, so a repeated batch replaces them.
Copies of a log (same ``(ledger, seq)``) that an earlier batch has seen are dropped;
what was seen is kept as spans of numbers (``custodian.operators.spans``), so it stays
small however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.jsontext import with_json_text
from custodian.operators.spans import SPAN_SCHEMA, extended, outside
from custodian.plans.logs import decode
from custodian.session import stage
from custodian.sources.tables import read_optional
from custodian.streaming.runner import drain

_c = F.col
WATCH_COLUMNS = ("ledger", "seq", "item_topic", "actor", "status", "ts", "note")
WATCH_SCHEMA = "ledger string, seq bigint, item_topic string, actor string, status int, ts timestamp, note string"


def follow_updates(
    spark: SparkSession, root: str, raw_logs: DataFrame, handle: Callable[[DataFrame, int], None], ledgers: list[str] | None = None
) -> None:
    """Run ``handle`` on the item updates of every micro-batch that no earlier batch held, until the input is drained."""

    def take(batch: DataFrame, batch_id: int) -> None:
        every = read_optional(spark, f"{root}/seen", SPAN_SCHEMA + ", batch bigint")
        seen = every.filter(_c("batch") == batch_id - 1).drop("batch")
        # The batch is read once, here: each reading of it goes through all columns of all its files.
        logs = stage(outside(earliest_updates(batch), seen), "new-logs")
        updates = logs.filter(_c("update").isNotNull()).select("ledger", "seq", "update.*")
        handle(updates.filter(_c("ledger").isin(*[x.lower() for x in ledgers])) if ledgers else updates, batch_id)
        extended(seen, logs).write.mode("overwrite").parquet(f"{root}/seen/batch={batch_id}")

    drain(raw_logs, f"{root}/_checkpoint", batch_fn=take)


def item_updates(decoded: DataFrame) -> DataFrame:
    """ItemUpdated logs without error."""
    return decoded.filter(_c("error").isNull() & (_c("event") == K.EV_UPDATED)).select(*WATCH_COLUMNS)


def earliest_updates(raw_logs: DataFrame) -> DataFrame:
    """One row per ``(ledger, seq)`` with ``update``, what its earliest copy says; null for any other log.

    Logs are decoded before their copies are brought together: a decoded update is much
    smaller than its topics and data, and of other logs only the number is kept.
    """
    decoded = decode(raw_logs.select(F.lower("ledger").alias("ledger"), "seq", "ingested_at", "topics", "data"))
    update = F.when(_c("error").isNull() & (_c("event") == K.EV_UPDATED), F.struct(*WATCH_COLUMNS[2:]))
    return decoded.groupBy("ledger", "seq").agg(F.min_by(update, "ingested_at").alias("update"))


def notification_payload(updates: DataFrame) -> DataFrame:
    """The notification envelope per update; the id falls back to the item topic."""
    inner = F.struct(
        F.coalesce("item_id", "item_topic").alias("itemId"), "actor", "status", F.unix_seconds("ts").alias("timestamp"), "note"
    )
    return with_json_text(updates, "payload", F.struct(F.lit(K.EV_UPDATED).alias("text"), inner.alias("payload")))


def _decoded_sql() -> str:
    from custodian.plans.logs import DECODE_EVENT_LOGS_SQL

    return DECODE_EVENT_LOGS_SQL


# Reference SQL (DuckDB): what the log streams hold once the input is drained.
WATCH_UPDATES_SQL = f"""
SELECT ledger, seq, item_topic, actor, status, ts, note
FROM ({_decoded_sql()}) WHERE event = 'ItemUpdated' AND error IS NULL
"""

STREAM_LATEST_STATUS_SQL = f"""
SELECT ledger, item_topic, arg_max(status, seq) AS status, arg_max(actor, seq) AS actor, arg_max(note, seq) AS note,
       arg_max(ts, seq) AS ts, count(*) AS updates
FROM ({WATCH_UPDATES_SQL}) GROUP BY ledger, item_topic
"""
