"""Event-log jobs: decoding, id resolution, histories, and the notification streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.jobs.common import output_root
from custodian.plans import logs, lookups, deployments, scans
from custodian.jobs.ledger import ledger_state
from custodian.session import prepare

from custodian.sources.tables import read_optional, read_table
from custodian.streaming import logs as log_stream
from custodian.streaming import webhook
from custodian.streaming.runner import table_stream

_c = F.col
BROADCAST_NETWORKS = 10_000


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return logs.decode_event_logs(read_table(spark, data_dir, "event_logs"))


def _digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all ids in the catalog or in any ledger call, also a malformed or rejected one."""
    calls = read_table(spark, data_dir, "ledger_calls").where("item_id IS NOT NULL").select("item_id")
    return logs.known_id_digests(read_table(spark, data_dir, "catalog_items").select("item_id").union(calls))


def decode_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the three ledger events; unknown and malformed logs flagged."""
    return _decoded(spark, data_dir)


def resolve_event_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item events tied to their plain ids through the id digest."""
    return logs.resolve_event_items(_decoded(spark, data_dir), _digests(spark, data_dir))


def history_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update histories rebuilt from the event logs alone."""
    return logs.history_from_logs(_decoded(spark, data_dir), _digests(spark, data_dir))


def update_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification envelope of every item update event, with the resolved id when known."""
    updates = log_stream.item_updates(_decoded(spark, data_dir))
    named = updates.join(_digests(spark, data_dir), "item_topic", "left")
    return log_stream.notification_payload(named).select("ledger", "seq", "item_id", "payload")


# -- streams ------------------------------------------------------------------

def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all micro-batches wrote to a table, without their ids."""
    return read_optional(spark, path, schema + ", batch bigint").drop("batch")


def watch_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None, ledgers: list[str] | None = None) -> DataFrame:
    """Follow ItemUpdated logs from the raw log stream (all ledgers unless named)."""
    prepare(spark)
    root = output_root(spark, out_dir, "watch")

    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    log_stream.follow_updates(spark, root, table_stream(spark, data_dir, "event_logs"), write, ledgers)
    return _read_batches(spark, f"{root}/updates", log_stream.WATCH_SCHEMA)


def deliver_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sender: Callable[[str], bool] | None = None
) -> DataFrame:
    """Follow ItemUpdated logs, log the notification of each and post it once to the webhook.

    The outcome is 'sent' or 'failed' as the receiver answers, and 'logged' without a
    ``sender``.  A repeated task or batch, or a restart, posts nothing again
    (see ``custodian.streaming.webhook``).
    """
    prepare(spark)
    root = output_root(spark, out_dir, "notify")
    digests = _digests(spark, data_dir).cache()

    def notify(updates: DataFrame, batch_id: int) -> None:
        notes = log_stream.notification_payload(updates.join(digests, "item_topic", "left")).select("ledger", "seq", "payload")
        logged = f"{root}/payload_log/batch={batch_id}"
        notes.write.mode("overwrite").parquet(logged)
        notes = spark.read.schema(notes.schema).parquet(logged)
        if sender is None:
            outcomes = notes.withColumn("outcome", F.lit("logged"))
        else:
            outcomes = webhook.post_once(notes, sender, f"{root}/journal/{batch_id}")
        outcomes.write.mode("overwrite").parquet(f"{root}/deliveries/batch={batch_id}")

    log_stream.follow_updates(spark, root, table_stream(spark, data_dir, "event_logs"), notify)
    digests.unpersist()
    return _read_batches(spark, f"{root}/deliveries", "ledger string, seq bigint, payload string, outcome string")


def notify_item_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sender: Callable[[str], bool] | None = None
) -> DataFrame:
    """Notification payload of every ItemUpdated log, delivered as by ``deliver_notifications``."""
    return deliver_notifications(spark, data_dir, out_dir, sender).select("ledger", "seq", "payload")


def webhook_delivery_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, receiver: Callable[[str], bool] | None = None
) -> DataFrame:
    """Post every update notification once and tell which the receiver took, with the size of each body.

    Without a ``receiver`` a stand-in answers, which refuses bodies of more than 1,024 bytes.
    """
    sender = receiver or webhook.size_limited_receiver()
    return deliver_notifications(spark, data_dir, out_dir, sender).select(
        "ledger", "seq", F.octet_length("payload").cast("long").alias("body_bytes"), "outcome"
    )


def stream_latest_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A latest-status table per ``(ledger, item_topic)`` kept from the log stream.

    Every micro-batch adds one row for each item it touches: the item's update with the
    highest ``seq`` and the number of its updates.  The table merges these rows by
    ``seq``, so a late log never replaces a newer update.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "latest-status")
    newest = F.max_by(F.struct("status", "actor", "note", "ts", "seq"), "seq").alias("last")
    keys = ("ledger", "item_topic")

    def merge(updates: DataFrame, batch_id: int) -> None:
        changed = updates.groupBy(*keys).agg(newest, F.count(F.lit(1)).alias("updates"))
        changed.select(*keys, "last.*", "updates").write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    log_stream.follow_updates(spark, root, table_stream(spark, data_dir, "event_logs"), merge)
    schema = "ledger string, item_topic string, status int, actor string, note string, ts timestamp, seq bigint, updates bigint"
    merged = _read_batches(spark, f"{root}/changes", schema).groupBy(*keys).agg(newest, F.sum("updates").alias("updates"))
    return merged.select(*keys, "last.status", "last.actor", "last.note", "last.ts", "updates")


# -- registration check across networks -----------------------------------------

def registration_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every scanned item id against each network's newest ledger.

    A ledger with clean calls answers from its replayed registry; one known
    only from its event logs answers from its ItemRegistered logs, matched by
    the Keccak digest of the id.
    """
    prepare(spark)
    latest = deployments.latest_deployment(read_table(spark, data_dir, "deployment_log")).select("network", "ledger")
    probes = scans.resolve_scans(read_table(spark, data_dir, "label_scans")).select("item_id").filter(_c("item_id").isNotNull()).distinct()
    probes = logs.known_id_digests(probes)
    state = ledger_state(spark, data_dir)
    with_calls = state.calls.select("ledger").distinct().withColumn("replayed", F.lit(True))
    from_calls = lookups.current_hashes(state.registry).withColumnRenamed("item_hash", "call_hash")
    decoded = logs.decode_event_logs(read_table(spark, data_dir, "event_logs"))
    from_logs = decoded.filter(
        _c("error").isNull() & (_c("event") == K.EV_REGISTERED) & (_c("item_hash") != F.lit(K.ZERO_HASH))
    ).groupBy("ledger", "item_topic").agg(F.max_by("item_hash", "seq").alias("log_hash"))
    # One row per (network, probe).  There is one newest deployment per network;
    # that side is broadcast only when its size is checked to be small.
    latest = latest.cache()
    grid = probes.crossJoin(F.broadcast(latest) if latest.count() <= BROADCAST_NETWORKS else latest)
    joined = (
        grid.join(with_calls, "ledger", "left")
        .join(from_calls, ["ledger", "item_id"], "left")
        .join(from_logs, ["ledger", "item_topic"], "left")
    )
    found = F.when(_c("replayed").isNotNull(), _c("call_hash")).otherwise(_c("log_hash"))
    item_hash = F.coalesce(found, F.lit(K.ZERO_HASH))
    return joined.select(
        "network", "ledger", "item_id", item_hash.alias("item_hash"),
        F.when(item_hash != F.lit(K.ZERO_HASH), found.isNotNull()).alias("registered"),
    )



