"""Call-stream jobs: ledger upkeep, hourly traffic, rejection bursts, activity sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from custodian.jobs.common import output_root
from custodian.session import prepare
from custodian.streaming import ledger as upkeep
from custodian.streaming.batchlogs import keep_up, read_log
from custodian.streaming.runner import table_stream


def _run_upkeep(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    prepare(spark)
    root = output_root(spark, out_dir, "ledger-stream")
    keep_up(spark, root, table_stream(spark, data_dir, "ledger_calls"), partial(upkeep.process_batch, spark, root))
    return root


def maintain_ledger_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every distinct clean call after the stream is drained: accepted, rejected or late."""
    root = _run_upkeep(spark, data_dir, out_dir)
    return read_log(spark, root, "outcomes").select("ledger", "seq", "outcome", "error")


def status_updates_per_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly status-update traffic from the call stream, too-late calls dropped.

    An hour is written as soon as the watermark has passed it, the last ones when the input is drained.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "hourly")
    keep_up(spark, root, table_stream(spark, data_dir, "ledger_calls"), partial(upkeep.count_hours, spark, root))
    return read_log(spark, root, "closed_hours").select("window_start", "status", "calls", "items")


def rejection_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Senders rejected at least ten times within a sliding hour of the call stream."""
    root = _run_upkeep(spark, data_dir, out_dir)
    return upkeep.rejection_bursts(read_log(spark, root, "timed_outcomes"))


def item_activity_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity sessions of every item's accepted updates from the call stream."""
    root = _run_upkeep(spark, data_dir, out_dir)
    return upkeep.activity_sessions(read_log(spark, root, "updates"))
