"""Relay jobs: senders that call unlike the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.jobs.common import output_root, write_table
from custodian.plans import senders
from custodian.session import prepare
from custodian.sources.tables import read_table


def anomalous_sender_detection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sender of the relay with a score of how unusual its calls are, and why.

    People's findings play no part in it; the table ``evaluation`` compares the verdicts with them.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "senders")
    judged = write_table(senders.unusual_senders(read_table(spark, data_dir, "relay_calls")), f"{root}/senders", partition_by=None)
    write_table(senders.agreement(judged, read_table(spark, data_dir, "sender_reviews")), f"{root}/evaluation", partition_by=None)
    return judged
