"""Shipment jobs: stock by place, expected arrivals and stall risks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.jobs.common import output_root, write_table
from custodian.plans import arrivals, stalls, stock
from custodian.session import prepare, stage
from custodian.sources.tables import read_table


def stock_by_place(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units of every item sent from, received at and under way to each place.

    The moves behind them go to the table ``moves``, each with the balance after it.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "stock")
    shipments, updates = (read_table(spark, data_dir, name) for name in ("shipments", "shipment_updates"))
    dispatched = stage(stock.dispatched_shipments(shipments, updates), "dispatched-shipments")
    write_table(stock.stock_moves(dispatched), f"{root}/moves", partition_by=None)
    return write_table(stock.stock_by_place(dispatched), f"{root}/stock", partition_by=None)


def delivery_eta_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When every shipment under way is expected to arrive, as of the newest shipment update.

    The table ``evaluation`` tells how far forecasts for later shipments were off, next
    to always naming the median duration.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "arrivals")
    shipments, updates = (read_table(spark, data_dir, name) for name in ("shipments", "shipment_updates"))
    dispatched = stage(stock.dispatched_shipments(shipments, updates), "dispatched-shipments")
    now = updates.agg(F.max("ts")).first()[0]
    write_table(arrivals.forecast_errors(dispatched, now), f"{root}/evaluation", partition_by=None)
    return write_table(arrivals.expected_arrivals(dispatched, now), f"{root}/expected", partition_by=None)


def stall_risk_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The risk of every shipment under way that it soon goes seven days without an update.

    The table ``evaluation`` holds the area under the ROC curve over the last weeks, for
    a model that knew nothing of them.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "stalls")
    shipments, updates = (read_table(spark, data_dir, name) for name in ("shipments", "shipment_updates"))
    now = updates.agg(F.max("ts")).first()[0]
    paused = stage(stalls.pauses(shipments, updates, now), "pauses")
    marked = stage(stalls.marks(paused), "weekly-marks")
    write_table(spark.createDataFrame([(stalls.later_auc(marked),)], "auc double"), f"{root}/evaluation", partition_by=None)
    return write_table(stalls.stall_risks(marked), f"{root}/risks", partition_by=None)
