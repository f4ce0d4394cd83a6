"""Stall risks: labels and features of made-up shipments, no use of later rows, and a score on later weeks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custodian.jobs import shipments as jobs
from custodian.plans import stalls
from custodian.sources.tables import read_table

NOW = dt.datetime(2026, 6, 1)
SHIPMENTS = "shipment_id long, item_id string, carrier string, dispatch_place string, delivery_place string, distance_km int"


def test_labels_and_features_at_weekly_marks(spark):
    """Days before NOW at which made-up shipments were updated, and with which status."""
    steps = {
        1: [(30, 1), (29, 2), (15, 3), (12, 5)],
        2: [(22, 2), (20, 3), (20, 3), (16, 5), (1, 6)],
        3: [(3, 2)],
        4: [(40, 2)],
    }
    updates = [(k, NOW - dt.timedelta(days=d), status) for k, found in steps.items() for d, status in found]
    shipments = spark.createDataFrame([(k, "i", None, "x", None, None) for k in steps], SHIPMENTS)
    marked = stalls.marks(stalls.pauses(shipments, spark.createDataFrame(updates, "shipment_id long, ts timestamp, status int"), NOW))
    got = {(r["shipment_id"], r["weeks_ago"]): (r["label"], round(r["silent_days"], 6), round(r["days_under_way"], 6)) for r in marked.collect()}
    assert got == {
        (1, 4): (1.0, 1.0, 2.0),
        (1, 2): (0.0, 1.0, 16.0),
        (2, 3): (0.0, 1.0, 1.0),
        (3, 0): (None, 3.0, 3.0),
        (4, 5): (1.0, 5.0, 5.0),
    }


def test_a_model_of_the_past_uses_no_later_row(spark, small_dir):
    shipments, updates = (read_table(spark, small_dir, t) for t in ("shipments", "shipment_updates"))
    now = updates.agg(F.max("ts")).first()[0]
    cut = F.lit(now - dt.timedelta(weeks=8)).cast("timestamp")
    one, two = (stalls.fit(stalls.marks(stalls.pauses(shipments, u, now)), 8) for u in (updates, updates.filter(F.col("ts") <= cut)))
    assert one.coefficients.toArray() == pytest.approx(two.coefficients.toArray(), rel=1e-3)


def test_job_ranks_later_stalls(spark, small_dir, tmp_path):
    risks = jobs.stall_risk_classifier(spark, small_dir, str(tmp_path))
    assert risks.count() > 10 and risks.filter("risk < 0 OR risk > 1 OR silent_days >= 7").count() == 0
    assert spark.read.parquet(f"{tmp_path}/evaluation").first()["auc"] > 0.75
