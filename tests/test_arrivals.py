"""Expected arrivals, learned from made-up shipments whose durations follow a known rule."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from custodian.jobs import shipments as jobs
from custodian.plans import arrivals

START = dt.datetime(2026, 1, 1)
SCHEMA = (
    "shipment_id long, item_id string, carrier string, dispatch_place string, delivery_place string, "
    "distance_km int, left_at timestamp, arrived_at timestamp"
)
SPEED = {"fast": 0.5, "slow": 2.0, None: 1.0}


def made_up(n, days, seed=1):
    """Shipments that take an hour for every 10 km, times their carrier's factor and some luck."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        carrier, (a, b, km) = rng.choice(list(SPEED)), rng.choice([("x", "y", 300), ("y", "z", 900), ("z", "x", 2400)])
        left = START + dt.timedelta(hours=rng.uniform(0, 24 * days))
        hours = km / 10 * SPEED[carrier] * math.exp(rng.gauss(0, 0.1))
        rows.append((k, "item", carrier, a, b, None if k % 20 == 0 else km, left, left + dt.timedelta(hours=hours)))
    return rows


@pytest.fixture(scope="module")
def shipped(spark):
    return spark.createDataFrame(made_up(1500, 100), SCHEMA)


def test_forecasts_follow_carrier_and_distance(spark, shipped):
    error = arrivals.forecast_errors(shipped, START + dt.timedelta(days=100)).first()
    assert error["shipments"] > 300 and error["model_error"] < 0.3 * error["median_error"]


def test_nothing_later_is_used(spark, shipped):
    now = START + dt.timedelta(days=50)
    moved = shipped.withColumn("arrived_at", F.when(F.col("arrived_at") > now, F.col("arrived_at") + F.expr("INTERVAL 90 DAYS")).otherwise(F.col("arrived_at")))
    one, two = ({r["shipment_id"]: r["expected_at"] for r in arrivals.expected_arrivals(t, now).collect()} for t in (shipped, moved))
    assert one.keys() == two.keys() and len(one) > 10
    assert all(abs((one[k] - two[k]).total_seconds()) < 60 for k in one)
    assert all(at > now for at in one.values())


def test_open_shipments_count_as_at_least_so_long(spark):
    """Half of the shipments never arrive while known, so a fit on the others alone would be too short."""
    now = START + dt.timedelta(days=10)
    rows = [(k, "item", "c", "x", "y", 100, START, START + dt.timedelta(days=1 + k % 20)) for k in range(400)]
    known = arrivals.known_at(spark.createDataFrame(rows, SCHEMA), now)
    assert known.filter("finished = 1").count() == 200
    model = arrivals.fit(known)
    median = model.scales(known.limit(1)).select(model.expected_hours(F.lit(0.0))).first()[0] / 24
    finished_alone = 5.5
    assert median > finished_alone + 2


def test_job_beats_the_median_on_later_shipments(spark, small_dir, tmp_path):
    found = jobs.delivery_eta_model(spark, small_dir, str(tmp_path))
    assert found.count() > 0 and found.filter("expected_at IS NULL OR expected_at <= left_at").count() == 0
    error = spark.read.parquet(f"{tmp_path}/evaluation").first()
    assert error["shipments"] > 100 and error["model_error"] < error["median_error"]
