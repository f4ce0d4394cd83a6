"""Unusual senders among made-up ones, and agreement with people's findings."""

import datetime as dt
import random

from custodian.jobs import relay
from custodian.plans import senders

SCHEMA = "call_id long, called_at timestamp, sender string, ledger string, method string, reverted boolean"


def made_up():
    """Forty ordinary senders, and four that differ from them in one way each."""
    rng = random.Random(3)
    rows = []
    for k in range(40):
        for _ in range(rng.randrange(20, 60)):
            hour = rng.gauss(12, 2) % 24
            rows.append((f"0xAB{k}", rng.randrange(150), hour, "updateItem", rng.random() < 0.05))
    for name in ("rejected", "rights", "crowded", "odd_hours"):
        for n in range(40):
            hour = rng.uniform(0, 24) if name == "odd_hours" else 9 if name == "crowded" else rng.gauss(12, 2) % 24
            method = "setAuthorized" if name == "rights" and n % 2 else "updateItem"
            rows.append((name, n % 3 if name == "crowded" else rng.randrange(150), hour, method, True if name == "rejected" and n % 2 else None))
    start = dt.datetime(2026, 1, 1)
    return [(i, start + dt.timedelta(days=day, hours=hour), s, "L", m, r) for i, (s, day, hour, m, r) in enumerate(rows)]


def test_each_kind_of_unusual_sender_is_found_with_its_reason(spark):
    got = senders.unusual_senders(spark.createDataFrame(made_up(), SCHEMA)).collect()
    assert {r["sender"]: r["reason"] for r in got if r["unusual"]} == {k: k for k in senders.KINDS}
    assert len(got) == 44 and all(r["sender"] == r["sender"].lower() for r in got)
    assert next(r for r in got if r["sender"] == "rights")["rights"] == 20


def test_one_bad_call_is_no_evidence(spark):
    rows = made_up() + [(10_000, dt.datetime(2026, 2, 1, 3), "single", "L", "transferOwnership", True)]
    got = {r["sender"]: r for r in senders.unusual_senders(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not got["single"]["unusual"] and got["single"]["score"] > 0


def test_no_calls(spark):
    assert senders.unusual_senders(spark.createDataFrame([], SCHEMA)).count() == 0


def test_verdicts_fit_the_findings_of_reviewers(spark, small_dir, tmp_path):
    judged = relay.anomalous_sender_detection(spark, small_dir, str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/evaluation").first()
    assert judged.count() >= found["reviewed"] > 100
    assert found["precision"] > 0.7 and found["recall"] > 0.6
