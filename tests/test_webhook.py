"""Notifications are offered to a webhook once, whatever is repeated."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from custodian.jobs import logs
from custodian.streaming.webhook import Journal, post_once, size_limited_receiver, webhook_sender


def _receiver(path, refuse="", lost_at=None):
    """A made-up receiver that writes down what it is offered; it may take the whole task down with it."""

    def send(payload):
        with open(path, "a") as f:
            f.write(payload + "\n")
        if lost_at is not None and payload == lost_at:
            os._exit(1)
        if "error" in payload:
            raise OSError("made up for the test")
        return not refuse or refuse not in payload

    return send


def _notes(spark, n):
    rows = [("0xab" if k % 3 else "0xcd", k, f"note-{k}" + ("-error" if k % 10 == 0 else "-no" if k % 10 == 1 else "")) for k in range(n)]
    return spark.createDataFrame(rows, "ledger string, seq long, payload string")


def test_answers_are_recorded_and_repeats_offer_nothing(spark, tmp_path):
    seen = str(tmp_path / "seen")
    notes, journal = _notes(spark, 300), str(tmp_path / "journal")
    first = {(r["ledger"], r["seq"]): r["outcome"] for r in post_once(notes, _receiver(seen, "-no"), journal).collect()}
    assert Counter(first.values()) == {"sent": 240, "failed": 60}
    assert all((outcome == "failed") == (seq % 10 < 2) for (_, seq), outcome in first.items())
    again = {(r["ledger"], r["seq"]): r["outcome"] for r in post_once(notes, _receiver(seen), journal).collect()}
    assert again == first
    assert sorted(open(seen).read().split()) == sorted(r["payload"] for r in notes.collect())


def test_a_lost_task_offers_nothing_again(spark, tmp_path):
    seen = str(tmp_path / "seen")
    notes, journal = _notes(spark, 300), str(tmp_path / "journal")
    with pytest.raises(Exception, match="(?i)python worker"):
        post_once(notes, _receiver(seen, lost_at="note-155"), journal).collect()
    before = set(open(seen).read().split())
    assert "note-155" in before
    outcomes = {r["seq"]: r["outcome"] for r in post_once(notes, _receiver(seen), journal).collect()}
    offered = Counter(open(seen).read().split())
    assert set(offered.values()) == {1} and len(offered) == 300
    assert outcomes[155] == "failed" and outcomes[156] == "sent"


def test_unfinished_lines_are_not_taken_for_answers(tmp_path):
    path = str(tmp_path / "part")
    with open(path, "w") as f:
        f.write("\n0xab 1 offered\n0xab 1 sent\n0xab 2 offered\n0xab 2 se")
    calls = []
    journal = Journal(path)
    sender = lambda payload: calls.append(payload) or True
    assert [journal.post("0xab", k, str(k), sender) for k in (1, 2, 3)] == ["sent", "failed", "sent"]
    journal.file.close()
    assert calls == ["3"]
    assert Journal(path).known == {("0xab", 1): "sent", ("0xab", 2): "offered", ("0xab", 3): "sent"}


def test_delivery_run_posts_every_notification_once_across_restarts(spark, tiny_dir, tmp_path):
    seen, out = str(tmp_path / "seen"), str(tmp_path / "out")
    logs.webhook_delivery_run(spark, tiny_dir, out, _receiver(seen))
    got = logs.webhook_delivery_run(spark, tiny_dir, out, _receiver(seen))
    want = logs.update_notifications(spark, tiny_dir)
    assert sorted(open(seen).read().splitlines()) == sorted(r["payload"] for r in want.collect())
    assert got.filter("outcome = 'sent'").count() == want.count() == got.count()


def test_delivery_run_without_a_webhook_refuses_long_bodies(spark, tiny_dir):
    got = {(r["ledger"], r["seq"]): (r["body_bytes"], r["outcome"]) for r in logs.webhook_delivery_run(spark, tiny_dir).collect()}
    want = {}
    for r in logs.update_notifications(spark, tiny_dir).collect():
        size = len(r["payload"].encode())
        want[r["ledger"], r["seq"]] = (size, "sent" if size <= 1024 else "failed")
    assert got == want
    receiver = size_limited_receiver()
    assert receiver("é" * 512) and not receiver("é" * 512 + "x")


def test_an_unreachable_webhook_is_an_error_of_the_sender():
    with pytest.raises(OSError):
        webhook_sender("file:///nowhere")("{}")


def test_notification_text(spark):
    from custodian.streaming.logs import notification_payload

    row = ("crate \"7\"", "0x01", "0xab", 3, 1_700_000_000, "line\nbreak é")
    updates = spark.createDataFrame([row, (None, *row[1:])], "item_id string, item_topic string, actor string, status int, t long, note string")
    got = [r["payload"] for r in notification_payload(updates.withColumn("ts", F.timestamp_seconds("t"))).collect()]
    rest = ',"actor":"0xab","status":3,"timestamp":1700000000,"note":"line\\nbreak é"}}'
    assert got == ['{"text":"ItemUpdated","payload":{"itemId":"crate \\"7\\""' + rest, '{"text":"ItemUpdated","payload":{"itemId":"0x01"' + rest]
