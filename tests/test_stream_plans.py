"""Streams do each costly step once: the plans and writes that show it, on rows built here."""

from datetime import datetime, timezone
from custodian.plans.logs import decode
from custodian.sources.schemas import TABLES
from custodian.streaming import logs as log_stream
from custodian.streaming.logs import WATCH_SCHEMA, item_updates, notification_payload


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _counted(spark, table, rows):
    """Rows of a raw table, and a counter of how many were read; columns not given are null."""
    read, names = spark.sparkContext.accumulator(0), TABLES[table].fieldNames()

    def taken(row):
        read.add(1)
        return tuple(row.get(name) for name in names)

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(taken), TABLES[table], verifySchema=False), read


def _at(minute):
    return datetime(2026, 1, 2, 10 + minute // 60, minute % 60, tzinfo=timezone.utc)


def test_a_batch_of_logs_is_read_once(spark, tmp_path, monkeypatch):
    batch, read = _counted(spark, "event_logs", [{"ledger": "0xab", "seq": k, "ingested_at": _at(k)} for k in range(6)])
    monkeypatch.setattr(log_stream, "drain", lambda raw, checkpoint, batch_fn: batch_fn(raw, 0))
    log_stream.follow_updates(spark, str(tmp_path), batch, lambda updates, _: updates.collect())
    assert read.value == 6
    assert [(r["first"], r["last"]) for r in spark.read.parquet(f"{tmp_path}/seen").collect()] == [(0, 5)]


def test_filters_on_decoded_logs_do_not_decode_again(spark):
    raw = spark.range(3).selectExpr("'0xab' AS ledger", "id AS seq", "current_timestamp() AS ingested_at",
                                    "array(string(id)) AS topics", "string(id) AS data")
    filters = [line for line in _plan(item_updates(decode(raw))).splitlines() if "Filter" in line]
    assert filters and not any("unhex" in line or "RLIKE" in line for line in filters)


def test_payload_is_written_in_one_go(spark):
    note = 'a"b\\u001B \x1b\x0b\n\\'
    row = ("0xab", 1, "0x01", None, 3, datetime(2026, 1, 2, tzinfo=timezone.utc), note)
    updates = spark.createDataFrame([row], WATCH_SCHEMA).selectExpr("*", "string(null) AS item_id")
    made = notification_payload(updates)
    assert made.first()["payload"] == (
        '{"text":"ItemUpdated","payload":{"itemId":"0x01","actor":null,"status":3,"timestamp":1767312000,'
        '"note":"a\\"b\\\\u001B \\u001b\\u000b\\n\\\\"}}'
    )
    assert _plan(made).count("to_json") + _plan(made).count("structstojson") <= 1
