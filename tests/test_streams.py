"""Streams end with the same result as the batch jobs, and restarts add nothing."""

import datetime as dt
import os
import tempfile
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from custodian.jobs import ledger, logs, streams
from custodian.sources.schemas import LEDGER_CALLS
from custodian.streaming.runner import table_stream


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture
def file_by_file(monkeypatch):
    """Every file is a micro-batch, also of those that wait together."""
    monkeypatch.setattr(streams, "table_stream", partial(table_stream, files_per_trigger=1))


def test_ledger_stream_equals_batch_replay_of_on_time_calls(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="ledger-stream-", dir="/tmp")
    streamed = streams.maintain_ledger_stream(spark, tiny_dir, out)
    late = ledger.late_calls(spark, tiny_dir, os.path.join(out, "late-check"))
    assert _rows(streamed.filter("outcome = 'late'"), ["ledger", "seq"]) == _rows(late, ["ledger", "seq"])
    # A rerun resumes from the checkpoint: nothing new arrives, the result stays.
    again = streams.maintain_ledger_stream(spark, tiny_dir, out)
    assert _rows(again, ["ledger", "seq", "outcome"]) == _rows(streamed, ["ledger", "seq", "outcome"])
    clean = ledger.ingest_calls(spark, tiny_dir, os.path.join(out, "ingest"))
    assert streamed.count() == clean.count()


def test_notifications_stream_once_per_log_and_survive_restart(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="notify-", dir="/tmp")
    first = logs.deliver_notifications(spark, tiny_dir, out)
    batch = logs.update_notifications(spark, tiny_dir)
    assert _rows(first, ["ledger", "seq", "payload"]) == _rows(batch, ["ledger", "seq", "payload"])
    assert first.filter(F.col("outcome") != "logged").count() == 0
    again = logs.deliver_notifications(spark, tiny_dir, out)
    assert again.count() == first.count()


def test_watch_updates_matches_decoded_logs(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="watch-", dir="/tmp")
    streamed = logs.watch_updates(spark, tiny_dir, out)
    decoded = logs.decode_event_logs(spark, tiny_dir).filter("event = 'ItemUpdated' AND error IS NULL")
    cols = ["ledger", "seq", "item_topic", "actor", "status", "ts", "note"]
    assert _rows(streamed, cols) == _rows(decoded, cols)


def test_ledger_stream_in_many_micro_batches_equals_one(spark, tmp_path_factory, file_by_file):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "ledger_calls.parquet")
    table = pq.read_table(src)
    split = str(tmp_path_factory.mktemp("split"))
    os.makedirs(os.path.join(split, "ledger_calls.parquet"))
    n = table.num_rows
    for i, lo in enumerate(range(0, n, n // 4 + 1)):
        pq.write_table(table.slice(lo, n // 4 + 1), os.path.join(split, "ledger_calls.parquet", f"part-{i:03d}.parquet"))
        t = 1_700_000_000 + i
        os.utime(os.path.join(split, "ledger_calls.parquet", f"part-{i:03d}.parquet"), (t, t))
    many = streams.maintain_ledger_stream(spark, split, tempfile.mkdtemp(prefix="many-", dir="/tmp"))
    one = streams.maintain_ledger_stream(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="one-", dir="/tmp"))
    cols = ["ledger", "seq", "outcome", "error"]
    assert _rows(many, cols) == _rows(one, cols)


def test_ledger_stream_outcomes_equal_batch_replay(spark, tiny_dir):
    from custodian.operators.ledger import LedgerState
    from custodian.plans.ledger_reports import late_calls
    from custodian.session import prepare
    from custodian.sources.calls import read_clean_calls

    prepare(spark)
    streamed = streams.maintain_ledger_stream(spark, tiny_dir, tempfile.mkdtemp(prefix="replay-", dir="/tmp"))
    clean = read_clean_calls(spark, tiny_dir)
    on_time = clean.join(late_calls(clean).select("ledger", "seq"), ["ledger", "seq"], "left_anti")
    state = LedgerState(on_time)
    want = state.outcomes.select(
        "ledger", "seq", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("outcome"), "error"
    )
    cols = ["ledger", "seq", "outcome", "error"]
    assert _rows(streamed.filter("outcome != 'late'"), cols) == _rows(want, cols)


OWNER, WORKER = "0x" + "a1" * 20, "0x" + "b2" * 20
START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _call(seq, minute, arrived, method="updateItem", **values):
    """A made-up call of one ledger, ``minute`` and ``arrived`` counted from ``START``."""
    row = dict.fromkeys(LEDGER_CALLS.fieldNames())
    row |= {"ledger": "0x" + "c3" * 20, "seq": seq, "method": method, "sender": OWNER}
    row |= {"ts": START + dt.timedelta(minutes=minute), "ingested_at": START + dt.timedelta(minutes=arrived)}
    if method == "updateItem":
        row |= {"item_id": "crate", "status": 1, "note": f"note {seq}"}
    return row | values


def _land(folder, number, calls):
    """Add one file to the made-up call log."""
    os.makedirs(f"{folder}/ledger_calls.parquet", exist_ok=True)
    path = f"{folder}/ledger_calls.parquet/part-{number}.parquet"
    pq.write_table(pa.Table.from_pylist(calls, to_arrow_schema(LEDGER_CALLS)), path)
    os.utime(path, (1_700_000_000 + number,) * 2)
