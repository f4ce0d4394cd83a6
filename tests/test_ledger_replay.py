"""The parallel replay agrees with a sequential walk of the contract."""

import pytest
from pyspark.sql import functions as F

from custodian.operators.ledger import LedgerState
from custodian.session import prepare
from custodian.sources.calls import read_clean_calls
from tests.ledger_model import replay


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check(spark, data_dir, width):
    prepare(spark)
    calls = read_clean_calls(spark, data_dir)
    state = LedgerState(calls, width=width)
    model = replay(_rows(state.calls))

    got = {(r["ledger"], r["seq"]): (r["accepted"], r["error"]) for r in _rows(state.outcomes)}
    assert got == model["outcomes"]

    reg = sorted((r["ledger"], r["item_id"], r["item_hash"], r["seq"]) for r in _rows(state.registry))
    assert reg == sorted(model["registry"])

    upd = sorted(
        (r["ledger"], r["item_id"], r["update_index"], r["seq"], r["actor"], r["status"], r["note"], r["item_hash"])
        for r in _rows(state.updates)
    )
    assert upd == sorted(model["updates"])

    own = sorted(tuple(r) for r in state.owners.collect())
    assert own == sorted(model["owners"])

    grants = sorted(
        (r["ledger"], r["address"], r["allowed"], r["from_seq"], r["to_seq"]) for r in _rows(state.grants)
    )
    assert grants == sorted(model["grants"])
    assert state.grants.filter(F.col("current") != F.col("to_seq").isNull()).count() == 0


def test_replay_matches_sequential_walk(spark, small_dir):
    _check(spark, small_dir, width=1 << 20)


def test_replay_with_tiny_buckets_matches(spark, tiny_dir):
    # Buckets of 16 seq values force the cross-bucket carry paths.
    _check(spark, tiny_dir, width=16)


def test_replay_on_dirty_copy(spark, odd_dir):
    _check(spark, odd_dir, width=64)
