"""Trust in keys, ledger moves, item records, split identities and stock: reference SQL and their laws."""

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custodian.jobs import labels, ledger, shipments
from custodian.operators.ledger import LedgerState
from custodian.operators.running import running_sum
from custodian.plans import  migration, stock, trust
from custodian.sources.calls import read_clean_calls


def plain(value):
    """Rows, lists and times in one form, whichever engine they come from."""
    if isinstance(value, dt.datetime):
        return (value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value).isoformat()
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return value


def answers(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ledger_calls", "catalog_items", "shipments", "shipment_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted(map(plain, con.execute(sql).fetchall()), key=str)


def test_the_deployer_answers_for_every_item_write(spark, tiny_dir):
    state = LedgerState(read_clean_calls(spark, tiny_dir))
    writes = state.outcomes.filter("accepted AND method IN ('registerItem', 'updateItem')").groupBy("ledger").count()
    deployers = state.calls.filter("method = 'deploy' AND seq = 0").select("ledger", F.col("sender").alias("address"))
    found = trust.key_compromise_impact(state).join(deployers, ["ledger", "address"]).select("ledger", "writes")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, writes.collect()))


def test_small_stretches_change_nothing(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(migration, "STRETCH", 7)
    monkeypatch.setattr(trust, "LINKS", 2)
    state = LedgerState(read_clean_calls(spark, odd_dir), share=True)
    assert sorted(map(plain, migration.migration_calls(state).collect()), key=str) == answers(odd_dir, migration.MIGRATION_CALLS_SQL)
    assert sorted(map(plain, trust.key_compromise_impact(state).collect()), key=str) == answers(odd_dir, trust.KEY_COMPROMISE_IMPACT_SQL)


def test_histories_add_up_to_all_updates(spark, tiny_dir):
    passports = labels.item_passports(spark, tiny_dir)
    assert passports.agg(F.sum(F.size("history"))).first()[0] == ledger.record_updates(spark, tiny_dir).count()
    assert passports.filter("history IS NULL OR registrations IS NULL OR item_id IS NULL").count() == 0


def test_stock_moves_carry_the_balance(spark, small_dir):
    moves = stock.stock_moves(stock.dispatched_shipments(*(spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("shipments", "shipment_updates"))))
    columns = ["place", "item_id", "moved_at", "shipment_id", "units", "arrival", "balance"]
    assert sorted(map(plain, moves.select(*columns).collect()), key=str) == answers(small_dir, stock.STOCK_MOVES_SQL)


def test_stock_of_made_up_shipments(spark):
    at = lambda day: dt.datetime(2024, 5, day)
    sent = [(1, "A", "x", "y", 5), (2, "A", "y", None, 2), (3, "A", "x", "", 1), (4, "A", "x", "y", 9), (5, "B", "x", "x", 4)]
    updates = [(1, at(2), 2), (1, at(1), 5), (1, at(3), 5), (1, at(3), 5), (1, at(4), 6), (2, at(3), 2), (2, at(3), 6), (3, at(2), 2), (4, at(2), 5), (5, at(1), 2)]
    got = stock.stock_by_place(stock.dispatched_shipments(
        spark.createDataFrame(sent, "shipment_id long, item_id string, dispatch_place string, delivery_place string, quantity int"),
        spark.createDataFrame(updates, "shipment_id long, ts timestamp, status int"),
    ))
    assert sorted(map(plain, got.collect())) == [
        ("Unknown Location", "A", 0, 2, 2, 1, at(3).isoformat()),
        ("x", "A", 6, 0, -6, 0, at(2).isoformat()),
        ("x", "B", 4, 0, -4, 4, at(1).isoformat()),
        ("y", "A", 2, 5, 3, 0, at(3).isoformat()),
    ]
    total = got.agg(F.sum("units_out"), F.sum("units_in") + F.sum("under_way")).first()
    assert total[0] == total[1]


def test_running_sums_across_buckets(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), k, rng.randrange(-5, 6)) for k in range(200)]
    df = spark.createDataFrame(rows, "key string, at long, value long").repartition(7)
    got = running_sum(df, ["key"], ["at"], {"total": F.col("value"), "place": F.lit(1)}, F.floor(F.col("at") / 9))
    for row in got.collect():
        before = [v for k, at, v in rows if k == row["key"] and at <= row["at"]]
        assert (row["total"], row["place"]) == (sum(before), len(before))
