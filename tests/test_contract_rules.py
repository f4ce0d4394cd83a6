"""Contract rules on a small made-up ledger, scans and catalog records."""

import datetime as dt

from pyspark.sql import functions as F

from custodian import constants as K
from custodian.operators.ledger import LedgerState
from custodian.plans import labels, scans
from custodian.sources.calls import CLEAN_COLUMNS
from custodian.sources.schemas import CLEAN_CALLS

Z = K.ZERO_ADDRESS
ZH = K.ZERO_HASH


def _addr(c):
    return "0x" + c * 40


def _hash(n):
    return "0x" + format(n, "064x")


O, U, X, P = _addr("a"), _addr("b"), _addr("c"), _addr("d")
H1, H2, H3 = _hash(1), _hash(2), _hash(3)

# A made-up ledger walking every accept and reject path: (seq, sender, method, args, expected error).
SCENARIO = [
    (0, O, "deploy", {}, None),
    (1, U, "updateItem", {"item_id": "A", "status": 1}, K.ERR_NOT_AUTHORIZED),
    (2, U, "setAuthorized", {"target": U, "allowed": True}, K.ERR_NOT_OWNER),
    (3, O, "setAuthorized", {"target": U, "allowed": True}, None),
    (4, U, "updateItem", {"item_id": "A", "status": 5}, None),
    (5, U, "registerItem", {"item_id": "A", "item_hash": H1}, None),
    (6, U, "registerItem", {"item_id": "A", "item_hash": H2}, K.ERR_ID_TAKEN),
    (7, U, "registerItem", {"item_id": "B", "item_hash": H2}, None),
    (8, U, "registerItem", {"item_id": "A", "item_hash": H1}, K.ERR_HASH_TAKEN),
    (9, O, "updateItem", {"item_id": "A", "status": 0}, None),
    (10, U, "registerItem", {"item_id": "C", "item_hash": ZH}, None),
    (11, U, "registerItem", {"item_id": "D", "item_hash": ZH}, K.ERR_HASH_TAKEN),
    (12, U, "registerItem", {"item_id": "C", "item_hash": H3}, None),
    (13, X, "updateItem", {"item_id": "A", "status": 7}, K.ERR_INVALID_STATUS),
    (14, O, "transferOwnership", {"target": Z}, K.ERR_ZERO_OWNER),
    (15, O, "transferOwnership", {"target": P}, None),
    (16, O, "updateItem", {"item_id": "A", "status": 2}, K.ERR_NOT_AUTHORIZED),
    (17, P, "setAuthorized", {"target": U, "allowed": False}, None),
    (18, U, "updateItem", {"item_id": "A", "status": 2}, K.ERR_NOT_AUTHORIZED),
    (19, P, "setAuthorized", {"target": U, "allowed": True}, None),
    (20, P, "renounceOwnership", {}, None),
    (21, P, "setAuthorized", {"target": U, "allowed": False}, K.ERR_NOT_OWNER),
    (22, U, "updateItem", {"item_id": "A", "status": 3}, None),
]


def _state(spark):
    ts = dt.datetime(2026, 1, 1, 12, 0, 0)
    rows = []
    for seq, sender, method, args, _ in SCENARIO:
        row = {c: None for c in CLEAN_COLUMNS}
        row.update(ledger=_addr("e"), seq=seq, ts=ts, sender=sender, method=method, ingested_at=ts)
        row.update(args)
        if method == "updateItem":
            row["note"] = "note %d" % seq
        rows.append(tuple(row[c] for c in CLEAN_COLUMNS))
    calls = spark.createDataFrame(rows, CLEAN_CALLS)
    return LedgerState(calls, width=4)


def test_scenario_outcomes(spark):
    state = _state(spark)
    got = {r["seq"]: r["error"] for r in state.outcomes.collect()}
    assert got == {seq: err for seq, _, _, _, err in SCENARIO}


def test_scans_resolve_like_the_scanner_page(spark):
    # Made-up scanned texts covering the JSON and raw paths.
    texts = {
        '{"itemId":"A","itemHash":"0xab"}': ("json", "A", "0xab"),
        '{"itemId":"A","itemHash":""}': ("json", "A", None),
        "789": ("json", None, None),
        "null": ("raw", "null", None),
        "ITEM1": ("raw", "ITEM1", None),
        "0789": ("raw", "0789", None),
        "{'itemId':'A'}": ("raw", "{'itemId':'A'}", None),
        '{"itemId":"A"}\n\nITEM DETAILS': ("raw", '{"itemId":"A"}\n\nITEM DETAILS', None),
        '{"itemId":12.50}': ("json", "12.5", None),
        '{"itemId":"A","itemId":"B"}': ("json", "B", None),
        " 12 AB ": ("raw", " 12 AB ", None),
        "": ("raw", "", None),
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "scan_id bigint, decoded_text string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = {r["scan_id"]: (r["scan_kind"], r["item_id"], r["item_hash"]) for r in scans.resolve_scans(df).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_catalog_fingerprints_match_known_digests(spark):
    rows = [
        ("TEST001", "Test Product", 5.0, 99.99, "2025-11-22T07:50:59.851Z", "Unknown Location"),
        ("ITEM0000", "small ring", 11.0, 900.0, "2024-01-01T00:00:00.000Z", "Unknown Location"),
    ]
    df = spark.createDataFrame(rows, "item_id string, item_name string, quantity double, price_per_item double, dispatch_time string, dispatch_place string")
    got = [r["item_hash"] for r in labels.fingerprint_catalog(df).collect()]
    assert got == [
        "eae4979121a038c8fb54b4347e5094bf8667f222cc8b9f74a87f3bedcdb9d727",
        "5bfe9c8cb31d4c0a2f45cfb0012908b49ff40380c686f69a6e0e554724d938b2",
    ]


def test_label_defaults(spark):
    # Made-up label requests with missing and junk fields.
    now = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        (1, now, "A", None, "", "", None, None),
        (2, now, "B", "", "abc", "abc", "", ""),
        (3, now, "C", "x", "0", "2.5", "t", "p"),
        (4, now, "", "x", "1", "1", "t", "p"),
        (5, now, None, "x", "1", "1", "t", "p"),
        (6, now, " ", "x", "-2", " 7 ", "t", "p"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, item_id string, item_name string, quantity string, price_per_item string, dispatch_time string, dispatch_place string")
    got = {r["request_id"]: tuple(r)[1:7] for r in labels.normalize_items(df).collect()}
    assert got == {
        1: ("A", "Item A", 1.0, 0.0, "2024-01-01T00:00:00.000Z", "Unknown Location"),
        2: ("B", "Item B", 1.0, 0.0, "2024-01-01T00:00:00.000Z", "Unknown Location"),
        3: ("C", "x", 1.0, 2.5, "t", "p"),
        6: (" ", "x", -2.0, 7.0, "t", "p"),
    }


def test_status_names(spark):
    df = spark.createDataFrame([(i,) for i in (0, 3, 6, 7, -1)], "s int")
    from custodian.functions.status import status_name

    got = [r[0] for r in df.select(status_name(F.col("s"))).collect()]
    assert got == ["None", "InTransit", "Received", None, None]


def test_generated_batch_numbering(spark):
    from custodian.plans.batches import batch_line_check, generate_batch

    rows = {r["idx"]: r for r in generate_batch(spark, "ITEM", 12345, 1_767_225_600_000, seed=5).filter("idx IN (1, 5, 26, 12345)").collect()}
    assert (rows[1]["item_id"], rows[1]["item_name"], rows[1]["dispatch_place"]) == ("ITEM0001", "Product B1", "San Francisco")
    assert (rows[5]["item_id"], rows[5]["item_name"], rows[5]["dispatch_place"]) == ("ITEM0005", "Product F1", "New York")
    assert (rows[26]["item_id"], rows[26]["item_name"], rows[26]["dispatch_place"]) == ("ITEM0026", "Product A2", "San Francisco")
    assert rows[12345]["item_id"] == "ITEM12345"
    assert rows[1]["batch_id"] == "batch_ITEM_2026-01-01T00-00-00-000Z"
    assert rows[1]["dispatched_at"] == "2026-01-02T00:00:00.000Z"
    checked = batch_line_check(generate_batch(spark, "ITEM", 300, 1_767_225_600_000, seed=5))
    assert checked.filter("NOT ok").count() == 0
