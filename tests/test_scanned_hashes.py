import hashlib
import json

from pyspark.sql import functions as F

from custodian.functions.keccak import keccak256
from custodian.plans.scans import scanned_hash_check
from custodian.sources.schemas import CATALOG_ITEMS

ZERO = "0x" + "0" * 64


def _hash_of(item_id, fields):
    return hashlib.sha256(json.dumps({"itemId": item_id, **fields}, separators=(",", ":")).encode()).hexdigest()


def _record(item_id, price):
    fields = {"itemName": "Crate", "quantity": 2, "pricePerItem": price, "dispatchTime": "2026-01-02", "dispatchPlace": "Pune"}
    return fields, _hash_of(item_id, fields)


def test_copied_stale_and_forged_labels_are_told_apart(spark):
    # Made-up labels: each differs from a good one in a single way.
    old, old_hash = _record("A", 1.5)
    new, new_hash = _record("A", 2.5)
    web = {"itemId": "W", "createdAt": "2026-01-02T03:04:05.000Z"}
    web_hash = spark.range(1).select(keccak256(F.lit(json.dumps(web, separators=(",", ":"))))).first()[0]
    labels = {
        1: {"itemId": "A", "itemHash": new_hash, **new},
        2: {"itemId": "A", "itemHash": "0x" + old_hash.upper(), **old},
        3: {"itemId": "B", "itemHash": new_hash, **new},
        4: {"itemHash": web_hash, **web},
        5: {"itemId": "A", "itemHash": ZERO, **new},
        6: {"itemId": "C", "itemHash": "f" * 64},
        7: {"itemHash": new_hash},
        10: {"itemId": None, "itemHash": _hash_of(None, new), **new},
    }
    scans = spark.createDataFrame([(k, json.dumps(v)) for k, v in labels.items()] + [(8, "A"), (9, None)], "scan_id long, decoded_text string")

    def row(fields, stored, day):
        return ("A", stored, tuple(float(v) if isinstance(v, int) else v for v in fields.values()), f"2026-01-0{day}T00:00:00.000Z")

    catalog = spark.createDataFrame([row(old, old_hash, 1), row(new, new_hash, 2)], CATALOG_ITEMS)
    registry = spark.createDataFrame([("L", "W", web_hash), ("L", "Z", ZERO)], "ledger string, item_id string, item_hash string")
    found = {r[0]: tuple(r)[3:] for r in scanned_hash_check(scans, catalog, registry).collect()}
    assert found == {
        1: (True, "current", False, False),
        2: (True, "older", False, False),
        3: (False, "none", False, True),
        4: (True, "none", True, False),
        5: (False, "none", False, False),
        6: (False, "none", False, False),
        7: (False, "none", False, True),
        10: (False, "none", False, False),
    }
