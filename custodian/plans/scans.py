"""Scanned labels: reading the decoded text the way the scanner page does.

A scan whose whole text is one strict JSON value (RFC 8259, nothing after
it) and not ``null`` is read as JSON; anything else is taken as the item id
itself.  Spark's JSON readers accept trailing text, so strictness is tested
by parsing the text wrapped two ways, as an array element and as an object
member: trailing text breaks at least one of them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.jsontext import js_number, js_number_text, js_string, json_object
from custodian.functions.keccak import keccak256
from custodian.plans.catalog import catalog_current_records

_c = F.col
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def strict_json(text) -> F.Column:
    """True when ``text`` is exactly one JSON value, white space around it allowed."""
    as_item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return as_item.isNotNull() & as_member.isNotNull()


def resolve_scans(scans: DataFrame, *keep: str) -> DataFrame:
    """``scan_kind`` (json or raw), ``item_id`` and optional ``item_hash`` per scan, and the columns to ``keep``."""
    text = _c("decoded_text")
    value = F.try_parse_json(text)
    is_json = F.coalesce(strict_json(text) & ~F.is_variant_null(value), F.lit(False))
    member = F.try_variant_get(value, "$.itemId", "variant")
    kind = F.schema_of_variant(member)
    as_text = F.try_variant_get(value, "$.itemId", "string")
    as_num = js_number_text(F.try_variant_get(value, "$.itemId", "double"))
    json_id = F.when(kind == "STRING", as_text).when(kind.rlike(_NUMERIC), as_num)
    hash_kind = F.schema_of_variant(F.try_variant_get(value, "$.itemHash", "variant"))
    json_hash = F.when((hash_kind == "STRING"), F.try_variant_get(value, "$.itemHash", "string"))
    return scans.select(
        "scan_id",
        F.when(is_json, F.lit("json")).otherwise(F.lit("raw")).alias("scan_kind"),
        F.when(is_json, json_id).otherwise(text).alias("item_id"),
        F.when(is_json & (json_hash != ""), json_hash).alias("item_hash"),
        *keep,
    )


def _bare_hash(text: F.Column) -> F.Column:
    """A hash in lower case without ``0x``; the zero hash, which stands for none, is null."""
    bare = F.regexp_replace(F.lower(text), "^0x", "")
    return F.when(bare != "0" * 64, bare)


def _own_hash(text: F.Column) -> F.Column:
    """The hash that a label's own members give, as a catalog label or else as a web label; null for neither."""
    value = F.try_parse_json(text)

    def member(name: str) -> F.Column:
        return F.try_variant_get(value, f"$.{name}", "variant")

    def written(name: str) -> tuple[str, F.Column]:
        kind = F.schema_of_variant(member(name))
        string, number = (F.try_variant_get(value, f"$.{name}", t) for t in ("string", "double"))
        return name, F.when(kind == "STRING", js_string(string)).when(kind.rlike(_NUMERIC), js_number(number)).otherwise(F.to_json(member(name)))

    record = ("itemName", "quantity", "pricePerItem", "dispatchTime", "dispatchPlace")
    is_record = reduce(and_, (member(name).isNotNull() for name in record))
    catalog = F.sha2(json_object([written(name) for name in ("itemId", *record)]), 256)
    web = keccak256(json_object([written("itemId"), written("createdAt")]))
    return F.when(is_record, catalog).when(member("createdAt").isNotNull(), web)


def scanned_hash_check(scans: DataFrame, catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Whether the hash on each scanned label fits the label, the catalog and the ledgers.

    ``own_fields``: the label's own members give the hash.  ``catalog_match``: the
    item's ``current`` record stores it, an ``older`` one does, or ``none``.
    ``registered``: a ledger holds it for the item.  ``other_item``: the catalog or a
    ledger holds it for another item, as on a copied label.
    """
    labels = resolve_scans(scans, "decoded_text").where("item_hash IS NOT NULL").select(
        "scan_id", "item_id", "item_hash", _bare_hash(_c("item_hash")).alias("hash"), _bare_hash(_own_hash(_c("decoded_text"))).alias("own")
    )

    def held(rows: DataFrame, where: str) -> DataFrame:
        return rows.select("item_id", _bare_hash(_c("item_hash")).alias("hash"), F.lit(where).alias("held"))

    holders = held(catalog_current_records(catalog), "current").union(held(catalog, "older")).union(held(registry, "ledger"))
    own = holders.where("hash IS NOT NULL").groupBy("item_id", "hash").agg(
        *(F.bool_or(_c("held") == where).alias(where) for where in ("current", "older", "ledger"))
    )
    items = own.groupBy("hash").agg(F.min("item_id").alias("first_item"), F.max("item_id").alias("last_item"))
    differs = _c("item_id").isNull() | (_c("first_item") != _c("item_id")) | (_c("last_item") != _c("item_id"))
    return labels.join(own, ["item_id", "hash"], "left").join(items, "hash", "left").select(
        "scan_id", "item_id", "item_hash",
        F.coalesce(_c("item_id").isNotNull() & (_c("own") == _c("hash")), F.lit(False)).alias("own_fields"),
        F.when(_c("current"), "current").when(_c("older"), "older").otherwise("none").alias("catalog_match"),
        F.coalesce("ledger", F.lit(False)).alias("registered"),
        (_c("first_item").isNotNull() & differs).alias("other_item"),
    )


def scan_lookup(resolved: DataFrame, board: DataFrame) -> DataFrame:
    """Each scan with the latest status of its item in every ledger tracking it."""
    status = board.select("item_id", "ledger", "status", "actor", "ts", "update_count")
    joined = resolved.join(status, "item_id", "left")
    return joined.select(
        "scan_id", "scan_kind", "item_id", "ledger", "status", "actor", "ts", "update_count",
        F.when(_c("ledger").isNull(), F.lit("No updates")).alias("error"),
    )


def scan_resolution_stats(scans: DataFrame, resolved: DataFrame, known_ids: DataFrame) -> DataFrame:
    known = known_ids.select("item_id").distinct().withColumn("known", F.lit(True))
    rows = scans.select("scan_id", "scanned_at", "device_id").join(resolved, "scan_id").join(known, "item_id", "left")
    return rows.groupBy(F.to_date("scanned_at").alias("day"), "scan_kind").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count_distinct("device_id").alias("devices"),
        F.sum(_c("item_id").isNull().cast("bigint")).alias("unresolved"),
        F.sum(_c("known").isNotNull().cast("bigint")).alias("known"),
    )
