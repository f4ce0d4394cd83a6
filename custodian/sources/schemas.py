"""Declared schemas of the raw custody tables; readers never infer a schema."""

from pyspark.sql import types as T

LEDGER_CALLS = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("ledger", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_hash", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("note", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("allowed", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

EVENT_LOGS = T.StructType(
    [
        T.StructField("ledger", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DEPLOYMENT_LOG = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("network", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("deployer", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("chain_id", T.LongType()),
        T.StructField("block_number", T.LongType()),
    ]
)

METADATA = T.StructType(
    [
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price_per_item", T.DoubleType()),
        T.StructField("dispatch_time", T.StringType()),
        T.StructField("dispatch_place", T.StringType()),
    ]
)

CATALOG_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_hash", T.StringType()),
        T.StructField("metadata", METADATA),
        T.StructField("created_at", T.StringType()),
    ]
)

LABEL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("price_per_item", T.StringType()),
        T.StructField("dispatch_time", T.StringType()),
        T.StructField("dispatch_place", T.StringType()),
    ]
)

BATCH_LINES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price_per_item", T.DoubleType()),
        T.StructField("dispatched_at", T.StringType()),
        T.StructField("dispatch_place", T.StringType()),
    ]
)

UPLOAD_RECEIPTS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("cid", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

LABEL_SCANS = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("scanned_at", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("decoded_text", T.StringType()),
    ]
)

SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("dispatch_place", T.StringType()),
        T.StructField("delivery_place", T.StringType()),
        T.StructField("distance_km", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

SHIPMENT_UPDATES = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("actor", T.StringType()),
        T.StructField("place", T.StringType()),
    ]
)

RELAY_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("ledger", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("reverted", T.BooleanType()),
    ]
)

SENDER_REVIEWS = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("suspicious", T.BooleanType()),
    ]
)

TABLES = {
    "ledger_calls": LEDGER_CALLS,
    "event_logs": EVENT_LOGS,
    "deployment_log": DEPLOYMENT_LOG,
    "catalog_items": CATALOG_ITEMS,
    "label_requests": LABEL_REQUESTS,
    "batch_lines": BATCH_LINES,
    "upload_receipts": UPLOAD_RECEIPTS,
    "label_scans": LABEL_SCANS,
    "shipments": SHIPMENTS,
    "shipment_updates": SHIPMENT_UPDATES,
    "relay_calls": RELAY_CALLS,
    "sender_reviews": SENDER_REVIEWS,
}

# Columns of the clean call table that the ledger operators consume.
CLEAN_CALLS = T.StructType(
    [
        T.StructField("ledger", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_hash", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("note", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("allowed", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
