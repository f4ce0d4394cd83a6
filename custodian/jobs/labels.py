"""Label, catalog, batch, scan and deployment jobs over the raw tables of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.jobs.common import output_root, write_table
from custodian.jobs.ledger import ledger_state
from custodian.plans import batches, catalog, deployments, identities, labels, lookups, scans
from custodian.session import prepare
from custodian.sources.calls import clean_item_writes
from custodian.sources.schemas import CATALOG_ITEMS
from custodian.sources.tables import read_optional, read_table, table_exists, table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


# -- single labels ------------------------------------------------------------

def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed item records from label requests, with the label tool's defaults."""
    return labels.normalize_items(_read(spark, data_dir, "label_requests")).drop("requested_at")


def fingerprint_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    items = labels.normalize_items(_read(spark, data_dir, "label_requests"))
    return labels.fingerprint_catalog(items).select("request_id", "item_id", "item_hash")


def catalog_label_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    items = labels.fingerprint_catalog(labels.normalize_items(_read(spark, data_dir, "label_requests")))
    return labels.catalog_label_payloads(items).select("request_id", "item_id", "payload", "file_name")


def web_label_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.web_label_payloads(_read(spark, data_dir, "label_requests"))


def item_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.item_valuation(labels.normalize_items(_read(spark, data_dir, "label_requests")))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog records; a catalog that does not exist yet is empty."""
    return read_optional(spark, table_path(data_dir, "catalog_items"), CATALOG_ITEMS)


def _append_catalog(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    items = labels.fingerprint_catalog(labels.normalize_items(_read(spark, data_dir, "label_requests")))
    path = output_root(spark, out_dir, "catalog") + "/catalog"
    if not table_exists(spark, path):
        # The catalog table starts as a copy of the existing records; new labels are appended.
        _catalog(spark, data_dir).write.parquet(path)
    labels.catalog_records(items).write.mode("append").parquet(path)
    return items, spark.read.schema(CATALOG_ITEMS).parquet(path)


def append_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog after appending one record per new label; earlier rows untouched."""
    return _append_catalog(spark, data_dir, out_dir)[1]


def label_single_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fingerprinted catalog records and label payloads; the records are appended to the catalog."""
    items, _ = _append_catalog(spark, data_dir, out_dir)
    return labels.label_single_items(items)


# -- catalog ------------------------------------------------------------------

def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.read_catalog(_catalog(prepare(spark), data_dir))


def catalog_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_current_records(_read(spark, data_dir, "catalog_items"))


def catalog_fingerprint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_fingerprint_audit(_read(spark, data_dir, "catalog_items"))


def item_passports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything known about each item id, written as JSON with one record per item."""
    state = ledger_state(spark, data_dir, share=True)
    current = catalog.catalog_current_records(_read(spark, data_dir, "catalog_items"))
    passports = identities.item_passports(current, state.registry, state.accepted_updates)
    path, times = output_root(spark, out_dir, "passports"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    passports.write.mode("overwrite").option("timestampFormat", times).option("ignoreNullFields", "false").json(path)
    return spark.read.schema(passports.schema).option("timestampFormat", times).json(path)


def catalog_registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    state = ledger_state(spark, data_dir)
    return catalog.catalog_registry_reconciliation(_read(spark, data_dir, "catalog_items"), state.registry, state.accepted_updates)


# -- bulk batches -------------------------------------------------------------

def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_manifest(_read(spark, data_dir, "batch_lines"), read_table(spark, data_dir, "upload_receipts"))


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _manifest(spark, data_dir)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_summary(_read(spark, data_dir, "batch_lines"), _manifest(spark, data_dir))


def batch_value_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_value_by_place(_manifest(spark, data_dir))


def bulk_label_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.bulk_label_payloads(_read(spark, data_dir, "batch_lines"))


def _write_reports(manifest: DataFrame, path: str) -> DataFrame:
    spark = manifest.sparkSession
    rows = batches.report_rows(manifest)
    # Dynamic overwrite: writing a batch again replaces only that batch's report.
    rows.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").json(path)
    return spark.read.schema(rows.schema).json(path).select(*rows.columns)


def write_batch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON report folder per non-empty batch, named by batch id; read back."""
    return _write_reports(_manifest(spark, data_dir), output_root(spark, out_dir, "batch-reports"))


def bulk_label_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep uploaded lines, write label payloads and one report per batch, total each batch."""
    root = output_root(spark, out_dir, "bulk-run")
    manifest = _manifest(spark, data_dir)
    write_table(labels.bulk_label_payloads(manifest), f"{root}/payloads", partition_by=None)
    _write_reports(manifest, f"{root}/reports")
    return batches.batch_totals(manifest)


# -- scans --------------------------------------------------------------------

def resolve_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.resolve_scans(_read(spark, data_dir, "label_scans"))


def scan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = scans.resolve_scans(_read(spark, data_dir, "label_scans"))
    board = lookups.item_status_board(ledger_state(spark, data_dir).accepted_updates)
    return scans.scan_lookup(resolved, board)


def scanned_hash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copied, stale and forged labels: each scanned hash against its label, the catalog and the ledgers."""
    registry = ledger_state(spark, data_dir).registry
    return scans.scanned_hash_check(_read(spark, data_dir, "label_scans"), _catalog(spark, data_dir), registry)


def known_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids known to the catalog or named by a clean item write in any ledger."""
    calls = clean_item_writes(read_table(spark, data_dir, "ledger_calls")).select("item_id")
    return read_table(spark, data_dir, "catalog_items").select("item_id").union(calls)


def scan_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "label_scans")
    return scans.scan_resolution_stats(raw, scans.resolve_scans(raw), known_item_ids(spark, data_dir))


# -- deployments --------------------------------------------------------------

def read_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployments.read_deployments(_read(spark, data_dir, "deployment_log"))


def append_deployments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deployment records appended (never rewritten) to the deployments table."""
    records = deployments.deployment_records(_read(spark, data_dir, "deployment_log"))
    path = output_root(spark, out_dir, "deployments") + "/deployments"
    return write_table(records, path, partition_by=None, mode="append")


def latest_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployments.latest_deployment(_read(spark, data_dir, "deployment_log"))


def deployments_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployments.deployments_per_network(_read(spark, data_dir, "deployment_log"))


def batch_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bulk batch lines checked against the fields the bulk tool derives from their numbers."""
    return batches.batch_line_check(_read(spark, data_dir, "batch_lines"))
