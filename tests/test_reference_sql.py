"""Queries agree with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from custodian.jobs import labels, ledger
from custodian.jobs import logs as log_jobs
from custodian.plans import batches, catalog, deployments, labels as label_plans, ledger_reports, logs
from custodian.sources import calls

TABLES = ("ledger_calls", "deployment_log", "batch_lines", "upload_receipts", "catalog_items", "event_logs", "label_requests")
CASES = {
    "read_deployments": (labels.read_deployments, deployments.READ_DEPLOYMENTS_SQL),
    "latest_deployment": (labels.latest_deployment, deployments.LATEST_DEPLOYMENT_SQL),
    "deployments_per_network": (labels.deployments_per_network, deployments.DEPLOYMENTS_PER_NETWORK_SQL),
    "batch_manifest": (labels.batch_manifest, batches.BATCH_MANIFEST_SQL),
    "batch_value_by_place": (labels.batch_value_by_place, batches.BATCH_VALUE_BY_PLACE_SQL),
    "validate_calls": (ledger.validate_calls, calls.MALFORMED_CALLS_SQL),
    "ingest_calls": (ledger.ingest_calls, calls.CLEAN_CALLS_SQL),
    "late_calls": (ledger.late_calls, ledger_reports.LATE_CALLS_SQL),
    "append_deployments": (labels.append_deployments, deployments.DEPLOYMENT_RECORDS_SQL),
    "read_catalog": (labels.read_catalog, catalog.READ_CATALOG_SQL),
    "catalog_current_records": (labels.catalog_current_records, catalog.CATALOG_CURRENT_RECORDS_SQL),
    "batch_summary": (labels.batch_summary, batches.BATCH_SUMMARY_SQL),
    "write_batch_report": (labels.write_batch_report, batches.BATCH_REPORT_SQL),
    "bulk_label_run": (labels.bulk_label_run, batches.BATCH_TOTALS_SQL),
    "decode_event_logs": (log_jobs.decode_event_logs, logs.DECODE_EVENT_LOGS_SQL),
    "normalize_items": (labels.normalize_items, label_plans.NORMALIZE_ITEMS_SQL),
    "fingerprint_catalog": (labels.fingerprint_catalog, label_plans.FINGERPRINT_CATALOG_SQL),
    "catalog_label_payloads": (labels.catalog_label_payloads, label_plans.CATALOG_LABEL_PAYLOADS_SQL),
    "item_valuation": (labels.item_valuation, label_plans.ITEM_VALUATION_SQL),
    "label_single_items": (labels.label_single_items, label_plans.LABEL_SINGLE_ITEMS_SQL),
    "catalog_fingerprint_audit": (labels.catalog_fingerprint_audit, label_plans.CATALOG_FINGERPRINT_AUDIT_SQL),
    "batch_line_check": (labels.batch_line_check, batches.BATCH_LINE_CHECK_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    assert got == want
