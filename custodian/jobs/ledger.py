"""Ledger jobs: clean the call log, replay it, and answer item and ledger questions.

Each job reads the raw ``ledger_calls`` table of ``data_dir`` and replays
every ledger under the tracking contract's rules (see
``custodian.operators.ledger``).  Jobs whose purpose is to maintain a table
write it, partitioned by ledger, under ``out_dir`` (or a fresh folder under
the checkpoint root) and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.keccak import keccak256
from custodian.functions.jsontext import json_object, js_string
from custodian.jobs.common import output_root, write_table
from custodian.operators.ledger import LedgerState
from custodian.plans import custody, identities, ledger_reports, lookups, migration, trust
from custodian.session import prepare
from custodian.sources import calls as call_source
from custodian.sources.tables import read_table


def ledger_state(spark: SparkSession, data_dir: str, share: bool = False) -> LedgerState:
    """Replay every ledger in ``data_dir``'s call log (``share``: see ``LedgerState``)."""
    prepare(spark)
    return LedgerState(call_source.read_clean_calls(spark, data_dir), share=share)


# -- ingest ---------------------------------------------------------------

def ingest_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, normalize and de-duplicate the raw call log into the clean call table.

    Malformed calls go to a quarantine table with their reason.  The clean
    table is partitioned by ledger and merged on ``(ledger, seq)``: rerunning,
    or ingesting overlapping files, adds no duplicates.
    """
    prepare(spark)
    root = output_root(spark, out_dir, "ingest")
    raw = read_table(spark, data_dir, "ledger_calls")
    classified = call_source.classified_calls(raw)
    call_source.merge_into(
        classified.filter(F.col("reason").isNotNull()).select("ledger", "seq", "method", "reason"),
        f"{root}/quarantine", ("ledger", "seq"),
    )
    clean = classified.filter(F.col("reason").isNull()).select(*call_source.CLEAN_COLUMNS)
    return call_source.merge_into(clean, f"{root}/clean_calls", ("ledger", "seq"), partition_by="ledger")


def validate_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every malformed call with the first validation rule it breaks, written to quarantine."""
    prepare(spark)
    root = output_root(spark, out_dir, "quarantine")
    bad = call_source.malformed_calls(read_table(spark, data_dir, "ledger_calls"))
    return call_source.merge_into(bad, f"{root}/quarantine", ("ledger", "seq"))


def late_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calls that arrived after a later call of their ledger, written to a late-calls table."""
    prepare(spark)
    late = ledger_reports.late_calls(call_source.read_clean_calls(spark, data_dir))
    return write_table(late, output_root(spark, out_dir, "late-calls"))


# -- replay ---------------------------------------------------------------

def build_ledger_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all ledgers and write owners, grants, registry, updates, events and rejections.

    Returns the outcome of every clean call (accepted, and the error when not).
    """
    state = ledger_state(spark, data_dir, share=True)
    root = output_root(spark, out_dir, "ledger-state")
    for name, df in (
        ("owners", state.owners), ("grants", state.grants), ("registry", state.registry),
        ("updates", state.updates), ("events", state.events), ("rejections", state.rejections),
    ):
        write_table(df, f"{root}/{name}")
    return write_table(state.outcomes, f"{root}/outcomes")


def owner_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who owned each ledger from which call to which."""
    return write_table(ledger_state(spark, data_dir).owners, output_root(spark, out_dir, "owners"))


def authorization_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History and current state of each ledger's access list."""
    return write_table(ledger_state(spark, data_dir).grants, output_root(spark, out_dir, "grants"))


def authorize_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item write flagged by whether its sender was owner or granted at that point."""
    w = ledger_state(spark, data_dir).authorized_writes
    return w.select("ledger", "seq", "sender", "method", "as_owner", "granted", "permitted")


def register_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registrations each ledger accepts (greedy matching of ids and hashes)."""
    return write_table(ledger_state(spark, data_dir).registry, output_root(spark, out_dir, "registry"))


def record_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted update with its position, actor, time and the hash registered then."""
    return write_table(ledger_state(spark, data_dir).updates, output_root(spark, out_dir, "updates"))


def emit_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event log the ledgers would emit."""
    return write_table(ledger_state(spark, data_dir, share=True).events, output_root(spark, out_dir, "events"))


def rejected_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reverted call with the first reason it fails."""
    return write_table(ledger_state(spark, data_dir, share=True).rejections, output_root(spark, out_dir, "rejections"))


def ledger_migration_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The calls that recreate each ledger's present state in a new, empty ledger."""
    state = ledger_state(spark, data_dir, share=True)
    return write_table(migration.migration_calls(state), output_root(spark, out_dir, "migration"))


# -- item questions ---------------------------------------------------------

def item_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status, last handler, time and update count of every updated item."""
    return lookups.item_status_board(ledger_state(spark, data_dir).accepted_updates)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.latest_status(lookups.item_probes(s.calls), s.updates)


def update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.update_counts(lookups.item_probes(s.calls), s.accepted_updates)


def update_at_index(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.update_at_index(lookups.item_probes(s.calls), s.updates)


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.item_history(s.updates, s.registry)


def item_hash_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.item_hash_lookup(lookups.item_probes(s.calls), s.registry)


def hash_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.hash_registered(lookups.hash_probes(s.calls), s.registry)


def registration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return lookups.registration_check(lookups.item_probes(s.calls), s.registry)


def registration_preimage(item_id) -> F.Column:
    """The registration fingerprint's text: compact JSON ``{"itemId":<id>}``."""
    return json_object([("itemId", js_string(item_id))])


def verify_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each registration's Keccak fingerprint from its id and compare."""
    reg = ledger_state(spark, data_dir).registry
    computed = keccak256(registration_preimage(F.col("item_id")))
    out = reg.select("ledger", "seq", "item_id", F.col("item_hash").alias("stored_hash"), computed.alias("computed_hash"))
    return out.withColumn("matches", F.col("computed_hash") == F.col("stored_hash"))


def fingerprint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration fingerprint of every distinct item id named by a clean item write."""
    prepare(spark)
    ids = call_source.clean_item_writes(read_table(spark, data_dir, "ledger_calls")).select("item_id").distinct()
    return ids.select("item_id", keccak256(registration_preimage(F.col("item_id"))).alias("item_hash"))


# -- ledger reports -----------------------------------------------------------

def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir, share=True)
    return ledger_reports.ledger_summary(s.calls, s.outcomes, s.accepted_updates, s.owners)


def sender_rejection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_reports.sender_rejection_profile(ledger_state(spark, data_dir, share=True).outcomes)


def grant_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return ledger_reports.grant_churn(s.grants, s.owners)


def key_compromise_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a stolen key would put in doubt: the accepted item writes that rest on each address."""
    return trust.key_compromise_impact(ledger_state(spark, data_dir, share=True))


def split_item_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose history is split because their id was typed in different ways."""
    s = ledger_state(spark, data_dir, share=True)
    return identities.split_item_identities(s.registry, s.accepted_updates)


# -- custody analytics --------------------------------------------------------

def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.status_dwell_times(ledger_state(spark, data_dir).accepted_updates)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.approx_dwell_quantiles(ledger_state(spark, data_dir).accepted_updates)


def stalled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return custody.stalled_items(lookups.item_status_board(s.accepted_updates), s.calls)


def backward_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.backward_status_moves(ledger_state(spark, data_dir).accepted_updates)


def unregistered_item_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ledger_state(spark, data_dir)
    return custody.unregistered_item_updates(s.updates, s.registry)


def custody_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.custody_handoffs(ledger_state(spark, data_dir).accepted_updates)


def actor_handoff_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.actor_handoff_graph(custody_handoffs(spark, data_dir))


def custody_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.custody_reachability(actor_handoff_graph(spark, data_dir))


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.actor_influence_rank(actor_handoff_graph(spark, data_dir))


def daily_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.daily_status_snapshot(ledger_state(spark, data_dir).accepted_updates)


def cross_ledger_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.cross_ledger_items(ledger_state(spark, data_dir).accepted_updates)


def hash_collisions_across_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.hash_collisions_across_ledgers(ledger_state(spark, data_dir).registry)


def status_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.status_path_counts(ledger_state(spark, data_dir).accepted_updates)


def actor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.actor_daily_activity(ledger_state(spark, data_dir).accepted_updates)


def approx_distinct_items_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.approx_distinct_items_per_actor(ledger_state(spark, data_dir).accepted_updates)


def approx_distinct_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return custody.approx_distinct_senders_per_day(call_source.read_clean_calls(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody.heavy_hitter_items(ledger_state(spark, data_dir).accepted_updates)
