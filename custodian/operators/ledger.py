"""Replaying ledgers: from clean calls to owners, grants, registry, updates and outcomes.

Every rule of the tracking contract is applied to whole tables at once:

* ownership is a chain (each transfer is judged under the owner the previous
  accepted change left), found by path doubling over the rare ownership calls;
* "who owned the ledger / was the sender allowed at this point" are as-of
  lookups into the owner and grant histories;
* registrations are decided by greedy matching rounds;
* accepted updates get their 0-based position and the hash registered at
  that moment by a running position and an as-of lookup.

Calls take effect in ``seq`` order within a ledger; ``ts`` never decides.
Every join and window is keyed by ``ledger`` first, so ledgers never mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.operators.asof import DEFAULT_WIDTH, asof, running_position
from custodian.operators.chains import nodes_on_paths
from custodian.operators.registration import register_items, registration_errors
from custodian.session import stage

OUTCOME_COLUMNS = ("ledger", "seq", "method", "sender", "accepted", "error")
_JUDGED = ("ledger", "seq", "method", "sender", "ts")
UPDATE_COLUMNS = ("ledger", "item_id", "update_index", "seq", "actor", "status", "note", "ts", "item_hash")
EVENT_COLUMNS = (
    "ledger", "seq", "event", "item_id", "item_hash", "actor", "status", "ts", "note", "previous_owner", "new_owner",
)


@dataclass
class LedgerSeed:
    """State left by calls already replayed, for replaying the calls that follow them.

    ``owners``: ``ledger, seq, owner`` of each ledger's last accepted ownership
    change; ``grants``: ``ledger, address, seq, allowed`` of the last accepted
    grant per address; ``registry``: all accepted registrations; ``counts``:
    ``ledger, item_id, n`` accepted updates per item.  Every new call must have
    a higher ``seq`` than every replayed call of its ledger.
    """

    owners: DataFrame
    grants: DataFrame
    registry: DataFrame
    counts: DataFrame


def _is_owner(sender: str = "sender", owner: str = "owner_before"):
    """The sender is the owner in force; nobody owns a renounced ledger."""
    return F.coalesce(
        (F.col(sender) == F.col(owner)) & (F.col(owner) != F.lit(K.ZERO_ADDRESS)), F.lit(False)
    )


class LedgerState:
    """All derived ledger tables for one clean call table, built lazily.

    ``calls`` is the clean call table (see ``custodian.sources.calls``).  It is
    written once to the checkpoint folder, so that the several branches of the
    replay read it instead of re-running the de-duplication.
    """

    def __init__(
        self,
        calls: DataFrame,
        width: int = DEFAULT_WIDTH,
        persist_input: bool = True,
        seed: LedgerSeed | None = None,
        share: bool = False,
    ):
        """``share`` writes the judged calls once, for jobs that derive many tables from them."""
        self.calls = stage(calls, "clean-calls") if persist_input else calls
        self.width = width
        self.seed = seed
        self.share = share
        top = self.calls.agg(F.max("seq").alias("m")).first()["m"]
        self.single_bucket = top is None or top < width

    def _asof(self, points, events, keys, values, **kw):
        return asof(points, events, keys, values, width=self.width, single_bucket=self.single_bucket, **kw)

    # -- ownership -------------------------------------------------------

    @cached_property
    def owner_changes(self) -> DataFrame:
        """Accepted ownership calls: ``ledger, seq, method, sender, owner, next_seq``."""
        c = F.col
        own = self.calls.filter(c("method").isin(*K.OWNERSHIP_METHODS))
        roots = own.filter((c("method") == K.DEPLOY) & (c("seq") == 0)).select(
            "ledger", "seq", "method", "sender", c("sender").alias("owner"), F.lit(False).alias("final")
        )
        effective = own.filter(
            (c("seq") > 0)
            & (
                (c("method") == K.RENOUNCE_OWNERSHIP)
                | ((c("method") == K.TRANSFER_OWNERSHIP) & (c("target") != F.lit(K.ZERO_ADDRESS)))
            )
        ).select(
            "ledger",
            "seq",
            "method",
            "sender",
            F.when(c("method") == K.RENOUNCE_OWNERSHIP, F.lit(K.ZERO_ADDRESS)).otherwise(c("target")).alias("owner"),
            (c("method") == K.RENOUNCE_OWNERSHIP).alias("final"),
        )
        if self.seed is not None:
            # The owner each ledger already has starts its chain; a renounced ledger has none.
            carried = self.seed.owners.select(
                "ledger", "seq", F.lit("seed").alias("method"), F.lit(None).cast("string").alias("sender"), "owner",
                (c("owner") == F.lit(K.ZERO_ADDRESS)).alias("final"),
            )
            roots = roots.unionByName(carried)
        nodes = roots.unionByName(effective)
        # The change that follows a node is the next effective call sent by the owner it installed.
        live = nodes.filter(~c("final")).withColumn("address", c("owner"))
        senders = effective.select("ledger", c("sender").alias("address"), "seq", c("seq").alias("next_seq"))
        linked = self._asof(live, senders, ["ledger", "address"], ["next_seq"], direction="forward").drop("address")
        edges = linked.unionByName(nodes.filter(c("final")).withColumn("next_seq", F.lit(None).cast("bigint")))
        edges = stage(edges, "owner-edges")
        on_path = nodes_on_paths(edges, roots, ["ledger"], node="seq", successor="next_seq")
        chain = edges.join(on_path, ["ledger", "seq"], "left_semi").drop("final")
        return stage(chain.filter(c("method") != "seed"), "owner-changes")

    @cached_property
    def owners(self) -> DataFrame:
        """Owner intervals: an interval governs calls with ``from_seq < seq <= to_seq``."""
        return self.owner_changes.select(
            "ledger", "owner", F.col("seq").alias("from_seq"), F.col("next_seq").alias("to_seq")
        )

    def _owner_before(self, calls: DataFrame) -> DataFrame:
        """``calls`` with ``owner_before``, the owner in force when each ran."""
        events = self.owner_changes.select("ledger", "seq", F.col("owner").alias("owner_before"))
        if self.seed is not None:
            events = events.unionByName(self.seed.owners.select("ledger", "seq", F.col("owner").alias("owner_before")))
        return self._asof(calls, events, ["ledger"], ["owner_before"])

    @cached_property
    def judged_ownership_calls(self) -> DataFrame:
        return self._owner_before(self.calls.filter(F.col("method").isin(*K.OWNERSHIP_METHODS)))

    @cached_property
    def judged_calls(self) -> DataFrame:
        """Every clean call with ``owner_before``, the owner in force when it ran.

        The lookups run per method group, each over only the calls it judges,
        so no pass covers the whole log twice.
        """
        c = F.col
        grants = self.calls.filter(c("method") == K.SET_AUTHORIZED)
        return (
            self.judged_ownership_calls.unionByName(self._owner_before(grants))
            .unionByName(self._judged_writes)
        )

    @cached_property
    def _judged_writes(self) -> DataFrame:
        judged = self._owner_before(self.calls.filter(F.col("method").isin(*K.WRITE_METHODS)))
        return stage(judged, "judged-writes") if self.share else judged

    @cached_property
    def ownership_outcomes(self) -> DataFrame:
        c = F.col
        calls = self.judged_ownership_calls
        accepted = self.owner_changes.select("ledger", "seq", F.lit(True).alias("on_chain"))
        joined = calls.join(accepted, ["ledger", "seq"], "left")
        ok = c("on_chain").isNotNull()
        error = (
            F.when(ok, F.lit(None).cast("string"))
            .when(c("method") == K.DEPLOY, F.lit(K.ERR_REDEPLOY))
            .when(~_is_owner(), F.lit(K.ERR_NOT_OWNER))
            .when((c("method") == K.TRANSFER_OWNERSHIP) & (c("target") == K.ZERO_ADDRESS), F.lit(K.ERR_ZERO_OWNER))
            .otherwise(F.lit(K.ERR_NOT_OWNER))
        )
        return joined.select(*_JUDGED, ok.alias("accepted"), error.alias("error"))

    # -- access list -----------------------------------------------------

    @cached_property
    def grant_calls(self) -> DataFrame:
        grants = self.calls.filter(F.col("method") == K.SET_AUTHORIZED)
        return self._owner_before(grants).withColumn("accepted", _is_owner())

    @cached_property
    def grants(self) -> DataFrame:
        """Accepted grants with validity: ``ledger, address, allowed, from_seq, to_seq, current``."""
        accepted = self.grant_calls.filter("accepted").select(
            "ledger", F.col("target").alias("address"), "allowed", "seq"
        )
        following = accepted.select("ledger", "address", "seq", F.col("seq").alias("to_seq"))
        timed = self._asof(accepted, following, ["ledger", "address"], ["to_seq"], direction="forward")
        return stage(
            timed.select(
                "ledger", "address", "allowed", F.col("seq").alias("from_seq"), "to_seq",
                F.col("to_seq").isNull().alias("current"),
            ),
            "grants",
        )

    # -- writes ----------------------------------------------------------

    @cached_property
    def authorized_writes(self) -> DataFrame:
        """Item writes with ``as_owner``, ``granted`` and ``permitted`` at their point."""
        writes = self._judged_writes.withColumn("address", F.col("sender"))
        history = self.grants.select("ledger", "address", F.col("from_seq").alias("seq"), F.col("allowed").alias("granted"))
        if self.seed is not None:
            history = history.unionByName(
                self.seed.grants.select("ledger", "address", "seq", F.col("allowed").alias("granted"))
            )
        flagged = self._asof(writes, history, ["ledger", "address"], ["granted"]).drop("address")
        out = flagged.withColumn("as_owner", _is_owner()).withColumn(
            "granted", F.coalesce(F.col("granted"), F.lit(False))
        ).withColumn("permitted", F.col("as_owner") | F.col("granted"))
        return stage(out, "authorized-writes") if self.share else out

    @cached_property
    def registry(self) -> DataFrame:
        """Accepted registrations: ``ledger, item_id, item_hash, seq, ts``."""
        permitted = self.authorized_writes.filter((F.col("method") == K.REGISTER_ITEM) & F.col("permitted"))
        if self.seed is not None:
            # Hashes and non-zero ids held by earlier registrations block new calls outright.
            held = self.seed.registry
            permitted = permitted.join(held.select("ledger", "item_hash"), ["ledger", "item_hash"], "left_anti").join(
                held.filter(F.col("item_hash") != F.lit(K.ZERO_HASH)).select("ledger", "item_id"),
                ["ledger", "item_id"],
                "left_anti",
            )
        return register_items(permitted)

    @cached_property
    def all_registrations(self) -> DataFrame:
        """Earlier registrations (from the seed) and the new ones."""
        if self.seed is None:
            return self.registry
        return self.seed.registry.select(*self.registry.columns).unionByName(self.registry)

    @cached_property
    def accepted_updates(self) -> DataFrame:
        """Accepted updates with their 0-based ``update_index``, before hash stamping."""
        c = F.col
        ok = self.authorized_writes.filter(
            (c("method") == K.UPDATE_ITEM) & c("permitted") & c("status").between(0, K.MAX_STATUS)
        ).select("ledger", "item_id", "seq", c("sender").alias("actor"), "status", "note", "ts")
        ranked = running_position(
            ok, ["ledger", "item_id"], out="update_index", width=self.width, single_bucket=self.single_bucket
        )
        if self.seed is None:
            return ranked
        before = self.seed.counts.select("ledger", "item_id", F.col("n").alias("__before"))
        return ranked.join(before, ["ledger", "item_id"], "left").withColumn(
            "update_index", F.col("update_index") + F.coalesce(F.col("__before"), F.lit(0)).cast("bigint")
        ).drop("__before")

    @cached_property
    def updates(self) -> DataFrame:
        """The update history, each row stamped with the hash registered at that moment.

        An id keeps its first non-zero hash for good, so one registration at most meets each update.
        """
        held = self.all_registrations.filter(F.col("item_hash") != F.lit(K.ZERO_HASH)).select(
            "ledger", "item_id", F.col("seq").alias("__since"), "item_hash"
        )
        stamped = self.accepted_updates.join(held, ["ledger", "item_id"], "left")
        known = F.when(F.col("__since") < F.col("seq"), F.col("item_hash")).otherwise(F.lit(K.ZERO_HASH))
        return stamped.withColumn("item_hash", known).select(*UPDATE_COLUMNS)

    # -- outcomes --------------------------------------------------------

    @cached_property
    def write_outcomes(self) -> DataFrame:
        c = F.col
        writes = self.authorized_writes
        updates = writes.filter(c("method") == K.UPDATE_ITEM)
        valid = c("status").between(0, K.MAX_STATUS)
        upd = updates.select(
            *_JUDGED,
            (valid & c("permitted")).alias("accepted"),
            F.when(~valid, F.lit(K.ERR_INVALID_STATUS)).when(~c("permitted"), F.lit(K.ERR_NOT_AUTHORIZED)).alias("error"),
        )
        regs = writes.filter(c("method") == K.REGISTER_ITEM)
        won = self.registry.select("ledger", "seq", F.lit(True).alias("won"))
        regs = regs.join(won, ["ledger", "seq"], "left")
        refused = registration_errors(
            regs.filter(c("permitted") & c("won").isNull()).select(*_JUDGED, "item_id", "item_hash"),
            self.all_registrations,
        ).select(*_JUDGED, F.lit(False).alias("accepted"), "error")
        others = regs.filter(~c("permitted") | c("won").isNotNull()).select(
            *_JUDGED,
            c("won").isNotNull().alias("accepted"),
            F.when(c("won").isNull(), F.lit(K.ERR_NOT_AUTHORIZED)).alias("error"),
        )
        return upd.unionByName(refused).unionByName(others)

    @cached_property
    def timed_outcomes(self) -> DataFrame:
        """One row per clean call: ``ledger, seq, method, sender, ts, accepted, error``."""
        grants = self.grant_calls.select(
            *_JUDGED,
            "accepted",
            F.when(~F.col("accepted"), F.lit(K.ERR_NOT_OWNER)).alias("error"),
        )
        return self.ownership_outcomes.unionByName(grants).unionByName(self.write_outcomes)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per clean call: ``ledger, seq, method, sender, accepted, error``."""
        return self.timed_outcomes.select(*OUTCOME_COLUMNS)

    @cached_property
    def rejections(self) -> DataFrame:
        return self.outcomes.filter(~F.col("accepted")).select("ledger", "seq", "sender", "method", "error")

    @cached_property
    def events(self) -> DataFrame:
        """The event log the ledgers emit: ownership changes, registrations and updates."""
        c = F.col
        judged = self.judged_ownership_calls.select("ledger", "seq", "owner_before")
        own = self.owner_changes.join(judged, ["ledger", "seq"]).select(
            "ledger",
            "seq",
            F.lit(K.EV_OWNERSHIP).alias("event"),
            F.when(c("method") == K.DEPLOY, F.lit(K.ZERO_ADDRESS)).otherwise(c("owner_before")).alias("previous_owner"),
            c("owner").alias("new_owner"),
        )
        regs = self.registry.select("ledger", "seq", F.lit(K.EV_REGISTERED).alias("event"), "item_id", "item_hash", "ts")
        upds = self.accepted_updates.select(
            "ledger", "seq", F.lit(K.EV_UPDATED).alias("event"), "item_id", "actor", "status", "ts", "note"
        )
        out = own.unionByName(regs, allowMissingColumns=True).unionByName(upds, allowMissingColumns=True)
        return out.select(*EVENT_COLUMNS)


# Reference SQL (DuckDB): the replay as common table expressions, then one SELECT per table.
LEDGER_REPLAY_SQL = (Path(__file__).with_name("ledger_replay.sql")).read_text()
OUTCOMES_SQL = LEDGER_REPLAY_SQL + "SELECT ledger, seq, method, sender, error IS NULL AS accepted, error FROM outcomes"
OWNERS_SQL = LEDGER_REPLAY_SQL + "SELECT ledger, owner, from_seq, to_seq FROM owners"
GRANTS_SQL = LEDGER_REPLAY_SQL + (
    "SELECT ledger, address, allowed, from_seq, to_seq, to_seq IS NULL AS current FROM grants"
)
AUTHORIZED_WRITES_SQL = LEDGER_REPLAY_SQL + "SELECT ledger, seq, sender, method, as_owner, granted, permitted FROM writes"
REGISTRY_SQL = LEDGER_REPLAY_SQL + "SELECT ledger, item_id, item_hash, seq, ts FROM registry"
UPDATES_SQL = LEDGER_REPLAY_SQL + (
    "SELECT ledger, item_id, update_index, seq, actor, status, note, ts, item_hash FROM updates"
)
REJECTIONS_SQL = LEDGER_REPLAY_SQL + "SELECT ledger, seq, sender, method, error FROM outcomes WHERE error IS NOT NULL"
EVENTS_SQL = LEDGER_REPLAY_SQL + """
SELECT ledger, seq, 'OwnershipTransferred' AS event, NULL::VARCHAR AS item_id, NULL::VARCHAR AS item_hash,
       NULL::VARCHAR AS actor, NULL::INTEGER AS status, NULL::TIMESTAMP AS ts, NULL::VARCHAR AS note,
       CASE WHEN method = 'deploy' THEN '0x0000000000000000000000000000000000000000' ELSE previous END AS previous_owner,
       owner AS new_owner
FROM (SELECT *, lag(owner) OVER (PARTITION BY ledger ORDER BY seq) AS previous FROM chain)
UNION ALL
SELECT ledger, seq, 'ItemRegistered', item_id, item_hash, NULL, NULL, ts, NULL, NULL, NULL FROM registry
UNION ALL
SELECT ledger, seq, 'ItemUpdated', item_id, NULL, actor, status, ts, note, NULL, NULL FROM updates
"""
