"""Whom a ledger's item writes rest on.

A write is valid because its sender owned the ledger or had been let in by an owner,
and every owner got the ledger from the one before.  A stolen key therefore puts in
doubt all writes sent with it and all writes that were permitted by its holder or by a
later owner.

Owners form a chain, so "permitted at link ``k`` of the chain or later" is all that
matters about a write.  Writes are counted per link, and sums from the end of the chain
backwards give every owner's share at once, without a row per write and owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.operators.asof import asof, running_position
from custodian.operators.ledger import LEDGER_REPLAY_SQL, LedgerState
from custodian.operators.running import running_sum
from custodian.session import stage

_c = F.col

#: Links of an ownership chain that one task adds up.
LINKS = 1 << 20


def _accepted_writes(state: LedgerState) -> DataFrame:
    """Accepted item writes: ``ledger, seq, sender, item_id, as_owner``."""
    columns = ("ledger", "seq", "sender", "item_id", "as_owner")
    writes = state.authorized_writes.filter("permitted")
    updates = writes.filter((_c("method") == K.UPDATE_ITEM) & _c("status").between(0, K.MAX_STATUS))
    registered = writes.filter(_c("method") == K.REGISTER_ITEM).join(state.registry.select("ledger", "seq"), ["ledger", "seq"], "left_semi")
    return updates.select(*columns).unionByName(registered.select(*columns))


def key_compromise_impact(state: LedgerState) -> DataFrame:
    """Per ledger and address: the accepted item writes that rest on it, those it sent, and the items they touch."""
    chain = stage(running_position(state.owner_changes.select("ledger", "seq", "owner"), ["ledger"], out="link"), "owner-chain")
    links = chain.select("ledger", "seq", "link")
    first = chain.groupBy("ledger", _c("owner").alias("address")).agg(F.min("link").alias("first_link"))

    # The link in force when the sender wrote as owner, or when an owner let the sender in.
    writes = _accepted_writes(state)
    owned = asof(writes.filter("as_owner"), links, ["ledger"], ["link"])
    granted = asof(state.grants.select("ledger", "address", _c("from_seq").alias("seq")), links, ["ledger"], ["link"])
    let_in = asof(writes.filter("NOT as_owner").withColumn("address", _c("sender")), granted, ["ledger", "address"], ["link"])
    counted = owned.unionByName(let_in.drop("address")).groupBy("ledger", _c("sender").alias("address"), "item_id", "link").agg(
        F.count(F.lit(1)).alias("writes")
    )
    counted = stage(counted, "resting-writes")

    # An item counts for an owner if its last permission came from that owner's first link or a later one.
    last = counted.groupBy("ledger", "item_id").agg(F.max("link").alias("last_link"))
    per_link = (
        counted.select("ledger", "link", "writes", F.lit(0).alias("items"))
        .union(last.select("ledger", "last_link", F.lit(0), F.lit(1)))
        .union(chain.select("ledger", "link", F.lit(0), F.lit(0)))
        .groupBy("ledger", "link").agg(F.sum("writes").alias("writes"), F.sum("items").alias("items"))
    )
    backwards = per_link.withColumn("back", -_c("link"))
    sums = {"later_writes": _c("writes"), "later_items": _c("items")}
    later = running_sum(backwards, ["ledger"], ["back"], sums, F.floor(_c("back") / LINKS))
    owners = first.join(later.select("ledger", _c("link").alias("first_link"), "later_writes", "later_items"), ["ledger", "first_link"])

    # What an address sent before it first owned the ledger is not in those sums.
    sent = counted.join(first, ["ledger", "address"], "left").join(last, ["ledger", "item_id"])
    early = _c("first_link").isNull() | (_c("link") < _c("first_link"))
    apart = _c("first_link").isNull() | (_c("last_link") < _c("first_link"))
    per_item = sent.groupBy("ledger", "address", "item_id").agg(
        F.sum("writes").alias("own_writes"), F.sum(F.when(early, _c("writes")).otherwise(0)).alias("early_writes"),
        F.max(apart.cast("int")).alias("own_item"),
    )
    senders = per_item.groupBy("ledger", "address").agg(
        F.sum("own_writes").alias("own_writes"), F.sum("early_writes").alias("early_writes"), F.sum("own_item").alias("own_items")
    )

    def total(*names: str) -> F.Column:
        return sum((F.coalesce(_c(n), F.lit(0)) for n in names), F.lit(0)).cast("bigint")

    return owners.join(senders, ["ledger", "address"], "full").select(
        "ledger", "address", total("later_writes", "early_writes").alias("writes"), total("own_writes").alias("own_writes"),
        total("later_items", "own_items").alias("items"),
    ).filter("writes > 0")


# Reference SQL (DuckDB): one row per write and address it rests on, then counted.
KEY_COMPROMISE_IMPACT_SQL = LEDGER_REPLAY_SQL + """
, accepted AS (
  SELECT w.ledger, w.seq, w.sender, w.item_id, w.as_owner FROM writes w JOIN outcomes o ON o.ledger = w.ledger AND o.seq = w.seq
  WHERE o.error IS NULL
), resting AS (
  SELECT a.*, CASE WHEN a.as_owner THEN a.seq ELSE g.seq END AS point
  FROM accepted a ASOF LEFT JOIN granted_calls g ON a.ledger = g.ledger AND a.sender = g.address AND a.seq > g.seq
), pairs AS (
  SELECT ledger, seq, sender, item_id, sender AS address FROM resting
  UNION
  SELECT r.ledger, r.seq, r.sender, r.item_id, c.owner FROM resting r JOIN chain c ON c.ledger = r.ledger AND c.seq < r.point
)
SELECT ledger, address, count(*) AS writes, count(*) FILTER (WHERE sender = address) AS own_writes, count(DISTINCT item_id) AS items
FROM pairs GROUP BY ledger, address
"""
