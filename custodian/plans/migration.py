"""Moving a ledger to a new contract: the calls that recreate its present state.

The new ledger starts empty.  Its deployer lets in every address that has access now,
repeats the accepted registrations and each item's last update in their old order, and
gives up ownership if the old ledger has no owner any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.operators.ledger import LEDGER_REPLAY_SQL, LedgerState
from custodian.operators.running import running_sum

_c = F.col
MIGRATION_COLUMNS = (
    "ledger", "new_seq", "method", "sender", "item_id", "item_hash", "status", "note", "target", "allowed", "source_seq",
)

#: Old calls of a ledger that one task numbers.
STRETCH = 1 << 20


def migration_calls(state: LedgerState) -> DataFrame:
    """Per ledger, the calls for its successor, numbered from 0 without gaps.

    Numbers are given inside stretches of the order (a range of addresses or of old
    calls) and carried across them, so a large ledger is numbered by many tasks.
    """
    changes = state.owner_changes
    owners = changes.groupBy("ledger").agg(
        F.max_by("owner", F.when(_c("owner") != K.ZERO_ADDRESS, _c("seq"))).alias("sender"),
        (F.max_by("owner", "seq") == K.ZERO_ADDRESS).alias("renounced"),
    )
    deploys = owners.select("ledger", F.lit(K.DEPLOY).alias("method"), F.lit(0).alias("phase"))
    grants = state.grants.filter("current AND allowed").select(
        "ledger", F.lit(K.SET_AUTHORIZED).alias("method"), F.lit(1).alias("phase"), _c("address").alias("target"), F.lit(True).alias("allowed")
    )
    registrations = state.registry.select(
        "ledger", F.lit(K.REGISTER_ITEM).alias("method"), F.lit(2).alias("phase"), "item_id", "item_hash", _c("seq").alias("source_seq")
    )
    last = state.accepted_updates.groupBy("ledger", "item_id").agg(F.max_by(F.struct("status", "note", "seq"), "seq").alias("u"))
    updates = last.select(
        "ledger", F.lit(K.UPDATE_ITEM).alias("method"), F.lit(2).alias("phase"), "item_id", "u.status", "u.note", _c("u.seq").alias("source_seq")
    )
    farewells = owners.filter("renounced").select("ledger", F.lit(K.RENOUNCE_OWNERSHIP).alias("method"), F.lit(3).alias("phase"))
    calls = registrations
    for part in (updates, grants, deploys, farewells):
        calls = calls.unionByName(part, allowMissingColumns=True)
    addresses, old_calls = F.substring("target", 1, 5), F.floor(_c("source_seq") / STRETCH)
    stretch = F.struct("phase", F.coalesce(addresses, F.lit("")).alias("addresses"), F.coalesce(old_calls, F.lit(0)).alias("calls"))
    numbered = running_sum(calls, ["ledger"], ["phase", "target", "source_seq"], {"place": F.lit(1)}, stretch)
    sent = numbered.join(owners.select("ledger", "sender"), "ledger").withColumn("new_seq", (_c("place") - 1).cast("bigint"))
    return sent.select(*MIGRATION_COLUMNS)


# Reference SQL (DuckDB).
MIGRATION_CALLS_SQL = LEDGER_REPLAY_SQL + """
, ends AS (
  SELECT ledger, arg_max(owner, seq) FILTER (WHERE owner <> '0x0000000000000000000000000000000000000000') AS sender,
         arg_max(owner, seq) = '0x0000000000000000000000000000000000000000' AS renounced
  FROM chain GROUP BY ledger
), latest AS (
  SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY ledger, item_id ORDER BY seq DESC) = 1
), sent AS (
  SELECT ledger, 0 AS phase, 'deploy' AS method, NULL AS item_id, NULL AS item_hash, NULL AS status, NULL AS note, NULL AS target,
         NULL AS allowed, NULL AS source_seq FROM ends
  UNION ALL SELECT ledger, 1, 'setAuthorized', NULL, NULL, NULL, NULL, address, true, NULL FROM grants WHERE to_seq IS NULL AND allowed
  UNION ALL SELECT ledger, 2, 'registerItem', item_id, item_hash, NULL, NULL, NULL, NULL, seq FROM registry
  UNION ALL SELECT ledger, 2, 'updateItem', item_id, NULL, status, note, NULL, NULL, seq FROM latest
  UNION ALL SELECT ledger, 3, 'renounceOwnership', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ends WHERE renounced
)
SELECT s.ledger, row_number() OVER (PARTITION BY s.ledger ORDER BY phase, target, source_seq) - 1 AS new_seq, method, sender,
       item_id, item_hash, status, note, target, allowed, source_seq
FROM sent s JOIN ends e ON e.ledger = s.ledger
"""
