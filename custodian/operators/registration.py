"""Item registration: greedy matching of ids and hashes, decided in parallel rounds.

A registration is accepted when no earlier accepted registration of the
ledger holds its hash, and no earlier accepted registration with a non-zero
hash holds its id.  That is greedy matching in ``seq`` order, not first-per-key
de-duplication: for (A,h1) (A,h2) (B,h2) the first and the third win, because
the second never took h2.

Each round accepts every remaining call that is first (lowest ``seq``) in its
hash group and that no remaining non-zero call with the same id precedes.
Such a call is accepted by the sequential walk too: everything that could
block it is already decided.  The round then drops the calls those winners
block.  The lowest remaining call of every ledger always wins, so each round
makes progress; in practice a handful of rounds decide everything.  Each round
is written out to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.session import stage

REGISTRY_COLUMNS = ("ledger", "item_id", "item_hash", "seq", "ts")


def _round(remaining: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round: the calls accepted now, and the calls still undecided after it."""
    first_by_hash = remaining.groupBy("ledger", "item_hash").agg(F.min("seq").alias("hash_first"))
    first_by_id = remaining.filter("nz").groupBy("ledger", "item_id").agg(F.min("seq").alias("id_first"))
    winners = (
        remaining.join(first_by_hash, ["ledger", "item_hash"])
        .join(first_by_id, ["ledger", "item_id"], "left")
        .filter((F.col("seq") == F.col("hash_first")) & (F.col("id_first").isNull() | (F.col("seq") <= F.col("id_first"))))
        .select(*REGISTRY_COLUMNS, "nz")
    )
    id_claims = winners.filter("nz").select("ledger", "item_id", F.col("seq").alias("claim_seq"))
    left = remaining.join(winners.select("ledger", "item_hash"), ["ledger", "item_hash"], "left_anti")
    left = left.join(
        id_claims,
        (left.ledger == id_claims.ledger) & (left.item_id == id_claims.item_id) & (id_claims.claim_seq < left.seq),
        "left_anti",
    )
    return winners, left


def register_items(candidates: DataFrame, rounds_per_stage: int = 1) -> DataFrame:
    """The registry: accepted registrations among permitted ``registerItem`` calls.

    ``candidates`` holds ``ledger, seq, item_id, item_hash, ts`` with lower-case
    hashes.  Returns one row per accepted registration.  ``rounds_per_stage``
    rounds are chained before their winners and the undecided calls are
    written out together, in one table.
    """
    remaining = stage(
        candidates.select(*REGISTRY_COLUMNS).withColumn("nz", F.col("item_hash") != F.lit(K.ZERO_HASH)),
        "registration-remaining",
    )
    accepted_parts: list[DataFrame] = []
    while not remaining.isEmpty():
        parts = []
        left = remaining
        for _ in range(rounds_per_stage):
            winners, left = _round(left)
            parts.append(winners.withColumn("won", F.lit(True)))
        parts.append(left.withColumn("won", F.lit(False)))
        decided = parts[0]
        for part in parts[1:]:
            decided = decided.unionByName(part)
        decided = stage(decided, "registration-round")
        accepted_parts.append(decided.filter("won").drop("won"))
        remaining = decided.filter(~F.col("won")).drop("won")
    if not accepted_parts:
        return candidates.select(*REGISTRY_COLUMNS).limit(0)
    registry = accepted_parts[0]
    for part in accepted_parts[1:]:
        registry = registry.unionByName(part)
    return registry.select(*REGISTRY_COLUMNS)


def registration_errors(rejected: DataFrame, registry: DataFrame) -> DataFrame:
    """Reasons for permitted but refused registrations, in the contract's order.

    'Item hash already registered' when an accepted registration with a lower
    ``seq`` holds the hash, else 'Item ID already registered'.  Hashes are
    unique in the registry and non-zero ids are too, so each join matches at
    most one row.
    """
    by_hash = registry.select("ledger", "item_hash", F.col("seq").alias("hash_seq"))
    by_id = registry.filter(F.col("item_hash") != F.lit(K.ZERO_HASH)).select(
        "ledger", "item_id", F.col("seq").alias("id_seq")
    )
    joined = rejected.join(by_hash, ["ledger", "item_hash"], "left").join(by_id, ["ledger", "item_id"], "left")
    error = (
        F.when(F.col("hash_seq") < F.col("seq"), F.lit(K.ERR_HASH_TAKEN))
        .when(F.col("id_seq") < F.col("seq"), F.lit(K.ERR_ID_TAKEN))
        .otherwise(F.lit(K.ERR_HASH_TAKEN))
    )
    return joined.select(*rejected.columns, error.alias("error"))
