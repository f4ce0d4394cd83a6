"""Per-ledger, per-sender and per-grant reports over replayed ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian import constants as K

_c = F.col


def _n(cond) -> F.Column:
    return F.sum(cond.cast("bigint"))


def ledger_summary(calls: DataFrame, outcomes: DataFrame, updates: DataFrame, owners: DataFrame) -> DataFrame:
    times = calls.groupBy("ledger").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    base = outcomes.groupBy("ledger").agg(
        F.count(F.lit(1)).alias("calls"),
        _n(_c("accepted")).alias("accepted"),
        _n(~_c("accepted")).alias("rejected"),
        _n(_c("accepted") & (_c("method") == K.REGISTER_ITEM)).alias("registrations"),
        _n(_c("accepted") & (_c("method") == K.UPDATE_ITEM)).alias("updates"),
        _n(_c("accepted") & _c("method").isin(K.TRANSFER_OWNERSHIP, K.RENOUNCE_OWNERSHIP)).alias("owner_changes"),
    )
    items = updates.groupBy("ledger").agg(F.count_distinct("item_id").alias("items"))
    current = owners.filter(_c("to_seq").isNull()).select("ledger", _c("owner").alias("current_owner"))
    out = base.join(times, "ledger").join(items, "ledger", "left").join(current, "ledger", "left")
    return out.select(
        "ledger", "calls", "accepted", "rejected", "registrations", "updates",
        F.coalesce(_c("items"), F.lit(0)).cast("bigint").alias("items"),
        "owner_changes", "current_owner", "first_ts", "last_ts",
    )


def sender_rejection_profile(outcomes: DataFrame) -> DataFrame:
    e = _c("error")
    return outcomes.groupBy(F.lower("sender").alias("sender")).agg(
        F.count(F.lit(1)).alias("calls"),
        _n(~_c("accepted")).alias("rejected"),
        F.coalesce(_n(e == K.ERR_NOT_AUTHORIZED), F.lit(0)).alias("not_authorized"),
        F.coalesce(_n(e == K.ERR_INVALID_STATUS), F.lit(0)).alias("invalid_status"),
        F.coalesce(_n(e == K.ERR_HASH_TAKEN), F.lit(0)).alias("duplicate_hash"),
        F.coalesce(_n(e == K.ERR_ID_TAKEN), F.lit(0)).alias("duplicate_id"),
        F.coalesce(_n(e.isin(K.ERR_NOT_OWNER, K.ERR_ZERO_OWNER)), F.lit(0)).alias("not_owner"),
        F.count_distinct("ledger").alias("ledgers"),
    )


def grant_churn(grants: DataFrame, owners: DataFrame) -> DataFrame:
    """Grants, value flips and the value in force per ``(ledger, address)``.

    A grant flips when it sets a value other than the one in force just
    before it (not allowed before the first).  Each grant meets the one that
    replaced it through ``to_seq``, an equi-join, so long grant histories stay
    spread over tasks.
    """
    key = ["ledger", "address"]
    nxt = grants.select(*key, _c("from_seq").alias("to_seq"), _c("allowed").alias("next_allowed"))
    pairs = grants.filter(_c("to_seq").isNotNull()).join(nxt, [*key, "to_seq"])
    later_flips = pairs.groupBy(*key).agg(_n(_c("allowed") != _c("next_allowed")).alias("later_flips"))
    per_key = grants.groupBy(*key).agg(
        F.count(F.lit(1)).alias("grants"),
        F.min_by("allowed", "from_seq").alias("first_allowed"),
        F.max_by("allowed", "from_seq").alias("currently_allowed"),
    )
    current = owners.filter(_c("to_seq").isNull()).select("ledger", _c("owner").alias("current_owner"))
    out = per_key.join(later_flips, key, "left").join(current, "ledger", "left")
    return out.select(
        *key, "grants",
        (F.coalesce(_c("later_flips"), F.lit(0)) + _c("first_allowed").cast("bigint")).alias("flips"),
        "currently_allowed",
        F.coalesce(_c("address") == _c("current_owner"), F.lit(False)).alias("is_owner"),
    )


def max_seen_before(calls: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each call with ``max_seen_seq``: the highest ``seq`` among the ledger's calls
    with a strictly earlier ``ingested_at`` (null when there is none).

    A prefix maximum in arrival order, worked out in two levels (inside time
    buckets, then across bucket maxima) so that a busy ledger is not ordered
    on one task.
    """
    us = F.unix_micros("ingested_at")
    rows = calls.select("ledger", "seq", "method", "ingested_at", us.alias("t"), F.floor(us / (bucket_seconds * 1_000_000)).alias("b"))
    earlier = Window.partitionBy("ledger", "b").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("in_max", F.max("seq").over(earlier))
    tops = rows.groupBy("ledger", "b").agg(F.max("seq").alias("top"))
    before = Window.partitionBy("ledger").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.withColumn("carry", F.max("top").over(before)).select("ledger", "b", "carry")
    seen = inside.join(carry, ["ledger", "b"]).withColumn("max_seen_seq", F.greatest("in_max", "carry"))
    return seen.select("ledger", "seq", "method", "ingested_at", "max_seen_seq")


def late_calls(calls: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Calls that arrived after a call of the same ledger with a higher ``seq``."""
    return max_seen_before(calls, bucket_seconds).filter(_c("max_seen_seq") > _c("seq"))


def _clean_calls_sql() -> str:
    from custodian.sources.calls import CLEAN_CALLS_SQL

    return CLEAN_CALLS_SQL


# Reference SQL (DuckDB) for late calls: the highest seq among strictly earlier arrivals.
LATE_CALLS_SQL = f"""
WITH c AS ({_clean_calls_sql()}),
s AS (
  SELECT ledger, seq, method, ingested_at,
         max(seq) OVER (PARTITION BY ledger ORDER BY ingested_at
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS max_seen_seq
  FROM c
)
SELECT ledger, seq, method, ingested_at, max_seen_seq FROM s WHERE max_seen_seq > seq
"""


def _replay() -> str:
    from custodian.operators.ledger import LEDGER_REPLAY_SQL

    return LEDGER_REPLAY_SQL


LEDGER_SUMMARY_SQL = _replay() + """
, per AS (
  SELECT o.ledger, count(*) AS calls, count(*) FILTER (WHERE error IS NULL) AS accepted,
         count(*) FILTER (WHERE error IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE error IS NULL AND o.method = 'registerItem') AS registrations,
         count(*) FILTER (WHERE error IS NULL AND o.method = 'updateItem') AS updates,
         count(*) FILTER (WHERE error IS NULL AND o.method IN ('transferOwnership', 'renounceOwnership')) AS owner_changes,
         min(c.ts) AS first_ts, max(c.ts) AS last_ts
  FROM outcomes o JOIN clean c ON c.ledger = o.ledger AND c.seq = o.seq GROUP BY o.ledger
)
SELECT p.ledger, p.calls, p.accepted, p.rejected, p.registrations, p.updates,
       coalesce((SELECT count(DISTINCT item_id) FROM updates u WHERE u.ledger = p.ledger), 0) AS items,
       p.owner_changes, w.owner AS current_owner, p.first_ts, p.last_ts
FROM per p LEFT JOIN owners w ON w.ledger = p.ledger AND w.to_seq IS NULL
"""

SENDER_REJECTION_PROFILE_SQL = _replay() + """
SELECT sender, count(*) AS calls, count(*) FILTER (WHERE error IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE error = 'Not authorized') AS not_authorized,
       count(*) FILTER (WHERE error = 'Invalid status') AS invalid_status,
       count(*) FILTER (WHERE error = 'Item hash already registered') AS duplicate_hash,
       count(*) FILTER (WHERE error = 'Item ID already registered') AS duplicate_id,
       count(*) FILTER (WHERE error LIKE 'Ownable:%') AS not_owner,
       count(DISTINCT ledger) AS ledgers
FROM outcomes GROUP BY sender
"""

GRANT_CHURN_SQL = _replay() + """
, flipped AS (
  SELECT *, allowed <> coalesce(lag(allowed) OVER (PARTITION BY ledger, address ORDER BY from_seq), false) AS flip
  FROM grants
)
SELECT f.ledger, f.address, count(*) AS grants, count(*) FILTER (WHERE flip) AS flips,
       arg_max(f.allowed, f.from_seq) AS currently_allowed,
       coalesce(bool_or(f.address = w.owner), false) AS is_owner
FROM flipped f LEFT JOIN owners w ON w.ledger = f.ledger AND w.to_seq IS NULL
GROUP BY f.ledger, f.address
"""
