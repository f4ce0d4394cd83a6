"""Raw event logs: decoding the three ledger events and tying them to item ids.

Logs carry an item id only as the Keccak-256 digest of its text (an indexed
string topic).  Ids are recovered by hashing every known id once and joining
on the digest; unmatched logs keep a null id and stay keyed by their topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.hexcodes import word_address
from custodian.functions.keccak import keccak256
from custodian.operators.asof import asof, running_position
from custodian.session import stage

_c = F.col
_WORD = 64
_TOPIC = r"^0x[0-9a-fA-F]{64}\z"


def _word(data, i: int):
    """The i-th 32-byte word of ``0x``-prefixed ABI data, as 64 hex digits."""
    return F.substring(data, 3 + i * _WORD, _WORD)


def _uint(word):
    """An ABI word as a number, when its value fits 63 bits (else null)."""
    return F.when(word.rlike("^0{48}[0-7]"), F.conv(F.substring(word, 49, 16), 16, 10).cast("bigint"))


#: 9999-12-31 23:59:59 UTC in epoch seconds.
_LAST_SECOND = 253_402_300_799


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per ``(ledger, seq)``, the earliest arrival of its copies."""
    payload = F.struct("topics", "data")
    return logs.groupBy(F.lower("ledger").alias("ledger"), "seq").agg(F.min("ingested_at").alias("ingested_at"), F.min_by(payload, "ingested_at").alias("p")).select(
        "ledger", "seq", "ingested_at", _c("p.topics").alias("topics"), _c("p.data").alias("data")
    )


def decode(logs: DataFrame) -> DataFrame:
    """Typed rows of already de-duplicated logs; ``error`` flags unknown or malformed ones."""
    # Each word is read once here; every rule below compares the number.
    logs = logs.select("*", *[_uint(_word(_c("data"), k)).alias(f"word_{k}") for k in (0, 1, 3)])
    topics, data = _c("topics"), _c("data")
    t0 = F.lower(F.get(topics, 0))
    t1, t2 = F.lower(F.get(topics, 1)), F.lower(F.get(topics, 2))
    hexdata = data.rlike(r"^0x[0-9a-fA-F]*\z")
    size = F.length(data) - 2
    two_topics = (F.size(topics) >= 3) & t1.rlike(_TOPIC) & t2.rlike(_TOPIC)

    # A length beyond the data, or a time beyond the year 9999, makes the log malformed.
    n = F.when(_c("word_3") <= size / 2, _c("word_3"))
    updated_at, registered_at = (F.when(_c(f"word_{k}") <= _LAST_SECOND, _c(f"word_{k}")) for k in (1, 0))
    note_bytes = F.try_to_binary(F.substr(data, F.lit(3 + 4 * _WORD), n * 2), F.lit("hex"))
    note = note_bytes.cast("string")
    padded = 4 * _WORD + F.ceil(n / 32) * _WORD
    upd_ok = two_topics & hexdata & (size >= 4 * _WORD) & n.isNotNull() & (size >= padded) & F.is_valid_utf8(note) & _c("word_0").isNotNull() & updated_at.isNotNull()
    reg_ok = two_topics & hexdata & (size >= _WORD) & registered_at.isNotNull()
    own_ok = two_topics & hexdata

    event = (
        F.when(t0 == K.TOPIC_UPDATED, F.lit(K.EV_UPDATED))
        .when(t0 == K.TOPIC_REGISTERED, F.lit(K.EV_REGISTERED))
        .when(t0 == K.TOPIC_OWNERSHIP, F.lit(K.EV_OWNERSHIP))
    )
    ok = F.when(event == K.EV_UPDATED, upd_ok).when(event == K.EV_REGISTERED, reg_ok).when(event == K.EV_OWNERSHIP, own_ok)
    ok = F.coalesce(ok, F.lit(False))
    error = (
        F.when(t0.isNull(), F.lit("malformed"))
        .when(event.isNull(), F.lit("unknown event"))
        .when(~ok, F.lit("malformed"))
    )
    is_upd = (event == K.EV_UPDATED) & ok
    is_reg = (event == K.EV_REGISTERED) & ok
    is_own = (event == K.EV_OWNERSHIP) & ok
    ts_word = F.when(is_upd, updated_at).when(is_reg, registered_at)
    decoded = logs.select(
        "ledger", "seq",
        F.when(ok, event).alias("event"),
        F.when(is_upd | is_reg, t1).alias("item_topic"),
        F.when(is_reg, t2).alias("item_hash"),
        F.when(is_upd, word_address(t2)).alias("actor"),
        F.when(is_upd, _c("word_0").try_cast("int")).alias("status"),
        F.timestamp_seconds(ts_word).alias("ts"),
        F.when(is_upd, note).alias("note"),
        F.when(is_own, word_address(t1)).alias("previous_owner"),
        F.when(is_own, word_address(t2)).alias("new_owner"),
        error.alias("error"),
        "ingested_at",
    )
    # Behind ``inline`` a filter on a decoded column reads it.  Spark would otherwise move the
    # filter below the rules above and decode every log again for it.
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


DECODED_COLUMNS = ("ledger", "seq", "event", "item_topic", "item_hash", "actor", "status", "ts", "note", "previous_owner", "new_owner", "error")


def decode_event_logs(logs: DataFrame) -> DataFrame:
    return decode(distinct_logs(logs)).select(*DECODED_COLUMNS)


def known_id_digests(ids: DataFrame) -> DataFrame:
    """``item_id, item_topic``: the Keccak-256 of every distinct known id."""
    distinct = ids.select("item_id").filter(_c("item_id").isNotNull()).distinct()
    return distinct.select("item_id", keccak256(_c("item_id")).alias("item_topic"))


def resolve_event_items(decoded: DataFrame, digests: DataFrame) -> DataFrame:
    items = decoded.filter(_c("error").isNull() & _c("event").isin(K.EV_UPDATED, K.EV_REGISTERED))
    return items.join(digests, "item_topic", "left").select("ledger", "seq", "event", "item_topic", "item_id")


def history_from_logs(decoded: DataFrame, digests: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Update histories rebuilt from logs alone, keyed by ``(ledger, item_topic)``."""
    # Written once: the decoded logs feed the positions, the hash lookup and the size check.
    good = stage(decoded.filter(_c("error").isNull() & _c("event").isin(K.EV_UPDATED, K.EV_REGISTERED)), "decoded-logs")
    top = good.agg(F.max("seq")).first()[0]
    single = top is None or top < width
    upd = good.filter(_c("event") == K.EV_UPDATED).select("ledger", "item_topic", "seq", "actor", "status", "ts", "note")
    regs = good.filter(_c("event") == K.EV_REGISTERED).select("ledger", "item_topic", "seq", "item_hash")
    ranked = running_position(upd, ["ledger", "item_topic"], out="update_index", width=width, single_bucket=single)
    stamped = asof(ranked, regs, ["ledger", "item_topic"], ["item_hash"], width=width, single_bucket=single)
    named = stamped.join(digests, "item_topic", "left")
    return named.select(
        "ledger", "item_topic", "item_id", "update_index", "seq", "actor", "status", "ts", "note",
        F.coalesce(_c("item_hash"), F.lit(K.ZERO_HASH)).alias("item_hash"),
    )


# Reference SQL (DuckDB) for decoding: the same layout rules, written with DuckDB's hex functions.
DECODE_EVENT_LOGS_SQL = r"""
WITH d AS (
  SELECT lower(ledger) AS ledger, seq, arg_min({'topics': topics, 'data': data}, ingested_at) AS p
  FROM event_logs GROUP BY 1, 2
), f AS (
  SELECT ledger, seq, p.topics AS topics, p.data AS data,
         lower(p.topics[1]) AS t0, lower(p.topics[2]) AS t1, lower(p.topics[3]) AS t2,
         regexp_full_match(p.data, '0x[0-9a-fA-F]*') AS hexdata, length(p.data) - 2 AS size
  FROM d
), u AS (
  SELECT *,
    coalesce(len(topics) >= 3 AND regexp_full_match(t1, '0x[0-9a-f]{64}') AND regexp_full_match(t2, '0x[0-9a-f]{64}'), false) AS two_topics,
    CASE WHEN regexp_full_match(substr(data, 3, 48), '0*') THEN TRY_CAST('0x' || substr(data, 51, 16) AS UBIGINT) END AS w0,
    CASE WHEN regexp_full_match(substr(data, 67, 48), '0*') THEN TRY_CAST('0x' || substr(data, 115, 16) AS UBIGINT) END AS w1,
    CASE WHEN regexp_full_match(substr(data, 195, 48), '0*') THEN TRY_CAST('0x' || substr(data, 243, 16) AS UBIGINT) END AS w3
  FROM f
), v AS (
  SELECT *,
    CASE WHEN w0 <= 9223372036854775807 THEN w0::BIGINT END AS n0,
    CASE WHEN w1 <= 9223372036854775807 THEN w1::BIGINT END AS n1,
    CASE WHEN w3 <= 9223372036854775807 THEN w3::BIGINT END AS n3
  FROM u
), e AS (
  SELECT *,
    CASE t0 WHEN '0xd05004b4c23bdd3a6792531397228a5cc3875e85438fedef3874ab4e5fdd5733' THEN 'ItemUpdated'
            WHEN '0xe30295af07f470261ec03ec5f0a3aa090f7282a6956025644244e339da669eaa' THEN 'ItemRegistered'
            WHEN '0x8be0079c531659141344cd1fd0a4f28419497f9722a3daafe3b4186f6b6457e0' THEN 'OwnershipTransferred' END AS ev,
    CASE WHEN hexdata AND n3 IS NOT NULL AND size >= 256 + ceil(n3 / 32) * 64
         THEN try(decode(try(from_hex(substr(data, 259, (n3 * 2)::BIGINT))))) END AS note_text
  FROM v
), k AS (
  SELECT *,
    coalesce(CASE ev
      WHEN 'ItemUpdated' THEN two_topics AND hexdata AND size >= 256 AND n3 IS NOT NULL AND size >= 256 + ceil(n3 / 32) * 64
                              AND note_text IS NOT NULL AND n0 IS NOT NULL AND n1 IS NOT NULL
      WHEN 'ItemRegistered' THEN two_topics AND hexdata AND size >= 64 AND n0 IS NOT NULL
      WHEN 'OwnershipTransferred' THEN two_topics AND hexdata END, false) AS ok
  FROM e
)
SELECT ledger, seq,
       CASE WHEN ok THEN ev END AS event,
       CASE WHEN ok AND ev IN ('ItemUpdated', 'ItemRegistered') THEN t1 END AS item_topic,
       CASE WHEN ok AND ev = 'ItemRegistered' THEN t2 END AS item_hash,
       CASE WHEN ok AND ev = 'ItemUpdated' THEN '0x' || right(t2, 40) END AS actor,
       CASE WHEN ok AND ev = 'ItemUpdated' THEN TRY_CAST(n0 AS INTEGER) END AS status,
       timezone('UTC', to_timestamp(CASE WHEN ok AND ev = 'ItemUpdated' THEN n1 WHEN ok AND ev = 'ItemRegistered' THEN n0 END)) AS ts,
       CASE WHEN ok AND ev = 'ItemUpdated' THEN note_text END AS note,
       CASE WHEN ok AND ev = 'OwnershipTransferred' THEN '0x' || right(t1, 40) END AS previous_owner,
       CASE WHEN ok AND ev = 'OwnershipTransferred' THEN '0x' || right(t2, 40) END AS new_owner,
       CASE WHEN topics IS NULL OR len(topics) < 1 OR NOT coalesce(regexp_full_match(t0, '0x[0-9a-f]{64}'), false) THEN 'malformed'
            WHEN ev IS NULL THEN 'unknown event'
            WHEN NOT ok THEN 'malformed' END AS error
FROM k
"""
