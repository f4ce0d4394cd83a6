"""Chain-of-custody analytics over the accepted update history.

Consecutive updates of an item are paired by an equi-join on the dense
``update_index`` (index ``i`` meets ``i + 1``) rather than by a ``lag`` window,
so a heavily tracked item never sits on one task.  Aggregates are partial
(map-side) wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.status import is_delivered
from custodian.operators.running import running_sum
from custodian.plans.lookups import current_hashes
from custodian.session import stage

_ITEM = ["ledger", "item_id"]


def consecutive_updates(updates: DataFrame) -> DataFrame:
    """Pairs of an update with the item's next one: ``prev_*`` and ``next_*`` columns."""
    cols = ("update_index", "seq", "actor", "status", "ts")
    prev = updates.select(*_ITEM, *[F.col(c).alias("prev_" + c) for c in cols])
    nxt = updates.select(*_ITEM, *[F.col(c).alias("next_" + c) for c in cols])
    return _pair(prev, nxt)


def _pair(prev: DataFrame, nxt: DataFrame) -> DataFrame:
    p = prev.withColumn("__i", F.col("prev_update_index") + 1)
    n = nxt.withColumnRenamed("next_update_index", "__i").withColumn("next_update_index", F.col("__i"))
    return p.join(n, [*_ITEM, "__i"]).drop("__i")


def dwell_seconds(pairs: DataFrame) -> DataFrame:
    """Each dwell: the time from an update to the item's next update, in seconds."""
    return pairs.select(
        F.col("prev_status").alias("status"),
        (F.unix_seconds("next_ts") - F.unix_seconds("prev_ts")).alias("dwell"),
    )


def status_dwell_times(updates: DataFrame) -> DataFrame:
    d = dwell_seconds(consecutive_updates(updates))
    return d.groupBy("status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("dwell").cast("double").alias("avg_seconds"),
        F.min("dwell").cast("bigint").alias("min_seconds"),
        F.max("dwell").cast("bigint").alias("max_seconds"),
    )


def approx_dwell_quantiles(updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile dwell per status, rank error at most n / accuracy."""
    d = dwell_seconds(consecutive_updates(updates))
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "status", "n", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def backward_status_moves(updates: DataFrame) -> DataFrame:
    p = consecutive_updates(updates).filter(F.col("next_status") < F.col("prev_status"))
    return p.select(
        "ledger", "item_id", F.col("next_seq").alias("seq"), "prev_status", F.col("next_status").alias("status"),
        F.col("next_actor").alias("actor"), F.col("next_ts").alias("ts"),
    )


def custody_handoffs(updates: DataFrame) -> DataFrame:
    p = consecutive_updates(updates).filter(F.col("next_actor") != F.col("prev_actor"))
    return p.select(
        "ledger", "item_id", F.col("next_seq").alias("seq"), F.col("prev_actor").alias("from_actor"),
        F.col("next_actor").alias("to_actor"), F.col("next_ts").alias("ts"), F.col("next_status").alias("status"),
    )


def actor_handoff_graph(handoffs: DataFrame) -> DataFrame:
    return handoffs.groupBy("from_actor", "to_actor").agg(
        F.count(F.lit(1)).alias("handoffs"),
        F.count_distinct("ledger", "item_id").alias("items"),
        F.count_distinct("ledger").alias("ledgers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def custody_reachability(graph: DataFrame) -> DataFrame:
    """Reachable actors and the farthest shortest-path distance, by level-synchronous search.

    What an actor reaches is kept as bitmaps over numbered actors, so a pair takes one bit.
    In every round an actor adds what its direct receivers reached a round before, as
    long as that still grows; the last round that adds someone is the greatest distance.
    Bitmaps of well-connected actors look small on disk, so their join is never a broadcast.
    Rounds are written out to cut the lineage.
    """
    c = F.col
    edges = stage(graph.select("from_actor", "to_actor").filter(c("from_actor") != c("to_actor")).distinct(), "reach-edges")
    actors = graph.select(c("from_actor").alias("actor")).union(graph.select(c("to_actor").alias("actor"))).distinct()
    numbered = running_sum(actors, [], ["actor"], {"number": F.lit(1)}, F.substring("actor", 1, 5))
    # At first everyone reaches itself; that is taken off again at the end.
    reached = stage(
        numbered.groupBy("actor", F.bitmap_bucket_number("number").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
        ).select("*", F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("depth")),
        "reach-bitmaps",
    )
    level = 0
    grown = reached
    while not grown.isEmpty():
        level += 1
        gained = edges.join(grown.hint("merge"), c("to_actor") == c("actor")).select(c("from_actor").alias("actor"), "part", "bits")
        merged = reached.unionByName(gained, allowMissingColumns=True).groupBy("actor", "part").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.coalesce(F.max("size"), F.lit(0)).alias("before"), F.max("depth").alias("depth")
        ).withColumn("size", F.bitmap_count("bits"))
        depth = F.when(c("size") > c("before"), F.lit(level)).otherwise(c("depth"))
        reached = stage(merged.select("actor", "part", "bits", "size", depth.alias("depth")), "reach-bitmaps")
        grown = reached.filter(c("depth") == level)
    return reached.groupBy("actor").agg(
        (F.sum("size") - 1).cast("bigint").alias("reachable"), F.max("depth").cast("bigint").alias("depth")
    )


def actor_influence_rank(
    graph: DataFrame, damping: float = 0.85, tol: float = 1e-6, block: int = 8, max_blocks: int = 60
) -> DataFrame:
    """Weighted PageRank, dangling rank spread evenly over all nodes.

    Uses the linear-system form: iterate ``x = d * M x + (1 - d) / N`` with the
    dangling columns of ``M`` left empty, then scale ``x`` to sum 1; the result
    is the PageRank vector with uniform teleport and uniform dangling
    redistribution.  No iteration needs a global sum, so ``block`` iterations
    are chained in one plan and written out together; between blocks one
    number (the largest change, relative to the rank it changes) comes back to
    the driver.  Ranks that still move after ``max_blocks`` raise an error.
    """
    edges = stage(
        graph.select(F.col("from_actor").alias("src"), F.col("to_actor").alias("dst"), F.col("handoffs").cast("double").alias("w")),
        "rank-edges",
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = stage(
        edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("share")),
        "rank-links",
    )
    nodes = stage(edges.select(F.col("src").alias("actor")).union(edges.select(F.col("dst").alias("actor"))).distinct(), "rank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("actor", F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    x = stage(nodes.select("actor", F.lit(1.0 / n).alias("x")), "rank")
    for _ in range(max_blocks):
        nxt = x
        for _ in range(block):
            inflow = (
                links.join(nxt.select(F.col("actor").alias("src"), "x"), "src")
                .groupBy(F.col("dst").alias("actor"))
                .agg(F.sum(F.col("x") * F.col("share")).alias("inflow"))
            )
            nxt = nodes.join(inflow, "actor", "left").select(
                "actor", (F.lit(base) + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x")
            )
        nxt = stage(nxt, "rank")
        change = nxt.join(x.withColumnRenamed("x", "old"), "actor").agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        x = nxt
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"Ranks still changed by {change} after {max_blocks * block} iterations.")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("actor", (F.col("x") / F.lit(total)).alias("rank"))


def daily_status_snapshot(updates: DataFrame) -> DataFrame:
    """Items per status at the end of every day, from per-item status changes.

    Per item and day, the latest (highest ``seq``) update of days up to that
    one is a running ``max_by`` over at most one row per day.  Each change of
    end-of-day status adds one item to its new status and removes it from the
    old one; a running sum over the calendar then counts items per status.
    """
    c = F.col
    daily = updates.groupBy(*_ITEM, F.to_date("ts").alias("day")).agg(F.max_by(F.struct("seq", "status"), "seq").alias("last"))
    upto = Window.partitionBy(*_ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = daily.withColumn("end", F.max(c("last")).over(upto)).select(*_ITEM, "day", c("end.status").alias("status"))
    following = Window.partitionBy(*_ITEM).orderBy("day")
    state = state.withColumn("prev_status", F.lag("status").over(following))
    enter = state.filter(c("prev_status").isNull() | (c("prev_status") != c("status"))).select("day", "status", F.lit(1).alias("d"))
    leave = state.filter(c("prev_status").isNotNull() & (c("prev_status") != c("status"))).select(
        "day", c("prev_status").alias("status"), F.lit(-1).alias("d")
    )
    deltas = enter.unionByName(leave).groupBy("day", "status").agg(F.sum("d").alias("d"))
    span = updates.agg(F.to_date(F.min("ts")).alias("lo"), F.to_date(F.max("ts")).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    grid = calendar.select("day", F.explode(F.sequence(F.lit(0), F.lit(K.MAX_STATUS))).alias("status"))
    running = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = grid.join(deltas, ["day", "status"], "left").withColumn("items", F.sum(F.coalesce(c("d"), F.lit(0))).over(running))
    return counted.filter(c("items") > 0).select("day", "status", c("items").cast("bigint").alias("items"))


def cross_ledger_items(updates: DataFrame) -> DataFrame:
    order = F.struct("ts", "ledger", "seq")
    agg = updates.groupBy("item_id").agg(
        F.count_distinct("ledger").alias("ledgers"),
        F.count(F.lit(1)).alias("updates"),
        F.max_by(F.struct("ledger", "status"), order).alias("last"),
    )
    return agg.filter(F.col("ledgers") >= 2).select(
        "item_id", "ledgers", "updates", F.col("last.ledger").alias("latest_ledger"), F.col("last.status").alias("latest_status")
    )


def hash_collisions_across_ledgers(registry: DataFrame) -> DataFrame:
    agg = registry.filter(F.col("item_hash") != F.lit(K.ZERO_HASH)).groupBy("item_hash").agg(
        F.count_distinct("ledger").alias("ledgers"),
        F.count_distinct("item_id").alias("item_ids"),
        F.min("ts").alias("first_ts"),
    )
    return agg.filter(F.col("ledgers") >= 2)


def status_path_counts(updates: DataFrame, chunk: int = 1024) -> DataFrame:
    """Distinct status paths and how many items follow each.

    Paths are built in two levels: fragments of ``chunk`` consecutive updates,
    then the fragments of an item in order, so no single list grows with the
    length of a very long history more than ``n / chunk`` entries.
    """
    c = F.col
    part = updates.groupBy(*_ITEM, F.floor(c("update_index") / chunk).alias("part")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("update_index", "status"))), lambda x: x["status"].cast("string")),
            ">",
        ).alias("frag"),
        F.max_by("status", "update_index").alias("last_status"),
    )
    items = part.groupBy(*_ITEM).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "frag"))), lambda x: x["frag"]), ">").alias("path"),
        F.max_by("last_status", "part").alias("last_status"),
    )
    return items.groupBy("path").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(is_delivered(c("last_status")).cast("bigint")).alias("ending_delivered"),
    )


def actor_daily_activity(updates: DataFrame) -> DataFrame:
    return updates.groupBy("actor", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("ledger", "item_id").alias("items"),
        F.count_distinct("ledger").alias("ledgers"),
        F.sum(is_delivered(F.col("status")).cast("bigint")).alias("delivered"),
    )


def approx_distinct_items_per_actor(updates: DataFrame) -> DataFrame:
    """Distinct items per actor, within any relative tolerance: counted exactly.

    A HyperLogLog sketch misses the 5% bound on small counts (7 for 8), so the
    count is exact instead, in two hash aggregations: distinct ``(actor, item)``
    pairs (folded map-side), then a partial count per actor.  Neither step
    gathers an actor's items in one place.
    """
    pairs = updates.groupBy("actor", "ledger", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("actor").agg(
        F.sum("n").cast("bigint").alias("updates"), F.count(F.lit(1)).cast("double").alias("items")
    )


def approx_distinct_senders_per_day(calls: DataFrame) -> DataFrame:
    """Clean calls and distinct senders per UTC day; senders counted exactly as above."""
    pairs = calls.groupBy(F.to_date("ts").alias("day"), F.lower("sender").alias("sender")).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("day").agg(F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).cast("double").alias("senders"))


def heavy_hitter_items(updates: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-updated items: exact counts, then a top-k that keeps ``k`` rows per task."""
    counts = updates.groupBy(*_ITEM).agg(F.count(F.lit(1)).alias("est_updates"))
    top = counts.orderBy(F.desc("est_updates"), "ledger", "item_id").limit(k)
    order = Window.orderBy(F.desc("est_updates"), "ledger", "item_id")
    return top.withColumn("rank", F.row_number().over(order).cast("bigint")).select("rank", "ledger", "item_id", "est_updates")


def stalled_items(board: DataFrame, calls: DataFrame, idle_limit: int = 7 * 86400) -> DataFrame:
    as_of = calls.agg(F.max(F.unix_seconds("ts"))).first()[0]
    idle = F.lit(as_of).cast("bigint") - F.unix_seconds("ts")
    return board.filter(~is_delivered(F.col("status")) & (idle > idle_limit)).select(
        "ledger", "item_id", "status", "actor", "ts", idle.cast("bigint").alias("idle_seconds")
    )


def unregistered_item_updates(updates: DataFrame, registry: DataFrame) -> DataFrame:
    c = F.col
    held = current_hashes(registry).select(*_ITEM, F.lit(True).alias("held"))
    per_item = updates.groupBy(*_ITEM).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((c("item_hash") == F.lit(K.ZERO_HASH)).cast("bigint")).alias("zero"),
    ).join(held, _ITEM, "left")
    return per_item.groupBy("ledger").agg(
        F.sum("n").cast("bigint").alias("updates"),
        F.sum("zero").cast("bigint").alias("zero_hash_updates"),
        F.count(F.lit(1)).alias("items"),
        F.sum((c("zero") > 0).cast("bigint")).alias("items_with_zero_hash"),
        F.sum(c("held").isNull().cast("bigint")).alias("never_registered"),
    )


def _replay() -> str:
    from custodian.operators.ledger import LEDGER_REPLAY_SQL

    return LEDGER_REPLAY_SQL


# Reference SQL (DuckDB) for the custody analytics, on top of the reference replay.
_PAIRS_SQL = """, pairs AS (
  SELECT a.ledger, a.item_id, a.status AS prev_status, a.actor AS prev_actor, a.ts AS prev_ts,
         b.seq, b.status, b.actor, b.ts
  FROM updates a JOIN updates b ON b.ledger = a.ledger AND b.item_id = a.item_id AND b.update_index = a.update_index + 1
)
"""
STATUS_DWELL_TIMES_SQL = _replay() + _PAIRS_SQL + """
SELECT prev_status AS status, count(*) AS transitions, avg(epoch(ts) - epoch(prev_ts))::DOUBLE AS avg_seconds,
       min(epoch(ts) - epoch(prev_ts))::BIGINT AS min_seconds, max(epoch(ts) - epoch(prev_ts))::BIGINT AS max_seconds
FROM pairs GROUP BY prev_status
"""
BACKWARD_STATUS_MOVES_SQL = _replay() + _PAIRS_SQL + """
SELECT ledger, item_id, seq, prev_status, status, actor, ts FROM pairs WHERE status < prev_status
"""
CUSTODY_HANDOFFS_SQL = _replay() + _PAIRS_SQL + """
SELECT ledger, item_id, seq, prev_actor AS from_actor, actor AS to_actor, ts, status FROM pairs WHERE actor <> prev_actor
"""
ACTOR_HANDOFF_GRAPH_SQL = _replay() + _PAIRS_SQL + """
SELECT prev_actor AS from_actor, actor AS to_actor, count(*) AS handoffs, count(DISTINCT (ledger, item_id)) AS items,
       count(DISTINCT ledger) AS ledgers, min(ts) AS first_ts, max(ts) AS last_ts
FROM pairs WHERE actor <> prev_actor GROUP BY prev_actor, actor
"""
UNREGISTERED_ITEM_UPDATES_SQL = _replay() + """
, per AS (
  SELECT u.ledger, u.item_id, count(*) AS n,
         count(*) FILTER (WHERE u.item_hash = '0x0000000000000000000000000000000000000000000000000000000000000000') AS zero
  FROM updates u GROUP BY u.ledger, u.item_id
)
SELECT p.ledger, sum(n)::BIGINT AS updates, sum(zero)::BIGINT AS zero_hash_updates, count(*) AS items,
       count(*) FILTER (WHERE zero > 0) AS items_with_zero_hash,
       count(*) FILTER (WHERE h.item_hash IS NULL) AS never_registered
FROM per p LEFT JOIN current_hashes h ON h.ledger = p.ledger AND h.item_id = p.item_id
GROUP BY p.ledger
"""
STALLED_ITEMS_SQL = _replay() + """
, latest AS (
  SELECT ledger, item_id, arg_max(status, seq) AS status, arg_max(actor, seq) AS actor, arg_max(ts, seq) AS ts
  FROM updates GROUP BY ledger, item_id
), as_of AS (SELECT max(ts) AS t FROM clean)
SELECT ledger, item_id, status, actor, ts, (epoch(as_of.t) - epoch(ts))::BIGINT AS idle_seconds
FROM latest, as_of WHERE status NOT IN (5, 6) AND epoch(as_of.t) - epoch(ts) > 604800
"""
CROSS_LEDGER_ITEMS_SQL = _replay() + """
SELECT item_id, count(DISTINCT ledger) AS ledgers, count(*) AS updates,
       arg_max(ledger, (ts, ledger, seq)) AS latest_ledger, arg_max(status, (ts, ledger, seq)) AS latest_status
FROM updates GROUP BY item_id HAVING count(DISTINCT ledger) >= 2
"""
HASH_COLLISIONS_ACROSS_LEDGERS_SQL = _replay() + """
SELECT item_hash, count(DISTINCT ledger) AS ledgers, count(DISTINCT item_id) AS item_ids, min(ts) AS first_ts
FROM held GROUP BY item_hash HAVING count(DISTINCT ledger) >= 2
"""
STATUS_PATH_COUNTS_SQL = _replay() + """
, paths AS (
  SELECT ledger, item_id, string_agg(status::VARCHAR, '>' ORDER BY seq) AS path, arg_max(status, seq) AS last_status
  FROM updates GROUP BY ledger, item_id
)
SELECT path, count(*) AS items, count(*) FILTER (WHERE last_status IN (5, 6)) AS ending_delivered FROM paths GROUP BY path
"""
ACTOR_DAILY_ACTIVITY_SQL = _replay() + """
SELECT actor, CAST(ts AS DATE) AS day, count(*) AS updates, count(DISTINCT (ledger, item_id)) AS items,
       count(DISTINCT ledger) AS ledgers, count(*) FILTER (WHERE status IN (5, 6)) AS delivered
FROM updates GROUP BY actor, CAST(ts AS DATE)
"""
HEAVY_HITTER_ITEMS_SQL = _replay() + """
SELECT row_number() OVER (ORDER BY n DESC, ledger, item_id) AS rank, ledger, item_id, n AS est_updates
FROM (SELECT ledger, item_id, count(*) AS n FROM updates GROUP BY ledger, item_id)
ORDER BY n DESC, ledger, item_id LIMIT 100
"""
DAILY_STATUS_SNAPSHOT_SQL = _replay() + """
, days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM updates),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
), state AS (
  SELECT d.day, u.ledger, u.item_id, arg_max(u.status, u.seq) AS status
  FROM days d JOIN updates u ON u.ts < d.day + INTERVAL 1 DAY
  GROUP BY d.day, u.ledger, u.item_id
)
SELECT day, status, count(*) AS items FROM state GROUP BY day, status
"""

CUSTODY_REACHABILITY_SQL = _replay() + _PAIRS_SQL + """
, edges AS (SELECT DISTINCT prev_actor AS node, actor AS nxt FROM pairs WHERE actor <> prev_actor),
actors AS (SELECT node AS actor FROM edges UNION SELECT nxt FROM edges),
walks(source, target, dist) AS (
  SELECT node, nxt, 1 FROM edges
  UNION
  SELECT w.source, e.nxt, w.dist + 1 FROM walks w JOIN edges e ON e.node = w.target
  WHERE w.dist < (SELECT count(*) FROM actors)
),
shortest AS (SELECT source, target, min(dist) AS dist FROM walks WHERE source <> target GROUP BY source, target)
SELECT a.actor, count(s.target) AS reachable, coalesce(max(s.dist), 0)::BIGINT AS depth
FROM actors a LEFT JOIN shortest s ON s.source = a.actor GROUP BY a.actor
"""

APPROX_DISTINCT_ITEMS_PER_ACTOR_SQL = _replay() + """
SELECT actor, count(*) AS updates, count(DISTINCT (ledger, item_id))::DOUBLE AS items FROM updates GROUP BY actor
"""
APPROX_DISTINCT_SENDERS_PER_DAY_SQL = _replay() + """
SELECT CAST(ts AS DATE) AS day, count(*) AS calls, count(DISTINCT sender)::DOUBLE AS senders FROM clean GROUP BY CAST(ts AS DATE)
"""
