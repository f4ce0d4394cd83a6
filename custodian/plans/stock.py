"""Stock by place, from shipments that left one place for another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.operators.running import running_sum

_c = F.col
DISPATCHED = 2


def _place(name: str) -> F.Column:
    return F.when(_c(name) != "", _c(name)).otherwise(K.DEFAULT_PLACE)


def dispatched_shipments(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Shipments that have left, with ``left_at`` and, once they are there, ``arrived_at``.

    A shipment arrives with its first delivery that isn't before it left.
    """
    left = updates.filter(_c("status") == DISPATCHED).groupBy("shipment_id").agg(F.min("ts").alias("left_at"))
    delivered = updates.filter(_c("status").isin(*K.DELIVERED_STATUSES)).select("shipment_id", "ts")
    arrived = delivered.join(left, "shipment_id").filter("ts >= left_at").groupBy("shipment_id").agg(F.min("ts").alias("arrived_at"))
    gone = shipments.join(left, "shipment_id").join(arrived, "shipment_id", "left")
    return gone.select(
        "shipment_id", "item_id", _c("quantity").cast("bigint").alias("quantity"), "left_at", "arrived_at",
        _place("dispatch_place").alias("dispatch_place"), _place("delivery_place").alias("delivery_place"),
        *[c for c in ("carrier", "distance_km") if c in shipments.columns],
    )


def stock_moves(dispatched: DataFrame) -> DataFrame:
    """One row per leaving and arrival, ``units`` negative when leaving, with the ``balance`` after it.

    Moves of one item at one place count in time order, at the same moment by shipment,
    leaving first.  The order is cut into days, so a busy place is added up by many tasks.
    """
    leaving = dispatched.select(_c("dispatch_place").alias("place"), "item_id", _c("left_at").alias("moved_at"), "shipment_id", -_c("quantity"))
    arrival = dispatched.filter("arrived_at IS NOT NULL").select("delivery_place", "item_id", "arrived_at", "shipment_id", "quantity")
    moves = (
        leaving.withColumn("arrival", F.lit(False)).union(arrival.withColumn("arrival", F.lit(True)))
        .toDF("place", "item_id", "moved_at", "shipment_id", "units", "arrival")
    )
    order = ["moved_at", "shipment_id", "arrival"]
    return running_sum(moves, ["place", "item_id"], order, {"balance": _c("units")}, F.to_date("moved_at"))


def stock_by_place(dispatched: DataFrame) -> DataFrame:
    """Units of every item sent from, received at and under way to each place."""
    none, nothing = F.lit(0).cast("bigint"), F.lit(None).cast("timestamp")
    arrived = _c("arrived_at").isNotNull()
    sent = dispatched.select("dispatch_place", "item_id", "quantity", none, none, "left_at")
    headed = dispatched.select(
        "delivery_place", "item_id", none, F.when(arrived, _c("quantity")).otherwise(none),
        F.when(arrived, none).otherwise(_c("quantity")), F.when(arrived, _c("arrived_at")).otherwise(nothing),
    )
    flows = sent.union(headed).toDF("place", "item_id", "units_out", "units_in", "under_way", "moved_at")
    totals = flows.groupBy("place", "item_id").agg(
        *[F.sum(n).alias(n) for n in ("units_out", "units_in", "under_way")], F.max("moved_at").alias("last_move_at")
    )
    return totals.select(
        "place", "item_id", "units_out", "units_in", (_c("units_in") - _c("units_out")).alias("balance"), "under_way", "last_move_at"
    )


# Reference SQL (DuckDB).
_DISPATCHED_SQL = """
WITH gone AS (
  SELECT s.shipment_id, s.item_id, s.quantity::BIGINT AS quantity, coalesce(nullif(s.dispatch_place, ''), 'Unknown Location') AS origin,
         coalesce(nullif(s.delivery_place, ''), 'Unknown Location') AS goal,
         (SELECT min(ts) FROM shipment_updates u WHERE u.shipment_id = s.shipment_id AND u.status = 2) AS left_at
  FROM shipments s
), d AS (
  SELECT *, (SELECT min(ts) FROM shipment_updates u WHERE u.shipment_id = g.shipment_id AND u.status IN (5, 6) AND u.ts >= g.left_at) AS arrived_at
  FROM gone g WHERE left_at IS NOT NULL
)
"""

STOCK_BY_PLACE_SQL = _DISPATCHED_SQL + """
, f AS (
  SELECT origin AS place, item_id, quantity AS o, 0 AS i, 0 AS w, left_at AS t FROM d
  UNION ALL
  SELECT goal, item_id, 0, CASE WHEN arrived_at IS NULL THEN 0 ELSE quantity END, CASE WHEN arrived_at IS NULL THEN quantity ELSE 0 END,
         arrived_at FROM d
)
SELECT place, item_id, sum(o)::BIGINT AS units_out, sum(i)::BIGINT AS units_in, (sum(i) - sum(o))::BIGINT AS balance,
       sum(w)::BIGINT AS under_way, max(t) AS last_move_at
FROM f GROUP BY place, item_id
"""

STOCK_MOVES_SQL = _DISPATCHED_SQL + """
, m AS (
  SELECT origin AS place, item_id, left_at AS moved_at, shipment_id, -quantity AS units, false AS arrival FROM d
  UNION ALL
  SELECT goal, item_id, arrived_at, shipment_id, quantity, true FROM d WHERE arrived_at IS NOT NULL
)
SELECT *, sum(units) OVER (PARTITION BY place, item_id ORDER BY moved_at, shipment_id, arrival ROWS UNBOUNDED PRECEDING)::BIGINT AS balance
FROM m
"""
