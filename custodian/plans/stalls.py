"""Which shipments under way are about to stall: to go seven days without an update before delivery.

Every pause between two updates of a shipment is looked at once, at the weekly mark that
falls into it.  The shipment is described as it stood at that mark: how long it had been
silent, its status, and how often its carrier and lane had stalled by then.  Whether it
stalled within the two weeks after the mark is what the model learns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.operators.asof import asof

_c = F.col
WEEK = 7 * 86_400

#: Two weeks after a mark decide about its label.
HORIZON_WEEKS = 2

#: Carriers and lanes start from this many pauses, one in twenty of them a stall.
PRIOR_PAUSES = 20.0

FEATURES = ("silent_days", "days_under_way", "log_updates", "log_distance", "carrier_stalls", "lane_stalls", "moving", "checked")


def pauses(shipments: DataFrame, updates: DataFrame, now: dt.datetime) -> DataFrame:
    """Pauses before delivery, with times in seconds before ``now``.

    ``began`` and ``ended`` (null: still open) bound the pause; ``stall`` is when it, and
    ``next_stall`` when it or the first later pause, reached seven days (null: not by now).
    """
    ago = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("ts")) / 1e6
    seen = updates.select("shipment_id", "ts", "status", ago.alias("began")).filter("began >= 0")
    steps = seen.groupBy("shipment_id", "began").agg(F.max("status").alias("status"))
    order = Window.partitionBy("shipment_id").orderBy(F.desc("began"))
    delivered = F.max(_c("status").isin(*K.DELIVERED_STATUSES)).over(order)
    rows = steps.select(
        "*", F.lead("began").over(order).alias("ended"), F.row_number().over(order).alias("n_updates"),
        F.max("began").over(order).alias("first"), delivered.alias("delivered"),
    ).filter("NOT delivered")
    due = _c("began") - WEEK
    rows = rows.withColumn("stall", F.when((due >= 0) & (_c("ended").isNull() | (_c("ended") < due)), due))
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    lane = F.to_json(F.struct("dispatch_place", "delivery_place"))
    known = shipments.select("shipment_id", "item_id", F.coalesce("carrier", F.lit("")).alias("carrier"), lane.alias("lane"), "distance_km")
    return rows.withColumn("next_stall", F.max("stall").over(later)).join(known, "shipment_id")


def _past_stalls(marked: DataFrame, paused: DataFrame, key: str, name: str) -> DataFrame:
    """Add the share of a carrier's or lane's pauses that were stalls, of those decided by the mark."""
    decided = F.when(_c("stall").isNotNull(), _c("stall")).otherwise(_c("ended"))
    weekly = paused.withColumn("decided", decided).filter("decided IS NOT NULL").groupBy(key, (-F.floor(_c("decided") / WEEK)).alias("seq")).agg(
        F.count(F.lit(1)).alias("n"), F.count("stall").alias("s")
    )
    so_far = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    history = weekly.select(key, "seq", F.sum("n").over(so_far).alias("pauses"), F.sum("s").over(so_far).alias("stalls"))
    found = asof(marked.withColumn("seq", -_c("weeks_ago")), history, [key], ["pauses", "stalls"], strict=False)
    share = (F.coalesce("stalls", F.lit(0)) + 1) / (F.coalesce("pauses", F.lit(0)) + PRIOR_PAUSES)
    return found.withColumn(name, F.log(share)).drop("seq", "pauses", "stalls")


def marks(paused: DataFrame) -> DataFrame:
    """Open shipments at weekly marks (``weeks_ago``, 0 for now), described by what was known then.

    ``label`` tells whether the shipment stalled within the horizon; it is null while that is open.
    """
    weeks = F.floor(_c("began") / WEEK)
    at = _c("weeks_ago") * WEEK
    held = paused.withColumn("weeks_ago", weeks).filter(_c("ended").isNull() | (_c("ended") < at))
    stalled = F.coalesce(_c("next_stall") >= at - HORIZON_WEEKS * WEEK, F.lit(False)).cast("double")
    described = held.select(
        "shipment_id", "item_id", "carrier", "lane", "weeks_ago",
        ((_c("began") - at) / 86_400).alias("silent_days"), ((_c("first") - at) / 86_400).alias("days_under_way"),
        F.log("n_updates").alias("log_updates"), F.log1p(F.coalesce("distance_km", F.lit(1000))).alias("log_distance"),
        (_c("status") == 3).cast("double").alias("moving"), (_c("status") == 4).cast("double").alias("checked"),
        F.when(_c("weeks_ago") >= HORIZON_WEEKS, stalled).alias("label"),
    )
    with_carriers = _past_stalls(described, paused, "carrier", "carrier_stalls")
    found = _past_stalls(with_carriers, paused, "lane", "lane_stalls")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def fit(marked: DataFrame, weeks_ago: int = 0) -> LogisticRegressionModel:
    """Learn from marks whose outcome was known ``weeks_ago``."""
    known = marked.filter(_c("weeks_ago") >= weeks_ago + HORIZON_WEEKS)
    return LogisticRegression(maxIter=50, regParam=0.001).fit(known.select("features", "label"))


def stall_risks(marked: DataFrame) -> DataFrame:
    """The risk of every shipment under way that it stalls within the next two weeks; those already silent for a week are left out."""
    scored = fit(marked).transform(marked.filter("weeks_ago = 0"))
    return scored.select("shipment_id", "item_id", "silent_days", vector_to_array("probability")[1].alias("risk"))


def later_auc(marked: DataFrame, weeks: int = 8) -> float:
    """Area under the ROC curve on the last ``weeks`` weeks of labelled marks, for a model that knew nothing of them."""
    cut = weeks + HORIZON_WEEKS
    later = marked.filter((_c("weeks_ago") >= HORIZON_WEEKS) & (_c("weeks_ago") < cut))
    return BinaryClassificationEvaluator().evaluate(fit(marked, cut).transform(later))
