"""When shipments under way will arrive, learned from earlier ones.

How long a shipment takes depends on its distance, its lane (the two places) and its
carrier.  An accelerated failure time model learns from all shipments that have left:
those still open count as "took at least this long", so slow shipments are not left out
just because they have not arrived yet.  For an open shipment the forecast takes into
account how long it has been under way already.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.session import stage

_c = F.col
FEATURES = ("log_distance", "carrier_pace", "lane_pace")
LANE = ("dispatch_place", "delivery_place")

#: A carrier or lane counts like this many average shipments besides its own.
PRIOR_SHIPMENTS = 10


def _hours(start: str | Column, end: str | Column) -> Column:
    seconds = (F.unix_micros(end) - F.unix_micros(start)) / 1e6
    return F.greatest(seconds / 3600, F.lit(1 / 60))


def known_at(dispatched: DataFrame, now: dt.datetime) -> DataFrame:
    """What was known at ``now``: shipments that had left, with ``hours`` so far and whether they had ``finished``."""
    moment = F.lit(now).cast("timestamp")
    finished = F.coalesce(_c("arrived_at") <= moment, F.lit(False))
    left = dispatched.filter(_c("left_at") < moment).withColumn("finished", finished.cast("double"))
    return left.withColumn("hours", _hours("left_at", F.when(finished, _c("arrived_at")).otherwise(moment)))


@dataclass
class ArrivalModel:
    """A fitted model with what it has learned of carriers and lanes."""

    carriers: DataFrame
    lanes: DataFrame
    usual: float
    usual_distance: float
    regression: AFTSurvivalRegressionModel

    def scales(self, shipments: DataFrame) -> DataFrame:
        """Add ``scale``, the hours that 63% of such shipments do not exceed."""
        described = _described(shipments, self.carriers, self.lanes, self.usual, self.usual_distance)
        return self.regression.transform(described).withColumnRenamed("prediction", "scale").drop("features", *FEATURES)

    def expected_hours(self, elapsed: Column) -> Column:
        """The median duration of a shipment with ``scale`` that has been under way for ``elapsed`` hours."""
        shape = 1 / self.regression.scale
        return _c("scale") * F.pow(F.pow(elapsed / _c("scale"), shape) + math.log(2), 1 / shape)


def _pace(finished: DataFrame, keys: tuple[str, ...], usual: float, name: str) -> DataFrame:
    """The mean log duration per key, drawn towards the usual one where there are few shipments."""
    totals = finished.groupBy(*keys).agg(F.sum("log_hours").alias("total"), F.count(F.lit(1)).alias("n"))
    pace = (_c("total") + PRIOR_SHIPMENTS * usual) / (_c("n") + PRIOR_SHIPMENTS)
    return totals.select(*keys, pace.alias(name))


def _described(shipments: DataFrame, carriers: DataFrame, lanes: DataFrame, usual: float, usual_distance: float) -> DataFrame:
    """Add the features; unknown carriers, lanes and distances count as usual ones."""
    named = shipments.withColumn("carrier", F.coalesce("carrier", F.lit("")))
    joined = named.join(carriers, "carrier", "left").join(lanes, list(LANE), "left")
    distance = F.coalesce(_c("distance_km"), _c("lane_distance"), F.lit(usual_distance))
    filled = joined.withColumn("log_distance", F.log1p(distance)).drop("lane_distance").na.fill(usual, ["carrier_pace", "lane_pace"])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(filled)


def fit(known: DataFrame) -> ArrivalModel:
    """Learn from shipments as ``known_at`` gives them; at least two must have arrived."""
    named = known.withColumn("carrier", F.coalesce("carrier", F.lit(""))).withColumn("log_hours", F.log("hours"))
    finished = named.filter("finished = 1")
    usual = finished.agg(F.avg("log_hours")).first()[0]
    usual_distance = float(known.agg(F.coalesce(F.avg("distance_km"), F.lit(0.0))).first()[0])
    carriers = stage(_pace(finished, ("carrier",), usual, "carrier_pace"), "carrier-pace")
    distances = known.groupBy(*LANE).agg(F.max("distance_km").alias("lane_distance"))
    lanes = stage(distances.join(_pace(finished, LANE, usual, "lane_pace"), list(LANE), "left"), "lane-pace")
    rows = stage(_described(named, carriers, lanes, usual, usual_distance).select("features", "hours", "finished"), "arrival-features")
    regression = AFTSurvivalRegression(labelCol="hours", censorCol="finished", maxIter=60)
    return ArrivalModel(carriers, lanes, usual, usual_distance, regression.fit(rows))


def expected_arrivals(dispatched: DataFrame, now: dt.datetime) -> DataFrame:
    """The expected arrival of every shipment that is under way at ``now``."""
    known = known_at(dispatched, now)
    model = fit(known)
    arrival = F.timestamp_micros((F.unix_micros("left_at") + model.expected_hours(_c("hours")) * 3.6e9).cast("bigint"))
    return model.scales(known.filter("finished = 0")).select(
        "shipment_id", "item_id", "left_at", _c("hours").alias("hours_so_far"), arrival.alias("expected_at")
    )


def forecast_errors(dispatched: DataFrame, now: dt.datetime, test_days: int = 30, settle_days: int = 30) -> DataFrame:
    """How far forecasts made at dispatch were off for later shipments, in mean absolute hours.

    The model learns what was known ``test_days + settle_days`` before ``now`` and
    forecasts the shipments of the ``test_days`` after that, which have had
    ``settle_days`` to arrive.  ``median_error`` is that of always naming the median.
    """
    cut = now - dt.timedelta(days=test_days + settle_days)
    known = known_at(dispatched, cut)
    median = known.filter("finished = 1").agg(F.median("hours")).first()[0]
    until = F.lit(cut + dt.timedelta(days=test_days)).cast("timestamp")
    later = dispatched.filter((_c("left_at") >= F.lit(cut).cast("timestamp")) & (_c("left_at") < until) & _c("arrived_at").isNotNull())
    model = fit(known)
    judged = model.scales(later.withColumn("hours", _hours("left_at", "arrived_at")))
    return judged.agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.abs(model.expected_hours(F.lit(0.0)) - _c("hours"))).alias("model_error"),
        F.avg(F.abs(F.lit(median) - _c("hours"))).alias("median_error"),
    )
