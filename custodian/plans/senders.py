"""Senders of a relay whose calls do not look like those of the others.

Four kinds of calls are counted per sender: rejected ones, those that change rights or
ownership, those crowded into a minute with others of the same sender, and those away
from the sender's usual hours.  Normal rates come from all senders, without those that
have the largest shares, so that a few bad ones do not set the norm.  How much a count
exceeds its expected number is measured by the Poisson deviance, which asks for more
evidence from a sender with few calls; the deviances of all kinds add up to a score.

Everything is counted in two aggregations, so a sender with a third of all calls is no
burden to a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.session import stage

_c = F.col

#: Kinds of calls, and the share of senders (those with the least of the kind) that set its normal rate.
#: Every sender has some usual hours, so all of them set that rate.
KINDS = {"rejected": 0.75, "rights": 0.75, "crowded": 0.75, "odd_hours": 1.0}

#: Scores from here on count as unusual: the counts are e**10 times likelier at the sender's own rates.
UNUSUAL = 10.0

_RIGHTS = (K.SET_AUTHORIZED, K.TRANSFER_OWNERSHIP, K.RENOUNCE_OWNERSHIP)


def sender_profiles(calls: DataFrame) -> DataFrame:
    """Per sender (lower case), its number of calls and of each kind; a call without a known outcome is not rejected.

    ``odd_hours`` is the number of calls that would have to be spread over the whole day,
    the others falling together, to give the sender's mean direction on a clock of 24 hours.
    """
    angle = F.hour("called_at") * (2 * math.pi / 24)
    minutes = calls.groupBy(F.lower("sender").alias("sender"), F.date_trunc("minute", "called_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("reverted").alias("rejected"), F.count_if(_c("method").isin(*_RIGHTS)).alias("rights"),
        F.sum(F.cos(angle)).alias("x"), F.sum(F.sin(angle)).alias("y"),
    )
    return minutes.groupBy("sender").agg(
        F.sum("n").alias("calls"), F.sum("rejected").alias("rejected"), F.sum("rights").alias("rights"),
        F.sum(_c("n") - 1).alias("crowded"), F.greatest(F.sum("n") - F.hypot(F.sum("x"), F.sum("y")), F.lit(0.0)).alias("odd_hours"),
    )


def _normal_rates(profiles: DataFrame) -> dict[str, float]:
    """The rate of each kind among the senders that set it; one call more than seen, so that none is impossible."""
    shares = [F.percentile_approx(_c(k) / _c("calls"), F.lit(part), F.lit(10_000)).alias(k) for k, part in KINDS.items()]
    limits = profiles.agg(*shares).first()
    rates = [
        ((F.sum(F.when(_c(k) / _c("calls") <= limits[k], _c(k))) + 1) / (F.sum(F.when(_c(k) / _c("calls") <= limits[k], _c("calls"))) + 1)).alias(k)
        for k in KINDS
    ]
    return profiles.agg(*rates).first().asDict()


def _excess(count: Column, expected: Column) -> Column:
    """Poisson deviance of a count above its expected number, else 0."""
    return F.when(count > expected, count * F.log(count / expected) - (count - expected)).otherwise(0.0)


def unusual_senders(calls: DataFrame) -> DataFrame:
    """Every sender with its counts, its score, whether it is ``unusual``, and the kind that says so most (``reason``)."""
    profiles = stage(sender_profiles(calls), "sender-profiles")
    if profiles.isEmpty():
        rates = dict.fromkeys(KINDS, 1.0)
    else:
        rates = _normal_rates(profiles)
    parts = profiles.select("*", *[_excess(_c(k), _c("calls") * F.lit(rates[k])).alias(f"excess_{k}") for k in KINDS])
    score = sum((_c(f"excess_{k}") for k in KINDS), F.lit(0.0))
    most = F.array_max(F.array(*[F.struct(_c(f"excess_{k}").alias("excess"), F.lit(k).alias("kind")) for k in KINDS]))["kind"]
    return parts.select(
        "sender", "calls", *KINDS, score.alias("score"), (score >= UNUSUAL).alias("unusual"), F.when(score >= UNUSUAL, most).alias("reason")
    )


def agreement(judged: DataFrame, reviews: DataFrame) -> DataFrame:
    """How the verdicts fit people's findings: reviewed senders, and the precision and recall of ``unusual``."""
    both = judged.join(reviews.select(F.lower("sender").alias("sender"), "suspicious"), "sender")
    hits = F.count_if(_c("unusual") & _c("suspicious"))
    return both.agg(
        F.count(F.lit(1)).alias("reviewed"), F.try_divide(hits, F.count_if("unusual")).alias("precision"),
        F.try_divide(hits, F.count_if("suspicious")).alias("recall"),
    )
