"""Skew-safe as-of lookups and running positions over a ``seq`` order.

Spark has no as-of join.  The textbook substitute, a window partitioned by
the join key, puts every row of a hot key (a relay address that sends a tenth
of all calls, a ledger holding a third of the log) on one task.  Both helpers
here split the order into buckets of ``width`` consecutive ``seq`` values and
work in two levels:

1. inside each ``(key, bucket)`` a window does the exact work; a bucket holds
   at most ``width`` rows per key, because ``seq`` is unique within a ledger;
2. a per-bucket summary (one row per key and bucket) carries the answer across
   buckets with a small window over bucket numbers.

When every ``seq`` falls in the first bucket (checked once per job with an
aggregate), level 2 is skipped and the plan is a single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20

_ORDER = "__asof_o"
_BUCKET = "__asof_b"
_TAG = "__asof_t"
_IS_EVENT = "__asof_e"
_VALUE = "__asof_v"
_CARRY = "__asof_c"


def asof(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    seq: str = "seq",
    direction: str = "backward",
    strict: bool = True,
    found_seq: str | None = None,
    width: int = DEFAULT_WIDTH,
    single_bucket: bool = False,
) -> DataFrame:
    """Attach to each point the ``values`` of the nearest event with the same keys.

    ``backward`` takes the event with the greatest ``seq`` below the point's
    (at or below it when ``strict`` is false); ``forward`` the least ``seq``
    above it.  Points without such an event get nulls.  ``found_seq`` names an
    optional output column holding the matched event's ``seq``.  Event columns
    must not clash with point columns other than the keys and ``seq``.
    """
    keys = list(keys)
    sign = 1 if direction == "backward" else -1
    point_tag, event_tag = (0, 1) if strict else (1, 0)

    value = F.struct(*[F.col(v) for v in values], F.col(seq).alias("__seq"))
    pts = (
        points.withColumn(_ORDER, F.col(seq) * F.lit(sign))
        .withColumn(_BUCKET, F.floor(F.col(seq) / F.lit(width)) * F.lit(sign))
        .withColumn(_TAG, F.lit(point_tag))
        .withColumn(_IS_EVENT, F.lit(False))
    )
    evs = events.select(
        *keys,
        (F.col(seq) * F.lit(sign)).alias(_ORDER),
        (F.floor(F.col(seq) / F.lit(width)) * F.lit(sign)).alias(_BUCKET),
        value.alias(_VALUE),
    ).select(
        "*",
        F.lit(event_tag).alias(_TAG),
        F.lit(True).alias(_IS_EVENT),
    )

    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(_ORDER, _TAG).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seen = F.last(F.when(F.col(_IS_EVENT), F.col(_VALUE)), ignorenulls=True).over(in_bucket)
    merged = pts.unionByName(evs, allowMissingColumns=True)
    found = merged.withColumn(_VALUE, seen).filter(~F.col(_IS_EVENT))

    if not single_bucket:
        summary = evs.groupBy(*keys, _BUCKET).agg(F.max_by(_VALUE, _ORDER).alias(_VALUE))
        wanted = pts.select(*keys, _BUCKET).distinct()
        across = Window.partitionBy(*keys).orderBy(_BUCKET, _TAG).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry = (
            wanted.select(*keys, _BUCKET, F.lit(0).alias(_TAG), F.lit(False).alias(_IS_EVENT))
            .unionByName(
                summary.select(*keys, _BUCKET, F.lit(1).alias(_TAG), F.lit(True).alias(_IS_EVENT), _VALUE),
                allowMissingColumns=True,
            )
            .withColumn(_CARRY, F.last(F.when(F.col(_IS_EVENT), F.col(_VALUE)), ignorenulls=True).over(across))
            .filter(~F.col(_IS_EVENT))
            .select(*keys, _BUCKET, _CARRY)
        )
        found = found.join(carry, [*keys, _BUCKET], "left").withColumn(
            _VALUE, F.coalesce(F.col(_VALUE), F.col(_CARRY))
        )

    extra = [F.col(f"{_VALUE}.{v}").alias(v) for v in values]
    if found_seq:
        extra.append(F.col(f"{_VALUE}.__seq").alias(found_seq))
    return found.select(*points.columns, *extra)


def running_position(
    df: DataFrame,
    keys: Sequence[str],
    *,
    seq: str = "seq",
    out: str = "position",
    width: int = DEFAULT_WIDTH,
    single_bucket: bool = False,
) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``seq`` among rows with equal keys."""
    keys = list(keys)
    bucketed = df.withColumn(_BUCKET, F.floor(F.col(seq) / F.lit(width)))
    local = F.row_number().over(Window.partitionBy(*keys, _BUCKET).orderBy(seq)) - 1
    ranked = bucketed.withColumn(out, local)
    if not single_bucket:
        before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            bucketed.groupBy(*keys, _BUCKET)
            .count()
            .withColumn(_CARRY, F.coalesce(F.sum("count").over(before), F.lit(0)))
            .drop("count")
        )
        ranked = ranked.join(offsets, [*keys, _BUCKET], "left").withColumn(out, F.col(out) + F.col(_CARRY))
    return ranked.select(*df.columns, F.col(out).cast("bigint").alias(out))
