"""Running sums over long orders, worked out by many tasks.

A window over a key puts all rows of a hot key on one task.  Here the order is cut into
buckets: a window inside each ``(key, bucket)`` adds up its rows, and a second one, over
one total per bucket, carries the sum across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: dict[str, Column], bucket: Column) -> DataFrame:
    """Add, for each name in ``sums``, the sum of its column up to and including each row.

    Rows with equal ``keys`` are taken in ``order``, which must tell them all apart;
    ``bucket`` must never fall along it.
    """
    keys, names = list(keys), list(sums)
    split = df.select("*", bucket.alias("__bucket"), *[v.alias(f"__{n}") for n, v in sums.items()])
    inside = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = split.groupBy(*keys, "__bucket").agg(*[F.sum(f"__{n}").alias(f"__{n}") for n in names])
    carried = totals.select(*keys, "__bucket", *[F.coalesce(F.sum(f"__{n}").over(before), F.lit(0)).alias(f"__before_{n}") for n in names])
    placed = split.select("*", *[F.sum(f"__{n}").over(inside).alias(f"__inside_{n}") for n in names])
    joined = placed.join(carried, [*keys, "__bucket"])
    return joined.select(*df.columns, *[(F.col(f"__inside_{n}") + F.col(f"__before_{n}")).alias(n) for n in names])
