"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are put in a random but
repeatable order, and are taken in that order, whole source by whole source,
until the budget is reached; the last document is cut where the budget ends.
The order is cut into ranges of even size, so running sums of a large source
are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.common import documents, settle

#: Weights of the sources, in their order, repeating.
WEIGHTS = (5, 2, 1)

#: Words of the mix as a share of all words, and how often a source may be repeated.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0

#: Documents in one range of a source's order, on average.
RANGE_SIZE = 20_000

_WORD = r"[^\x20\x09-\x0D]+"
_KEYS = float(2**63)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source (columns ``source``, ``source_size``, ``target``).

    Sources are ordered by code point with null last, and share the mix by weight.
    No target exceeds ``MAX_EPOCHS`` times its source; what is cut off there goes to
    the others by weight.  So each source gets the lesser of its limit and its weight
    times one common rate, which follows from the sources sorted by limit over weight.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("source").asc_nulls_last())
    filling = every.orderBy(F.col("cap") / F.col("weight"), F.col("place")).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("weight", weight)
        .withColumn("cap", MAX_EPOCHS * F.col("source_size"))
        .withColumn("left", TOTAL_SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(filling), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filling), F.lit(0)))
        .withColumn("rate", F.col("left") / F.col("open"))
        # The first source whose limit is out of reach sets the rate; those after it would give a lower one.
        .withColumn("rate", F.max(F.when(F.col("cap") >= F.col("rate") * F.col("weight"), F.col("rate"))).over(every))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("rate") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every document.

    A null text has no words, and a null source is a source of its own.  Documents
    without an id, and rows that repeat an id, are counted one by one.
    """
    sizes = settle(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    ranges = max(1, -(-sizes.count() // RANGE_SIZE))
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("order")), 1)
    placed = sizes.withColumn("key", key).withColumn("range", F.floor(F.col("key") / _KEYS * ranges))
    by_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ahead = ahead.select("source", "range", F.coalesce(F.sum("words").over(by_source), F.lit(0)).alias("ahead"))
    offsets = ahead.join(source_targets(sizes).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    offsets = offsets.select(F.col("source").alias("s"), F.col("range").alias("r"), "ahead", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return (
        placed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("before", before)
        .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long"))
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: all columns of ``docs`` and ``epoch``, one row for each time a document is used.

    A document that the budget cuts keeps its first words, joined by one space.
    Documents without words or without an id are not part of the mix.
    """
    taken = plan_mix(docs.where("doc_id IS NOT NULL")).where("taken > 0")
    plan = taken.groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    plan = plan.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    plan = plan.withColumn("words", F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int"))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(_WORD), 0), F.lit(1), F.col("words")), " ")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row.text"))
    # Each row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(plan, F.col("row.doc_id") == F.col("doc_id")).select(
        *(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"), "epoch"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return plan_mix(documents(spark, data_dir))
