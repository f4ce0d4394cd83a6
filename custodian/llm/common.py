"""What the document operators share: reading the table, cutting lineage, linking into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.session import checkpoint_root
from custodian.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def keyed_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null as empty)."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``root``.

    ``links`` has the columns ``a`` and ``b``.  Every round points all neighbours of
    an id at the least of them, first the larger ones and then the smaller ones,
    until the links are stars; this takes about log2 of the longest chain.
    """
    edges = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        edges = settle(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
