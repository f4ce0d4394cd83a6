"""Shared plumbing of the jobs: where outputs go and how they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.session import scratch_path
from custodian.sources.tables import brought_together


def output_root(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """``out_dir`` when given, else a fresh folder under the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, label)


def write_table(df: DataFrame, path: str, partition_by: str | None = "ledger", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet (partitioned by ``partition_by``) and return it read back.

    Rows of a partition are brought together first (see ``brought_together``), so it has few files.
    """
    if partition_by:
        writer = brought_together(df, partition_by).write.mode(mode).partitionBy(partition_by)
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
