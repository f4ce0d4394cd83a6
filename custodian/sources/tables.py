"""Reading the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.sources.schemas import TABLES

#: Length of the stretch of a ledger's ``seq`` values that one task writes.
SEQS_PER_FILE = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a parquet table that may not exist yet; a missing table is empty."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def brought_together(df: DataFrame, partition_by: str) -> DataFrame:
    """``df`` dealt out for writing by ``partition_by``: one file for each of its values.

    A large ledger is split by its numbering and still written by many tasks.  The
    number of tasks is given, because Spark would otherwise merge those with few bytes,
    and one task would write the files of thousands of small ledgers one by one.
    """
    stretch = [F.floor(F.col(c) / SEQS_PER_FILE) for c in ("seq", "from_seq", "new_seq") if c in df.columns][:1]
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_by, *stretch)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
