"""Session settings the jobs rely on, and lineage cutting for iterative jobs."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
_STAGE_COUNTER = itertools.count()


def build_session(master: str = "local[*]", app_name: str = "custodian", **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings that change results: UTC times and JSON parsing rules."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints (``spark.checkpoint.dir``).

    Where none is set, Hadoop's temporary folder on the default file system is
    used.  On a cluster whose default file system is each machine's own disk there
    is no shared folder to fall back on, so the setting is required.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            hadoop = context._jsc.hadoopConfiguration()
            folder = context._jvm.org.apache.hadoop.fs.Path(hadoop.get("hadoop.tmp.dir"), "custodian")
            system = context._jvm.org.apache.hadoop.fs.FileSystem.get(hadoop)
            path = system.makeQualified(folder).toString()
            if path.startswith("file:") and not context.master.startswith("local"):
                raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        context.setCheckpointDir(path)
        path = context.getCheckpointDir()
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint root for this process."""
    return f"{checkpoint_root(spark)}/custodian-{_RUN_ID}/{label}-{next(_STAGE_COUNTER):05d}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Iterative jobs call this once per round: it cuts the lineage (so a lost
    executor recomputes from the written round, not from the first input), and
    the read-back carries exact size statistics for the adaptive planner.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
