"""Reading the raw tables as streams and running a stream until the input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custodian.sources.schemas import TABLES
from custodian.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw table ``name`` as a file stream under its declared schema.

    All files that wait when a run starts form one micro-batch.  Each micro-batch reads
    the state that earlier ones left, so a backlog taken file by file would cost as much
    as its files times that state.  ``files_per_trigger`` takes so many at a time, in
    modification order.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder, picking only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def drain(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
          sink: str | None = None, output_mode: str = "append") -> None:
    """Run ``stream`` over all input available now, then stop.

    Either ``batch_fn`` handles every micro-batch (``foreachBatch``) or rows are
    appended to the parquet folder ``sink``.  Progress lives in ``checkpoint``,
    so a rerun resumes where the last run stopped, neither losing nor
    repeating input.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    if batch_fn is not None:
        query = writer.foreachBatch(batch_fn).start()
    else:
        query = writer.format("parquet").option("path", sink).start()
    query.awaitTermination()
