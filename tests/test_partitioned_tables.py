"""Tables partitioned by ledger: one file for each small ledger, written by many tasks."""

from pathlib import Path

from pyspark.sql import functions as F

from custodian.jobs.common import write_table
from custodian.sources.calls import merge_into


def _numbered_rows(spark):
    """Made-up rows: 40 ledgers of 25 calls each, mixed over 8 tasks."""
    return spark.range(0, 1000, 1, 8).select((F.col("id") % 40).cast("string").alias("ledger"), F.floor(F.col("id") / 40).alias("seq"))


def _files(folder):
    return [p.name for p in Path(folder).rglob("*.parquet")]


def test_merged_tables_have_one_file_for_each_ledger(spark, tmp_path):
    merged = merge_into(_numbered_rows(spark), str(tmp_path / "calls"), ("ledger", "seq"), partition_by="ledger")
    assert merged.count() == 1000
    assert len(_files(tmp_path)) == 40


def test_many_small_ledgers_are_written_by_many_tasks(spark, tmp_path):
    assert write_table(_numbered_rows(spark), str(tmp_path / "calls")).count() == 1000
    names = _files(tmp_path)
    assert len(names) == 40
    assert len({name.split("-")[1] for name in names}) > 1
