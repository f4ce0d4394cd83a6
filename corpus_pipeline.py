"""Turns a table of documents into a mixed training corpus.

Each stage gets all documents that the one before kept, and its result is written
before the next one starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import common, contamination, language, lines, mixing, simhash
from custodian.session import scratch_path
from custodian.sources.tables import table_path

#: Texts in one of the corpus's languages are about 1 familiar, also with many names or repeated words;
#: those in another language and random letters stay below 0.27 from 100 trigrams on.
MIN_FAMILIARITY = 0.3
JUDGED_TRIGRAMS = 100

#: A shorter text goes only if its cosine is lower than that of a word or two in a known language.
MIN_SHORT_SCORE = 0.02


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without a letter, in other languages or of random letters go."""
    long = F.col("n_trigrams") >= JUDGED_TRIGRAMS
    strange = F.when(long, F.col("familiarity") < MIN_FAMILIARITY).otherwise(F.col("score") < MIN_SHORT_SCORE)
    rejected = language.identify(docs).where((F.col("lang_pred") == language.UNKNOWN) | strange)
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those with nothing left go."""
    kept = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, in one row; documents without an id stay."""
    firsts = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(firsts.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.union(docs.where("doc_id IS NULL"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no test item."""
    found = contamination.contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the wanted proportions of their sources, one row for each use."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", no_benchmark_items),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = common.documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
