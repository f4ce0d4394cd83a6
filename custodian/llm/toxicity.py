"""Toxicity scores from logistic regression over word n-grams.

Features are hashed words, word pairs and pairs that skip one word, each counted
once per document; the first letters of a word are features too, so its inflected
forms share what is learned about the stem.  FTRL-proximal training keeps a learning rate per feature, and
its L1 term leaves most weights at zero, so the model that tasks receive is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents, keyed_text
from custodian.sources.tables import table_path

FEATURE_BITS = 20
THRESHOLD = 0.7

#: Most labelled documents that training looks at, chosen by a hash of their ids.
MAX_TRAINING = 12_000
PASSES = 6
#: Of several settings, those with the most right verdicts in cross-validation within the learnable documents.
RATE, SMOOTHING, L1, L2 = 4.0, 1.0, 10.0, 0.01

#: Bytes of a word's beginning that stand for its stem.
STEMS = (4, 6)

_PAIR, _SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


class Model(NamedTuple):
    """Weights other than zero, by feature, and the weight that every document has."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row: the rows, in order, and the features."""
    found = ta.words(block, ta.NOT_LETTERS, ta.LOWER)
    h, rows = found.hashes, found.rows()
    parts = [(h, rows)]
    for size in STEMS:
        longer = found.end - found.start > size
        start = found.start[longer]
        parts.append((ta.hash_ranges(block.data, start, start + size, ta.LOWER), rows[longer]))
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        within = rows[gap:] == rows[:-gap]
        parts.append((ta.mix(h[:-gap] * factor + h[gap:])[within], rows[gap:][within]))
    keys = np.concatenate([(r.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (x >> np.uint64(64 - FEATURE_BITS)) for x, r in parts])
    keys = np.unique(keys).astype(np.int64)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def fit(examples: list[np.ndarray], labels: np.ndarray) -> Model:
    """FTRL-proximal over the examples, one at a time; the last coordinate is the bias, free of L1."""
    size = 1 << FEATURE_BITS
    z, n, penalty = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, L1)
    penalty[size] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - penalty[at], 0) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], size)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    final = weights(slice(None))
    kept = np.flatnonzero(final[:size])
    return Model(kept, final[kept], float(final[size]))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (rows with other values than 0 and 1 are left out)."""
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(MAX_TRAINING)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                rows, found = features(block)
                ends = np.searchsorted(rows, np.arange(block.rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))
                own = [batch.column(k).slice(block.first_row, block.rows) for k in (0, 2)]
                yield pa.RecordBatch.from_arrays([*own, lists], ["doc_id", "toxic", "features"])

    # At most MAX_TRAINING rows of two numbers are broadcast.
    table = (
        keyed_text(docs).join(F.broadcast(chosen), "doc_id")
        .mapInArrow(extract, "doc_id long, toxic int, features array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [x.values.to_numpy() for x in table.column("features")]
    return fit(examples, table.column("toxic").to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic; a text without words gets the model's base rate."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << FEATURE_BITS)
        dense[model.features] = model.weights
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                rows, found = features(block)
                total = np.bincount(rows, dense[found], block.rows) + model.bias
                ids = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"])

    return keyed_text(docs).mapInArrow(apply, "doc_id long, score double")


def held_out() -> F.Column:
    """A fixed third of the documents, by id, whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score(docs, learn(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
