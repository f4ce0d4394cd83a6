"""How natural a text reads: masked pseudo-likelihood under a small neural network.

The network predicts every token from the tokens on both of its sides.  Tokens are
the corpus's most frequent words; all other words fall into classes by their
ending.  There are few enough tokens to count every window of three over the
whole corpus, so training sees each window of each document, weighted by how
often it occurs, and its cost does not depend on the size of the corpus.

A word's probability is that of its class between its neighbours times its own
share of the class, from the counts of all words of the corpus.  So the
vocabulary grows with the corpus, and misspelt or invented words score lower than
known ones with the same ending.  A document's score is the sum of the
log-probabilities of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents, keyed_text, settle

#: Token 0 is the edge of a text, then come the frequent words, then the classes of endings.
FREQUENT_WORDS = 128
ENDINGS = 31
TOKENS = 1 + FREQUENT_WORDS + ENDINGS
ENDING_BYTES = 2

#: Words that occur at least this often have their own probability; the rarer ones of a class share what is left.
MIN_COUNT = 50

HIDDEN = 32
STEPS = 150
RATE = 0.03


class Vocabulary(NamedTuple):
    """Hashes of the frequent words; those of all others that are not rare, with the log of their share of their class; the log-share of one rare word of each class."""

    frequent: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    rare: np.ndarray


class Network(NamedTuple):
    """Weights from the left and the right token to the hidden layer, and from there to the token between."""

    left: np.ndarray
    right: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def hidden(self) -> np.ndarray:
        """Hidden layer for every pair of a left and a right token."""
        return np.tanh(self.left[:, None] + self.right[None]).reshape(-1, self.left.shape[1])

    def log_probabilities(self) -> np.ndarray:
        """Log-probability of each token (columns) between each pair of neighbours (rows)."""
        logits = self.hidden() @ self.out + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def word_counts(texts: DataFrame) -> DataFrame:
    """Every word of all documents: its hash ``word``, class of ``ending`` and count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                found = ta.words(block, fold=ta.LOWER)
                hashes, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
                columns = [hashes.view(np.int64), endings(block, found)[first].astype(np.int32), n]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["word", "ending", "n"])

    return texts.mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def vocabulary_of(texts: DataFrame) -> Vocabulary:
    """The words of all documents, each with its share of its class."""
    counted = settle(word_counts(texts))
    top = [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]
    others = counted.where(~F.col("word").isin(top)) if top else counted
    rare = F.col("n") < MIN_COUNT
    totals, left, kinds = np.zeros((3, ENDINGS))
    for r in others.groupBy("ending").agg(F.sum("n").alias("n"), F.sum(F.when(rare, F.col("n"))).alias("left"), F.count_if(rare).alias("kinds")).collect():
        totals[r["ending"]], left[r["ending"]], kinds[r["ending"]] = r["n"], r["left"] or 0, r["kinds"]
    # 16 bytes for each word that occurs MIN_COUNT times.
    table = others.where(~rare).toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    shares = np.log(table.column("n").to_numpy() / (totals[table.column("ending").to_numpy()] + 1))
    order = np.argsort(words)
    # One unseen word is counted in each class, so new words have a probability too.
    unseen = np.log((left + 1) / (totals + 1) / (kinds + 1))
    return Vocabulary(np.sort(np.array(top, np.int64).view(np.uint64)), words[order], shares[order], unseen)


def endings(block: ta.Block, found: ta.Words) -> np.ndarray:
    """Class of each word by its last letters."""
    hashes = ta.hash_ranges(block.data, np.maximum(found.end - ENDING_BYTES, found.start), found.end, ta.LOWER)
    return (hashes % np.uint64(ENDINGS)).astype(np.int64)


def _find(hashes: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in a sorted list, and whether it is there."""
    if not len(listed):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
    return at, listed[at] == hashes


def windows(block: ta.Block, found: ta.Words, frequent: np.ndarray) -> np.ndarray:
    """Each word's window as one number, (left * TOKENS + right) * TOKENS + word."""
    at, there = _find(found.hashes, frequent)
    tokens = np.where(there, 1 + at, 1 + FREQUENT_WORDS + endings(block, found))
    left, right = np.zeros_like(tokens), np.zeros_like(tokens)
    left[1:], right[:-1] = tokens[:-1], tokens[1:]
    filled = np.diff(found.bounds) > 0
    left[found.bounds[:-1][filled]] = 0
    right[found.bounds[1:][filled] - 1] = 0
    return (left * TOKENS + right) * TOKENS + tokens


def class_shares(found: ta.Words, tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Log-probability of each word within its class; a frequent word is a class of its own."""
    ending = tokens - 1 - FREQUENT_WORDS
    shares = np.where(ending < 0, 0.0, vocabulary.rare[np.maximum(ending, 0)])
    others = np.flatnonzero(ending >= 0)
    at, there = _find(found.hashes[others], vocabulary.words)
    shares[others[there]] = vocabulary.shares[at[there]]
    return shares


def window_counts(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each token stands between each pair of neighbours, over all documents (pairs by tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TOKENS**3, np.int32)
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                keys, n = np.unique(windows(block, ta.words(block, fold=ta.LOWER), frequent), return_counts=True)
                total[keys] += n.astype(np.int32)
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), 1 << 18):
            part = seen[at : at + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part].astype(np.int64))], ["key", "n"])

    summed = texts.mapInArrow(count, "key int, n long").groupBy("key").agg(F.sum("n").cast("double").alias("n"))
    counts = np.zeros(TOKENS**3, np.float32)
    # The table has at most TOKENS cubed rows, whatever the corpus.
    table = summed.toArrow()
    counts[table.column("key").to_numpy()] = table.column("n").to_numpy()
    return counts.reshape(-1, TOKENS)


def train(counts: np.ndarray) -> Network:
    """Adam on the likelihood of all counted windows at once, from a fixed start."""
    rng = np.random.default_rng(5)
    total = max(float(counts.sum(dtype=np.float64)), 1.0)
    weights = (counts / total).astype(np.float32)
    pairs = weights.sum(axis=1, keepdims=True)
    used = np.flatnonzero(pairs[:, 0])
    weights, pairs = weights[used], pairs[used]
    start = [rng.normal(0, 0.1, shape) for shape in ((TOKENS, HIDDEN), (TOKENS, HIDDEN), (HIDDEN, TOKENS))]
    values = [x.astype(np.float32) for x in (*start, np.log(weights.sum(axis=0) + 1e-7))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    grid = np.zeros((TOKENS * TOKENS, HIDDEN), np.float32)
    for step in range(1, STEPS + 1):
        net = Network(*values)
        hidden = net.hidden()[used]
        logits = hidden @ net.out + net.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= pairs / logits.sum(axis=1, keepdims=True)
        logits -= weights
        grid[used] = (logits @ net.out.T) * (1 - hidden * hidden)
        shaped = grid.reshape(TOKENS, TOKENS, HIDDEN)
        slopes = [shaped.sum(axis=1), shaped.sum(axis=0), hidden.T @ logits, logits.sum(axis=0)]
        for v, m, s, g in zip(values, means, squares, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    return Network(*values)


def learn(docs: DataFrame) -> tuple[Vocabulary, Network]:
    """Vocabulary and network from the texts of all documents."""
    texts = keyed_text(docs)
    vocabulary = vocabulary_of(texts)
    return vocabulary, train(window_counts(texts, vocabulary.frequent))


def score(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """``doc_id``, ``n_tokens``, the summed ``log_prob`` and its mean ``per_token`` (null for a text without words)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = network.log_probabilities().ravel()
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                found = ta.words(block, fold=ta.LOWER)
                keys, bounds = windows(block, found, vocabulary.frequent), found.bounds
                sums = np.concatenate([[0], np.cumsum(table[keys] + class_shares(found, keys % TOKENS, vocabulary), dtype=np.float64)])
                ids = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(bounds)), pa.array(sums[bounds[1:]] - sums[bounds[:-1]])], ["doc_id", "n_tokens", "log_prob"]
                )

    scored = keyed_text(docs).mapInArrow(apply, "doc_id long, n_tokens long, log_prob double")
    return scored.withColumn("per_token", F.expr("log_prob / nullif(n_tokens, 0)"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = documents(spark, data_dir)
    return score(docs, *learn(docs))
