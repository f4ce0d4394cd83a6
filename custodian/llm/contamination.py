"""Documents that contain test items of a benchmark, also edited or paraphrased ones.

Every short word n-gram of a test item is a seed, so a copy is found wherever its
edits leave a few neighbouring words unchanged.  Where a document holds a seed, the
passage around it is aligned with the item by Smith-Waterman, and the share of the
item that the best alignment recovers is its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents, keyed_text
from custodian.sources.tables import table_path

SEED_WORDS = 3
MIN_SCORE = 0.5

#: Points for an equal word, and what another word or a gap costs.
MATCH, MISMATCH, GAP = 2, -1, 1

#: Words by which an edited passage may be shifted between two seeds.
SLACK = 8

#: Bytes of test items that are sent to the tasks at once; a larger benchmark is searched in several passes.
PASS_BYTES = 16_000_000

_CELLS = 1 << 20
_FILTER_SHIFT = np.uint64(44)


class Items(NamedTuple):
    """Test items as word hashes, and n-grams (sorted by hash) with the item and place they come from."""

    ids: np.ndarray
    words: ta.Words
    grams: np.ndarray
    gram_item: np.ndarray
    gram_at: np.ndarray


def _words(block: ta.Block) -> ta.Words:
    return ta.words(block, ta.NOT_ALPHANUMERIC)


def index_items(ids: np.ndarray, texts: pa.Array) -> Items:
    """All n-grams of the given items; an item of fewer than ``SEED_WORDS`` words has none."""
    for block in ta.blocks(texts, 1 << 62):
        found = _words(block)
        grams, at = ta.windows(found, SEED_WORDS)
        order = np.argsort(grams, kind="stable")
        item = found.rows()[at]
        return Items(ids, found, grams[order], item[order], (at - found.bounds[item])[order])


def _lookup(grams: np.ndarray) -> np.ndarray:
    """Which leading bits of a hash occur among ``grams``; most other hashes are ruled out by it."""
    table = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
    table[grams >> _FILTER_SHIFT] = True
    return table


def _hits(found: ta.Words, table: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in a block whose n-gram is listed, and the range of list entries that equal it."""
    hashes, at = ta.windows(found, SEED_WORDS)
    likely = table[hashes >> _FILTER_SHIFT]
    hashes, at = hashes[likely], at[likely]
    low, high = np.searchsorted(grams, hashes), np.searchsorted(grams, hashes, "right")
    there = high > low
    return at[there], low[there], high[there]


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage with its item; rows are padded with 1 and 0."""
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32) * GAP
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(items.shape[1]):
        row = above - GAP
        np.maximum(row[:, 1:], above[:, :-1] + np.where(passages == items[:, k : k + 1], MATCH, MISMATCH), out=row[:, 1:])
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        np.maximum(best, above.max(axis=1), out=best)
    return best


def _padded(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, fill: int) -> np.ndarray:
    at = start[:, None] + np.arange((end - start).max())
    return np.where(at < end[:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(fill))


def search(found: ta.Words, table: np.ndarray, seeds: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and score (0 to 1) of every passage of a block that holds a seed."""
    at, low, high = _hits(found, table, seeds.grams)
    entry = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    at = np.repeat(at, high - low)
    row, item = np.searchsorted(found.bounds, at, "right") - 1, seeds.gram_item[entry]
    begins = at - seeds.gram_at[entry]
    order = np.lexsort((begins, item, row))
    row, item, begins = row[order], item[order], begins[order]
    if not len(row):
        return row, item, np.zeros(0)
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begins[1:] - begins[:-1] > SLACK)
    opens = np.flatnonzero(first)
    closes = np.append(opens[1:], len(row)) - 1
    row, item = row[opens], item[opens]
    sizes = np.diff(seeds.words.bounds)[item]
    start = np.maximum(begins[opens] - SLACK, found.bounds[row])
    end = np.minimum(begins[closes] + sizes + SLACK, found.bounds[row + 1])
    score = np.zeros(len(row))
    by_size = np.argsort(end - start, kind="stable")
    k = 0
    while k < len(by_size):
        count = max(1, _CELLS // int((end - start)[by_size[min(k + 4096, len(by_size)) - 1]]))
        some = by_size[k : k + min(count, 4096)]
        mine = seeds.words.bounds[item[some]]
        got = align(_padded(found.hashes, start[some], end[some], 1), _padded(seeds.words.hashes, mine, mine + sizes[some], 0))
        score[some] = got / (MATCH * sizes[some])
        k += len(some)
    return row, item, score


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` where at least ``MIN_SCORE`` of a test item is found in a document.

    ``benchmark`` has ``item_id`` and ``text``.  Words are compared without case and
    punctuation.  Rows without an id, items of fewer than ``SEED_WORDS`` words and
    copies without as many unchanged words in a row are never reported.
    """
    texts = keyed_text(docs).where("doc_id IS NOT NULL").select("doc_id", F.lower("text").alias("text"))
    tests = benchmark.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))

    def searched(number: int) -> DataFrame | None:
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow().combine_chunks()
        if not part.num_rows:
            return None
        part = part.sort_by([("item_id", "ascending"), ("text", "ascending")]).combine_chunks()
        seeds = index_items(part.column("item_id").to_numpy(), part.column("text").chunk(0))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = _lookup(seeds.grams)
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for block in ta.blocks(batch.column(1)):
                    row, item, score = search(_words(block), table, seeds)
                    good = score >= MIN_SCORE
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[block.first_row + row[good]]), pa.array(seeds.ids[item[good]]), pa.array(score[good])],
                        ["doc_id", "item_id", "score"],
                    )

        return texts.mapInArrow(scan, "doc_id long, item_id long, score double")

    parts = [p for p in map(searched, range(passes)) if p is not None]
    if not parts:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    return reduce(DataFrame.union, parts).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in the documents."""
    return contaminated(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
