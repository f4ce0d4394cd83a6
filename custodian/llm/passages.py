"""Removing passages that an earlier document already has.

Repeated windows are found by doubling: windows of half the asked length that
stand in two different texts are extended to the full length, and only these
longer windows are compared across all documents.  Longer repeats consist of
such windows, so the doubling ends there.  In the first step each full window
is represented by the least hash among its halves; equal windows choose alike,
so a few percent of the halves stand for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents, keyed_text

WINDOW_WORDS = 50
_NONE = np.uint64(2**64 - 1)
_JOIN = np.uint64(0x9FB21C651E98DF25)


def _halves(found: ta.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each full window, its own hash, and the least hash among the half windows in it."""
    half = (length + 1) // 2
    hashes, at = ta.windows(found, half)
    dense = np.full(len(found.hashes) + length, _NONE)
    dense[at] = hashes
    least, reach, span = dense, 1, length - half + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
    full = np.flatnonzero(np.arange(len(found.hashes)) + length <= ends)
    return full, ta.mix(dense[full] * _JOIN + dense[full + length - half]), least[full]


def _runs(least: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the representative half changes from one window to the next."""
    first = np.ones(len(least), bool)
    first[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
    return np.flatnonzero(first)


def repeated_windows(texts: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each window (``doc_id``, first word ``at``) whose words also start in a document with a smaller id.

    ``texts`` comes from ``keyed_text``.  Of documents with equal texts only the one
    with the smallest id is looked at.
    """
    marked = texts.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("digest"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(1).to_numpy()
            for block in ta.blocks(batch.column(0)):
                found = ta.words(block)
                full, _, least = _halves(found, length)
                rows = found.rows()[full]
                at = _runs(least, rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[at].view(np.int64)), pa.array(digests[block.first_row + rows[at]])], ["half", "digest"]
                )

    halves = marked.select("text", "digest").mapInArrow(choose, "half long, digest long")
    shared = halves.groupBy("half").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    held = halves.join(shared.select("half"), "half").groupBy("digest").agg(F.collect_set("half").alias("halves"))
    firsts = originals(texts).join(held, "digest").select("doc_id", "halves")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for block in ta.blocks(batch.column(1)):
                own = lists.slice(block.first_row, block.rows)
                known = own.flatten().to_numpy().view(np.uint64)
                known_rows = np.repeat(np.arange(block.rows), own.value_lengths().to_numpy())
                found = ta.words(block)
                full, hashes, least = _halves(found, length)
                rows = found.rows()[full]
                at = _runs(least, rows)
                tag = lambda h, r: h ^ ta.mix(r.astype(np.uint64) + np.uint64(1))
                live = np.isin(tag(least[at], rows[at]), tag(known, known_rows))
                live = np.repeat(live, np.diff(np.append(at, len(full))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[live].view(np.int64)), pa.array(ids[block.first_row + rows[live]]), pa.array((full - found.bounds[rows])[live].astype(np.int32))],
                    ["window", "doc_id", "at"],
                )

    windows = marked.select("doc_id", "text").join(firsts, "doc_id").mapInArrow(extend, "window long, doc_id long, at int")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last")
    return windows.join(earliest, "window").where("doc_id > first").select("doc_id", "at")


def originals(texts: DataFrame) -> DataFrame:
    """The smallest id among documents with equal texts, with the text's ``digest``."""
    return (
        texts.where("doc_id IS NOT NULL")
        .groupBy(F.xxhash64("text").alias("digest"), F.crc32("text").alias("check"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "digest")
    )


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of windows that a document with a smaller id also has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by
    one space.  Texts shorter than the window stay whole, as do documents without an
    id; rows that repeat a document are treated like it.
    """
    texts = keyed_text(docs)
    found = repeated_windows(texts, length).groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("at"))
    state = originals(texts).select("doc_id", F.lit(True).alias("original")).join(found, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, gone, kept = [], [], []
            for text, copy, at in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = text.as_py().split()
                stays = None
                if copy.as_py() and len(words) >= length:
                    stays = []
                elif at.is_valid:
                    steps = np.zeros(len(words) + 1, np.int32)
                    starts = at.values.to_numpy()
                    steps[starts] += 1
                    steps[starts + length] -= 1
                    stays = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                totals.append(len(words))
                gone.append(len(words) - len(stays) if stays is not None else 0)
                kept.append(b" ".join(words if stays is None else stays))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (
        texts.join(state, "doc_id", "left")
        .select("doc_id", F.col("text").cast("binary"), copy.alias("copy"), "at")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats of earlier documents, and a digest of what stays."""
    cleaned = remove_repeats(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
