"""Quality rules: how much of a document is repetition.

Rolling hashes of several n-gram lengths find every word that stands in an
n-gram occurring twice in its document, and line hashes find repeated lines.
The share of a document's characters inside such repeats decides whether it is
kept, next to a minimum length and a limit on repeated three-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Largest share of characters inside n-grams that occur twice, by n-gram length in words.
MAX_NGRAM_SHARE = {5: 0.15, 7: 0.13, 10: 0.10}

#: Largest share of characters in lines equal to an earlier line of the document.
MAX_LINE_SHARE = 0.20

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NEWLINE = np.arange(256) == 0x0A
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, " + ", ".join(f"share_{n} double" for n in MAX_NGRAM_SHARE)
)


def _covered(found: ta.Words, rows: np.ndarray, length: int) -> np.ndarray:
    """Which words stand in a run of ``length`` words that their text holds at least twice."""
    hashes, at = ta.windows(found, length)
    twice, _ = ta.repeats(hashes, rows[at])
    steps = np.zeros(len(rows) + 1, np.int32)
    steps[at[twice]] += 1
    steps[at[twice] + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _measure(block: ta.Block) -> dict[str, np.ndarray]:
    found = ta.words(block)
    rows = found.rows()
    points = np.concatenate([[0], np.cumsum(_CODE_POINT[block.data], dtype=np.int64)])
    chars = points[found.end] - points[found.start]
    total = ta.per_row(chars, found.bounds)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[block.data], dtype=np.int64)])[block.bounds]
    lines = ta.words(block, _NEWLINE)
    in_line = np.searchsorted(found.start, lines.end) - np.searchsorted(found.start, lines.start)
    worded = in_line > 0
    line_rows = lines.rows()
    again = np.zeros(len(worded), bool)
    again[worded] = ta.repeats(lines.hashes[worded], line_rows[worded])[1]
    letters = np.concatenate([[0], np.cumsum(chars)])
    line_chars = letters[np.searchsorted(found.start, lines.end)] - letters[np.searchsorted(found.start, lines.start)]
    whole = np.maximum(total, 1)
    out = {
        "n_words": np.diff(found.bounds),
        "word_chars": total,
        "n_symbols": np.diff(symbols),
        "n_dup_lines": ta.per_row(again, lines.bounds),
        "n_repeat_words": ta.per_row(_covered(found, rows, 3), found.bounds),
        "line_share": ta.per_row(line_chars * again, lines.bounds) / whole,
    }
    for n in MAX_NGRAM_SHARE:
        out[f"share_{n}"] = ta.per_row(chars * _covered(found, rows, n), found.bounds) / whole
    return out


def repetition(docs: DataFrame) -> DataFrame:
    """One row per document: word, symbol and repeat counts, and the share of characters in repeats.

    ``line_share`` and ``share_<n>`` lie between 0 and 1; a text without words has only zeros.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, block.rows)
                values = _measure(block)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values.values())], ["doc_id", *values])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, SCHEMA)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repeated windows) and ``kept`` (no limit exceeded)."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    fine = F.col("line_share") <= MAX_LINE_SHARE
    for n, most in MAX_NGRAM_SHARE.items():
        fine = fine & (F.col(f"share_{n}") <= most)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it is kept, and the shares that decided it."""
    judged = judge(repetition(documents(spark, data_dir)))
    shares = ["line_share", *(f"share_{n}" for n in MAX_NGRAM_SHARE)]
    return judged.select(*(c for c in judged.columns if c not in shares), *shares)
