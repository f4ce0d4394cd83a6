"""Language of a document from hyperdimensional letter profiles.

Every letter has a random vector of ones and minus ones.  A letter trigram is
bound by multiplying its letters' vectors, each rotated by its place; a text is
the sum of its trigrams' vectors, and a language the sum of its texts.  The
language with the largest cosine wins.  Letters of all scripts get their vectors
from a hash of their code point.  Sums and products are linear, so each task works
out the cosine of a trigram with every language once and documents add these up;
their own length is taken from their trigram counts, as bound random vectors are
nearly orthogonal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents

UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double, n_trigrams long, familiarity double"
DIMENSIONS = 4096

#: A trigram is one number of three code points; 0 stands between words.
POINT_BITS = 21
_POINT = (1 << POINT_BITS) - 1

#: Trigrams whose vectors are made at once, and whose cosines a task remembers.
_AT_ONCE, _REMEMBERED = 1024, 1 << 20
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


@cache
def _symbols() -> np.ndarray:
    """The small letter of every code point, 0 for all that are not letters."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            table[point] = ord(letter.lower()[0])
    return table


def trigram_counts(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different trigrams of a block; row, place among these and count of each row's; which rows hold a letter."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.concatenate([[0], np.cumsum(~_CONTINUES[block.data])])[block.bounds]
    symbols = _symbols()[points]
    rows = np.repeat(np.arange(block.rows), np.diff(ends))
    lettered = np.bincount(rows[symbols > 0], minlength=block.rows) > 0
    # One gap before and one after every text, and one for any run of other characters.
    symbols = np.insert(symbols, np.concatenate([ends[:-1], ends[1:]]), 0)
    rows = np.insert(rows, np.concatenate([ends[:-1], ends[1:]]), np.tile(np.arange(block.rows), 2))
    order = np.argsort(rows, kind="stable") if (np.diff(rows) < 0).any() else slice(None)
    symbols, rows = symbols[order], rows[order]
    stays = np.ones(len(symbols), bool)
    stays[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (rows[1:] != rows[:-1])
    symbols, rows = symbols[stays].astype(np.int64), rows[stays]
    grams = (symbols[:-2] << 2 * POINT_BITS) | (symbols[1:-1] << POINT_BITS) | symbols[2:]
    whole = rows[:-2] == rows[2:]
    distinct, places = np.unique(grams[whole], return_inverse=True)
    size = max(len(distinct), 1)
    keys, counts = np.unique(rows[:-2][whole] * size + places, return_counts=True)
    return distinct, keys // size, keys % size, counts, lettered


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """Ones and minus ones for each code point, the same in every run."""
    words = points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    bits = np.unpackbits(ta.mix(ta.mix(words)).astype("<u8").view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def trigram_vectors(grams: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram."""
    parts = np.stack([grams >> 2 * POINT_BITS, (grams >> POINT_BITS) & _POINT, grams & _POINT])
    points, at = np.unique(parts, return_inverse=True)
    letters, at = letter_vectors(points), at.reshape(parts.shape)
    bound = np.roll(letters, 2, axis=1)[at[0]]
    bound *= np.roll(letters, 1, axis=1)[at[1]]
    bound *= letters[at[2]]
    return bound.astype(np.float32)


def trigram_cosines(grams: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Cosine of each trigram's vector (rows) with each language's (columns)."""
    lengths = np.maximum(np.linalg.norm(languages, axis=1), 1e-30) * np.sqrt(DIMENSIONS)
    scaled = (languages / lengths[:, None]).astype(np.float32).T
    parts = [trigram_vectors(grams[k : k + _AT_ONCE]) @ scaled for k in range(0, len(grams), _AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros((0, len(languages)), np.float32)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages found in ``lang`` and their vectors per trigram, from all rows of ``text`` and ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            codes = coded.indices.to_numpy()
            for block in ta.blocks(batch.column(0)):
                distinct, rows, places, counts, _ = trigram_counts(block)
                keys, at = np.unique(codes[block.first_row + rows].astype(np.int64) * max(len(distinct), 1) + places, return_inverse=True)
                total = np.bincount(at, counts, len(keys)).astype(np.int64)
                langs, grams = np.divmod(keys, max(len(distinct), 1))
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(langs)), pa.array(distinct[grams]), pa.array(total)], ["lang", "gram", "n"])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            codes, grams, n = coded.indices.to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for k in range(0, len(grams), _AT_ONCE):
                part = slice(k, k + _AT_ONCE)
                shares = np.where(codes[part] == np.arange(len(coded.dictionary))[:, None], n[part], 0).astype(np.float32)
                # The last number counts the trigrams.
                summed = np.column_stack([shares @ trigram_vectors(grams[part]), shares.sum(axis=1)])
                for lang, vector in zip(coded.dictionary.to_pylist(), summed):
                    sums[lang] = sums.get(lang, 0.0) + vector.astype(np.float64)
        yield vectors(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[lang] = sums.get(lang, 0.0) + np.frombuffer(vector.as_py())
        yield vectors(sums)

    def vectors(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["lang", "vector"])

    counted = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    # Each task has one vector per language; they are added up before one per language is collected.
    schema = "lang string, vector binary"
    found = {r["lang"]: np.frombuffer(r["vector"]) for r in counted.mapInArrow(bundle, schema).repartition("lang").mapInArrow(add, schema).collect()}
    names = sorted(found)
    summed = np.array([found[lang] for lang in names]).reshape(-1, DIMENSIONS + 1)
    return names, summed[:, :-1] / np.maximum(summed[:, -1:], 1)


def predictor(names: list[str], languages: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function from ``doc_id``, ``text`` to the columns of ``PREDICTED``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*names, UNKNOWN])
        known, table = np.zeros(0, np.int64), np.zeros((0, len(names)), np.float32)
        # A text written in a language has this mean cosine per trigram.
        usual = np.maximum(np.linalg.norm(languages, axis=1) / np.sqrt(DIMENSIONS), 1e-30)
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                distinct, rows, places, counts, lettered = trigram_counts(block)
                best = np.full(block.rows, len(names))
                score, familiarity = np.zeros(block.rows), np.zeros(block.rows)
                total = np.bincount(rows, counts, block.rows).astype(np.int64)
                if names:
                    if len(known) > _REMEMBERED:
                        known, table = known[:0], table[:0]
                    fresh = np.setdiff1d(distinct, known, assume_unique=True)
                    if len(fresh):
                        at = np.searchsorted(known, fresh)
                        known, table = np.insert(known, at, fresh), np.insert(table, at, trigram_cosines(fresh, languages), axis=0)
                    cosines = table[np.searchsorted(known, distinct)]
                    length = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, block.rows))
                    dots = np.stack([np.bincount(rows, counts * cosines[places, k], block.rows) for k in range(len(names))], 1)
                    best = np.where(lettered, dots.argmax(axis=1), best)
                    score = np.where(lettered, np.clip(dots.max(axis=1) / np.maximum(length, 1), 0, 1), 0.0)
                    familiarity = np.where(lettered, np.maximum(dots.max(axis=1), 0) / np.maximum(total, 1) / usual[dots.argmax(axis=1)], 0.0)
                ids = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, labels.take(pa.array(best)), *map(pa.array, (score, total, familiarity))],
                    ["doc_id", "lang_pred", "score", "n_trigrams", "familiarity"],
                )

    return predict


def held_out() -> F.Column:
    """A fixed quarter of the documents, by id, that no profile learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, its cosine ``score`` (0 to 1), ``n_trigrams`` and ``familiarity`` of every document.

    The cosine grows with a text's length.  ``familiarity`` does not: it is about 1 for
    texts in the predicted language, and near 0 for random letters.

    Profiles come from the texts and ``lang`` of all documents outside the held-out
    quarter.  A text without a letter, or any text when nothing is labelled, is
    ``und`` with score 0.
    """
    known = docs.where(~F.coalesce(held_out(), F.lit(False)))
    predict = predictor(*learn(known.select("text", "lang")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, PREDICTED)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, marking those that were not learned from."""
    return identify(documents(spark, data_dir)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
