"""Fill-in-the-middle examples: documents with a middle part moved to the end.

A text is cut at two of its word boundaries.  Words and cuts are found in the
text's UTF-8 bytes.  To state cuts in characters, only the characters of several
bytes are listed, with the bytes they have in excess of one: between them a place
in bytes and one in characters differ by a constant, so a binary search converts
either into the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import textarrays as ta
from custodian.llm.common import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Of 100 documents, how many are rearranged, and how many of these put the suffix first.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Converts places in UTF-8 bytes into places in characters and back."""

    def __init__(self, data: np.ndarray) -> None:
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.excess[np.searchsorted(self.characters, places)]


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four random numbers below 2**32 for each document, fixed by its id and the seed."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _cuts(block: ta.Block, draws: np.ndarray, by: str, index: CharacterIndex) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of units, and the bytes at which its prefix and its middle end."""
    start, end = block.bounds[:-1], block.bounds[1:]
    if by == "character":
        first = index.to_characters(start)
        units = index.to_characters(end) - first
        chosen = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
        return units, index.to_bytes(first[:, None] + chosen)
    found = ta.words(block)
    worded = np.diff(found.bounds)
    last = np.maximum(end - 1, 0)
    trailing = (end > start) & (ta.WHITESPACE[block.data[last]] if len(block.data) else False)
    units = worded + trailing
    chosen = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    ends = np.append(found.end, 0)[np.clip(found.bounds[:-1, None] + chosen - 1, 0, len(found.end))]
    return units, np.where(chosen == 0, start[:, None], np.where(chosen > worded[:, None], end[:, None], ends))


def _rearrange(block: ta.Block, doc_ids: list[int | None], by: str, seed: int) -> dict[str, list]:
    draws = _draws(doc_ids, seed)
    index = CharacterIndex(block.data)
    units, cuts = _cuts(block, draws, by, index)
    places = index.to_characters(np.column_stack([block.bounds[:-1], cuts]))
    raw = block.data.tobytes()
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    out = {"n_units": units.tolist(), "form": [], "prefix_chars": [], "middle_chars": [], "output": []}
    for row, (a, b) in enumerate(cuts.tolist()):
        text = raw[block.bounds[row] : block.bounds[row + 1]]
        plain = not text or draws[row, 2] % 100 >= REARRANGED_PERCENT or any(m in text for m in marks)
        form = "plain" if plain else "spm" if draws[row, 3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
        if not plain:
            prefix, middle, suffix = (
                m + part for m, part in zip((marks[0], marks[2], marks[1]),
                                            (raw[block.bounds[row] : a], raw[a:b], raw[b : block.bounds[row + 1]]))
            )
            text = prefix + suffix + middle if form == "psm" else suffix + prefix + middle
        sizes = [None, None] if plain else np.diff(places[row]).tolist()
        for name, value in zip(("form", "prefix_chars", "middle_chars", "output"), (form, *sizes, text)):
            out[name].append(value)
    return out


def rearrange(docs: DataFrame, by: str = "word", seed: int = 42) -> DataFrame:
    """Every document as a fill-in-the-middle example, or unchanged.

    ``by`` is "word" (a unit is a word with the blanks before it, or the blanks at the
    end of a text) or "character".  ``form`` is "psm" (prefix, suffix, middle), "spm"
    (suffix first) or "plain": the text as it was, because it was not drawn, is null or
    empty, or holds one of the markers.  ``prefix_chars`` and ``middle_chars`` are null
    for plain texts.  Draws depend on ``doc_id`` alone, so repeated rows agree.
    """
    if by not in ("word", "character"):
        raise ValueError(f"by is 'word' or 'character', not {by!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, block.rows)
                values = _rearrange(block, ids.to_pylist(), by, seed)
                output = pa.array(values.pop("output"), pa.binary()).cast(pa.string())
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
                columns = [pa.array(v, t) for v, t in zip(values.values(), kinds)]
                yield pa.RecordBatch.from_arrays([ids, *columns, output], ["doc_id", *values, "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def restore(examples: DataFrame) -> DataFrame:
    """Add ``text``, the original put together again from ``form`` and ``output`` alone."""
    parts = F.split("output", "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    text = (
        F.when(F.col("form") == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col("form") == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col("output"))
    )
    return examples.withColumn("text", text)


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's example, and the digest of the text restored from it."""
    return restore(rearrange(documents(spark, data_dir))).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )
