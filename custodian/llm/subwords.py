"""Subword ids of documents, and texts from ids, as the sentencepiece library gives them.

The library marks every blank and cuts the marked text into pieces.  Where no piece
of the model has a marker after another character, no piece reaches from one marked
word into the next, so each word's ids depend on that word alone.  A task therefore
keeps a table of the marked words it has met, has each of them cut once, and puts a
text together from the table in the order of its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custodian.llm import textarrays as ta
from custodian.llm.common import documents, keyed_text

MARKER = "▁"

#: A marked word: its first marker, which the library itself puts before a text, and the rest.
_WORD = re.compile(" ( *[^ ]*)")

#: Characters of marked words that a task's table holds before it starts afresh.
TABLE_CHARS = 1 << 25


def load_model(model_file: str) -> bytes:
    """The model's bytes, which travel with the job, so only the driver needs the file."""
    with open(model_file, "rb") as f:
        return f.read()


class WordTable:
    """Ids of marked words, each worked out once."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        crossing = any(MARKER in p.lstrip(MARKER) for p in pieces)
        kept = self.model.decode(self.model.encode(" a  b ")) == " a  b "
        self.by_word = kept and not crossing
        self._clear()

    def _clear(self) -> None:
        self.ids = {"": [self.model.piece_to_id(MARKER)]}
        self.chars = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one row, and the number of ids of each text."""
        if not self.by_word:
            found = self.model.encode(texts, num_threads=1)
            return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)
        if self.chars > TABLE_CHARS:
            self._clear()
        words = [_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        fresh = list(set(chain.from_iterable(words)).difference(self.ids))
        self.ids.update(zip(fresh, self.model.encode(fresh, num_threads=1)))
        self.chars += sum(map(len, fresh))
        sizes, flat = [], []
        for text in words:
            ids = np.fromiter(chain.from_iterable(map(self.ids.__getitem__, text)), np.int32)
            sizes.append(len(ids))
            flat.append(ids)
        return np.concatenate(flat), np.array(sizes, np.int64)


def encode(docs: DataFrame, model: bytes, end_id: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, closed by the model's end id unless told otherwise.

    A null text counts as empty and has no other id.  Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        end = [table.model.eos_id()] if end_id else []
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                ids, sizes = table.encode(batch.column(1).slice(block.first_row, block.rows).to_pylist())
                ids = np.insert(ids, np.cumsum(sizes), end * len(sizes)) if end else ids
                offsets = np.concatenate([[0], np.cumsum(sizes + len(end))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.rows), lists], ["doc_id", "ids"])

    return keyed_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, which the library makes of ``ids``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [processor.decode(ids) if ids else "" for ids in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = load_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = decode(encode(documents(spark, data_dir), model), model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
