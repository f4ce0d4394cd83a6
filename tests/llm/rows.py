"""Small made-up document tables for the tests of this folder."""

import random
import re

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, bits string, size string"

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, langs=None, sources=None):
    """Documents 0, 1, ... with the given texts; the last columns clash with names used inside the operators."""
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else None, None if t is None else len(t), "x", None, "y")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_id(spark, text):
    return spark.createDataFrame([(None, text, None, None, None, None, None, None)], SCHEMA)


def prose(seed, words, vocabulary=400):
    """Invented prose over a small vocabulary, with odd blanks and letters."""
    rng = random.Random(seed)
    pick = [f"{rng.choice(['ka', 'Lo', 'mé', 'ñu', 'ß', 'tion'])}{rng.randrange(vocabulary)}" for _ in range(words)]
    return "".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\t", "\xa0x "]) for w in pick)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


__all__ = ["F", "WORDS", "by_id", "empty", "frame", "prose", "without_id"]
