"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by exact comparison in
tiles: exclusive-or and bit counts over NumPy arrays, skipping pairs of tiles
whose population counts already differ by more than the radius.  Two
fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` equal
stretches of their bits, so each stretch deals the fingerprints into groups of
bounded size and only members of a group are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.common import components, documents, keyed_text, settle

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints that one group holds on average, and that one tile holds.
GROUP_SIZE = 4096
TILE_SIZE = 512

_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
    counts, total = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, _SLICE)]:
        total += len(hashes)
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``bits`` (long) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    texts = keyed_text(docs).select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(scan, "doc_id long, bits long")


def join_close(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of one that it is linked to, directly or through others."""
    order = np.argsort(np.bitwise_count(values), kind="stable")
    ranked = values[order]
    ones = np.bitwise_count(ranked).astype(np.int64)
    root = np.arange(len(values))
    for i in range(0, len(ranked), TILE_SIZE):
        left = ranked[i : i + TILE_SIZE]
        reach = ones[min(i + TILE_SIZE, len(ranked)) - 1] + radius
        for j in range(i, len(ranked), TILE_SIZE):
            if ones[j] > reach:
                break
            near = np.bitwise_count(left[:, None] ^ ranked[None, j : j + TILE_SIZE]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            while len(a):
                ra, rb = root[a], root[b]
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
                while (root != root[root]).any():
                    root = root[root]
    linked = np.empty(len(values), np.int64)
    linked[order] = order[root]
    return linked


def close_pairs(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``radius`` bits.

    ``prints`` has distinct ``bits``.  A group that is larger than expected, because
    many fingerprints share a stretch of bits, is cut into parts and every two parts
    meet in a group of their own.
    """
    groups = max(1, -(-prints.count() // GROUP_SIZE))
    width = 64 // (radius + 1)
    stretches = [
        F.struct(F.lit(k).alias("k"), F.pmod(F.xxhash64(F.shiftrightunsigned("bits", k * width).bitwiseAND((1 << width) - 1)), F.lit(groups)).alias("g"))
        for k in range(radius + 1 if groups > 1 else 1)
    ]
    dealt = prints.select("bits", F.explode(F.array(*stretches)).alias("at")).select("bits", "at.k", "at.g")
    parts = dealt.groupBy("k", "g").agg(F.ceil(F.count("*") / (2 * GROUP_SIZE)).alias("parts"))
    own = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("parts"))
    met = (
        dealt.join(parts, ["k", "g"])
        .select("bits", "k", "g", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select("bits", "k", "g", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("bits").to_numpy()
        linked = join_close(values.view(np.uint64), radius)
        a = np.flatnonzero(linked != np.arange(len(values)))
        return pa.table({"a": values[a], "b": values[linked[a]]})

    return met.groupBy("k", "g", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint ``bits`` and ``component_id``, the smallest document id it is linked to.

    Documents link when their fingerprints differ in at most ``radius`` bits; texts
    without words all have fingerprint 0.  A document without an id links to nothing
    and gets a null component.
    """
    marked = settle(fingerprints(docs, shingle_words))
    prints = marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(close_pairs(settle(prints.select("bits")), radius))
    grouped = prints.join(roots, prints.bits == roots.id, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "root").select("bits", "component_id")
    return marked.join(named, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
