"""Hard negatives: vectors of another label that lie close to an anchor, but not as close as its positives.

Anchors and rows meet in tiles, each a bounded block of anchors and a bounded block
of rows.  Inside a tile the rows are put into buckets of similar length, and every
coordinate of a bucket's directions gets a sorted list.  The least score still
wanted, divided by the lengths, is a least cosine; it confines each coordinate of a
match to a range around the anchor's.  The ranges of the anchor's largest
coordinates are looked up in the sorted lists, and only rows in all of them are
scored.  Where even the narrowest range holds most of the bucket, the whole bucket
is scored at once.  The least wanted score rises as better rows are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.session import stage

#: Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256

#: Most rows and most anchors of a tile.
TILE_ROWS = 1 << 17
TILE_ANCHORS = 1 << 17

BUCKET_ROWS = 4096
BUCKET_LENGTHS = 0.9
FOCUS = 4
_ANCHORS_AT_ONCE = 256

_MATCHES = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal size as rows of whole numbers."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(column), -1) if len(flat) else np.zeros((len(column), 0))


class Bucket:
    """Rows of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray) -> None:
        self.rows, self.longest = rows, lengths[0]
        directions = rows / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """Groups of anchors, each with all rows that can score ``least`` or more with them."""
        reach = np.linalg.norm(anchors, axis=1) * self.longest
        cosine = np.where(least > 0, least / np.maximum(reach, 1e-300), -1.0)
        feasible = np.flatnonzero(cosine <= 1 + 1e-9)
        if not anchors.shape[1]:
            yield feasible, slice(None)
            return
        cosine = np.clip(cosine[feasible], -1, 1)[:, None]
        toward = anchors[feasible] / np.maximum(np.linalg.norm(anchors[feasible], axis=1), 1e-300)[:, None]
        focus = np.argsort(-np.abs(toward), axis=1)[:, :FOCUS]
        at = np.take_along_axis(toward, focus, axis=1)
        spread = np.sqrt(np.maximum((1 - at**2) * (1 - cosine**2), 0)) + 1e-9
        bounded = cosine > 0
        low, high = np.where(bounded, at * cosine - spread, -2), np.where(bounded, at * cosine + spread, 2)
        # A direction nearer to the anchor than the least cosine may reach up to the anchor's own side of the range.
        high = np.where(bounded & (at >= cosine), 2, high)
        low = np.where(bounded & (at <= -cosine), -2, low)
        first, last = np.empty(focus.shape, np.int64), np.empty(focus.shape, np.int64)
        for f in np.unique(focus):
            here = focus == f
            first[here] = np.searchsorted(self.values[:, f], low[here], "left")
            last[here] = np.searchsorted(self.values[:, f], high[here], "right")
        wide = (last - first).min(axis=1) * 2 > len(self.rows)
        if wide.any():
            yield feasible[wide], slice(None)
        for i in np.flatnonzero(~wide):
            hits = np.zeros(len(self.rows), np.uint8)
            for f, a, b in zip(focus[i], first[i], last[i]):
                hits[self.order[a:b, f]] += 1
            yield feasible[i : i + 1], np.flatnonzero(hits == focus.shape[1])


def _buckets(rows: np.ndarray) -> Iterator[tuple[np.ndarray, Bucket]]:
    """Buckets from the longest rows to the shortest, each with its rows' places in ``rows``."""
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        similar = np.searchsorted(-lengths[order], -BUCKET_LENGTHS * lengths[order[at]], "right")
        places = order[at : min(at + BUCKET_ROWS, max(similar, at + 1))]
        yield places, Bucket(rows[places], lengths[places])
        at += len(places)


def _best(slot: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each slot, ties by smaller id, in order."""
    order = np.lexsort([ids, -scores, slot])
    ranked = slot[order]
    opens = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    rank = np.arange(len(ranked)) - np.repeat(opens, np.diff(np.append(opens, len(ranked))))
    return order[rank < most]


def closest(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int,
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best rows within each score band of each anchor.

    ``low`` and ``high`` have one row per anchor and one column per band;
    ``allowed(anchors, rows)`` tells for places of anchors and rows whether they may meet.
    Returns slots (anchor times number of bands, plus band), places of rows, and scores.
    """
    bands = low.shape[1]
    wanted = low.astype(np.float64).ravel().copy()
    none = np.zeros(0, np.int64)
    best = {at: (none, none, np.zeros(0)) for at in range(0, len(anchors), _ANCHORS_AT_ONCE)}
    for places, bucket in _buckets(rows) if best else ():
        for at, known in best.items():
            part = np.arange(at, min(at + _ANCHORS_AT_ONCE, len(anchors)))
            found = [known]
            for group, columns in bucket.candidates(anchors[part], wanted.reshape(-1, bands)[part].min(axis=1)):
                who, what = part[group], places[columns]
                scores = anchors[who] @ bucket.rows[columns].T
                for band in range(bands):
                    slot = who * bands + band
                    i, j = np.nonzero((scores >= wanted[slot][:, None]) & (scores <= high[who, band][:, None]))
                    fine = allowed(who[i], what[j])
                    found.append((slot[i[fine]], what[j[fine]], scores[i[fine], j[fine]]))
            slot, place, score = map(np.concatenate, zip(*found))
            if len(slot) > len(known[0]):
                kept = _best(slot, ids[place], score, most)
                best[at] = slot, place, score = slot[kept], place[kept], score[kept]
                seen, counts = np.unique(slot, return_counts=True)
                full = counts == most
                wanted[seen[full]] = score[np.cumsum(counts)[full] - 1]
    return tuple(map(np.concatenate, zip(*best.values()))) if best else (none, none, np.zeros(0))


def _tiles(
    anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, search: Callable[[pa.Table, pa.Table], pa.Table]
) -> DataFrame:
    """Bring every block of anchors together with every block of rows and search each tile."""

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right) if left.num_rows and right.num_rows else _matches([], [], [], [], [])

    tile = ["anchor_block", "row_block", "dimensions"]
    size = F.size("embedding").alias("dimensions")
    left = anchors.select("*", block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"), size)
    # New column identities, as both sides come from the same table.
    right = rows.toDF(*rows.columns).select("*", every(anchor_blocks).alias("anchor_block"), block(row_blocks).alias("row_block"), size)
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(meet, _MATCHES)


def _matches(anchor_ids, positive_ids, positive_scores, found_ids, found_scores) -> pa.Table:
    names = ("anchor_id", "positive_id", "positive_score", "found_id", "found_score")
    columns = (anchor_ids, positive_ids, positive_scores, found_ids, found_scores)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def _positives(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Searches a tile for the best rows with an anchor's own label."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        anchor_labels, labels = left["label"].to_numpy(), right["label"].to_numpy()
        anchors, rows = _matrix(left["embedding"]), _matrix(right["embedding"])
        parts = []
        for label in np.unique(anchor_labels):
            mine, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            every = np.full((len(mine), 1), np.inf)
            other = lambda a, r, mine=mine, same=same: anchor_ids[mine[a]] != ids[same[r]]
            slot, place, score = closest(anchors[mine], -every, every, ids[same], rows[same], most, other)
            parts.append((anchor_ids[mine[slot]], ids[same[place]], score))
        who, found, scores = map(np.concatenate, zip(*parts)) if parts else ([], [], [])
        return _matches(who, [None] * len(who), [None] * len(who), found, np.asarray(scores, np.int64))

    return search


def _negatives(most: int, least_percent: int, most_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Searches a tile for the best rows of other labels in the score band below each positive."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        anchor_labels, labels = left["label"].to_numpy(), right["label"].to_numpy()
        lists = left["positives"].to_pylist()
        bands = max(map(len, lists), default=0)
        low, high = np.full((len(lists), bands), np.inf), np.full((len(lists), bands), -np.inf)
        for i, found in enumerate(lists):
            for j, positive in enumerate(found):
                low[i, j] = -(-least_percent * positive["score"] // 100)
                high[i, j] = most_percent * positive["score"] // 100
        other = lambda a, r: anchor_labels[a] != labels[r]
        slot, place, score = closest(_matrix(left["embedding"]), low, high, ids, _matrix(right["embedding"]), most, other)
        chosen = [lists[s // bands][s % bands] for s in slot]
        return _matches(
            anchor_ids[slot // max(bands, 1)], [p["id"] for p in chosen], [p["score"] for p in chosen],
            ids[place], score.astype(np.int64),
        )

    return search


def _first(matches: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The best ``most`` matches of all tiles, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives`` best rows of its own.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; ``is_anchor``
    selects the anchors.  A score is the inner product of two rows' whole-number
    components, exact below 2**53; higher scores come first, ties by smaller id.  A
    negative scores between ``least_percent`` and ``most_percent`` of the positive.

    Rows with a null id or label, or whose vector is null or has a null or non-finite
    component, take no part.  Only vectors of the same size meet.  Of rows with the same
    id one counts, the least by label and then by vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = stage(
        whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("r")
        ).select("vec_id", "r.label", "r.embedding"),
        "vectors",
    )
    anchors = rows.where(is_anchor)
    blocks = (
        max(-(-anchors.count() // TILE_ANCHORS), 1),
        max(-(-rows.count() // TILE_ROWS), rows.sparkSession.sparkContext.defaultParallelism),
    )
    own = _first(_tiles(anchors, rows, *blocks, _positives(positives)), ["anchor_id"], positives)
    listed = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives")
    )
    found = _tiles(anchors.join(listed, "vec_id"), rows, *blocks, _negatives(negatives, least_percent, most_percent))
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("found_score").alias("negative_score"),
    )
