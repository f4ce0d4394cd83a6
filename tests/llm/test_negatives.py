import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from custodian.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, dimensions string, row_block string"


def frame(spark, rows):
    """The last columns clash with names used inside the operator."""
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)


def plain(rows, every, positives, count):
    """All scores of every anchor, sorted."""
    known = {}
    for i, label, vector in sorted((r for r in rows if None not in r), key=lambda r: r[:2]):
        if all(x is not None and np.isfinite(x) for x in vector):
            known.setdefault(i, (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    out = []
    for a, (label, vector) in known.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in known.items() if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:count]
            out += [(a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(fitting, 1)]
    return sorted(out)


def vectors(kind, n, seed):
    rng = np.random.default_rng(seed)
    if kind == "clustered":
        centres = rng.normal(size=(12, 16))
        return centres[rng.integers(0, 12, n)] + rng.normal(scale=0.15, size=(n, 16))
    if kind == "of many lengths":
        return rng.normal(size=(n, 8)) * np.exp(rng.normal(size=(n, 1)))
    return rng.integers(-1, 2, (n, 4)) / 2.0


@pytest.mark.parametrize("kind", ["clustered", "of many lengths", "tied"])
def test_matches_equal_a_search_of_all_pairs(spark, monkeypatch, kind):
    rng = random.Random(kind)
    rows = [(i, rng.randrange(4), v.tolist()) for i, v in enumerate(vectors(kind, 400, 3))]
    rows += [(700, 1, None), (707, None, [1.0] * 4), (714, 2, [float("nan")] * 4), (721, 2, [None] * 4), (728, 9, [1.0] * 3), (735, 1, [])]
    rows += [(None, 1, [0.5] * 4), rows[0], rows[7], (0, 3, rows[1][2])]
    got = negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 7, 5, 3)


@pytest.mark.parametrize("kind", ["clustered", "of many lengths", "tied"])
def test_ranges_never_lose_a_row(kind):
    rows = np.floor(256 * vectors(kind, 600, 5))
    skipped = 0
    for places, bucket in negatives._buckets(rows):
        scores = rows[:40] @ rows[places].T
        for share in (0.3, 0.7, 0.95, 1.0):
            least = np.quantile(scores, share, axis=1)
            met = np.zeros(scores.shape, bool)
            for group, columns in bucket.candidates(rows[:40], least):
                met[np.ix_(group, np.arange(len(places))[columns])] = True
            assert met[scores >= least[:, None]].all()
            skipped += (~met).sum()
    assert skipped > 0


def test_small_tiles_and_buckets_give_the_same_rows(spark, monkeypatch):
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(vectors("clustered", 300, 9))]
    monkeypatch.setattr(negatives, "TILE_ROWS", 20)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 7)
    got = negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 5 == 0, positives=2, negatives=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 2, 4)


def test_empty_table_and_lonely_anchor(spark):
    assert negatives.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame(spark, [(0, 1, [1.0]), (1, 2, [1.0])]), F.lit(True)).count() == 0
