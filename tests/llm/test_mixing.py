from collections import defaultdict

import pytest

from custodian.llm import mixing
from tests.llm.rows import WORDS, by_id, empty, frame, prose


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, open_, left = {}, list(names), 1.5 * sum(sizes.values())
    while open_:
        rate = left / sum(weight[s] for s in open_)
        above = [s for s in open_ if rate * weight[s] > 2 * sizes[s]]
        if not above:
            return target | {s: rate * weight[s] for s in open_}
        for s in above:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


@pytest.mark.parametrize("range_size", [1, 7, 20_000])
def test_budgets_are_met_exactly(spark, monkeypatch, range_size):
    monkeypatch.setattr(mixing, "RANGE_SIZE", range_size)
    sources = ["b", "a", None, "é", "Z", "a", "a", "empty"] * 12
    texts = [None if s == "empty" else prose(k, k % 17 * (4 if s == "a" else 1)) for k, s in enumerate(sources)]
    docs = frame(spark, texts, sources=sources)
    got = by_id(mixing.plan_mix(docs))
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, (text, source) in enumerate(zip(texts, sources)):
        assert got[i]["size"] == len(WORDS.findall(text or ""))
        assert 0 <= got[i]["taken"] <= 2 * got[i]["size"]
        sizes[source] += got[i]["size"]
        taken[source] += got[i]["taken"]
    want = plain_targets(sizes)
    for i, source in enumerate(sources):
        assert got[i]["source_size"] == sizes[source] and abs(got[i]["target"] - want[source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert by_id(mixing.plan_mix(docs.repartition(3))) == got
    mixed = defaultdict(int)
    for row in mixing.mix(docs).collect():
        mixed[row["doc_id"]] += len(WORDS.findall(row["text"]))
        assert row["words"] == "x"
    assert dict(mixed) == {i: r["taken"] for i, r in got.items() if r["taken"]}


def test_empty_tables_and_texts(spark):
    assert mixing.plan_mix(empty(spark)).count() == 0
    assert mixing.mix(empty(spark)).count() == 0
    assert [r["taken"] for r in mixing.plan_mix(frame(spark, [None, ""])).collect()] == [0, 0]


def test_targets_of_many_sources(spark):
    for sizes in ({f"s{k:02}": 1000 + 37 * k for k in range(20)}, {f"s{k:02}": 3**k for k in range(12)} | {None: 7}):
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
        want = plain_targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 * want[s] for s in sizes)
        assert abs(sum(got.values()) - 1.5 * sum(sizes.values())) < 1
