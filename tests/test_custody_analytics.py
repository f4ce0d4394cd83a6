"""Graph analytics checked against plain-Python computations on a made-up graph."""

from collections import deque

from custodian.plans import custody
from custodian.plans.custody import actor_influence_rank, custody_reachability


def _graph(spark, edges):
    rows = [(a, b, w) for a, b, w in edges]
    return spark.createDataFrame(rows, "from_actor string, to_actor string, handoffs bigint")


EDGES = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 1), ("e", "a", 5), ("d", "d", 1), ("f", "g", 1)]


def _pagerank(edges, d=0.85, rounds=500):
    nodes = sorted({x for e in edges for x in e[:2]})
    n = len(nodes)
    out = {v: 0.0 for v in nodes}
    for a, _, w in edges:
        out[a] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        lost = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * lost / n for v in nodes}
        for a, b, w in edges:
            new[b] += d * r[a] * w / out[a]
        r = new
    return r


def test_pagerank_matches_power_iteration(spark):
    got = {r["actor"]: r["rank"] for r in actor_influence_rank(_graph(spark, EDGES)).collect()}
    want = _pagerank(EDGES)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k] + 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_reachability_matches_breadth_first_search(spark):
    adj = {}
    for a, b, _ in EDGES:
        adj.setdefault(a, set()).add(b)
    nodes = {x for e in EDGES for x in e[:2]}
    want = {}
    for s in nodes:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        others = {v: k for v, k in dist.items() if v != s}
        want[s] = (len(others), max(others.values(), default=0))
    got = {r["actor"]: (r["reachable"], r["depth"]) for r in custody_reachability(_graph(spark, EDGES)).collect()}
    assert got == want


def test_reachability_keeps_no_row_per_pair(spark, monkeypatch):
    """Forty actors that trade through one hub: 1,640 pairs, but 80 handoffs."""
    sizes = []

    def counted(df, label, write=custody.stage):
        written = write(df, label)
        sizes.append(written.count())
        return written

    monkeypatch.setattr(custody, "stage", counted)
    edges = [e for k in range(40) for e in ((f"actor {k}", "hub", 1), ("hub", f"actor {k}", 1))]
    got = {r["actor"]: (r["reachable"], r["depth"]) for r in custody_reachability(_graph(spark, edges)).collect()}
    assert got == {"hub": (40, 1)} | {f"actor {k}": (40, 2) for k in range(40)}
    assert max(sizes) <= len(edges)
