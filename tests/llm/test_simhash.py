import numpy as np
import xxhash

from custodian.llm import simhash
from tests.llm.rows import WORDS, by_id, empty, frame, prose, without_id


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= radius:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_fingerprints_and_groups_match_a_plain_walk(spark):
    base = prose(1, 400)
    texts = [base, base + "x", base.replace("ka", "KA"), prose(2, 90), None, "", " \n\t", "one", "Two words", "two\twords", prose(3, 4), base]
    texts += [" ".join(base.split()[:k]) for k in range(380, 400)]
    got = by_id(simhash.near_duplicates(frame(spark, texts)))
    want = [plain_fingerprint(t) for t in texts]
    assert [got[i]["bits"] % 2**64 for i in range(len(texts))] == want
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(want, 3)


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = prose(5, 3000)
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "_SLICE", 7)
    assert simhash.fingerprint(text.encode()) == whole


def test_small_groups_and_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_SIZE", 8)
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2**63, 60).tolist()
    values += [values[k % 20] ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) for k in range(60)]
    values = sorted(set(values + [values[0] ^ (7 << k) for k in range(40)]))
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "bits long")).collect()
    root = {v: v for v in values}
    for a, b in links:
        assert bin(a ^ b).count("1") > 0
        low, high = sorted((root[a], root[b]))
        root = {k: low if r == high else r for k, r in root.items()}
    want = plain_groups(values, 3)
    assert len({(root[v], w) for v, w in zip(values, want)}) == len(set(want)) == len(set(root.values()))


def test_tiles_of_a_block_match_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "TILE_SIZE", 16)
    rng = np.random.default_rng(9)
    values = rng.integers(0, 2**12, 150).astype(np.uint64) << np.uint64(20)
    got = simhash.join_close(values, 1)
    want = plain_groups(values.tolist(), 1)
    assert len({(int(a), b) for a, b in zip(got, want)}) == len(set(want))


def test_empty_table_and_missing_id(spark):
    assert simhash.near_duplicates(empty(spark)).count() == 0
    both = frame(spark, ["a b c d", "a b c d"]).union(without_id(spark, "a b c d"))
    assert {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(both).collect()} == {(0, 0), (1, 0), (None, None)}
