import random

import pytest

from custodian.llm import passages
from tests.llm.rows import WORDS, by_id, empty, frame, prose, without_id


def plain_removal(texts, length):
    words = [WORDS.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k : k + length]), i)
    out = []
    for i, w in enumerate(words):
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone |= set(range(k, k + length))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("length", [4, 7, 50])
def test_removal_matches_a_plain_search(spark, length):
    rng = random.Random(length)
    shared = [prose(100 + k, rng.choice([length - 1, length, length + 1, 3 * length])) for k in range(6)]
    texts = [None, "", " ", "short"]
    for k in range(30):
        parts = [prose(k, rng.randrange(0, 60)), rng.choice(shared), prose(50 + k, rng.randrange(0, 40)), rng.choice(shared)]
        texts.append("\n".join(parts[rng.randrange(2) :]))
    texts += [texts[7], texts[9], shared[0], " ".join(["same"] * 3 * length), " ".join(["same"] * 2 * length)]
    got = by_id(passages.remove_repeats(frame(spark, texts), length))
    assert [(got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) for i in range(len(texts))] == plain_removal(texts, length)


def test_empty_table_repeated_rows_and_missing_id(spark):
    assert passages.remove_repeats(empty(spark)).count() == 0
    text = prose(1, 80)
    rows = frame(spark, [text, text])
    got = passages.remove_repeats(rows.union(rows).union(without_id(spark, text))).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in got) == sorted([("0", 0)] * 2 + [("1", got[0]["n_words"])] * 2 + [("None", 0)])
