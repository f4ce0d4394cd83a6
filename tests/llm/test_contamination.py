import random

import numpy as np

from custodian.llm import contamination
from tests.llm.rows import WORDS, empty, frame, prose, without_id


def plain_alignment(a, b):
    best, table = 0, {}
    for i, x in enumerate(b):
        for j, y in enumerate(a):
            step = table.get((i - 1, j - 1), 0) + (2 if x == y else -1)
            table[i, j] = max(0, step, table.get((i - 1, j), 0) - 1, table.get((i, j - 1), 0) - 1)
            best = max(best, table[i, j])
    return best


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(1)
    passages = rng.integers(2, 6, (40, 25)).astype(np.uint64)
    items = rng.integers(2, 6, (40, 12)).astype(np.uint64)
    assert contamination.align(passages, items).tolist() == [plain_alignment(a, b) for a, b in zip(passages.tolist(), items.tolist())]


def test_whole_edited_and_partial_copies_are_found(spark, monkeypatch):
    rng = random.Random(5)
    items = [prose(1000 + k, 20 + k, vocabulary=3000) for k in range(20)]

    def edit(text):
        words = "".join(c if c == "ß" else c.upper() for c in text).split(" ")
        for k in range(4, len(words), 8):
            words[k] = rng.choice(["", "new", "two words", words[k] + " ,"])
        return " ".join(words)

    texts, want = [None, "", prose(9, 50)], set()
    for k, item in enumerate(items):
        for copy in (item, edit(item), " ".join(item.split(" ")[: len(item.split(" ")) * 3 // 4])):
            want.add((len(texts), k))
            texts.append(f"{prose(k, 200)} {copy} {prose(k + 50, rng.randrange(90))}")
        texts.append(prose(k + 200, 300))
    texts.append("\n".join(items))
    want |= {(len(texts) - 1, k) for k in range(len(items))}
    table = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "ka1 x"), (None, items[0])], "item_id long, text string")
    for limit in (contamination.PASS_BYTES, 1000):
        monkeypatch.setattr(contamination, "PASS_BYTES", limit)
        found = contamination.contaminated(frame(spark, texts), table).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want
        assert all(0.5 <= r["score"] <= 1 for r in found)


def test_copies_with_every_fourth_or_fifth_word_replaced_are_found(spark):
    items = [prose(2000 + k, 30 + k, vocabulary=3000) for k in range(12)]
    texts = []
    for k, item in enumerate(items):
        for step in (4, 5):
            words = WORDS.findall(item)
            words[step - 1 :: step] = [f"other{k}n{i}" for i in range(len(words[step - 1 :: step]))]
            texts.append(f"{prose(k, 80)} {' '.join(words)} {prose(k + 50, 40)}")
    # Exact copies elsewhere must not hide the edited ones.
    texts += items
    found = contamination.contaminated(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    want = {(2 * k + i, k) for k in range(12) for i in range(2)} | {(24 + k, k) for k in range(12)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    assert contamination.contaminated(empty(spark), items).count() == 0
    assert contamination.contaminated(frame(spark, ["some words of an item"]), items.limit(0)).count() == 0
    assert contamination.contaminated(without_id(spark, "some words of an item"), items).count() == 0
