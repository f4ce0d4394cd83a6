import random

from custodian.llm import lines
from tests.llm.rows import by_id, empty, frame, without_id


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(texts):
    seen, out = [], []
    for text in texts:
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            line = line.strip(" ")
            if not line:
                continue
            near = any(len(s) >= 30 <= len(line) and abs(len(s) - len(line)) <= 2 and distance(s, line) <= 2 for s in seen)
            if line in seen or near:
                gone.append(k)
            seen.append(line)
        out.append(gone)
    return out


def edited(line, rng):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "é", "ab"[: rng.randrange(3)]]) + line[at + rng.randrange(2) :]
    return line


def test_repeats_match_a_comparison_of_all_lines(spark):
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdé ", k=rng.choice([5, 28, 29, 30, 31, 32, 33, 47, 80]))) for _ in range(25)]
    texts = ["\n".join(edited(rng.choice(base), rng) for _ in range(rng.randrange(6))) for _ in range(60)]
    texts += [None, "", "\n\n", " same \nsame\n\nsame", texts[3], texts[4], "x" * 20_000, "x" * 20_001]
    docs = frame(spark, texts)
    got, want = by_id(lines.line_report(docs)), plain(texts[:-2])
    assert [got[i]["removed"] for i in range(len(want))] == want
    assert got[len(texts) - 1]["removed"] == [0] and got[len(texts) - 1]["n_near"] == 1
    assert got[63]["n_lines"] == 3 and got[63]["n_exact"] == 2
    kept = by_id(lines.drop_repeated_lines(docs))
    for i, gone in enumerate(want):
        stays = "\n".join(x for k, x in enumerate((texts[i] or "").split("\n")) if k not in gone)
        if not gone:
            assert kept[i]["text"] == texts[i]
        elif stays.replace("\n", " ").strip(" "):
            assert kept[i]["text"] == stays
        else:
            assert i not in kept


def test_empty_table_repeated_rows_and_missing_id(spark):
    assert lines.line_report(empty(spark)).count() == 0
    rows = frame(spark, ["one line"])
    got = lines.line_report(rows.union(rows).union(without_id(spark, "one line")))
    assert {(r["doc_id"], len(r["removed"])) for r in got.collect()} == {(0, 0), (None, 0)}
