import hashlib
import re

import numpy as np
import pytest

from custodian.llm import infilling
from tests.llm.rows import by_id, empty, frame, prose

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, by):
    text = text or ""
    units = UNITS.findall(text) if by == "word" else list(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    form = "spm" if h[3] % 100 < 80 else "psm"
    return len(units), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("by", ["word", "character"])
def test_examples_match_plain_python_and_can_be_undone(spark, by):
    odd = [None, "", " ", "\n\t ", "a", " a ", "é", "\U0001f600 ", "<", "<P", "S>", "a <M> b", "\xa0x "]
    texts = odd * 4 + [prose(k, 7 * k) for k in range(40)] + ["ñ \U0001f600<S " * 30_000] * 4
    got = by_id(infilling.restore(infilling.rearrange(frame(spark, texts), by)))
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_units"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == plain(i, text, by), repr(text)[:40]
        assert row["text"] == (text or "")
    assert {r["form"] for r in got.values()} == {"plain", "spm", "psm"}


def test_places_convert_both_ways():
    text = "a\xe9b€\U0001f600c" * 50
    index = infilling.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:k].encode()) for k in places])
    assert (index.to_bytes(places) == in_bytes).all() and (index.to_characters(in_bytes) == places).all()


def test_empty_table_repeated_rows_and_wrong_unit(spark):
    assert infilling.rearrange(empty(spark)).count() == 0
    rows = frame(spark, [prose(1, 30)])
    assert infilling.rearrange(rows.union(rows)).distinct().count() == 1
    with pytest.raises(ValueError):
        infilling.rearrange(rows, "line")


def test_digests_of_a_table(spark, tmp_path):
    texts = [prose(k, 20) for k in range(20)] + [None]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = infilling.infilling_digests(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    for i, row in by_id(got).items():
        n, form, prefix, middle, output = plain(i, texts[i], "word")
        digests = tuple(hashlib.sha256(x.encode()).hexdigest() for x in (output, texts[i] or ""))
        assert tuple(row) == (i, n, form, prefix, middle, *digests)
