import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custodian.llm import subwords
from tests.llm.rows import by_id, empty, frame, prose

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b ", "\n a\n\n", "▁a▁▁ b", "x\x00y", "ｆｕｌｌ é \U0001f600\U0001f600", "<s> </s> <unk> <0x41>",
       "　 \xa0 ", "same same same"]


@pytest.fixture(scope="module")
def model():
    return subwords.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_those_of_the_library(spark, model):
    texts = ODD + [prose(k, 40 * k) for k in range(12)] + ["é" * 5000, "word " * 60_000]
    plain = SentencePieceProcessor(model_proto=model)
    got = by_id(subwords.decode(subwords.encode(frame(spark, texts), model), model))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_eos=True)
        assert (got[i]["ids"], got[i]["text"]) == (ids, plain.decode(ids)), repr(text)


def test_a_small_table_and_no_end_id_change_nothing_else(spark, model, monkeypatch):
    table, plain = subwords.WordTable(model), SentencePieceProcessor(model_proto=model)
    monkeypatch.setattr(subwords, "TABLE_CHARS", 20)
    for k in range(20):
        ids, sizes = table.encode(["", prose(k, 30), " z"])
        assert ids.tolist() == plain.encode(prose(k, 30)) + plain.encode(" z") and sizes[0] == 0
    assert table.chars < 2000
    assert [r["ids"] for r in subwords.encode(frame(spark, [None, "a b"]), model, end_id=False).orderBy("doc_id").collect()] == [[], plain.encode("a b")]


def test_models_with_pieces_across_markers_cut_whole_texts(model):
    table = subwords.WordTable(model)
    table.by_word = False
    assert table.encode(["a b", ""])[1].tolist() == [2, 0]


def test_empty_table_repeated_rows_and_null_ids(spark, model):
    assert subwords.encode(empty(spark), model).count() == 0
    rows = frame(spark, ["a b"])
    assert subwords.encode(rows.union(rows), model).count() == 2
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert subwords.decode(nothing, model).first()["text"] == ""


def test_digests_of_a_table(spark, model, tmp_path):
    texts = ["Two  words ", None]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = subwords.token_digests(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    ids = " ".join(map(str, SentencePieceProcessor(model_proto=model).encode(texts[0], add_eos=True)))
    wanted = spark.createDataFrame([(0, len(ids.split()), ids, texts[0]), (1, 1, "2", "")], "doc_id long, n_tokens long, i string, t string")
    assert got.exceptAll(wanted.select("doc_id", "n_tokens", F.sha2("i", 256), F.sha2("t", 256))).count() == 0
