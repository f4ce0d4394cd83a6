"""The corpus pipeline, stage by stage and as a whole, on made-up documents."""

import random

import corpus_pipeline as pipeline
from tests.llm.rows import F, by_id, empty, frame, prose
from tests.llm.test_models import text_in


def texts_in(rng, n):
    langs = [rng.choice(["aa", "bb"]) for _ in range(n)]
    return [text_in(lang, rng, 60) for lang in langs], langs


def test_language_stage_drops_other_languages_and_random_letters(spark):
    rng = random.Random(1)
    texts, langs = texts_in(rng, 200)
    letters = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)) for _ in range(50)]
    strange = letters + [text_in("cc", rng, 60) for _ in range(50)] + [None, "", "12 %"]
    docs = frame(spark, texts + strange, langs + [None] * len(strange))
    kept = pipeline.known_language(spark, docs, "")
    assert sorted(by_id(kept)) == list(range(200)) and kept.columns == docs.columns


def test_a_row_loaded_twice_stays_once(spark):
    docs = frame(spark, [prose(k, 80) for k in range(6)])
    kept = pipeline.one_of_each_group(spark, docs.union(docs.where("doc_id < 3")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(6))


def test_columns_may_have_any_names(spark):
    docs = frame(spark, [prose(k, 80) for k in range(6)] + [prose(1, 80)])
    for name in ("_id", "gone", "taken", "row", "h", "line"):
        docs = docs.withColumn(name, F.lit("own"))
    lines = pipeline.new_lines(spark, docs, "")
    assert lines.columns == docs.columns and sorted(by_id(lines)) == list(range(6))
    mixed = pipeline.mixed(spark, docs, "")
    assert mixed.columns == [*docs.columns, "epoch"]
    assert {r["_id"] for r in mixed.collect()} == {r["row"] for r in mixed.collect()} == {"own"}


def test_whole_run(spark, tmp_path):
    rng = random.Random(2)
    texts, langs = texts_in(rng, 60)
    item = " ".join(f"item{k} tho" for k in range(20))
    copy = "\n".join([texts[0] + " tho", texts[1]])
    leak = text_in("aa", rng, 60) + " " + item
    docs = frame(spark, [*texts, copy, leak, "%%", None], [*langs, "aa", "aa", None, None], ["x"] * 64)
    benchmark = spark.createDataFrame([(1, item), (None, "a b c"), (2, None)], "item_id long, text string")
    docs.union(docs.where("doc_id = 5")).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    out = pipeline.run(spark, str(tmp_path))
    found = {r["doc_id"] for r in out.collect()}
    assert found <= set(range(60)) and out.where("epoch = 1").count() == len(found) == 60
    words = out.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == round(1.5 * 60 * 60)


def test_empty_tables(spark, tmp_path):
    empty(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
