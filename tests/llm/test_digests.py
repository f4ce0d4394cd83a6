"""The document jobs on whole tables: their columns, one row per document, and digests rebuilt from plain code."""

import hashlib
import re

from custodian.llm import language, mixing, passages, quality, secrets, simhash, toxicity
from tests.llm.rows import WORDS, by_id

JOBS = {
    secrets.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans",
    simhash.simhash_groups: "doc_id fingerprint component_id",
    passages.passage_dedup: "doc_id n_words n_removed kept_sha256",
    quality.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    language.document_languages: "doc_id held_out lang_pred score",
    toxicity.toxicity_scores: "doc_id held_out score predicted",
    mixing.mixed_sources: "doc_id size source_size target taken",
}


def test_jobs_over_whole_tables(spark, tiny_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    found = {}
    for job, columns in JOBS.items():
        out = job(spark, tiny_dir)
        assert out.columns[: len(columns.split())] == columns.split(), job.__name__
        found[job] = by_id(out)
        assert set(found[job]) == set(texts), job.__name__
    for doc_id, text in texts.items():
        words = WORDS.findall(text)
        secret = found[secrets.secret_scan][doc_id]
        base = [s for s in secret["spans"].split(",") if s and not s.startswith("literal")]
        assert secret["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert secret["n_assign"] + secret["n_access"] + secret["n_hex"] == len(base)
        kept = found[passages.passage_dedup][doc_id]
        assert kept["n_words"] == len(words) == found[quality.quality_rules][doc_id]["n_words"]
        if not kept["n_removed"]:
            assert kept["kept_sha256"] == hashlib.sha256(" ".join(words).encode()).hexdigest()
        group = found[simhash.simhash_groups][doc_id]
        assert re.fullmatch("[0-9a-f]{16}", group["fingerprint"]) and group["component_id"] <= doc_id
        toxic = found[toxicity.toxicity_scores][doc_id]
        assert toxic["predicted"] == int(toxic["score"] >= 0.7)
        assert found[mixing.mixed_sources][doc_id]["taken"] <= 2 * len(words)
