"""The whole pipeline on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martsmith.llm.bpe import word_tokenizer
from tests.llm.texts import words


def _write(spark, folder, docs, labels):
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, copies int"
    spark.createDataFrame([(i, t, "en", s, len(t or ""), "k", "i", 9) for i, t, s in docs], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_clean_documents_pass_all_stages(spark, tmp_path):
    # Made-up texts: `foulword` stands in toxic ones only. Two rows share id 500, one of them toxic.
    clean = [(k, " ".join(words(60, k)), "ab"[k % 2]) for k in range(80)]
    toxic = [(100 + k, " ".join(words(20, 100 + k) + ["foulword", "vileword"] * 8), "a") for k in range(40)]
    copies = [(200, clean[0][1].replace(" ", "  "), "a"), (201, clean[1][1] + " more", "b"), (500, toxic[0][1] + " x", "a"), (500, " ".join(words(60, 999)), "b"), (None, " ".join(words(60, 998)), None), (501, None, "a")]
    _write(spark, tmp_path, clean + toxic + copies, [(i, 1, int(i >= 100)) for i, _, _ in clean + toxic])
    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = corpus_pipeline.stored(out, "stage")
        counts.append({(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()})
    assert counts[0] == {(i, t) for i, t, _ in clean + copies if "foulword" not in (t or "")}
    assert len(counts[1]) == len(counts[0]) - 1 and (201, clean[1][1] + " more") in counts[1]
    assert len(counts[2]) == len(counts[1]) - 1
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    library = Tokenizer.from_file(word_tokenizer())
    want = sorted(library.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.select("text").collect())
    assert sorted(r["ids"] for r in encoded.collect()) == want and want


def test_empty_tables(spark, tmp_path):
    _write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).select(F.count("*")).first()[0] == 0
