"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, source string, lang string, n_chars long"


def test_documents_without_own_id_go_on(spark, tmp_path):
    pick = random.Random(7)
    a, b, c, d, e = (" ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(80)) for _ in range(5))
    rows = [(1, a), (1, b), (None, c), (None, d), (2, a), (None, a), (None, d), (3, e), (3, e)]
    docs = spark.createDataFrame([(i, text, "s", "en", len(text)) for i, text in rows], DOCS)
    spark.createDataFrame([(1, b)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def found(table):
        return sorted((r.doc_id or 0, r.text) for r in table.collect())

    unlike = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert found(unlike) == sorted([(1, a), (1, b), (0, c), (0, d), (3, e)])
    clean = corpus_pipeline.drop_benchmark_items(spark, unlike, str(tmp_path))
    assert found(clean) == sorted([(1, a), (0, c), (0, d), (3, e)])
    mixed = found(corpus_pipeline.mix_sources(spark, clean, str(tmp_path)))
    assert set(found(clean)) <= set(mixed)
    # Of the second pass come pieces of some documents, each once at most.
    for doc_id, text in found(clean):
        assert sum(i == doc_id and part.strip() in text for i, part in mixed) in (1, 2)
    assert all(any(i == doc_id and part.strip() in text for doc_id, text in found(clean)) for i, part in mixed)
    assert abs(sum(len(part.split()) for _, part in mixed) - 1.5 * 4 * 80) < 256
