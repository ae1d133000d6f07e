"""Language id, language model and quality classifier on small made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import language_id, language_model, quality

WORDS = {"en": "the and with that have this from they", "de": "der und mit dass haben dies von sie",
         "fr": "le et avec que avoir ceci depuis ils"}


def prose(lang, count, pick):
    return " ".join(pick.choice(WORDS[lang].split()) for _ in range(count))


def test_language_of_held_out_texts(spark):
    pick = random.Random(4)
    rows = [(i, prose(lang, 40, pick), lang) for i, lang in enumerate(list(WORDS) * 20)]
    names, table = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, prose("de", 30, pick)), (1, prose("fr", 90, pick) + " " + prose("en", 45, pick)), (2, None), (3, "12 !"),
             (4, "")]
    found = {r.doc_id: r for r in language_id.identify_languages(
        spark.createDataFrame(asked, "doc_id long, text string"), names, table).collect()}
    assert names == ["de", "en", "fr"]
    assert (found[0].lang_pred, found[0].score, list(found[0].languages)) == ("de", 1.0, ["de"])
    assert set(found[1].languages) == {"fr", "en"} and found[1].lang_pred == "fr"
    assert 0.5 < found[1].score < 0.8
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (2, 3, 4))


def test_no_language_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    names, table = language_id.learn_languages(docs)
    assert names == []
    assert language_id.identify_languages(docs, names, table).first().lang_pred == "und"


def test_language_model_counts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(language_model, "RANGE_GRAMS", 200)
    pick = random.Random(5)
    sentences = [prose("en", 8, pick) for _ in range(6)]
    rows = [(i, None if i == 9 else " ".join(pick.choices(sentences, k=5)) + f" New{i}", i % 5 > 0) for i in range(60)]
    found = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, trained boolean")).collect()}
    tokens = {i: (text or "").lower().split() + [None] for i, text, _ in rows}
    seen = Counter(t for i, _, trained in rows if trained for t in tokens[i])
    size = seen.total() + len(seen) + 1
    for i, row in found.items():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens[i]), sum(seen[t] > 0 for t in tokens[i]), seen.total())
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / size) for t in tokens[i]))
    assert all(found[i].score > found[i].base_score for i, _, trained in rows if not trained)


def test_quality_on_held_out_documents(spark):
    pick = random.Random(6)
    rows = [(i, prose("en", 60, pick) if i % 3 else prose("en", 60, pick).upper().replace(" ", "!! "), f"s{i % 4}", "en", 300)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.co_train(docs, labels, rounds=2)
    odd = spark.createDataFrame([(1000, None, None, None, None)], docs.schema)
    scored = {r.doc_id: r for r in quality.score_quality(docs.union(odd), model).collect()}
    assert all(scored[i].kept == bool(i % 3) for i in range(200, 400))
    assert 0 <= scored[1000].quality_score <= 1


def test_all_unlabelled_documents_are_judged(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(i, prose("en", 60, pick) if i % 2 else prose("en", 60, pick).upper().replace(" ", "!! "), f"s{i % 2}", "en", 300)
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    judged = []
    monkeypatch.setattr(quality, "stored", lambda df, name: judged.append(df.cache()) or judged[-1])
    quality.co_train(docs, labels, rounds=2, confident=0.6, max_unlabelled=40)
    assert [sorted(r.doc_id for r in table.collect()) for table in judged] == [list(range(200, 600))]
    assert all(r.content_label == r.page_label == r.doc_id % 2 for r in judged[0].collect())


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "text", "a", "en", 4)], "doc_id long, text string, source string, lang string, n_chars long")
    model = quality.co_train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).first().kept


def test_repeated_ids_give_one_training_row_each(spark):
    """Made-up documents: 400 rows share two ids, and labels contradict each other."""
    rows = [(i % 2, f"text {i}", "s", "en", 7) for i in range(400)] + [(9, "own", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    chosen = spark.createDataFrame([(i % 2, float(i % 3 == 0)) for i in range(400)] + [(9, 1.0)], "doc_id long, label double")
    found = sorted((r.doc_id, r.label) for r in quality._training_rows(docs, chosen).collect())
    assert found == [(0, 1.0), (1, 1.0), (9, 1.0)]


def test_a_very_long_text_needs_little_memory(spark):
    import tracemalloc
    pick = random.Random(9)
    rows = [(prose(lang, 40, pick), lang) for lang in list(WORDS) * 20]
    names, table = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    short = prose("de", 2000, pick) + " "
    text = short * (8_000_000 // len(short))
    tracemalloc.start()
    grams, counts = language_id.gram_counts(text)
    found = language_id.infer_mixture(grams, counts, table)
    assert tracemalloc.get_traced_memory()[1] < 400_000_000
    tracemalloc.stop()
    assert names[max(found, key=found.get)] == "de"
    once, few = language_id.gram_counts(short)
    assert set(once) == set(grams) and (counts >= few * (8_000_000 // len(short)) - 2).all()


def test_models_of_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    row = spark.createDataFrame([(1, "der und mit", "de")] * 2, none.schema)
    names, table = language_id.learn_languages(row)
    assert language_id.identify_languages(none, names, table).isEmpty()
    assert [(r.doc_id, r.lang_pred) for r in language_id.identify_languages(row, names, table).collect()] == [(1, "de")] * 2
