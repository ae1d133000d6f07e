"""The draw of target-like documents against a plain computation of its formula."""

import hashlib
import math
import random
import re
import zlib

import pytest

from shoplake.llm import resampling
from shoplake.llm.resampling import resample

SCHEMA = "doc_id long, text string, weight string, n string"


def features(text, max_words):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", plain)
    pairs = [" ".join(pair) for pair in zip(words, words[1:])] if max_words > 1 else []
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + pairs]


def plain_draw(docs, target, max_words, percent):
    corpus = [b for _, text in docs for b in features(text, max_words)[1]]
    wanted = [b for text in target for b in features(text, max_words)[1]]
    rows = []
    for doc_id, text in docs:
        words, own = features(text, max_words)
        weight = sum(math.floor(1000 * math.log((wanted.count(b) + 1) * (len(corpus) + 10_000)
                                                / ((corpus.count(b) + 1) * (len(wanted) + 10_000)))) for b in own)
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append([doc_id, len(own), weight, weight + noise, None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("max_words", [1, 2])
def test_draw_follows_the_formula(spark, monkeypatch, max_words):
    monkeypatch.setattr(resampling, "HEAD_SHARE", 0.02)
    pick = random.Random(4)
    vocabulary = ["the", "The", "mix2", "naïve", "Éa", "日本語", "x" * 80, *(f"w{i}" for i in range(60))]
    made = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 60))) for _ in range(80)]
    docs = [*enumerate(made), (80, None), (81, ""), (82, "!? ,"), (83, made[0]), (84, "w1-w2_w3 " * 3000), (85, "w1 " * 20)]
    target = ["w1 w2 w3 the", None, "w1, the naïve"]
    found = resample(spark.createDataFrame([(i, text, "other", "x") for i, text in docs], SCHEMA),
                     spark.createDataFrame([(text,) for text in target], "text string"), percent=30, max_words=max_words)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == plain_draw(docs, target, max_words, 30)


def test_rows_without_id_and_empty_tables(spark):
    text = "w " * 20
    docs = spark.createDataFrame([(None, text, "", ""), (1, text, "", ""), (1, text, "", "")], SCHEMA)
    none = spark.createDataFrame([], SCHEMA)
    found = resample(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3] and len({r.score for r in found if r.doc_id == 1}) == 1
    assert resample(none, docs).isEmpty()
