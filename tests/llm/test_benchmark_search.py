"""Benchmark items in texts, against a comparison of every window with every item."""

import random
from collections import Counter

from shoplake.llm.decontamination import SHINGLE, find_items, words_of

DOCS = "doc_id long, text string, item_id string, similarity string"


def runs(words):
    return [tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]


def test_matches_equal_those_of_all_windows(spark):
    """Made-up items of 8 to 120 words, copied into texts with up to two words changed."""
    pick = random.Random(11)
    vocabulary = [f"word{i}" for i in range(50)]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.randint(8, 120)))) for i in range(25)]
    texts = []
    for i in range(60):
        copy = items[i % 25][1].split()
        for _ in range(i % 3):
            copy[pick.randrange(len(copy))] = "changed"
        texts.append(" ".join([*pick.choices(vocabulary, k=pick.randint(0, 60)), *copy, *pick.choices(vocabulary, k=9)]))
    docs = [*enumerate(texts), (60, texts[0]), (60, texts[0]), (61, None), (62, ""), (63, items[3][1].upper() + "!"),
            (64, ("filler " * 30_000) + items[5][1])]
    want = set()
    for doc_id, text in docs:
        shingles = runs(words_of(text))
        for item_id, item in items:
            own = Counter(runs(words_of(item)))
            size = min(own.total(), len(shingles))
            windows = (Counter(shingles[i:i + size]) for i in range(len(shingles) - size + 1)) if set(shingles) & set(own) else ()
            best = max(((w & own).total() / (w | own).total() for w in windows if w & own), default=0)
            if best >= 0.8:
                want.add((doc_id, item_id, round(best, 9)))
    found = find_items(spark.createDataFrame([(i, t, "", "") for i, t in docs], DOCS),
                       spark.createDataFrame(items, "item_id long, text string"), items_at_once=10).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in found} == want
    assert sum(best < 1 for *_, best in want) > 10
    assert len(found) == len(want) + sum(doc_id == 60 for doc_id, *_ in want)  # a repeated row is searched again


def test_scripts_without_spaces_and_short_items(spark):
    """Made-up items in Chinese and Thai, and one of two words."""
    items = [(1, "下列哪一个城市是法国的首都？"), (2, "เมืองหลวงของประเทศไทยคือเมืองใด"), (3, "Say yes!"), (4, "")]
    docs = [(1, "前言。下列哪一个城市是法国的首都?后记很长"), (2, "คำนำ เมืองหลวงของประเทศไทยคือเมืองใด"), (3, "say YES"),
            (4, "They say yes to everything here"), (5, "完全不同的一段文字没有问题"), (6, None)]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3)}
