"""Spelling groups against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from shoplake.llm.spelling import choose_pivots, group_spellings

SCHEMA = "doc_id long, text string, word string, n string"


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_groups(texts):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in " ".join(t or "" for t in texts))
    counts = {w: n for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", lower)).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(6)
    roots = ["aaaaaa", "ababab", "letters", "straße", "ÀÿÀÿÀÿ", "benchmark", "abcdefgh"]
    pool = set(roots)
    for _ in range(3):
        for word in sorted(pool):
            at, letter = pick.randrange(len(word)), pick.choice("abzéÉ")
            pool.add(pick.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]]))
    made = [word for word in sorted(pool) for _ in range(pick.choice([2, 5, 7, 30, 200, 1500]))]
    made += ["chained"] * 6 + ["chainedx"] * 40 + ["chainedxy"] * 300
    pick.shuffle(made)
    texts = [None, "", "12 ...", " ".join(made[:9000]), *(", ".join(made[i:i + 50]) for i in range(9000, len(made), 50))]
    docs = spark.createDataFrame([(i % 9, text, "other", "x") for i, text in enumerate(texts)], SCHEMA)
    found = sorted(tuple(r) for r in group_spellings(docs).collect())
    assert found == plain_groups(texts)
    assert sum(r[1] is not None for r in found) > 5 and any(r[2] not in (r[0], r[1]) for r in found)


def test_pivots_are_the_rarest_disjoint_grams():
    assert choose_pivots([(0, 5), (1, 1), (2, 5)]) == [0, 2]
    assert choose_pivots([(0, 9), (1, 1), (4, 2), (5, 1)]) == [1, 5]


def test_empty_table_and_short_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], SCHEMA), min_letters=3)
