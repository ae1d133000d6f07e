"""Spelling variants: words one letter apart, each led back to the form it most likely stands for."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

LETTERS = re.compile("[a-zA-ZÀ-ÿ]+")
GRAM = 2
# One edit touches at most one of two disjoint grams, and at most GRAM grams in all.
PIVOTS = 2
PREFIX = GRAM + 1
COUNTED_AT_ONCE = 500_000


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z are
    lower-cased. Null text has no words. Returns ``word`` and ``n``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                plain = (text.as_py() or b"").lower().decode(errors="replace")
                counts.update(map(itemgetter(0), LETTERS.finditer(plain)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select(F.col("text").cast("binary")).mapInArrow(counted, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def gram_order(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Each pair of letters with its place, rarest first, and its frequency among the words.

    The letters of a word allow 8,100 pairs at most.
    """
    grams = words.select(F.explode(F.expr(
        f"transform(sequence(1, length(word) - {GRAM - 1}), at -> substring(word, at, {GRAM}))")).alias("gram"))
    counts = sorted((row["count"], row.gram) for row in grams.groupBy("gram").count().collect())
    return {gram: (place, n) for place, (n, gram) in enumerate(counts)}


def choose_pivots(grams: list[tuple[int, int]], wanted: int = PIVOTS) -> list[int]:
    """Starts of ``wanted`` grams that do not overlap, with the smallest total frequency.

    ``grams`` are (start, frequency) in order of their starts. ``best[i][j]`` is the
    cheapest choice of ``j`` among the first ``i`` grams; it either leaves out the
    last gram or adds it to the best choice among those that end before it.
    """
    none = (float("inf"), [])
    best = [[(0, [])] + [none] * wanted]
    for i, (start, n) in enumerate(grams):
        free = next(j for j in range(i, -1, -1) if j == 0 or grams[j - 1][0] + GRAM <= start)
        best.append([best[0][0], *(min(best[i][j], (best[free][j - 1][0] + n, [*best[free][j - 1][1], start]))
                                   for j in range(1, wanted + 1))])
    return best[-1][wanted][1]


def index_entries(word: str, order: dict[str, tuple[int, int]]) -> Iterator[tuple[str, bool, int]]:
    """Keys under which a word is found, whether they come from a pivot, and its prefix's last place.

    The prefix holds the rarest grams of the word. A gram that an edit leaves
    alone keeps its distance from the start of the word, or from its end, and
    all letters on that side; a key is the gram with one of these sides.
    """
    places = [order[word[at:at + GRAM]] for at in range(len(word) - GRAM + 1)]
    last = sorted(places)[PREFIX - 1][0]
    prefix = [(at, n) for at, (place, n) in enumerate(places) if place <= last]
    pivots = choose_pivots(prefix)
    for at, _ in prefix:
        for key in ("<" + word[:at + GRAM], ">" + word[at:]):
            yield key, at in pivots, last


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    Of two such words, take the one whose prefix ends with the rarer gram. The
    edit leaves one of its pivots alone, and that gram lies in the prefix of the
    other word. So pivots are looked up among prefixes, and what they find is
    verified. ``words`` has ``word``, of four letters or more, and ``n``.

    Returns each pair in both directions: ``word``, ``near``, ``near_n``.
    """
    order = gram_order(words)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*entry, word, n) for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for entry in index_entries(word, order)]
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "pivot", "last", "word", "n"), row)) for row in rows], pa.schema([
                ("key", pa.string()), ("pivot", pa.bool_()), ("last", pa.int32()), ("word", pa.string()), ("n", pa.int64())]))

    index = stored(words.select("word", "n").mapInArrow(
        indexed, "key string, pivot boolean, last int, word string, n long"), "spelling-index")
    a, b = index.filter("pivot").alias("a"), index.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last"))
                   & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
                   & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.explode(F.array(*(
        F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
        for x, y in ("ab", "ba")))).alias("pair")
    return pairs.select(both).select("pair.word", "pair.near", "pair.near_n").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by going from ``form`` to ``form``.

    Every pass doubles the distance covered, and a form is several times as
    frequent as its variant, so a few passes are enough. Returns ``variant`` and
    ``root``.
    """
    steps = stored(forms.select(F.col("word").alias("variant"), F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("variant").alias("via"), F.col("root").alias("further"))
        moved = stored(steps.join(onward, F.col("root") == F.col("via"), "left").select(
            "variant", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots")
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return steps


def group_spellings(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Lead the rare spellings of all texts back to the frequent ones.

    Words of ``min_letters`` letters or more that occur ``min_count`` times are
    compared. Two are near if one inserted, deleted or replaced letter makes one
    of the other. A word's form is its most frequent near word, if that is at
    least ``times`` as frequent; ties go to the first in code-point order.

    Returns one row per word: ``word``, ``form``, ``root`` (the last word on the
    way from form to form, the word itself if it has none), ``n``, ``n_near``
    (number of near words) and ``form_n`` (how often the form occurs). Null and
    empty texts have no words; repeated rows count again. Other columns are
    ignored; an empty table gives an empty result.
    """
    if min_letters < PREFIX + GRAM - 1:
        raise ValueError(f"words need at least {PREFIX + GRAM - 1} letters")
    words = stored(count_words(docs).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = near_words(words).groupBy(F.col("word").alias("of_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    forms = stored(words.join(near, F.col("word") == F.col("of_word"), "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")
    roots = follow_forms(forms.filter("form is not null"))
    return forms.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
