"""Search for benchmark items in a corpus, by SimHash of item-sized windows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MARKS_TO_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Letters of scripts written without spaces (Chinese, Japanese, Thai, Lao, Burmese, Khmer), each a word of its own,
# and the punctuation marks of the first two.
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")
WIDE_MARKS = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\u30fb]")
BYTES_AT_ONCE = 64 << 20
WORDS_REMEMBERED = 400_000
MATCH_FIELDS = "doc_id long, item_id long, first_word long, n_words long, similarity double"


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, without case and punctuation."""
    text = (text or "").lower()
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))
    return text.encode().translate(MARKS_TO_SPACES).split()


def shingle_hashes(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Hashes of the runs of five words."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(values) - SHINGLE + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ values[i:i + count]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def simhash(shingles: np.ndarray) -> np.uint64:
    """The bits set in over half of the hashes."""
    rows = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(rows.sum(axis=0, dtype=np.int64) * 2 > len(shingles)).view(np.uint64)[0]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: shared shingles over all, repeats counted."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    shared = (left & right).total()
    return shared / (left.total() + right.total() - shared)


class ItemIndex:
    """Fingerprints of the items of one length, found by any block of their bits.

    The 64 bits are cut into one block more than ``radius``. Two fingerprints
    within the radius agree in one block at least, so the lookups of all
    blocks together miss none.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], radius: int):
        self.items, self.radius = items, radius
        self.prints = np.array([simhash(s) for _, s in items], np.uint64)
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(low), np.uint64((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])]
        self.tables = [defaultdict(list) for _ in self.blocks]
        for table, (low, mask) in zip(self.tables, self.blocks):
            for number, value in enumerate(self.prints >> low & mask):
                table[int(value)].append(number)

    def near(self, fingerprint: np.uint64) -> Iterator[tuple[int, np.ndarray]]:
        """The items whose fingerprints lie within the radius."""
        found = {n for table, (low, mask) in zip(self.tables, self.blocks)
                 for n in table.get(int(fingerprint >> low & mask), ())}
        candidates = np.fromiter(found, np.int64, len(found))
        for n in candidates[np.bitwise_count(self.prints[candidates] ^ fingerprint) <= self.radius]:
            yield self.items[n]


class ItemMatcher:
    """Finds the items of a benchmark in texts."""

    def __init__(self, items: list[tuple[int, str | None]], least: float, radius: int):
        self.hashes, self.least = WordHashes(), least
        by_length = defaultdict(list)
        self.short = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            shingles = shingle_hashes(words, self.hashes)
            if len(shingles):
                by_length[len(shingles)].append((item_id, shingles))
            elif words:
                self.short[tuple(words)].append(item_id)
        self.indexes = {length: ItemIndex(group, radius) for length, group in by_length.items()}
        known = [s for group in by_length.values() for _, s in group]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(1, np.uint64)
        # Which shingles occur in items of which length, by column.
        self.occurs = np.zeros((len(self.known), len(by_length)), bool)
        for column, group in enumerate(by_length.values()):
            for _, shingles in group:
                self.occurs[np.searchsorted(self.known, shingles), column] = True
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True

    def __call__(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """Per item found: similarity, first word and number of words of its best window."""
        words = words_of(text)
        if len(words) < SHINGLE:
            return {item_id: (1.0, 0, len(words)) for item_id in self.short.get(tuple(words), ())}
        shingles, best = shingle_hashes(words, self.hashes), {}
        places = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        rows = np.searchsorted(self.known[:-1], shingles[places])
        places, rows = (x[self.known[rows] == shingles[places]] for x in (places, rows))
        if not len(places):
            return best
        occurs = self.occurs[rows]
        for column, (length, index) in enumerate(self.indexes.items()):
            size = min(length, len(shingles))
            # A window as similar as asked shares this many shingles with its item; others cannot match.
            needed = math.ceil(self.least / (1 + self.least) * (length + size) - 1e-9)
            own = places[occurs[:, column]]
            if len(own) < needed:
                continue
            hits = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(shingles)))])
            for start in np.flatnonzero(hits[size:] - hits[:-size] >= needed):
                window = shingles[start:start + size]
                for item_id, item in index.near(simhash(window)):
                    found = similarity(window, item)
                    if found >= self.least and found > best.get(item_id, (0,))[0]:
                        best[item_id] = (found, int(start), size + SHINGLE - 1)
        return best


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, radius: int = 21,
               items_at_once: int = 20_000) -> DataFrame:
    """Benchmark items that occur in documents, whole or nearly so.

    Every window of a document that is as long as an item gets a SimHash over
    its runs of five words; the items within ``radius`` bits are looked up by
    blocks of bits, and the weighted similarity of the two sets of runs, at
    least ``least``, decides. Texts at that similarity differ in about 10 bits
    on average, so the default radius covers four standard deviations more.
    Windows with too few runs in common with any item are skipped beforehand,
    which loses no match. A benchmark of more than ``items_at_once`` items
    or ``BYTES_AT_ONCE`` bytes is searched in several passes over the documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns the best window of each item in each document:
    ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``.
    Case and punctuation do not count; in scripts without spaces each letter is
    a word. An item under five words is found where it is the whole text, since
    clean texts hold such phrases too. Null and empty texts match nothing;
    either table may be empty. If several items share an id, the best match of
    any is returned; rows that share a ``doc_id`` are searched one by one.
    """
    n, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    slices = max(1, math.ceil(n / items_at_once), math.ceil(size / BYTES_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    found = None
    for number in range(slices):
        rows = benchmark.filter(part == number).select(F.col("item_id").cast("long"), "text").distinct().collect()
        items = [(row.item_id, row.text) for row in rows]

        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(items, least, radius)
            for batch in batches:
                matches = [(doc_id, item_id, first, count, score)
                           for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                           for item_id, (score, first, count) in matcher(text.as_py()).items()]
                columns = list(zip(*matches)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        matches = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCH_FIELDS)
        found = matches if found is None else found.union(matches)
    return found
