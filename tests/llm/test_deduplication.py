"""Exact, line and near-duplicate removal against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np

from shoplake.llm import exact_dedup, jobs
from shoplake.llm.exact_dedup import exact_duplicates
from shoplake.llm.line_dedup import LineRuns, drop_common_lines
from shoplake.llm.simhash import BITS, close_fingerprints, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, keep_id string, label string"


def rows_of(texts):
    return [(i, text, "other", "x") for i, text in enumerate(texts)]


def test_exact_duplicates_compare_whole_texts(spark):
    pick = random.Random(1)
    texts = [None, "", " ", "a" * 64, "a" * 65, "a" * 64 + " ", "b " * 300, "b\t\n" * 300, "é" * 100,
             *("a" * n for n in (63, 127, 512, 513, 5000))]
    rows = rows_of(pick.choice(texts) for _ in range(150))
    found = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    plain = {row[0]: re.sub(r"[\x20\x09-\x0d]+", " ", row[1] or "") for row in rows}
    for doc_id, text in plain.items():
        group = [i for i, other in plain.items() if other == text]
        assert tuple(found[doc_id]) == (doc_id, min(group), len(group), doc_id == min(group),
                                        hashlib.sha256(text.encode()).hexdigest())


def test_exact_duplicates_with_repeated_ids(spark, monkeypatch):
    """With a single place in the table of shared slices every text is looked up in full."""
    rows = [(1, "a", "", ""), (1, "a", "", ""), (1, "b", "", ""), (None, "b", "", ""), (2, "c" * 100, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = [(1, 1, 2, True), (1, 1, 2, True), (1, 1, 2, True), (None, 1, 2, False), (2, 2, 1, True)]
    for slots in (exact_dedup.SLOTS, 1):
        monkeypatch.setattr(exact_dedup, "SLOTS", slots)
        found = [tuple(r)[:4] for r in exact_duplicates(docs).collect()]
        assert sorted(map(str, found)) == sorted(map(str, want))


def ascii_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def test_common_lines_stay_in_the_last_document_only(spark):
    pick = random.Random(2)
    lines = ["x" * 40 + str(i) for i in range(12)] + ["  " + "X" * 40 + "3 ", "short", "", "é" * 39, "É" * 40, "é" * 40]
    rows = rows_of(None if i % 20 == 7 else "\n".join(pick.choice(lines) for _ in range(pick.randint(1, 6)))
                   for i in range(60))
    docs = spark.createDataFrame(rows, SCHEMA)
    batches = [docs.filter("doc_id < 20"), docs.filter("doc_id >= 20 and doc_id < 50"), docs.filter("doc_id >= 50")]
    found = {r.doc_id: r for r in drop_common_lines(batches, runs=LineRuns(fan_in=2)).collect()}
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(ascii_key(line)) >= 40:
                holders.setdefault(ascii_key(line), set()).add(doc_id)
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines
                if len(holders.get(ascii_key(line), ())) < 5 or max(holders[ascii_key(line)]) == doc_id]
        row = found[doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (
            len(all_lines), len(all_lines) - len(kept), "\n".join(kept))


def test_later_delivery_counts_lines_of_earlier_ones(spark, tmp_path):
    """The second delivery is judged as if both had come at once, from the stored runs alone."""
    pick, file = random.Random(6), str(tmp_path / "runs.json")
    lines = ["x" * 40 + str(i) for i in range(15)] + ["short"]
    docs = spark.createDataFrame(rows_of("\n".join(pick.sample(lines, 3)) for _ in range(40)), SCHEMA)
    first, second = docs.filter("doc_id < 25"), docs.filter("doc_id >= 25")
    runs = LineRuns.reopen(spark, file, fan_in=2)
    drop_common_lines([first.filter("doc_id < 9"), first.filter("doc_id >= 9")], runs=runs)
    runs.save(spark, file)
    found = drop_common_lines([second], runs=LineRuns.reopen(spark, file, fan_in=2))
    both = drop_common_lines([first, second]).filter("doc_id >= 25")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, both.collect()))
    assert any(r.n_dropped for r in found.collect())


def test_documents_without_id_lose_common_lines_too(spark, tmp_path):
    line = "x" * 40
    rows = [(i, line, "other", "x") for i in range(4)] + [(None, f"{line}\nown", "other", "x"), (None, "alone", "other", "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.documents_without_common_lines(spark, str(tmp_path)).collect()
    kept = {text: hashlib.sha256(text.encode()).hexdigest() for text in (line, "", "own", "alone")}
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in found) == sorted([
        (-1, 2, 1, kept["own"]), (-1, 1, 0, kept["alone"]), *((i, 1, 1, kept[""]) for i in range(3)), (3, 1, 0, kept[line])])


def test_trie_join_finds_all_close_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2 ** 63, 30, dtype=np.uint64)
    flips = [np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in draw.integers(0, BITS, (15, 2))]
    values = np.unique(np.concatenate([base, *(base ^ f for f in flips)]))
    signed = values.view(np.int64).tolist()
    close = {tuple(sorted((signed[i], signed[j]))) for i in range(len(values)) for j in range(i)
             if int(values[i] ^ values[j]).bit_count() <= 2}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for subtree_bits in (0, 4):
        pairs = [tuple(r) for r in close_fingerprints(table, 2, subtree_bits).collect()]
        assert len(pairs) == len(close) and set(pairs) == close


def test_near_duplicates_are_connected_groups(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:-1]), None, "", "one two", "ONE  two", "one", "three"]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA), subtree_values=2).collect()}
    prints = [fingerprint(t, 3) for t in texts]
    for i, row in found.items():
        reached = {i}
        while more := {j for j in range(len(texts)) if any((prints[j] ^ prints[k]).bit_count() <= 2 for k in reached)} - reached:
            reached |= more
        assert (row.fingerprint, row.component_id) == (f"{prints[i]:016x}", min(reached))
    assert prints[3] == prints[4] == 0 and prints[5] == prints[6]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).isEmpty()
    assert drop_common_lines([none]).isEmpty()
    assert near_duplicates(none).isEmpty()
