"""Mixing, decontamination, token files and web archives on small made-up rows."""

import base64
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import decontamination, mixing, token_files, warc
from shoplake.llm.storage import stored

DOCS = "doc_id long, text string, source string, n_chars long"


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", None][i % 4], 0) for i in range(400)] + [(999, None, "empty", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    placed = stored(mixing.place(docs), "placed")
    spans = stored(mixing.mix(placed, block_words=32), "spans")
    taken = mixing.words_taken(placed, spans).collect()
    assert len(taken) == len(rows) and all(r.taken <= 2 * r["size"] for r in taken)
    sizes = {s: sum(r["size"] for r in taken if r.source == s) for s in ("a", "b", "c", "empty", None)}
    weights = dict(zip(["a", "b", "c", "empty", None], [3, 1, 2, 3, 1]))
    left, full = 1.5 * sum(sizes.values()), {}
    while over := {s for s in sizes if s not in full and left * weights[s] / sum(
            w for t, w in weights.items() if t not in full) > 2 * sizes[s]}:
        full |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(full.values())
    for source in sizes:
        own = [r for r in taken if r.source == source]
        target = full.get(source, left * weights[source] / sum(w for t, w in weights.items() if t not in full))
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 32
    words = {r.doc_id: r.n for r in mixing.mixed_documents(docs, spans).groupBy("doc_id").agg(
        F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in taken if r.taken}


def test_permutation_hits_every_index_once(spark):
    for count in (1, 2, 97):
        image = spark.range(count).select(mixing._permuted(F.col("id"), F.lit(count).cast("long"), F.lit(7))).collect()
        assert sorted(r[0] for r in image) == list(range(count))


def test_benchmark_items_are_found(spark):
    words = [f"w{i}" for i in range(300)]
    item, changed = words[100:160], words[100:160]
    changed[59] = "other"
    docs = spark.createDataFrame([
        (1, " ".join(words)), (2, " ".join(["x", *changed, "y"]).upper()), (3, " ".join(words[100:130])),
        (4, None), (5, "w1 w2"), (6, " ".join(reversed(words)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item) + "."), (8, None), (9, "w1 w2")], "item_id long, text string")
    for at_once in (100, 1):
        found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, benchmark, items_at_once=at_once).collect()}
        assert set(found) == {(1, 7), (2, 7), (5, 9)}
    assert (found[1, 7].first_word, found[1, 7].n_words, found[1, 7].similarity) == (100, 60, 1.0)
    assert 0.8 <= found[2, 7].similarity < 1
    assert decontamination.find_items(docs, benchmark.limit(0)).isEmpty()


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "It's  2 o'clock,\n\n don't  x_y ²½ ", "naïve 日本語 😀 !!", "a <|endoftext|> b", *(f"word {i}" * i for i in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), file, 2)
    index = {r.doc_id: r for r in token_files.read_token_index(spark.read.parquet(str(tmp_path / "tokens"))).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(index[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_encoder_agrees_with_the_tokenizer_and_forgets():
    """Texts made up at random from marks, scripts and white space of many kinds."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = token_files.Encoder(file.read())
    encode.remembered_chars, pick = 2000, random.Random(5)
    parts = ["a", "Zé", "ªµ", "中", "1", "²", ".", ",", "'s", "'", ")", "_", "e\u0301", " ", " ", "  ", "\n", "\r\n", *"\t\x00\x1f\x85\xa0\u180e\u200b\u3000"]
    for _ in range(200):
        texts = ["".join(pick.choices(parts, k=12)) for _ in range(20)]
        for text, ids in zip(texts, encode(texts), strict=True):
            assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert sum(map(len, encode.known)) <= 2000 + 20 * 36


def test_encoder_parts_words_from_marks_of_any_kind():
    """A word is encoded once whatever follows it, and no character is mistaken for a letter or for white space."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = token_files.Encoder(file.read())
    encode(["a word*** a word-- a word\u00e9### a word\t"])
    assert set(encode.known) == {"a", " a", " word", " word\u00e9", "***", "--", "###", "\t"}
    characters = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    for frame in ("a%sb", "x.%s\n\nb", " %s, x"):
        texts = [frame % c for c in characters]
        whole = encode.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in encode(texts)] == [found.ids for found in whole]


@pytest.mark.parametrize("bits", [9, 13, 16, 17, 24])
def test_packed_ids_can_be_read_anywhere(bits):
    ids = np.arange(1000) * 37 % (1 << 9)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack(packed, bits, 77, 500) == ids[77:577]).all()


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = {1: "<p>é\r\n\r\nWARC/1.1\r\n</p>", 2: "same", 3: "same", 4: None, 5: "", 6: "same", 7: "é" * (9 << 20)}
    rows = [(i, None if i == 2 else f"http://example.com/{i} x\n", html) for i, html in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    records = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    for page_id, html in pages.items():
        payload = (html or "").encode()
        last = max(i for i, other in pages.items() if (other or "") == (html or ""))
        assert tuple(records[page_id])[:5] == (
            page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response" if page_id == last else "revisit", None if page_id == last else last)


def test_each_record_is_its_own_gzip_member(spark, tmp_path):
    """Small files of made-up pages; every member can be opened alone and holds one record."""
    rows = [(i % 9, f"http://example.com/{i}", f"page {i} " * i) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), file_bytes=2000)
    files, urls = list((tmp_path / "warc").glob("*.warc.gz")), []
    for file in files:
        rest = file.read_bytes()
        assert len(rest) < 4000
        while rest:
            member = zlib.decompressobj(wbits=31)
            (headers, _), = warc.parse_records(io.BytesIO(member.decompress(rest)))
            urls.append(headers["warc-target-uri"])
            rest = member.unused_data
    assert len(files) > 1 and sorted(urls) == sorted(url for _, url, _ in rows)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    with token_files.small_batches(spark, 100):
        found = spark.range(0, 250, 1, 1).mapInArrow(sizes, "n long").collect()
    assert [r.n for r in found] == [100, 100, 50]
    assert spark.conf.get(name) == before
