"""Token ids of a corpus in fixed-width bit-packed files.

A token file is a Parquet folder with one row per block. A block holds whole
documents: their ids (``doc_ids``), the position at which each one ends
(``ends``), the width of an id in bits (``bits``) and the ids themselves,
``bits`` bits each, most significant first (``packed``). ``shard`` and
``block`` give the order of the blocks; documents are in ascending order of
their ids from the first block to the last.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 20
CHARS_AT_ONCE = 1 << 20
BLOCK_FIELDS = "shard long, block long, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary"
DOC_FIELDS = "doc_id long, shard long, block long, first long, n_tokens long, ids_crc32 long"
# What a byte of UTF-8 text tells: white space; the start of a character that surely is none; a letter, or the start of
# one (Latin, Cyrillic) in two bytes; ASCII but no letter; what ends before a letter, unlike a space or an apostrophe.
WHITE, SOLID, LETTER, PAIRED, MARK, APART = (1 << bit for bit in range(6))
PAIRS = [0xC3, 0xC4, 0xC5, 0xD0, 0xD1]
LETTERS = [*range(65, 91), *range(97, 123)]
KINDS = bytes(
    WHITE * (b in b"\t\n\v\f\r ") | SOLID * (32 < b < 127 or 0xC2 < b < 0xE1 or 0xE3 < b < 0xF5)
    | LETTER * (b in LETTERS or b in PAIRS) | PAIRED * (b in PAIRS) | MARK * (b < 128 and b not in LETTERS)
    | APART * (b in b"\t\n\v\f\r" or 32 < b < 127 and b not in LETTERS and b != ord("'")) for b in range(256))

# A word of letters only, maybe with the space before it.
WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af\u038e-\u03a1\u03a3-\u03f5\u0400-\u0481\u05d0-\u05ea\u0620-\u064a"
                  "\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]+")
# Byte-level vocabularies write bytes that can't be seen as the characters from U+0100 on; line feeds part the words here.
BYTE_SIGNS = np.arange(256, dtype="<u2")
UNSEEN = [b for b in range(256) if not (32 < b < 127 or 160 < b != 173)]
BYTE_SIGNS[UNSEEN] = range(256, 256 + len(UNSEEN))
BYTE_SIGNS[ord("\n")] = ord("\n")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a row of ``bits``-wide fields, the last byte filled with zeros."""
    wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return wide[:, 4 - bits // 8:].tobytes()
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits:]).tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, reading only the bytes they lie in."""
    low, high = start * bits, (start + count) * bits
    data = np.frombuffer(packed, np.uint8, -(-high // 8) - low // 8, low // 8)
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, 4 - bits // 8:] = data.reshape(count, bits // 8)
    else:
        fields = np.unpackbits(data)[low % 8:low % 8 + count * bits].reshape(count, bits)
        wide = np.packbits(np.pad(fields, ((0, 0), (32 - bits, 0))), axis=1)
    return wide.view(">u4").ravel().astype(np.uint32)


def piece_starts(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Where UTF-8 texts, laid end to end from ``starts``, can be cut without changing their byte-level BPE ids.

    These are places at which such tokenizers always part a text before they
    merge: around words, and before the last white space in front of anything
    else. Where the bytes at hand don't settle it, the text stays uncut.
    """
    kind = np.frombuffer(text.translate(KINDS), np.uint8).copy()
    kind[1:] |= (kind[:-1] & PAIRED) // (PAIRED // LETTER)
    if b"\xc3\x97" in text or b"\xc3\xb7" in text:  # the signs for times and divided by
        data = np.frombuffer(text, np.uint8)
        signs = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
        kind[signs] = SOLID
        kind[signs + 1] = 0
    here, following = kind[:-1], kind[1:]
    cut = np.ones(len(kind), bool)
    cut[1:] = ((here & LETTER != 0) & (following & MARK != 0)) | ((here & APART != 0) & (following & LETTER != 0))
    before_solid = (here & WHITE != 0) & (following & SOLID != 0)
    before_solid[starts[(starts > 0) & (starts < len(kind))] - 1] = False
    cut[:-1] |= before_solid
    cut[starts[starts < len(kind)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts, remembering the ids of pieces where the tokenizer allows it.

    Byte-level BPE never merges across pieces, so a text's ids are those of its
    pieces in turn. Texts with a special token, and other kinds of tokenizer,
    go to the tokenizer whole.
    """

    remembered = 640_000  # with the pieces of one more group this stays below the size at which a dict doubles
    remembered_chars = 1 << 23  # scripts without spaces make long pieces

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec["model"]["type"] == "BPE" and not spec.get("normalizer")
                         and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces. A word is never parted before it is merged, so the tokenizer's model can have it at once."""
        self.known_chars += sum(map(len, pieces))
        merge, words = self.tokenizer.model.tokenize, list(filter(WORD.fullmatch, pieces))
        spelled = BYTE_SIGNS[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n")
        for word, signs in zip(words, spelled):
            self.known[word] = array("I", [token.id for token in merge(signs)]).tobytes()
        others = list(set(pieces).difference(words))
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()

    def _by_piece(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, put together from those of its pieces; each different piece is looked up once."""
        encoded = [t.encode() for t in texts]
        data = b"".join(encoded)
        if not data:
            return [np.zeros(0, np.uint32) for _ in texts]
        text_starts = np.cumsum([0, *map(len, encoded[:-1])])
        starts = piece_starts(data, text_starts)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remembered or self.known_chars > self.remembered_chars:
            self.known.clear()
            self.known_chars = 0
        found = list(map(self.known.get, different))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([different[i] for i in new])
        for i in new:
            found[i] = self.known[different[i]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        order = pieces.indices.to_numpy()
        counts = sizes[order]
        ends = np.cumsum(counts)
        # From the place of an id in the texts to its place among those of the different pieces.
        shift = (np.cumsum(sizes) - sizes)[order] - (ends - counts)
        ids = np.frombuffer(b"".join(found), np.uint32)[np.arange(ends[-1]) + np.repeat(shift, counts)]
        return np.split(ids, np.append(0, ends)[np.searchsorted(starts, text_starts[1:])])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        apart = [self.by_piece and not any(s in t for s in self.special) for t in texts]
        found = iter(self._by_piece([t for t, by_piece in zip(texts, apart) if by_piece]))
        return [next(found) if by_piece else np.frombuffer(self._whole(t), np.uint32) for t, by_piece in zip(texts, apart)]


@cache
def encoder(definition: str) -> Encoder:
    """The encoder of a Python worker, kept from one task to the next."""
    return Encoder(definition)


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of (id, text) rows in groups of about ``CHARS_AT_ONCE`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHARS_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Let Spark hand texts to Python ``rows`` at a time, so that neither side holds a partition's texts at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every document and write the ids in ascending order of ``doc_id``.

    ``end_id`` is appended to each document; null text counts as empty. The
    order of rows that share a ``doc_id`` is that of their texts. Other
    columns are ignored; an empty input gives an empty folder of blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    highest = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) - 1
    bits = max(1, highest.bit_length())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.uint32)
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            row = {"shard": shard, "block": block, "n_ids": size, "bits": bits, "doc_ids": doc_ids,
                   "ends": ends.tolist(), "packed": pack(np.concatenate(parts), bits)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())]))

        for ids, texts in text_groups(batches):
            doc_ids += ids
            parts += [np.concatenate([found, end]) for found in encoder(definition)(texts)]
            size = sum(map(len, parts))
            if size >= BLOCK_IDS:
                yield flush()
                block, doc_ids, parts, size = block + 1, [], [], 0
        if parts:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(encoded, BLOCK_FIELDS).write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
            ends = np.array(row["ends"], np.int64)
            first = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            n = len(ends)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["shard"], np.int64)),
                pa.array(np.full(n, row["block"], np.int64)), pa.array(first), pa.array(ends - first),
                pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(first, ends)], pa.int64()),
            ], names=["doc_id", "shard", "block", "first", "n_tokens", "ids_crc32"])


def read_token_index(blocks: DataFrame) -> DataFrame:
    """One row per document of a token file, read from the packed ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the checksum of these ids as
    little-endian unsigned 32-bit integers.
    """
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(F.col("shard").alias("in_shard"),
                           F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))
    inner = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", F.col("block").alias("in_block"),
                           F.coalesce(F.sum("n_ids").over(inner), F.lit(0)).alias("inner")).join(
        shards, F.col("shard") == F.col("in_shard")).select(
        "in_shard", "in_block", (F.col("shard_start") + F.col("inner")).alias("block_start"))
    docs = blocks.mapInArrow(_documents, DOC_FIELDS)
    return docs.join(starts, (F.col("shard") == F.col("in_shard")) & (F.col("block") == F.col("in_block"))).select(
        "doc_id", (F.col("block_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
