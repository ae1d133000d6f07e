"""Word-pair language model by deleted interpolation.

The corpus is read into blocks of about a million tokens. A block asks for the
corpus-wide counts of the words and word pairs it holds: it sends each once,
with the block's own training count, to the task that sums its range of
hashes, and gets the sums back in the same order. So frequent words cost one
entry per block, and no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.text import words_of

BLOCK_TOKENS = 1 << 20
RANGE_GRAMS = 1 << 21
END = b" "  # no word contains a space
PARTS = 3  # word pair, word, any word alike
BLOCK_FIELDS = "block long, doc_ids binary, trained binary, lengths binary, words binary, tokens binary"
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def to_planes(values: np.ndarray) -> bytes:
    """Integers by byte position, so that small ones compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The integers that ``to_planes`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _table(rows: list[dict], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(list(kinds.items())))


def read_blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbered words, many documents to a row.

    ``docs`` has ``doc_id``, ``text`` and ``trained``. Each text ends with the
    end token. ``words`` are the hashes of the block's distinct words and
    ``tokens`` index them.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        vocabulary: dict[bytes, int] = {END: 0}
        docs, size = [], 0

        def flush() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
            ids, trained, tokens = zip(*docs)
            row = {"block": number, "doc_ids": to_planes(np.array(ids, np.int64)),
                   "trained": np.array(trained, np.uint8).tobytes(),
                   "lengths": to_planes(np.array([len(t) for t in tokens], np.uint32)),
                   "words": hashes.tobytes(), "tokens": to_planes(np.concatenate(tokens))}
            return _table([row], {"block": pa.int64()} | {k: pa.binary() for k in list(row)[1:]}).to_batches()[0]

        for batch in batches:
            for doc_id, text, trained in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = words_of(text.as_py())
                words.append(END)
                for word in set(words).difference(vocabulary):
                    vocabulary[word] = len(vocabulary)
                docs.append((doc_id, trained, np.fromiter(map(vocabulary.__getitem__, words), np.uint32, len(words))))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield flush()
                    number, vocabulary, docs, size = number + 1, {END: 0}, [], 0
        if docs:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text", "trained").mapInArrow(numbered, BLOCK_FIELDS)


class Block:
    """The documents of one block and the hashes of their words and word pairs."""

    def __init__(self, row: dict):
        self.doc_ids = from_planes(row["doc_ids"], np.int64)
        self.trained = np.frombuffer(row["trained"], np.uint8).astype(bool)
        self.lengths = from_planes(row["lengths"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        tokens, words = from_planes(row["tokens"], np.uint32), np.frombuffer(row["words"], np.uint64)
        before = np.concatenate([[0], tokens[:-1]])  # every document follows an end token
        # The lowest bit tells words from pairs.
        self.words = words & ~np.uint64(1)
        mixed = (words[before] * PAIR_FACTOR) ^ (words[before] >> np.uint64(31)) ^ words[tokens]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * PAIR_FACTOR | np.uint64(1)
        self.pairs, self.pair_of = np.unique(mixed, return_inverse=True)
        self.tokens, self.before = tokens, before

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all words and pairs, and the order that sorts (words, pairs)."""
        both = np.concatenate([self.words, self.pairs])
        order = np.argsort(both, kind="stable")
        return both[order], order

    def training_counts(self) -> np.ndarray:
        """Counts over the block's training documents, in the order of (words, pairs)."""
        used = np.repeat(self.trained, self.lengths)
        return np.concatenate([np.bincount(self.tokens[used], minlength=len(self.words)),
                               np.bincount(self.pair_of[used], minlength=len(self.pairs))]).astype(np.uint64)


def corpus_counts(blocks: DataFrame, range_bits: int) -> DataFrame:
    """Corpus-wide training counts of the words and pairs of each block.

    Returns ``block``, ``range`` (the leading ``range_bits`` of the hashes) and
    ``totals`` in the order of the block's sorted hashes. ``n_words`` and
    ``n_tokens`` add up to the number of distinct and of all training tokens.
    """
    shift = np.uint64(63 - range_bits)

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                hashes, order = block.grams()
                counts = block.training_counts()[order]
                ranges = (hashes >> np.uint64(1) >> shift).astype(np.int64)
                edges = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
                for low, high in zip(edges, edges[1:]):
                    yield pa.RecordBatch.from_pylist([{
                        "range": int(ranges[low]), "block": row["block"], "hashes": hashes[low:high].tobytes(),
                        "counts": to_planes(counts[low:high])}], pa.schema([
                            ("range", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())]))

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        parts = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
        counts = np.concatenate([from_planes(r["counts"], np.uint64) for r in rows])
        distinct, where = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.zeros(len(distinct), np.uint64)
        np.add.at(totals, where, counts)
        words = totals[(distinct & np.uint64(1) == 0) & (totals > 0)]
        answers = np.split(totals[where], np.cumsum([len(p) for p in parts])[:-1])
        return _table([{
            "block": r["block"], "range": r["range"], "totals": to_planes(np.ascontiguousarray(a)),
            "n_words": len(words) if i == 0 else 0, "n_tokens": int(words.sum()) if i == 0 else 0,
        } for i, (r, a) in enumerate(zip(rows, answers))], {
            "block": pa.int64(), "range": pa.int64(), "totals": pa.binary(), "n_words": pa.int64(), "n_tokens": pa.int64()})

    asked = blocks.mapInArrow(requests, "range long, block long, hashes binary, counts binary")
    return asked.groupBy("range").applyInArrow(
        add, "block long, range long, totals binary, n_words long, n_tokens long")


def _counted(row: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """A block with the corpus counts of each token's pair, context and word."""
    block = Block(row.to_pylist()[0])
    parts = sorted(answers.to_pylist(), key=lambda r: r["range"])
    _, order = block.grams()
    totals = np.empty(len(order), np.int64)
    totals[order] = np.concatenate([from_planes(r["totals"], np.uint64) for r in parts])
    of_word, of_pair = totals[:len(block.words)], totals[len(block.words):]
    return block, of_pair[block.pair_of], of_word[block.before], of_word[block.tokens]


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, n_tokens: int,
               n_words: int) -> np.ndarray:
    """Maximum-likelihood estimates of the parts of the mixture, one row per part."""
    return np.stack([pair / np.maximum(context, 1), word / max(n_tokens, 1), np.full(len(word), 1 / (n_words + 1))])


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by the number of binary digits of their frequency."""
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def mixture_weights(bucket: np.ndarray, estimates: np.ndarray, count: np.ndarray, steps: int = 100) -> np.ndarray:
    """Weights of the parts per context bucket, by expectation-maximisation.

    Every part starts with one token more than it explains, so none vanishes.
    Buckets without tokens get equal weights.
    """
    weights = np.full((65, PARTS), 1 / PARTS)
    for b in np.unique(bucket):
        seen, n = estimates[:, bucket == b], count[bucket == b]
        for _ in range(steps):
            share = weights[b][:, None] * seen
            explained = (share / share.sum(axis=0) * n).sum(axis=1) + 1
            weights[b] = explained / explained.sum()
    return weights


def learn_weights(blocks: DataFrame, counts: DataFrame, n_tokens: int, n_words: int, bins: int = 8) -> np.ndarray:
    """Mixture weights from held-out counts: each training token against all others.

    A token is taken out of the counts before they predict it. The estimates
    are gathered as a histogram with ``bins`` steps per factor of two, whose
    size does not depend on the corpus, and the weights are fitted to it.
    """
    def histogram(row: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(row):
            return _table([], kinds)
        block, *counted = _counted(row, answers)
        used = np.repeat(block.trained, block.lengths)
        pair, context, word = (c[used] - 1 for c in counted)
        by_pair, by_word, _ = _estimates(pair, context, word, n_tokens - 1, n_words)
        with np.errstate(divide="ignore"):
            steps = [np.where(e > 0, np.round(np.log2(e) * bins), 1).astype(np.int64) for e in (by_pair, by_word)]
        span = 128 * bins  # estimates are at least 2 to the power of -64
        cells, n = np.unique((_bucket(context) * span + steps[0] + span // 2) * span + steps[1] + span // 2,
                             return_counts=True)
        return pa.table({"bucket": cells // span // span, "by_pair": cells // span % span - span // 2,
                         "by_word": cells % span - span // 2, "n": n})

    kinds = {k: pa.int64() for k in ("bucket", "by_pair", "by_word", "n")}
    cells = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        histogram, "bucket long, by_pair long, by_word long, n long").groupBy("bucket", "by_pair", "by_word").agg(
        F.sum("n").alias("n")).toArrow()
    bucket, by_pair, by_word, n = (cells.column(c).to_numpy() for c in kinds)
    estimates = np.stack([np.where(by_pair > 0, 0, 2.0 ** (by_pair / bins)), np.where(by_word > 0, 0, 2.0 ** (by_word / bins)),
                          np.full(len(n), 1 / (n_words + 1))])
    return mixture_weights(bucket, estimates, n)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log-probability of every text under a model of the texts marked ``trained``.

    The tokens of a text are its lower-cased words and one end. Each is
    predicted by three maximum-likelihood estimates, from the word before it,
    from its own frequency and from the size of the vocabulary. Their weights
    depend on how often the word before it occurs, and are learned on held-out
    counts (``learn_weights``).

    ``docs`` has ``doc_id``, ``text`` (null counts as empty) and ``trained``
    (null counts as false); other columns are ignored. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score``, both as decimal
    logarithms. Without training texts every token has probability 1.
    """
    blocks = stored(read_blocks(docs.withColumn("trained", F.coalesce("trained", F.lit(False)))), "token-blocks")
    tokens = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    counts = stored(corpus_counts(blocks, int(2 * tokens / RANGE_GRAMS).bit_length()), "gram-counts")
    n_words, n_tokens = (int(n or 0) for n in counts.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    counts = counts.select("block", "range", "totals")
    weights = learn_weights(blocks, counts, n_tokens, n_words)

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        block, pair, context, word = _counted(row, answers)
        parts = _estimates(pair, context, word, n_tokens, n_words)
        mixed = np.log10((weights[_bucket(context)].T * parts).sum(axis=0)) if n_tokens else np.zeros(len(word))
        base = np.log10((word + 1) / (n_tokens + n_words + 1))
        per_doc = lambda values: np.add.reduceat(values, block.starts)
        return pa.table({
            "doc_id": block.doc_ids, "n_tokens": block.lengths, "n_known": per_doc((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.lengths), n_tokens), "base_score": per_doc(base), "score": per_doc(mixed)})

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
