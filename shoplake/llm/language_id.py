"""Language identification that infers the mixture of languages in each document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3
BUCKETS = 1 << 16
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes below ``BUCKETS`` of a text's runs of three characters, and how often each occurs.

    Only letters count, lower-cased; whatever stands between words is one gap.
    Text without letters has no runs. A long text is hashed piece by piece, so
    what is kept of it does not grow with its length.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    if not codes.any():
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    codes = np.pad(codes, 1)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    pieces = []
    for start in range(0, len(codes) - GRAM + 1, CHARS_AT_ONCE):
        piece = codes[start:start + CHARS_AT_ONCE + GRAM - 1].astype(np.uint64)
        mixed = sum(piece[i:len(piece) - GRAM + 1 + i] * FACTORS[i] for i in range(GRAM))
        pieces.append(np.unique((mixed >> np.uint64(48)).astype(np.uint16), return_counts=True))
    if len(pieces) == 1:
        return pieces[0]
    counts = sum(np.bincount(used, n, BUCKETS) for used, n in pieces).astype(np.int64)
    used = np.flatnonzero(counts)
    return used, counts[used]


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, per bucket and language, the probability of a run of letters.

    Counts all rows of ``labelled`` (``text``, ``lang``) with a language. A
    task returns one count per bucket and language, so what is shuffled and
    collected depends on the number of languages, not of documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                used, counts = gram_counts(text.as_py())
                totals[lang][used] += counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], names=["lang", "bucket", "n"])

    counted = labelled.filter("lang is not null").select("text", "lang").mapInArrow(
        count, "lang string, bucket long, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, column = np.unique(np.array(rows.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
    counts = np.full((BUCKETS, len(names)), 0.5)
    np.add.at(counts, (rows.column("bucket").to_numpy(), column), rows.column("n").to_numpy())
    return names.tolist(), counts / counts.sum(axis=0)


def shares(likelihood: np.ndarray, counts: np.ndarray, steps: int = 40, tolerance: float = 1e-4) -> tuple[np.ndarray, float]:
    """Mixing proportions of the columns by expectation-maximisation, and their log-likelihood.

    A row of ``likelihood`` stands for as many equal runs as ``counts`` says.
    """
    part = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps if len(part) > 1 else 0):
        mixed = likelihood @ part
        new = part * ((counts / mixed) @ likelihood) / counts.sum()
        moved = np.abs(new - part).max()
        part = new
        if moved < tolerance:
            break
    return part, float(counts @ np.log(likelihood @ part))


def infer_mixture(grams: np.ndarray, counts: np.ndarray, table: np.ndarray, penalty: float = 1.5) -> dict[int, float]:
    """The languages of a document, by column of ``table``, and their proportions.

    Languages enter in the order of their proportions in the full mixture, as
    long as each raises the log-likelihood by more than ``penalty`` times the
    logarithm of the number of runs (three times the Bayesian information
    criterion, as each letter takes part in three runs).
    """
    likelihood, cost = table[grams], penalty * np.log(counts.sum())
    full, bound = shares(likelihood, counts)
    order = np.argsort(-full, kind="stable")
    alone = counts @ np.log(likelihood)
    order = [int(alone.argmax()), *(int(i) for i in order if i != alone.argmax())]
    chosen, part, fit = order[:1], np.ones(1), float(alone.max())
    while len(chosen) < len(order) and bound - fit > cost:
        wider = order[:len(chosen) + 1]
        new_part, new_fit = shares(likelihood[:, wider], counts)
        if new_fit - fit <= cost:
            break
        chosen, part, fit = wider, new_part, new_fit
    return dict(zip(chosen, part.tolist()))


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """The main language of every document (``doc_id``, ``text``) and its mixture.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the share of that language)
    and ``languages``, a map of all shares. Text that is null or has no letter
    gets ``und`` with score 0 and an empty map, as does every text if no
    language was learned. Rows that share an id are judged one by one; an empty
    table gives an empty result. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                grams, counts = gram_counts(text.as_py())
                found.append(infer_mixture(grams, counts, table) if len(grams) and names else {})
            best = [max(f, key=f.get, default=None) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([UNKNOWN if b is None else names[b] for b in best], pa.string()),
                pa.array([0.0 if b is None else min(1.0, f[b]) for b, f in zip(best, found)], pa.float64()),
                pa.array([[(names[i], share) for i, share in f.items()] for f in found],
                         pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")
