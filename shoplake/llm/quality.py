"""Text quality by co-training of a content and a metadata classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from shoplake.llm.storage import stored

BYTES = 256
VIEWS = ("content", "page")
HELD_OUT = 5
FIT_PARTITIONS = 8


def content_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of single bytes and of hashed byte pairs; zeros for no text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros(2 * BYTES, np.float32)
    pairs = (data[:-1].astype(np.uint32) * 40_503 + data[1:].astype(np.uint32) * 30_011) >> 4 & 255
    counts = np.concatenate([np.bincount(data, minlength=BYTES), np.bincount(pairs, minlength=BYTES)])
    return np.sqrt(counts / len(data)).astype(np.float32)


def _page_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the vector ``page`` of source, language and order of length."""
    length = F.floor(F.log2(F.greatest("n_chars", F.lit(1)))).cast("string")
    named = docs.withColumns({"page_source": F.col("source").cast("string"), "page_lang": F.col("lang").cast("string"),
                              "page_length": length})
    hasher = FeatureHasher(inputCols=["page_source", "page_lang", "page_length"], outputCol="page", numFeatures=1024)
    return hasher.transform(named).drop("page_source", "page_lang", "page_length")


def _drawn(rows: int, most: int) -> Column:
    """Whether a document is among about ``most`` of ``rows``, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_003)) / 1_000_003 < most / max(rows, 1)


def _training_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen``, a bounded table with ``doc_id``, with the vectors of both views.

    An id gives one row, also if several documents or labels carry it: that of
    the smallest features with the highest labels. Only features are shuffled,
    never texts, and the rows lie in few partitions, as each step of a fit
    starts a task for every one.
    """
    labels = [c for c in chosen.columns if c != "doc_id"]
    once = chosen.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in labels))
    page = ["source", "lang", "n_chars"]
    texts = docs.select(F.col("doc_id").alias("text_id"), *page, "text")
    rows = texts.join(F.broadcast(once), F.col("doc_id") == F.col("text_id")).select(*chosen.columns, *page, "text")

    def with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = [content_features(t.as_py()) for t in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("content", pa.array(content, pa.list_(pa.float32())))

    schema = StructType(rows.drop("text").schema.fields).add("content", ArrayType(FloatType()))
    first = rows.mapInArrow(with_content, schema).groupBy(*chosen.columns).agg(
        F.min(F.struct(*page, "content")).alias("first")).coalesce(FIT_PARTITIONS)
    return _page_features(first.select(*chosen.columns, "first.*")).withColumn(
        "content", array_to_vector("content")).select(*chosen.columns, *VIEWS)


@dataclass
class QualityModel:
    """Both views with their calibration: log-odds are ``slope * margin + offset``.

    Without views (too few labels to tell good from bad) all documents get ``prior``.
    """

    prior: float
    content: tuple[np.ndarray, float] | None = None
    page: LogisticRegressionModel | None = None
    calibration: dict[str, tuple[float, float]] | None = None


def _fit(rows: DataFrame, view: str, iterations: int = 25) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="label", regParam=1e-3, maxIter=iterations,
                              rawPredictionCol=f"{view}_margin", probabilityCol=f"{view}_odds",
                              predictionCol=f"{view}_guess").fit(rows)


def _content_weights(model: LogisticRegressionModel) -> tuple[np.ndarray, float]:
    return model.coefficients.toArray(), float(model.intercept)


def _with_margins(docs: DataFrame, content: tuple[np.ndarray, float], page: LogisticRegressionModel,
                  keep_text: bool) -> DataFrame:
    """``docs`` with the margins of both views, ``content_evidence`` and ``page_evidence``."""
    weights, intercept = content

    def content_margin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [float(content_features(t.as_py()) @ weights) + intercept for t in batch.column("text")]
            rest = batch if keep_text else batch.drop_columns(["text"])
            yield rest.append_column("content_evidence", pa.array(margins, pa.float64()))

    fields = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    scored = docs.mapInArrow(content_margin, StructType([*fields, StructField("content_evidence", DoubleType())]))
    return page.transform(_page_features(scored)).withColumn("page_evidence", vector_to_array("page_margin")[1])


def teach(docs: DataFrame, known: DataFrame, models: dict[str, LogisticRegressionModel], confident: float,
          most: int) -> DataFrame:
    """Training rows from documents without a label that a view is ``confident`` about.

    Both views judge every document whose id is not in ``known``. Of those
    that a view is confident about, about ``most`` go into a fit. Returns
    ``doc_id``, the vectors of both views and their labels ``content_label``
    and ``page_label``, null where a view has none to give.
    """
    least = float(np.log(confident / (1 - confident)))
    guesses = [F.when(F.abs(f"{view}_evidence") >= least, (F.col(f"{view}_evidence") > 0).cast("double")).alias(
        f"{view}_label") for view in VIEWS]
    judged = _with_margins(docs.select("doc_id", "source", "lang", "n_chars", "text"),
                           _content_weights(models["content"]), models["page"], keep_text=False)
    judged = stored(judged.select("doc_id", *guesses).join(
        known.select("labelled_id"), F.col("doc_id") == F.col("labelled_id"), "left_anti"), "guesses")
    counts = judged.agg(*(F.count(f"{view}_label") for view in VIEWS)).first()
    chosen = judged.select("doc_id", *(F.when(_drawn(n, most), F.col(f"{view}_label")).alias(f"{view}_label")
                                       for view, n in zip(VIEWS, counts)))
    return _training_rows(docs, chosen.filter("content_label is not null or page_label is not null"))


def co_train(docs: DataFrame, labels: DataFrame, rounds: int = 3, confident: float = 0.95,
             max_labelled: int = 10_000, max_unlabelled: int = 10_000) -> QualityModel:
    """Train a content and a page-metadata classifier that teach each other.

    In each round both views are fitted and label all unlabelled documents;
    those that one view is ``confident`` about join the other's training rows
    for the next round (``teach``). A fifth of the labelled documents is held
    out to calibrate the two views. Only the rows of a fit are bounded: about
    ``max_labelled`` labelled documents and ``max_unlabelled`` others.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of several
    labels of one document the lowest counts.
    """
    known = labels.filter("quality is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.min("quality").cast("double").alias("label"))
    ids = docs.select("doc_id").join(known, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "label")
    labelled = _training_rows(docs, ids.filter(_drawn(ids.count(), max_labelled))).cache()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0
    train, check = labelled.filter(~held_out), labelled.filter(held_out)
    good, n = labelled.agg(F.sum("label"), F.count("*")).first()
    prior = (good + 1) / (n + 2) if n else 1.0
    if any(part.select("label").distinct().count() < 2 for part in (train, check)):
        labelled.unpersist()
        return QualityModel(prior if n else 1.0)
    taught = None
    for number in range(rounds):
        models = {}
        for view, other in zip(VIEWS, reversed(VIEWS)):
            more = [] if taught is None else [taught.filter(f"{other}_label is not null").select(
                "doc_id", F.col(f"{other}_label").alias("label"), *VIEWS)]
            models[view] = _fit(reduce(DataFrame.unionByName, more, train), view)
        if taught is not None:
            taught.unpersist()
        if number + 1 < rounds:
            taught = teach(docs, known, models, confident, max_unlabelled).cache()
    calibration = {}
    for view in VIEWS:
        margin = array_to_vector(F.array(vector_to_array(f"{view}_margin")[1]))
        scaled = _fit(models[view].transform(check).select("label", margin.alias("margin")), "margin")
        calibration[view] = (float(scaled.coefficients[0]), float(scaled.intercept))
    labelled.unpersist()
    return QualityModel(prior, _content_weights(models["content"]), models["page"], calibration)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of being good, and ``kept``.

    The calibrated log-odds of the two views are added, less the prior that
    both contain. ``docs`` has ``doc_id``, ``text``, ``source``, ``lang`` and
    ``n_chars``; any of them may be null, which is no evidence either way.
    Other columns are passed through, save those that have a result's name.
    """
    docs = docs.drop("quality_score", "kept")
    if model.calibration is None:
        plain = docs.withColumns({"quality_score": F.lit(model.prior), "kept": F.lit(True)})
        return plain if keep_text else plain.drop("text")
    fields = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    scored = _with_margins(docs, model.content, model.page, keep_text)
    log_odds = F.lit(-float(np.log(model.prior / (1 - model.prior))))
    for view in VIEWS:
        slope, offset = model.calibration[view]
        log_odds = log_odds + F.col(f"{view}_evidence") * slope + offset
    return scored.withColumn("quality_score", 1 / (1 + F.exp(-log_odds))).withColumn(
        "kept", F.col("quality_score") >= threshold).select(*(f.name for f in fields), "quality_score", "kept")
