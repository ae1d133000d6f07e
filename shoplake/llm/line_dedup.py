"""Removal of lines that many documents share, over sorted runs of line hashes."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.llm.storage import stored
from shoplake.llm.text import SPACES, ascii_lower, whole
from shoplake.sinks import read_text, write_text

KEY = ["hash_1", "hash_2"]


def _lines(text: Column) -> Column:
    return F.split(whole(text), "\n")


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line: document, position and a 128-bit hash of the line's key.

    The key is the line without white space at its ends, A-Z lower-cased; keys
    under ``min_chars`` code points get no hash and so never match.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))))
    key = ascii_lower(F.btrim("col", F.lit(SPACES)))
    long_key = F.when(F.char_length(key) >= min_chars, key)
    return lines.select("doc_id", "text_hash", "pos", long_key.alias("key")).select(
        "doc_id", "text_hash", "pos",
        F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("hash_1"),
        F.when(F.col("key").isNotNull(), F.xxhash64(F.lit("second"), "key")).alias("hash_2"))


def _run(counts: DataFrame) -> DataFrame:
    """Store line counts as a run: one row per hash, each file sorted by hash."""
    merged = counts.groupBy(KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
    return stored(merged.sortWithinPartitions(KEY), "line-run")


class LineRuns:
    """How many documents hold each long line, and the largest id among them.

    Every batch of documents adds one sorted run. Whenever ``fan_in`` runs of
    one level have come together they are merged into one run of the next
    level, so each hash is rewritten a logarithmic number of times and a
    lookup reads few runs.
    """

    def __init__(self, fan_in: int = 4):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add the lines of documents that no earlier batch held."""
        seen = lines.filter("hash_1 is not null").select("doc_id", *KEY).distinct()
        self.levels[0].append(_run(seen.select(*KEY, F.lit(1).alias("n_docs"), F.col("doc_id").alias("last_doc"))))
        for level, runs in enumerate(self.levels):
            if len(runs) == self.fan_in:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(_run(reduce(DataFrame.union, runs)))
                runs.clear()

    def save(self, spark: SparkSession, file: str) -> None:
        """Note in ``file`` where the runs lie."""
        write_text(spark, file, json.dumps([[(run.schema.json(), run.inputFiles()) for run in runs] for runs in self.levels]))

    @classmethod
    def reopen(cls, spark: SparkSession, file: str, fan_in: int = 4) -> LineRuns:
        """The runs noted in ``file``, or none where there is no such file."""
        runs = cls(fan_in)
        if noted := read_text(spark, file):
            runs.levels = [[spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*files)
                            for schema, files in level] for level in json.loads(noted)]
        return runs

    def merged(self) -> DataFrame:
        """All runs as one."""
        return _run(reduce(DataFrame.union, [run for runs in self.levels for run in runs]))


def drop_common_lines(batches: list[DataFrame], min_chars: int = 40, min_docs: int = 5,
                      runs: LineRuns | None = None) -> DataFrame:
    """Drop long lines that at least ``min_docs`` documents hold, save in one of them.

    ``batches`` are disjoint sets of documents with ``doc_id`` and ``text``.
    A common line stays only in the document with the largest id that holds
    it. First every batch adds its lines to the runs (``LineRuns``); then the
    lines of all batches are anti-joined with the merged runs, and what is
    left is joined to the text again. ``runs`` may hold the lines of earlier
    deliveries, whose documents then count too; those of ``batches`` are added.

    Returns the input rows with ``n_lines``, ``n_dropped`` and ``kept_text``.
    Null and empty text are one empty line. Rows with equal ``doc_id`` count
    as one document, and so do rows without one, which come before all others.
    Other columns are passed through unless they carry one of these names, in
    which case they are replaced.
    """
    runs, parts = runs or LineRuns(), []
    for batch in batches:
        parts.append(stored(keyed_lines(batch, min_chars), "lines"))
        runs.add(parts[-1])
    common = runs.merged().filter(F.col("n_docs") >= min_docs).select(
        *(F.col(c).alias(f"run_{c}") for c in KEY), "last_doc")
    lines = reduce(DataFrame.union, parts)
    match = (F.col("hash_1") == F.col("run_hash_1")) & (F.col("hash_2") == F.col("run_hash_2"))
    earlier = F.coalesce(F.col("doc_id") < F.col("last_doc"), F.col("last_doc").isNotNull())
    left = lines.join(common, match & earlier, "left_anti")
    kept = left.groupBy(F.col("doc_id").alias("kept_doc"), F.col("text_hash").alias("kept_hash")).agg(
        F.array_sort(F.collect_set("pos")).alias("kept_lines"))
    docs = reduce(DataFrame.unionByName, batches)
    joined = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_doc"))
                       & (F.xxhash64("text") == F.col("kept_hash")), "left")
    positions = F.coalesce("kept_lines", F.array().cast("array<int>"))
    all_lines = _lines(F.col("text"))
    return joined.withColumns({
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": (F.size(all_lines) - F.size(positions)).cast("long"),
        "kept_text": F.array_join(F.transform(positions, lambda i: F.get(all_lines, i)), "\n"),
    }).drop("kept_doc", "kept_hash", "kept_lines")
