"""Exact deduplication by radix partitioning on the bytes of the texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.text import SPACE_RUN, whole


# Number of places in the broadcast table of shared slices, whatever the size of the corpus.
SLOTS = 1 << 20


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_bytes: int = 64, growth: int = 8) -> DataFrame:
    """Group documents whose texts are equal up to the width of white space.

    Documents are split by their first bytes, each group is split again by the
    bytes that follow, and so on until a group has a single document or its
    texts have ended. A pass reads ``growth`` times as far as the one before,
    so the number of passes grows with the logarithm of the longest text, and
    only undecided groups take part in it. The bytes themselves are compared;
    no digest decides equality.

    To find the groups, only the bytes of this pass are shuffled. Those that
    several documents share mark a place in a table of fixed size, which goes
    to all tasks. A text whose place is free is alone and stays where it is.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. Null text counts as empty; an empty input gives an empty result. An
    id that several rows of a group carry is one document to ``kept``: all
    these rows are marked alike. Other columns are ignored.
    """
    text = F.regexp_replace(whole(F.col(text_col)), SPACE_RUN, " ")
    undecided = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                            F.lit(0).cast("long").alias("group"), text.cast("binary").alias("rest"))
    read, width, passes, same = 0, first_bytes, [], ["group", "slice", "ended"]
    slot = F.pmod(F.xxhash64(*same), F.lit(SLOTS))
    while True:
        sliced = undecided.select(
            "doc_id", "text_sha256", "group", F.expr(f"substring(rest, 1, {width})").alias("slice"),
            F.expr(f"substring(rest, {width + 1})").alias("rest"), (F.octet_length("rest") <= width).alias("ended"))
        # Stored, the groups are shuffled anew for the join, which lets Spark split a large group's documents.
        groups = stored(sliced.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter(
            "n > 1").withColumn("number", F.monotonically_increasing_id()), "radix-groups")
        taken = F.broadcast(groups.select(slot.alias("slot")).distinct())
        alone = sliced.join(taken, slot == F.col("slot"), "left_anti").select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
        shared = F.col("n").isNotNull()
        open_group = ~F.col("ended") & shared
        split = stored(sliced.join(taken, slot == F.col("slot"), "left_semi").join(groups, same, "left").select(
            "doc_id", F.when(shared, F.col("first_id")).otherwise(F.col("doc_id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"), "text_sha256",
            F.when(open_group, F.col("number")).alias("group"), F.when(open_group, F.col("rest")).alias("rest")), "radix")
        passes += [alone, split.filter("group is null").drop("group", "rest")]
        undecided = split.filter("group is not null").select("doc_id", "text_sha256", "group", "rest")
        if undecided.isEmpty():
            break
        read, width = read + width, (read + width) * (growth - 1)
    return reduce(DataFrame.union, passes).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
