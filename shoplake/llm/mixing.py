"""Mixing of sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.text import word_count

# Groups that share the running word count of a source, so no task orders a whole source.
STRETCHES = 1024
# Slots that one row is unfolded to at a time.
SLOTS_AT_ONCE = 65_536
PERMUTATION_ROUNDS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source, from rows of ``source`` and ``source_size``.

    In order of their names, null last, sources weigh ``weights`` in turn.
    Together they get ``share`` times all words, by weight, but none more than
    ``most`` times its own size; what a source cannot take goes to the others
    by weight. So every source gets weight times one common level, or its
    limit, and the level is the largest that any set of full sources implies.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    fullest_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    all_sources = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(all_sources)
    level = F.max("level").over(all_sources)
    return limited.withColumn("level", (share * total - full) / open_weight).select(
        "source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def place(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Size of each document in words and where its words start within its source.

    The words of a source form one line, in a fixed order of its documents.
    Returns ``doc_id``, ``text_hash``, ``source``, ``size``, ``start``,
    ``source_size`` and ``target``, one row per document.
    """
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                        word_count(F.col("text")).alias("size")).withColumn(
        "stretch", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash")), F.lit(STRETCHES)))
    sized = stored(sized, "sizes")
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.withColumn("offset", F.coalesce(F.sum("stretch_size").over(before), F.lit(0)))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size")),
                             weights, share, most)
    known = offsets.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("known_source"), F.col("stretch").alias("known_stretch"),
        "offset", "source_size", "target")
    inner = Window.partitionBy("source", "stretch").orderBy("doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    return sized.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(
        known, F.col("source").eqNullSafe(F.col("known_source")) & (F.col("stretch") == F.col("known_stretch"))).select(
        "doc_id", "text_hash", "source", "size", (F.col("offset") + F.col("inner")).alias("start"), "source_size",
        "target")


def _permuted(index: Column, count: Column, key: Column) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0 .. count - 1.

    Each round pairs every index with its mirror image about a random point
    and swaps the two or not, by a hash that both members share.
    """
    def swap(at: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) - at, count)
        return F.when(F.xxhash64(key, step, F.greatest(at, partner)) > 0, partner).otherwise(at)

    return F.reduce(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap)


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of the mix and the block that fills each of them.

    A source fills as many slots as its target asks for. Each slot falls into
    one of the output shards at random, so the numbers of slots that a shard
    gets from the sources are a multinomial draw in proportion to the targets,
    while the totals stay exact. Pass p over a source takes its blocks in the
    order of the p-th permutation; only the last pass may end early.

    Returns ``shard``, ``source``, ``use`` (pass), ``block`` and ``room``, the
    words that the slot takes from its block at most.
    """
    size, target = F.col("source_size"), F.col("target")
    passes = F.floor(target / size)
    rest = F.round(target - passes * size).cast("long")
    plan = targets.filter("source_size > 0").select(
        "source", F.ceil(size / block_words).alias("blocks"), passes.alias("passes"), rest.alias("rest")).withColumn(
        "slots", F.col("blocks") * F.col("passes") + F.ceil(F.col("rest") / block_words))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))
    parts = plan.withColumn("shards", shards).filter("slots > 0").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_AT_ONCE))))
    first = F.col("part") * SLOTS_AT_ONCE
    # A few rows here unfold to many, so their number of partitions is set and not left to their size.
    partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = parts.repartition(partitions, "source", "part").withColumn(
        "slot", F.explode(F.sequence(first, F.least(first + SLOTS_AT_ONCE, F.col("slots")) - 1)))
    use = F.floor(F.col("slot") / F.col("blocks"))
    index = F.pmod("slot", "blocks")
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), "shards").alias("shard"), "source", use.alias("use"),
        _permuted(index, F.col("blocks"), F.xxhash64(F.lit(seed), "source", use)).alias("block"),
        F.when(use < F.col("passes"), F.lit(block_words).cast("long")).otherwise(
            F.least(F.lit(block_words), F.col("rest") - index * block_words)).alias("room"))


def mix(placed: DataFrame, block_words: int = 256, shard_slots: int = 8192, seed: int = 42) -> DataFrame:
    """Choose the words of the mix: every source in the amount of its target.

    ``placed`` comes from ``place``. The line of each source's words is cut
    into blocks of ``block_words``; slots are drawn and mapped to blocks by
    ``draw_slots``, and joined to the documents that lie in the block.

    Returns spans: ``shard``, ``source``, ``use``, ``block``, ``doc_id``,
    ``text_hash``, ``start`` (of the document, as in ``placed``),
    ``first_word`` within the document and ``n_words``. A document appears in each pass at most once per
    block, so no word is used more often than there are passes. Documents
    without words have no spans; an empty input gives no spans. A source's
    total misses its target by less than one block.
    """
    end = F.col("start") + F.col("size")
    pieces = placed.filter("size > 0").select(
        F.col("source").alias("in_source"), "doc_id", "text_hash", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("in_block"))
    low = F.greatest(F.col("start"), F.col("in_block") * block_words)
    high = F.least(end, (F.col("in_block") + 1) * block_words)
    pieces = pieces.select("in_source", "in_block", "doc_id", "text_hash", "start",
                           (low - F.col("start")).alias("first_word"),
                           (low - F.col("in_block") * block_words).alias("at"), (high - low).alias("length"))
    targets = placed.groupBy("source").agg(F.max("source_size").alias("source_size"), F.max("target").alias("target"))
    slots = stored(draw_slots(targets, block_words, shard_slots, seed), "slots")
    same_block = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block"))
    return pieces.join(slots, same_block).withColumn(
        "n_words", F.least(F.col("length"), F.col("room") - F.col("at"))).filter("n_words > 0").select(
        "shard", "source", "use", "block", "doc_id", "text_hash", "start", "first_word", "n_words")


def words_taken(placed: DataFrame, spans: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: the words that the mix takes of each document."""
    taken = spans.groupBy(F.col("source").alias("in_source"), F.col("start").alias("from_word")).agg(
        F.sum("n_words").alias("taken"))
    same = (F.col("source").eqNullSafe(F.col("in_source")) & (F.col("start") == F.col("from_word"))
            & (F.col("size") > 0))
    return placed.join(taken, same, "left").withColumn("taken", F.coalesce("taken", F.lit(0))).drop(
        "in_source", "from_word")


def mixed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The mixed corpus, in the columns of ``docs``.

    A document comes once for every pass that takes any of its words, with
    just these words and the white space before them; ``n_chars`` follows the
    text. ``doc_id`` may be null or repeated, but not together with the same
    text.
    """
    span = F.struct("first_word", "n_words")
    uses = spans.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_hash"), "use").agg(
        F.array_sort(F.collect_list(span)).alias("spans"), F.sum("n_words").alias("used"))
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    some = F.array_join(F.flatten(F.transform(
        "spans", lambda s: F.slice("words", s["first_word"] + 1, s["n_words"]))), "")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("text") == F.col("in_hash"))
    joined = docs.join(uses, same).withColumn("words", words)
    text = F.when(F.col("used") == F.size("words"), F.col("text")).otherwise(some)
    return joined.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
