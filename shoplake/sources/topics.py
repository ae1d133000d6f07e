"""Broker topics: reading raw records and parsing their JSON payloads.

A record is identified by (topic, partition, offset). Re-landed copies of one
record are collapsed; redeliveries under a new offset are separate records.
Parsing is one ``from_json`` per record into text fields, followed by checked
casts, so a malformed payload never fails a task and is routed to a quarantine
output instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
# An integer, optionally signed.
INTEGER_PATTERN = r"^\s*[-+]?[0-9]+\s*$"


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Stream raw records of a Kafka-compatible topic (needs the kafka package)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_landed_topic(spark: SparkSession, path: str, stream: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read envelope-shaped records landed as Parquet, in batch or as a stream."""
    if not stream:
        df = spark.read.parquet(path)
        return df.select([F.col(f.name).cast(f.dataType) for f in schemas.ENVELOPE.fields])
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def payload(value: Column, fields: list[str]) -> Column:
    """Parse a JSON payload into text fields.

    NULL unless the value is UTF-8 and a single JSON object. It is parsed as the
    only element of an array, so that text or further values behind it are found
    in the same pass.
    """
    text = value.cast("string")
    objects = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in fields]))
    values = F.when(F.is_valid_utf8(text), F.from_json(F.concat(F.lit("["), text, F.lit("]")), objects, {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    # Through an array function, as Spark would parse anew for every mention of ``values``.
    return F.get(F.flatten(F.filter(F.array(values), lambda found: F.size(found) == 1)), F.lit(0))


def as_double(text: Column) -> Column:
    """Text to DOUBLE when it is a plain number, else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def as_int(text: Column, to: str = "int") -> Column:
    """Text to an integral type when it is a plain integer, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast(to))


def is_json_object(j: Column) -> Column:
    """The payload parsed as a JSON object."""
    return j.isNotNull()


def parsed_once(records: DataFrame, fields: list[str]) -> DataFrame:
    """``records`` with the parsed payload in ``j`` and whether it counts as a record in ``valid``.

    A record is valid when its value is a JSON object whose ``user_id`` text
    casts to BIGINT. The payload goes through ``explode``, which Spark computes
    once; as a plain column it would be parsed anew in every expression on it.
    """
    parsed = records.select("*", F.explode(F.array(payload(F.col("value"), fields))).alias("j"))
    user_id = as_int(F.col("j.user_id"), "bigint")
    return parsed.withColumn("valid", F.coalesce(is_json_object(F.col("j")) & user_id.isNotNull(), F.lit(False)))


def _pageview(name: str) -> Column:
    field = F.col(f"j.{name}")
    return {"user_id": as_int(field, "bigint"), "latency": as_double(field)}.get(name, field).alias(name)


def _star(name: str) -> Column:
    return as_int(F.col(f"j.{name}"), "bigint" if name == "user_id" else "int").alias(name)


# Payload fields of each topic and how they are typed.
TOPICS = {"pageviews": (schemas.PAGEVIEW_FIELDS, _pageview), "stars": (schemas.STAR_FIELDS, _star)}
RECORD_KEY = ["partition", "offset AS event_offset"]


def valid_records(raw: DataFrame, topic: str, columns: list[str] | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """Typed records of a topic, each once; ``raw`` may hold copies of a record.

    Copies are equal in all columns, so a hash aggregate over the columns that
    are kept removes them. ``columns`` names the payload fields that are needed
    beside ``user_id``, by default all; fewer fields mean less to parse and to shuffle. ``extra``
    names further columns of ``raw`` to keep.
    """
    fields, typed = TOPICS[topic]
    wanted = [f for f in fields if columns is None or f in columns or f == "user_id"]
    parsed = parsed_once(raw, wanted).where("valid")
    return parsed.select("topic", F.col("timestamp").alias("ts"), *map(typed, wanted), *map(F.expr, RECORD_KEY),
                         *(extra or [])).distinct().drop("topic")


def by_time(records: DataFrame) -> DataFrame:
    """``records`` split over the tasks by their time, those of the same moment by offset.

    Copies of a record agree in both, so they are dropped without a further
    shuffle, and each task writes the files of few days.
    """
    return records.repartitionByRange("timestamp", "offset")


def sorted_records(raw: DataFrame, topic: str) -> DataFrame:
    """All records of a topic, each once: typed where ``valid``, else with their ``raw_value``."""
    fields, typed = TOPICS[topic]
    return parsed_once(raw, fields).select(
        "topic", "valid", F.col("timestamp").alias("ts"), *(F.when(F.col("valid"), typed(f)).alias(f) for f in fields),
        *map(F.expr, RECORD_KEY), F.when(~F.col("valid"), F.col("value").cast("string")).alias("raw_value")).distinct()


def rescue_fields(records: DataFrame, declared: list[str]) -> Column:
    """Payload keys outside ``declared`` as a map of key to JSON text, or NULL."""
    as_map = F.from_json(F.col("value").cast("string"), T.MapType(T.StringType(), T.StringType()))
    keep = F.map_filter(as_map, lambda k, v: ~k.isin(*declared))
    return F.when(F.size(keep) > 0, keep)


def payload_keys(records: DataFrame) -> list[str]:
    """Distinct top-level payload keys of a batch of records, sorted.

    Only the key names reach the driver; their number is the width of the
    payload schema, not the number of records.
    """
    keys = (records.select(F.explode(F.json_object_keys(F.col("value").cast("string"))).alias("k"))
            .distinct().collect())
    return sorted(r.k for r in keys)


def evolve_schema(records: DataFrame, declared: list[str], mode: str = "rescue",
                  known_keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse payloads whose fields may drift from ``declared``.

    Modes: ``add`` widens the schema with the new top-level keys (as text;
    ``known_keys`` lists them, or they are discovered from a batch input),
    ``rescue`` keeps the declared fields and puts new keys into one
    ``rescued`` map, ``reject`` routes records carrying new keys to the second
    output, ``ignore`` keeps the declared fields only. Returns the parsed
    records (payload fields as text plus the envelope) and the rejected ones.
    """
    text = F.col("value").cast("string")
    extra_keys = F.filter(F.json_object_keys(text), lambda k: ~k.isin(*declared))
    if mode == "add":
        keys = known_keys if known_keys is not None else payload_keys(records)
        fields = declared + [k for k in keys if k not in declared]
    else:
        fields = list(declared)
    j = payload(F.col("value"), fields)
    out = records.withColumn("j", j).where(is_json_object(F.col("j")))
    cols = [F.col(f"j.`{f}`").alias(f) for f in fields]
    envelope = [c for c in records.columns if c != "value"]
    empty = records.limit(0)
    if mode == "rescue":
        return out.select(*envelope, *cols, rescue_fields(out, declared).alias("rescued")), empty
    if mode == "reject":
        has_new = F.coalesce(F.size(extra_keys) > 0, F.lit(False))
        return (out.where(~has_new).select(*envelope, *cols),
                records.where(has_new))
    if mode in ("add", "ignore"):
        return out.select(*envelope, *cols), empty
    raise ValueError(f"unknown schema evolution mode {mode!r}")
