"""Event-time adjustment on a stream, micro-batch by micro-batch.

Spark watermarks only drop late records. The adjustment instead moves a
record that arrives out of order forward: within each broker partition, in
offset order, ``adjusted_ts = greatest(ts, M - disorder)`` where M is the
greatest record time of all earlier offsets. Each micro-batch is scanned in
chunks of offsets like a stored table; only the greatest record time of each
broker partition is carried from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.clickstream import adjust_event_time
from shoplake.streaming import runner

RECORDS = "partition int, event_offset long, ts timestamp, adjusted_ts timestamp"
NEWEST = "partition int, ts timestamp, batch_id long"


def adjust_batches(path: str, disorder_seconds: int = 50) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer of adjusted (partition, event_offset, ts) records.

    Records of one broker partition must arrive in offset order across
    micro-batches, as a broker delivers them. A replayed batch starts from the
    record times of the batches before it and so writes the same rows again;
    ``read_adjusted`` returns each record once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("partition", "event_offset", "ts")
        earlier = runner.read_batches(batch.sparkSession, f"{path}/newest", "parquet", NEWEST).where(
            F.col("batch_id") < batch_id).groupBy("partition").agg(F.max("ts").alias("ts"))
        # The carried time stands before all offsets, as a record of its own.
        carried = earlier.select("partition", F.lit(-1).cast("long").alias("event_offset"), "ts")
        adjusted = adjust_event_time(records.unionByName(carried), disorder_seconds).where("event_offset >= 0")
        runner.upsert_batches(f"{path}/records", "parquet")(
            adjusted.select("partition", "event_offset", "ts", "adjusted_ts"), batch_id)
        runner.upsert_batches(f"{path}/newest", "parquet")(
            records.groupBy("partition").agg(F.max("ts").alias("ts")), batch_id)
    return write


def read_adjusted(spark: SparkSession, path: str) -> DataFrame:
    """The records that ``adjust_batches`` wrote, each once."""
    return runner.read_upserts(spark, f"{path}/records", ["partition", "event_offset"], "parquet",
                               f"{RECORDS}, batch_id long")
