"""Stage raw orders as a stream into the cleaned orders table.

The cleaning is the batch ``stg_orders`` projection and filter: stateless,
so each micro-batch is cleaned independently.  The Parquet file sink with a
checkpoint location gives exactly-once output: a restarted query resumes from
the last committed offsets and the sink's metadata log hides files of a batch
that did not commit, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bazaar.plans import silver
from bazaar.sources import RAW_SCHEMAS


def staged_order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                        run_ts: str = silver.RUN_TS) -> DataFrame:
    """Streaming DataFrame of cleaned orders from Parquet files landing in
    ``source_dir`` (read with the declared raw schema)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return silver.stg_orders(reader.parquet(source_dir), run_ts)


def start_stage_orders(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    run_ts: str = silver.RUN_TS,
) -> StreamingQuery:
    """Start the staging stream appending to the Parquet table at ``sink_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps polling.  Restart with the same ``checkpoint``.
    """
    staged = staged_order_stream(spark, source_dir, max_files_per_trigger, run_ts)
    writer = (
        staged.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
