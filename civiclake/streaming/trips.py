"""Ingest travel-API responses as they land, and keep running outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.trips import flat_trips
from civiclake.session import job_dir
from civiclake.sinks.versions import read_latest
from civiclake.sources.tables import read_table_stream
from civiclake.sources.trip_api import outcome_counts
from civiclake.streaming.common import snapshot_writer, start_stream


def run_trip_ingest(responses_stream: DataFrame, checkpoint_dir: str, table_dir: str, every: str | None = None):
    """Append flat trip rows for newly landed responses to a Parquet table.

    The file sink commits each batch in its metadata log together with the
    checkpoint, so a restarted job neither loses nor repeats a response.
    """
    writer = flat_trips(responses_stream).writeStream.outputMode("append").format("parquet") \
        .option("path", table_dir)
    return start_stream(writer, checkpoint_dir, every)


def run_outcome_counts(responses_stream: DataFrame, checkpoint_dir: str, out_dir: str, every: str | None = None):
    """Keep a table of response counts per outcome class current."""
    writer = outcome_counts(responses_stream).writeStream.outputMode("complete") \
        .foreachBatch(snapshot_writer(out_dir))
    return start_stream(writer, checkpoint_dir, every)


def stream_trip_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The flat trip table after every landed response has been ingested."""
    root = state_dir or job_dir(spark, "stream_trip_ingest", base_dir=base_dir)
    run_trip_ingest(read_table_stream(spark, base_dir, "trip_responses"), root + "/checkpoint", root + "/trips")
    return spark.read.parquet(root + "/trips")


def stream_fetch_outcome_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Responses per outcome class after every landed response has been counted."""
    # The state folder is keyed by the output layout too: a new layout needs a new checkpoint.
    root = state_dir or job_dir(spark, "stream_fetch_outcome_counts", base_dir=base_dir, layout="versions")
    run_outcome_counts(read_table_stream(spark, base_dir, "trip_responses"), root + "/checkpoint",
                       root + "/counts")
    return read_latest(spark, root + "/counts")
