"""A trips table keyed by trip id, upserted with each landed response batch.

Without a transactional table format the table is kept as versions. Trips are
dealt into buckets by the hash of their id; a merge writes new folders for the
buckets that the batch touches, then appends a record that names the current
folder of every bucket (``sinks.versions``).  Readers always see a whole
version, and nothing written is removed.  Merging is a grouped reduction
(latest occurrence per id), so it is idempotent: merging the same batch again
yields the same rows.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.operators.latest import latest_per_key
from civiclake.plans.trips import latest_trips
from civiclake.session import job_dir
from civiclake.sinks.versions import latest_version, new_version_path, record_version
from civiclake.sources.tables import read_table

TABLE_COLUMNS = ["id", "request_id", "situacao", "orgao", "viajante", "dataInicioAfastamento",
                 "dataFimAfastamento", "destino", "valorTotalViagem", "first_fetched_at", "last_fetched_at"]


BUCKETS = 16  # folders that trips are dealt into by id, fixed once a table exists; take more for large tables


def _write_buckets(trips: DataFrame, root: str, buckets: int) -> dict[str, str]:
    """Write trips to a new folder, split by the hash of their id; return each bucket's folder."""
    path = new_version_path(root)
    split = trips.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    # Rebalancing gives a small bucket one file and splits a large one over several tasks.
    split.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    files = trips.sparkSession.read.schema(split.schema).parquet(path).inputFiles()
    written = {re.search(r"/bucket=(\d+)/[^/]*$", file)[1] for file in files if "/bucket=" in file}
    return {bucket: f"{path}/bucket={bucket}" for bucket in written}


def _read_buckets(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_trips_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table, or None before the first merge."""
    current = latest_version(spark, root)
    if current is None:
        return None
    state = json.loads(current["meta"])
    if "folders" not in state:  # written whole, before tables had buckets
        return spark.read.parquet(current["path"])
    return _read_buckets(spark, list(state["folders"].values()), T.StructType.fromJson(state["schema"]))


def merge_batch(spark: SparkSession, root: str, responses: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Upsert the trips of a batch of landed responses; return the new version.

    Only buckets that hold a trip of the batch are read and written again.
    """
    batch = latest_trips(responses).select(*TABLE_COLUMNS)
    current = latest_version(spark, root)
    state = json.loads(current["meta"]) if current is not None else {"folders": {}}
    buckets = state.get("buckets", buckets)
    folders = state["folders"] if "folders" in state else \
        _write_buckets(read_trips_table(spark, root).select(*TABLE_COLUMNS), root, buckets)
    landed = _write_buckets(batch, root, buckets)
    known = sorted(landed.keys() & folders.keys())
    if known:
        combined = _read_buckets(spark, [side[b] for b in known for side in (folders, landed)], batch.schema)
        # The winner is the latest version; the earliest fetch comes from all versions.
        winners = latest_per_key(combined.withColumnRenamed("first_fetched_at", "__first"),
                                 ["id"], ["last_fetched_at", "request_id"],
                                 extra=[F.min("__first").alias("first_fetched_at")])
        landed |= _write_buckets(winners.select(*TABLE_COLUMNS), root, buckets)
    record_version(spark, root, root, buckets=buckets, folders=folders | landed, schema=batch.schema.jsonValue())
    return read_trips_table(spark, root)


def merge_trips_latest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Upsert every landed response into the trips table and return its current version."""
    root = root or job_dir(spark, "trips_table", base_dir=base_dir)
    return merge_batch(spark, root, read_table(spark, base_dir, "trip_responses"))
