"""Reading lake tables by name, as batches or as streams."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableNotFoundError(LookupError):
    """The requested table does not exist; reported apart from other failures."""

    def __init__(self, table: str, location: str):
        super().__init__(f"table {table!r} was not found at {location}")
        self.table = table
        self.location = location


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a lake folder (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _is_missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", lambda: None)() or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(error)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the lake; raise ``TableNotFoundError`` if it is absent.

    The read is lazy: only the footer schema is touched here, so filters and
    column choices made later still reach the Parquet scan.
    """
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            raise TableNotFoundError(name, path) from error
        raise


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of newly landed Parquet files.

    A table may be a folder that receives new files, or a single file in the
    lake folder; the latter is streamed by filtering the folder listing on its
    name, because the file source only watches folders.
    """
    batch = read_table(spark, base_dir, name)
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(batch, path):
        folder, name_only = posixpath.split(path)
        return reader.option("pathGlobFilter", name_only).parquet(folder)
    return reader.parquet(path)


def _is_single_file(batch: DataFrame, path: str) -> bool:
    """Whether the table is one file rather than a folder of files."""
    files = batch.inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + posixpath.basename(path))


def scan_table(spark: SparkSession, table_id: str, prefix: str = "lake.") -> DataFrame:
    """Read a catalog table by short or qualified id from the session catalog."""
    qualified = table_id if table_id.startswith(prefix) else prefix + table_id
    try:
        return spark.table(qualified)
    except AnalysisException as error:
        condition = getattr(error, "getCondition", lambda: None)() or ""
        if "TABLE_OR_VIEW_NOT_FOUND" in condition or "not found" in str(error).lower():
            raise TableNotFoundError(qualified, "session catalog") from error
        raise


def read_municipality_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    """The municipality directory, as stored (codes, names, state, region)."""
    return read_table(spark, base_dir, "municipality_dir")
