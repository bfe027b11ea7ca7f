"""Streaming restarts, snapshot expiry and plan shapes."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow.parquet as pq

from civiclake.plans import fleet


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _land(source: str, landing: str, parts: range, total: int) -> None:
    """Write slices of a table as separate files, as new landings would arrive."""
    table = pq.read_table(source)
    size = -(-table.num_rows // total)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i:03d}.parquet"))


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)


def test_flagship_plan_pushes_filters_and_broadcasts(spark, sf001):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        fleet.load_fleet_by_municipality(spark, sf001).explain()
    plan = printed.getvalue()
    assert "PushedFilters: [IsNotNull(ano), IsNotNull(sigla_uf), GreaterThanOrEqual(ano,2018), EqualTo(sigla_uf,SP)]" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
