"""Command line, catalog-table scans and trend grains."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from civiclake.__main__ import main
from civiclake.operators.explore import chart_trend
from civiclake.sources.tables import TableNotFoundError, scan_table


def test_command_line_usage_and_unknown_job(spark, capsys):
    assert main([]) == 2
    assert main(["no-such-job", "/nowhere"]) == 2
    assert "validate-catalog" in capsys.readouterr().out


def test_scan_table_by_short_or_qualified_id(spark):
    name = f"scan_probe_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS lake")
    spark.createDataFrame([(1,)], "x int").write.mode("errorifexists").saveAsTable(f"lake.{name}")
    assert scan_table(spark, name).count() == 1
    assert scan_table(spark, f"lake.{name}").count() == 1
    with pytest.raises(TableNotFoundError):
        scan_table(spark, "missing_table_for_scan")


@pytest.mark.parametrize("grain,expected", [
    ("year", {dt.date(2024, 1, 1): 3}), ("quarter", {dt.date(2024, 1, 1): 2, dt.date(2024, 4, 1): 1}),
    ("month", {dt.date(2024, 2, 1): 1, dt.date(2024, 3, 1): 1, dt.date(2024, 5, 1): 1})])
def test_trend_grains(spark, grain, expected):
    rows = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2024, 3, 31),), (dt.date(2024, 5, 1),)], "d date")
    got = {r.periodo: r.n for r in chart_trend(rows, "d", grain, {"n": ("count", "*")}).collect()}
    assert got == expected


def test_delivered_rows_come_from_the_writing_job(spark, sf001, tmp_path):
    from pyspark.sql import Observation

    from civiclake.config import Level
    from civiclake.plans import fleet
    from civiclake.plans.extract import deliver
    observation = Observation("delivered")
    df = fleet.load_fleet(spark, sf001, fleet.fleet_request(Level.MUNICIPALITY), observation)
    path, rows = deliver(df, str(tmp_path / "loads"), observation)
    assert rows == spark.read.parquet(path).count() == fleet.loaded_row_count(spark, sf001).first()["rows"]


def test_load_command(spark, tmp_path, sf0001, capsys):
    assert main(["load-fleet", sf0001, str(tmp_path / "out"), "state", "none", "2018"]) == 0
    assert "rows delivered to" in capsys.readouterr().out


def test_load_jobs_reports_the_delivered_rows(spark, tmp_path, sf0001, capsys):
    assert main(["load-jobs", sf0001, str(tmp_path / "jobs"), "SP", "2018", "20"]) == 0
    assert int(capsys.readouterr().out.split()[0]) >= 20  # a code that is listed twice gives two rows
