"""Generic chart operators, record cleaners and catalog drill-down on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civiclake.operators.explore import chart_aggregate, chart_density, chart_pivot, chart_trend
from civiclake.operators.records import flatten_named_objects, parse_decimal_comma
from civiclake.plans.catalog import audit_summary, catalog_drilldown


def _sales(spark):
    return spark.createDataFrame([
        ("SP", "A", 1.0, dt.date(2024, 1, 5)), ("SP", "A", 3.0, dt.date(2024, 1, 20)),
        ("SP", "B", 10.0, dt.date(2024, 2, 1)), ("RJ", "A", 5.0, dt.date(2024, 2, 3)),
        (None, "B", None, dt.date(2024, 3, 1))], "uf string, tipo string, v double, d date")


def test_chart_aggregate_filters_top_and_median(spark):
    out = chart_aggregate(_sales(spark), ["tipo"],
                          {"total": ("sum", "v"), "n": ("count", "*"), "med": ("median", "v")},
                          equals={"uf": ["SP", "RJ"]}, ranges={"v": (2.0, None)}, top=1)
    assert [tuple(r) for r in out.collect()] == [("B", 10.0, 1, 10.0)]
    every = {r.tipo: (r.total, r.med) for r in chart_aggregate(
        _sales(spark), ["tipo"], {"total": ("sum", "v"), "med": ("median", "v")}).collect()}
    assert every == {"A": (9.0, 3.0), "B": (10.0, 10.0)}


def test_pivot_trend_and_density(spark):
    pivot = {r.uf: (r.A, r.B) for r in chart_pivot(_sales(spark), ["uf"], "tipo", ("sum", "v"), ["A", "B"]).collect()}
    assert pivot == {"SP": (4.0, 10.0), "RJ": (5.0, None), None: (None, None)}
    trend = {r.periodo: r.total for r in chart_trend(_sales(spark), "d", "month", {"total": ("sum", "v")}).collect()}
    assert trend == {dt.date(2024, 1, 1): 4.0, dt.date(2024, 2, 1): 15.0, dt.date(2024, 3, 1): None}
    grid = spark.createDataFrame([(0.0, 0.0), (10.0, 1.0), (5.0, 0.5), (None, 1.0)], "x double, y double")
    cells = sorted(tuple(r) for r in chart_density(grid, "x", "y", bins=2).collect())
    assert cells == [(0, 0, 1), (1, 1, 2)]


def test_record_cleaners(spark):
    # Made-up API records: an agency object with and without a name, and money text.
    df = spark.createDataFrame([('{"nome":"A","codigo":1}', "12,5"), ('{"codigo":7}', "1.234,56"), (None, "n/d")],
                               "orgao string, valor string")
    out = parse_decimal_comma(flatten_named_objects(df, ["orgao"]), "valor").collect()
    assert [(r.orgao, r.valor) for r in out] == [("A", 12.5), ('{"codigo":7}', None), (None, None)]
    structs = spark.createDataFrame([((1, "B"),), ((2, ""),)], "orgao struct<codigo:int, nome:string>")
    assert [r.orgao for r in flatten_named_objects(structs).collect()] == ["B", '{"codigo":2,"nome":""}']
    assert parse_decimal_comma(df, "absent").columns == df.columns


def test_drilldown_and_summary(spark):
    entries = spark.createDataFrame([
        (1, "T", "D1", "L1", "x", 1, 1, 1), (1, "T", "D1", "L2", "y", 1, 1, 2), (2, "T", "D2", "L1", "z", 1, 1, 1),
        (2, "S", "E", "M", "w", 2, 1, 1)],
        "doc_id long, theme string, dataset string, label string, table_id string, theme_pos int, "
        "dataset_pos int, label_pos int")
    assert sorted((r.child, r.entries) for r in catalog_drilldown(entries).collect()) == [("S", 1), ("T", 3)]
    assert sorted((r.child, r.entries) for r in catalog_drilldown(entries, theme="T").collect()) == [("D1", 2),
                                                                                                   ("D2", 1)]
    assert [r.table_id for r in catalog_drilldown(entries, "T", "D1", "L2").collect()] == ["y"]
    audited = entries.withColumn("ok", F.col("table_id") != "z")
    assert tuple(audit_summary(audited).first()) == (4, 1, False)
