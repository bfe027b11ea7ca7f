"""Input as it really lands: new files between runs, odd JSON bodies, line breaks, an empty directory."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.explore import chart_aggregate
from civiclake.operators.profile import assoc_categorical, assoc_mixed, profile_numeric
from civiclake.sources import catalog
from civiclake.sources.catalog import document_status


def test_a_file_landed_between_two_runs_counts(spark, tmp_path):
    folder = str(tmp_path / "facts.parquet")
    batch = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "kind string, amount double")
    for total in (3, 6):
        batch.write.mode("append").parquet(folder)
        facts = spark.read.parquet(folder)
        chart = chart_aggregate(facts, ["kind"], {"rows": ("count", "amount"), "middle": ("median", "amount")})
        assert sum(r["rows"] for r in chart.collect()) == total
        assert profile_numeric(facts).first()["count"] == total


@pytest.mark.parametrize("body, readable", [
    ('{"a":{"b":{"c":"lake.d.t"}}}\n', True), ('{"a":{"b":{"c":"lake.d.t"}}} junk', False), ('{"a":{"b":{"c":"x"}}}}', False)])
def test_catalog_bodies_are_whole_objects(spark, body, readable):
    docs = spark.createDataFrame([(1, "f", dt.datetime(2024, 1, 1), body)], "doc_id long, origem string, publicado_em timestamp, body string")
    assert catalog.parse_documents(docs).first()["readable"] is readable


def test_an_empty_directory_keeps_the_columns(spark):
    facts = spark.createDataFrame([(1, 2)], "id_municipio long, n int")
    directory = spark.createDataFrame([], "id_municipio string, nome string, nome_regiao string")
    assert enrich_municipality(facts, directory).first().asDict() == {
        "id_municipio": "1", "n": 2, "nome_municipio": None, "nome_regiao": None}


def test_constant_columns_have_no_association(spark):
    rows = spark.range(4042).select(F.lit("x").alias("one"), (F.col("id") % 3).cast("string").alias("three"), F.lit(0.1).alias("v"))
    kinds = {"one": "categorical", "three": "categorical", "v": "numeric"}
    explained = {r["column_x"]: r["u"] for r in assoc_categorical(rows, kinds).collect()}
    assert explained == {"one": None, "three": pytest.approx(0, abs=1e-12)}
    assert all(r["eta"] is None for r in assoc_mixed(rows, kinds).collect())
