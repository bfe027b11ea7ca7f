"""Catalog jobs against a plain-Python reading of the same documents."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclake.plans import catalog
from civiclake.sources import catalog as C
from tests.conftest import data_root


def python_entries(base: str):
    table = pq.read_table(os.path.join(base, "catalog_docs.parquet")).to_pylist()
    entries, status = [], {}
    for doc in table:
        try:
            tree = json.loads(doc["body"])
            ok = isinstance(tree, dict) and all(
                isinstance(ds, dict) and all(isinstance(lb, dict) and all(isinstance(v, str) for v in lb.values())
                                             for lb in ds.values()) for ds in tree.values())
        except ValueError:
            ok = False
        if not ok:
            status[doc["doc_id"]] = "invalid_json"
            continue
        n = 0
        for tp, (theme, datasets) in enumerate(tree.items(), 1):
            for dp, (dataset, labels) in enumerate(datasets.items(), 1):
                for lp, (label, table_id) in enumerate(labels.items(), 1):
                    entries.append((doc["doc_id"], theme, dataset, label, table_id, tp, dp, lp))
                    n += 1
        if n == 0:
            status[doc["doc_id"]] = "empty"
    return entries, status


def qualify(table_id: str) -> str:
    return table_id if table_id.startswith("lake.") else "lake." + table_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entries_match_python_json(spark, folder):
    base = os.path.join(data_root(), folder)
    expected, _ = python_entries(base)
    got = [tuple(r) for r in catalog.catalog_entries(spark, base).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_and_counts_match_python(spark, folder):
    base = os.path.join(data_root(), folder)
    expected, status = python_entries(base)
    inventory = {r["table_id"] for r in pq.read_table(os.path.join(base, "table_inventory.parquet")).to_pylist()}
    audit = {(r.doc_id, r.theme, r.dataset, r.label): (r.qualified_id, r.ok)
             for r in catalog.catalog_audit(spark, base).collect()}
    for doc_id, theme, dataset, label, table_id, *_ in expected:
        assert audit[(doc_id, theme, dataset, label)] == (qualify(table_id), qualify(table_id) in inventory)
    broken = catalog.validate_catalog(spark, base).count()
    assert broken == sum(1 for e in expected if qualify(e[4]) not in inventory)
    counts = catalog.catalog_counts(spark, base).first()
    assert counts.themes == len({e[1] for e in expected})
    assert counts.datasets == len({(e[1], e[2]) for e in expected})
    assert counts.entries == len(expected)
    unreadable = {r.doc_id: r.reason for r in catalog.catalog_unreadable_docs(spark, base).collect()}
    assert unreadable == status
    themes = {}
    for e in expected:
        t = themes.setdefault(e[1], [0, 0])
        t[0] += 1
        t[1] += qualify(e[4]) not in inventory
    got = {r.theme: (r.entries, r.broken, r.broken_share) for r in catalog.catalog_broken_by_theme(spark, base).collect()}
    assert got == {k: (v[0], v[1], v[1] / v[0]) for k, v in themes.items()}


def test_document_shapes(spark):
    # Made-up catalog bodies covering each shape rule.
    docs = spark.createDataFrame([
        (1, "a", '{"T": {"D": {"L2": "x.t", "L1": "lake.y"}}, "S": {"E": {"M": "z"}}}'),
        (2, "b", '{}'),
        (3, "c", '{"T": {"D": {"L": 7}}}'),
        (4, "d", '{"T": {"D": "flat"}}'),
        (5, "e", '{"T": {"D": {"L": "cut'),
        (6, "f", '{"T": {}}'),
    ], "doc_id long, origem string, body string")
    entries = [tuple(r) for r in C.catalog_entries(docs).orderBy("doc_id", "theme_pos", "dataset_pos",
                                                                   "label_pos").collect()]
    assert entries == [(1, "T", "D", "L2", "x.t", 1, 1, 1), (1, "T", "D", "L1", "lake.y", 1, 1, 2),
                       (1, "S", "E", "M", "z", 2, 1, 1)]
    status = {r.doc_id: r.reason for r in C.document_status(docs).collect()}
    assert status == {2: "empty", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json", 6: "empty"}


def test_qualify_rule_is_idempotent(spark):
    ids = spark.createDataFrame([("ds.t",), ("lake.ds.t",), ("lak.ds.t",), (" lake.ds.t",), ("LAKE.ds.t",)], "t string")
    from civiclake.functions.keys import qualify_table_id
    once = ids.select(qualify_table_id(F.col("t")).alias("q"))
    twice = once.select(qualify_table_id(F.col("q")).alias("q"))
    assert [r.q for r in once.collect()] == ["lake.ds.t", "lake.ds.t", "lake.lak.ds.t", "lake. lake.ds.t",
                                             "lake.LAKE.ds.t"]
    assert [r.q for r in twice.collect()] == [r.q for r in once.collect()]


def test_publish_round_trip(spark, tmp_path):
    # Made-up documents: the later one overrides one label and adds another.
    docs = spark.createDataFrame([
        (1, "2024-01-01 00:00:00", "a", '{"Saúde": {"B": {"x": "t1"}, "A": {"y": "t2"}}}'),
        (2, "2024-06-01 00:00:00", "b", '{"Saúde": {"B": {"x": "t9", "w": "t3"}}}'),
    ], "doc_id long, publicado_em string, origem string, body string") \
        .withColumn("publicado_em", F.col("publicado_em").cast("timestamp"))
    nested = catalog.nest_catalog(catalog.merged_entries(docs)).collect()
    assert [(r.theme, r.document) for r in nested] == [
        ("Saúde", '{"A":{"y":"t2"},"B":{"w":"t3","x":"t9"}}')]
    republished = spark.createDataFrame([(9, "2025-01-01 00:00:00", "c", '{"Saúde": ' + nested[0].document + '}')],
                                        "doc_id long, publicado_em string, origem string, body string") \
        .withColumn("publicado_em", F.col("publicado_em").cast("timestamp"))
    again = {(r.theme, r.dataset, r.label, r.table_id) for r in catalog.merged_entries(republished).collect()}
    merged = {(r.theme, r.dataset, r.label, r.table_id) for r in catalog.merged_entries(docs).collect()}
    assert again == merged


def test_published_documents_flatten_to_merged_entries(spark, sf001, tmp_path):
    published = catalog.publish_catalog(spark, sf001, str(tmp_path / "published")).collect()
    assert all(json.loads(r.document) for r in published)
    bodies = [(i, "2030-01-01 00:00:00", f"theme {i}", json.dumps({r.theme: json.loads(r.document)}, ensure_ascii=False))
              for i, r in enumerate(published)]
    docs = spark.createDataFrame(bodies, "doc_id long, publicado_em string, origem string, body string") \
        .withColumn("publicado_em", F.col("publicado_em").cast("timestamp"))
    again = {tuple(r) for r in catalog.merged_entries(docs).collect()}
    merged = {tuple(r) for r in catalog.merged_entries(spark.read.parquet(os.path.join(sf001, "catalog_docs.parquet")))
              .collect()}
    assert again == merged
    for r in published:
        assert "\\u00" not in r.document
