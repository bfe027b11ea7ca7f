"""Every catalog table is loaded at all its levels from one scan; missing and broken tables do not stop the rest."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from civiclake.plans.catalog_extracts import aggregate_levels, refresh_extracts
from civiclake.sources.tables import read_municipality_dir, read_table


def test_levels_come_from_one_scan_and_have_equal_totals(spark, sf001):
    levels = aggregate_levels(read_table(spark, sf001, "benefit_payments"), "x.bolsa_familia", 2023)
    shown = io.StringIO()
    with redirect_stdout(shown):
        levels.explain("formatted")
    assert shown.getvalue().count("\nLocation:") == 1
    totals = levels.groupBy("level").agg({"total_pago_reais": "sum", "total_beneficiarios": "sum"}).collect()
    assert len(totals) == 3 and len({tuple(r)[1:] for r in totals}) == 1


def test_missing_and_broken_tables_are_listed_and_others_reused(spark, sf0001, odd_dir, tmp_path):
    opened = []

    def read(table_id):
        opened.append(table_id)
        return read_table(spark, odd_dir, {"a.frota": "fleet_counts", "b.frota": "municipality_dir"}.get(table_id, "none"))

    rows = [("t", "d", name, name) for name in ("a.frota", "b.frota", "c.bolsa_familia")]
    entries = spark.createDataFrame(rows, "theme string, dataset string, label string, table_id string")
    run = lambda: {(r.table_id, r.level): (r.status, r.rows, r.total) for r in refresh_extracts(
        entries, read, read_municipality_dir(spark, odd_dir), str(tmp_path), 2015).collect()}
    found = run()
    assert {k[0]: v[0] for k, v in found.items()} == {"a.frota": "loaded", "b.frota": "failed", "c.bolsa_familia": "not_found"}
    assert len(found) == 12 and len({found["a.frota", level][2] for level in ("municipality", "state", "national")}) == 1
    assert run() == found
