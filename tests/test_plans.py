"""Physical plans of the read-only jobs: no cartesian or nested-loop joins, no Python per row."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest

from civiclake.plans import benefits, catalog, municipalities

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_recipients_are_dealt_to_more_tasks_the_more_payments(spark, tmp_path, monkeypatch):
    # Made-up recipients: every fifth is paid in two municipalities.
    paid = [(2024, 1, 2024, 1, "SP", str(place), None, f"made-up-{i}", None, Decimal(10))
            for i in range(100) for place in range(2 if i % 5 == 0 else 1)]
    spark.createDataFrame(paid, "ano_competencia long, mes_competencia long, ano_referencia long, mes_referencia long, sigla_uf string, "
                          "id_municipio string, cpf_favorecido string, nis_favorecido string, nome_favorecido string, valor_parcela decimal(18,2)") \
        .write.parquet(f"{tmp_path}/benefit_payments.parquet")
    monkeypatch.setattr(benefits, "PAYMENTS_PER_TASK", 10, raising=False)
    found = benefits.benefit_recipients_multi_municipality(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 13
    assert sorted(r.nis_favorecido for r in found.collect()) == sorted(f"made-up-{i}" for i in range(0, 100, 5))
    assert {(r.municipalities, r.parcelas, r.total_pago) for r in found.collect()} == {(2, 2, Decimal(20))}
