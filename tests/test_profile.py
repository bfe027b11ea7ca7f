"""Profile operators against brute-force pandas and numpy computations on built rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civiclake.operators import profile as P
from civiclake.operators.quantiles import exact_percentiles
from civiclake.plans import benefits, profiling
from tests.conftest import data_root


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(4000)]
    rows += [("cold", rng.gauss(0, 1)) for _ in range(37)] + [("one", 3.0), (None, 1.0), (None, 2.0)]
    rows += [("cold", float("nan")), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q1, r.q2) for r in exact_percentiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5},
                                                         max_band_rows=50).collect()}
    for g in ("hot", "cold", "one", None):
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        assert got[g] == pytest.approx((np.quantile(vals, 0.25), np.quantile(vals, 0.5)))


def _made_up_moves(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        sex = rng.choice([1, 3])
        section = rng.choice(["A", "B", "C", None])
        salary = rng.choice([float("nan"), None]) if rng.random() < 0.05 else 1000.0 + 500 * sex + rng.random() * 300
        rows.append((sex, section, salary, rng.randint(18, 70), rng.choice([True, False, None])))
    return spark.createDataFrame(rows, "sexo long, secao string, salario double, idade long, flag boolean")


def test_kinds_and_associations_match_pandas(spark):
    df = _made_up_moves(spark)
    kinds = P.column_kinds(df)
    assert kinds == {"sexo": "categorical", "secao": "categorical", "salario": "numeric", "idade": "numeric",
                     "flag": "boolean"}
    pdf = df.toPandas()
    both = pdf.dropna(subset=["sexo", "secao"])
    def h(series):
        p = series.value_counts(normalize=True)
        return float(-(p * np.log(p)).sum())
    hx, hy = h(both["sexo"]), h(both["secao"])
    hxy = h(both["sexo"].astype(str) + "|" + both["secao"])
    cat = {(r.column_x, r.column_y): r.u for r in P.assoc_categorical(df, kinds).collect()}
    assert cat[("sexo", "secao")] == pytest.approx((hx + hy - hxy) / hx)
    assert cat[("secao", "sexo")] == pytest.approx((hx + hy - hxy) / hy)
    mixed = {(r.column_numeric, r.column_category): (r.pairs, r.eta) for r in P.assoc_mixed(df, kinds).collect()}
    sub = pdf.dropna(subset=["salario", "sexo"])
    mean = sub["salario"].mean()
    ssb = sum(len(g) * (g.mean() - mean) ** 2 for _, g in sub.groupby("sexo")["salario"])
    sst = ((sub["salario"] - mean) ** 2).sum()
    assert mixed[("salario", "sexo")][0] == len(sub)
    assert mixed[("salario", "sexo")][1] == pytest.approx(math.sqrt(ssb / sst))


def test_constant_column_has_one_bucket_and_null_correlation(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "c double, x double")
    hist = [(r.column, r.bucket, r["count"]) for r in P.profile_histograms(df).where("column = 'c'").collect()]
    assert hist == [("c", 0, 5)]
    assert P.assoc_numeric(df).first().correlation is None


def test_empty_and_all_null_columns_do_not_raise(spark):
    df = spark.createDataFrame([(None, None)], "a double, b string").limit(0)
    assert P.profile_numeric(df).count() == 1
    assert P.profile_overview(df).first().rows == 0
    nulls = spark.createDataFrame([(None, "x"), (None, "y")], "a double, b string")
    assert P.profile_numeric(nulls).first()["count"] == 0


def _exact_distinct(base: str, table: str) -> dict:
    pdf = pd.read_parquet(os.path.join(base, f"{table}.parquet"))
    return {c: int(pdf[c].dropna().nunique()) for c in pdf.columns}


def test_approximate_distincts_within_bounds(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = _exact_distinct(base, "benefit_payments")
    for r in profiling.approx_profile_columns(spark, base).collect():
        if exact[r.column] < 100:
            assert r.approx_distinct == exact[r.column]
        else:
            assert abs(r.approx_distinct - exact[r.column]) <= 0.05 * exact[r.column]
    pdf = pd.read_parquet(os.path.join(base, "benefit_payments.parquet"))
    grouped = pdf.groupby(["sigla_uf", "ano_competencia"], dropna=False)["nis_favorecido"].nunique()
    truth = {(None if pd.isna(s) else s, int(y)): n for (s, y), n in grouped.items()}
    for r in benefits.approx_distinct_recipients_by_state(spark, base).collect():
        t = truth[(r.sigla_uf, r.ano_competencia)]
        assert abs(r.approx_recipients - t) <= 0.05 * t


def test_approximate_quantiles_within_rank_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    pdf = pd.read_parquet(os.path.join(base, "job_moves.parquet"))
    for r in profiling.approx_numeric_quantiles(spark, base).collect():
        vals = pdf[r.column].astype(float).dropna().to_numpy()
        assert r["count"] == len(vals)
        assert (vals < r.value).mean() <= r.p + 0.01 and (vals <= r.value).mean() >= r.p - 0.01


def test_profile_report_saves_every_table(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    saved = profiling.profile_report(spark, base, out_dir=str(tmp_path / "report"))
    assert sorted(r.table for r in saved.collect()) == sorted(profiling.PROFILE_TABLES)
    assert saved.where(F.col("table") == "overview").first().rows == 1
