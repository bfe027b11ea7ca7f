"""Properties over generated rows: quantiles, histograms and level totals."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civiclake.config import ExtractRequest, Family, Level
from civiclake.operators.profile import profile_histograms
from civiclake.operators.quantiles import exact_percentiles
from civiclake.plans.extract import extract

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False),
                                      st.integers(-5, 5).map(float))), min_size=1, max_size=60)


@SETTINGS
@given(rows=values)
def test_quantiles_equal_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.q for r in exact_percentiles(df, ["g"], "v", {"q": 0.3}, max_band_rows=4).collect()}
    for g in {k for k, v in rows if v is not None}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g] == pytest.approx(np.quantile(vals, 0.3), rel=1e-9, abs=1e-9)


@SETTINGS
@given(rows=values)
def test_histogram_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    total = sum(r["count"] for r in profile_histograms(df).collect())
    assert total == sum(1 for _, v in rows if v is not None)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(2019, 2021), st.integers(1, 12), st.sampled_from(["SP", "RJ", None]),
                               st.sampled_from(["1", "2", None]), st.one_of(st.none(), st.integers(-3, 50))),
                     min_size=1, max_size=40))
def test_levels_have_equal_totals(spark, rows):
    df = spark.createDataFrame(rows, "ano long, mes long, sigla_uf string, id_municipio string, quantidade long")
    sums = []
    for level in (Level.MUNICIPALITY, Level.STATE, Level.NATIONAL):
        req = ExtractRequest("t", level=level, year_from=2020, state=None, limit=None, family=Family.QUANTITY)
        sums.append(extract(df, req).groupBy().sum("quantidade").first()[0])
    assert sums[0] == sums[1] == sums[2]


@SETTINGS
@given(codes=st.lists(st.one_of(st.none(), st.sampled_from(["1", "2", "3", " 1", "9"])), min_size=1, max_size=30))
def test_unique_directory_keeps_row_count(spark, codes):
    from civiclake.operators.enrich import enrich_municipality
    facts = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "id_municipio string, n long")
    directory = spark.createDataFrame([("1", "A", "N"), ("2", "B", "S"), ("3", "C", None)],
                                      "id_municipio string, nome string, nome_regiao string")
    out = enrich_municipality(facts, directory)
    assert out.count() == len(codes)
    named = {r.n: r.nome_municipio for r in out.collect()}
    assert named == {i: {"1": "A", "2": "B", "3": "C"}.get(c) for i, c in enumerate(codes)}


def _money_rule(text):
    if text is None:
        return None
    dotted = text.replace(",", ".")
    import re
    # A plain decimal number is written with ASCII digits only.
    return float(dotted) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", dotted) else None


money_text = st.one_of(
    st.none(),
    st.from_regex(r"\A-?\d{1,7}(,\d{1,2})?\Z"),
    st.from_regex(r"\A-?[0-9]{1,7}(,[0-9]{1,2})?\Z"),
    st.from_regex(r"\A[0-9]{1,3}(\.[0-9]{3})+,[0-9]{2}\Z"),
    st.sampled_from(["n/d", "", " 12,5", "12,5 ", "1e3", "NaN", ",5", "5,", "+3,25", "--1"]))


def _date_rule(text):
    import datetime as dt
    import re
    if text is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


date_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{d:02d}/{m:02d}/{y:04d}", st.integers(1, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["x", "", "2020", "110001", "2021-2-3", "1/2/2020", "NaT", "2020-01-02 "]))


@SETTINGS
@given(values=st.lists(date_text, min_size=1, max_size=30))
def test_date_text_follows_the_calendar(spark, values):
    from civiclake.functions.dates import parse_date_text
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_date_text("v").alias("d")).collect()]
    assert got == [_date_rule(v) for v in values]
