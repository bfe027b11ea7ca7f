"""Literal edge cases of extraction, naming, dating and cleaning, on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from civiclake.config import ExtractRequest, Family, Level
from civiclake.functions.dates import first_of_month, parse_timestamp_text
from civiclake.operators.aggregate import MissingColumnError
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.sanitize import sanitize_with_report
from civiclake.plans.extract import extract, load_dataset


@pytest.fixture()
def fleet(spark):
    return spark.createDataFrame([
        (2020, 1, "SP", "1100015", "A", 5), (2020, 1, "SP", "1100015", "A", 7), (2020, 2, "RJ", "1100023", "B", 1),
        (2021, 1, None, None, "A", None), (2019, 13, "SP", "1100015", "A", 2)],
        "ano long, mes long, sigla_uf string, id_municipio string, tipo_veiculo string, quantidade long")


def test_levels_agree_on_totals(fleet):
    totals = []
    for level in (Level.MUNICIPALITY, Level.STATE, Level.NATIONAL):
        req = ExtractRequest("frota", level=level, year_from=None, state=None, limit=None, family=Family.QUANTITY)
        totals.append(extract(fleet, req).agg(F.sum("quantidade")).first()[0])
    assert totals == [15, 15, 15]


def test_national_ignores_state_and_state_level_without_column(fleet):
    req = ExtractRequest("frota", level=Level.NATIONAL, year_from=None, state="SP", family=Family.QUANTITY)
    assert extract(fleet, req).agg(F.sum("quantidade")).first()[0] == 15
    no_state = fleet.drop("sigla_uf")
    req = ExtractRequest("frota", level=Level.STATE, year_from=None, state=None, family=Family.QUANTITY)
    assert "sigla_uf" not in extract(no_state, req).columns


def test_missing_measure_names_the_column(fleet):
    req = ExtractRequest("frota", level=Level.STATE, family=Family.QUANTITY)
    with pytest.raises(MissingColumnError, match="quantidade"):
        extract(fleet.drop("quantidade"), req)


def test_injection_text_matches_nothing(fleet):
    req = ExtractRequest("x", level=Level.RAW, year_from=None, state="SP' OR '1'='1", family=Family.RAW)
    assert extract(fleet, req).count() == 0


def test_benefit_counts_rows_not_people(spark):
    rows = spark.createDataFrame([(2020, 1, "a", decimal.Decimal("10.00")), (2020, 1, "a", decimal.Decimal("20.00")),
                                  (2020, 1, None, decimal.Decimal("5.00"))],
                                 "ano_competencia long, mes_competencia long, cpf_favorecido string, "
                                 "valor_parcela decimal(18,2)")
    req = ExtractRequest("bolsa_familia", level=Level.NATIONAL, year_from=None)
    r = extract(rows, req).first()
    assert (r.total_pago_reais, r.total_beneficiarios) == (decimal.Decimal("35.00"), 2)


def test_raw_cap_keeps_newest_then_dates_oldest_first(spark):
    rows = spark.createDataFrame([(2020, 1), (2020, 2), (2021, 1)], "ano long, mes long")
    out = load_dataset(rows, None, ExtractRequest("t", Level.RAW, year_from=None, limit=2, family=Family.RAW))
    assert [(r.ano, r.mes) for r in out.collect()] == [(2020, 2), (2021, 1)]


def test_reference_month_nulls_sort_last(spark):
    rows = spark.createDataFrame([(2020, 13), (2020, None), (2020, 1)], "ano long, mes long")
    got = rows.select(first_of_month("ano", "mes").alias("d")).orderBy(F.col("d").asc_nulls_last()).collect()
    assert [r.d for r in got] == [dt.date(2020, 1, 1), None, None]


def test_float_and_null_keys_and_duplicate_listings(spark):
    facts = spark.createDataFrame([(1100015.0, 1), (None, 2)], "id_municipio double, n long")
    directory = spark.createDataFrame([("1100015", "A", "N"), ("1100015", "A ", "N")],
                                      "id_municipio string, nome string, nome_regiao string")
    out = enrich_municipality(facts, directory).collect()
    assert sorted((r.id_municipio, r.nome_municipio) for r in out if r.id_municipio) == [("1100015", "A"),
                                                                                        ("1100015", "A ")]
    assert [r.nome_municipio for r in out if r.id_municipio is None] == [None]


def test_clashing_names_get_suffixes(spark):
    facts = spark.createDataFrame([("1", "old")], "id_municipio string, nome_regiao string")
    directory = spark.createDataFrame([("1", "A", "new")], "id_municipio string, nome string, nome_regiao string")
    r = enrich_municipality(facts, directory).first()
    assert (r.nome_regiao_x, r.nome_regiao_y) == ("old", "new")


def test_date_text_rules(spark):
    values = ["2020-01-02", "2021-02-30", "x", "31/12/2020", "00/00/0000", "2020", "110001",
              "2020-01-02T03:04:05-03:00", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(parse_timestamp_text("s").alias("t")).collect()]
    assert got == [dt.datetime(2020, 1, 2), None, None, dt.datetime(2020, 12, 31), None, None, None,
                   dt.datetime(2020, 1, 2, 3, 4, 5), None]


def test_sanitize_rules(spark):
    df = spark.createDataFrame(
        [(True, decimal.Decimal("1.50"), 9007199254740993, "2020-01-02", "110001", "nan"),
         (False, None, 1, "x", "2020", "NULL"), (None, None, None, "y", None, "")],
        "b boolean, d decimal(10,2), big long, dt string, code string, note string")
    out, converted = sanitize_with_report(df)
    assert converted == ["dt"]
    rows = out.collect()
    assert [r.b for r in rows] == [1.0, 0.0, None]
    assert rows[0].d == 1.5 and rows[0].big == 9007199254740992.0
    assert [r.dt for r in rows] == [dt.datetime(2020, 1, 2), None, None]
    assert [r.code for r in rows] == ["110001", "2020", None]
    assert [r.note for r in rows] == [None, "NULL", ""]


def test_zoned_timestamps_keep_utc_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc),)], "ts timestamp")
    out, _ = sanitize_with_report(df)
    assert out.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    assert out.first().ts == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_missing_table_is_reported_apart(spark, tmp_path):
    from civiclake.sources.tables import TableNotFoundError, read_table
    with pytest.raises(TableNotFoundError, match="fleet_counts"):
        read_table(spark, str(tmp_path), "fleet_counts")


def test_salted_join_matches_plain_join_for_a_hot_code(spark):
    # A made-up hot code carries most facts; the directory is forced over the broadcast bound.
    facts = spark.createDataFrame([("1", i) for i in range(300)] + [("2", 1000), (None, 1001), ("9", 1002)],
                                  "id_municipio string, n long")
    directory = spark.createDataFrame([("1", "A", "N"), ("2", "B", "S"), ("2", "B2", "S"), ("3", "C", "S")],
                                      "id_municipio string, nome string, nome_regiao string")
    salted = enrich_municipality(facts, directory, max_broadcast_rows=1)
    plain = enrich_municipality(facts, directory)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert salted.count() == 304
