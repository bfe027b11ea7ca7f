"""Vaccine dose jobs over ``vaccine_doses`` (one row per dose record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.config import ExtractRequest, Family, Level
from civiclake.functions.dates import month_start, parse_date_text
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.sanitize import date_parse_counts, sanitize
from civiclake.plans.extract import load_dataset
from civiclake.sources.tables import read_municipality_dir, read_table

TABLE = "vaccine_doses"


def load_raw_vaccine_doses(spark: SparkSession, base_dir: str, state: str = "SP",
                           limit: int = 50_000) -> DataFrame:
    """Up to 50,000 raw dose records of one state; no year column, so no year filter or order."""
    request = ExtractRequest(table=TABLE, level=Level.RAW, year_from=2018, state=state,
                             limit=limit, family=Family.RAW)
    return load_dataset(read_table(spark, base_dir, TABLE), None, request)


def vaccine_doses_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose records and applied doses per health-unit municipality and dose label, named
    through the directory's six-digit code."""
    rows = read_table(spark, base_dir, TABLE)
    counts = rows.groupBy("id_municipio_estabelecimento", "vacina_dose").agg(
        F.count(F.lit(1)).alias("doses"), F.count_if(F.col("aplicada")).alias("applied"))
    return enrich_municipality(counts, read_municipality_dir(spark, base_dir),
                               key="id_municipio_estabelecimento", directory_key="id_municipio_6")


def vaccine_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose records per month of application (read from text) and dose label."""
    rows = read_table(spark, base_dir, TABLE)
    month = month_start(parse_date_text("data_aplicacao")).alias("mes_inicio")
    return rows.groupBy(month, "vacina_dose").agg(F.count(F.lit(1)).alias("doses"))


def sanitize_vaccine_doses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column reduced to a double, a naive timestamp or text, null tokens nulled."""
    return sanitize(read_table(spark, base_dir, TABLE))


def infer_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which text columns of the dose records hold dates, with the parse counts behind it."""
    return date_parse_counts(read_table(spark, base_dir, TABLE))


# Reference SQL (DuckDB, tables registered as views under their names).

# Exact while the state holds at most 50,000 records.
RAW_VACCINE_DOSES_SQL = "SELECT * FROM vaccine_doses WHERE sigla_uf = 'SP' LIMIT 50000"

DOSES_BY_MUNICIPALITY_SQL = """
WITH c AS (SELECT id_municipio_estabelecimento, vacina_dose, COUNT(*) AS doses,
                  COUNT(*) FILTER (WHERE aplicada) AS applied
           FROM vaccine_doses GROUP BY 1, 2)
SELECT c.*, m.nome AS nome_municipio, m.nome_regiao
FROM c LEFT JOIN municipality_dir m ON c.id_municipio_estabelecimento = m.id_municipio_6"""

_DATE_OF_TEXT = """COALESCE(
  CASE WHEN regexp_full_match(data_aplicacao, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(data_aplicacao, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(data_aplicacao, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(data_aplicacao, '%d/%m/%Y') END)"""

VACCINE_MONTHLY_TREND_SQL = f"""
SELECT date_trunc('month', {_DATE_OF_TEXT})::DATE AS mes_inicio, vacina_dose, COUNT(*) AS doses
FROM vaccine_doses GROUP BY 1, 2"""

_TOKENS = "('nan', 'NaT', '<NA>', 'None')"

SANITIZED_DOSES_SQL = f"""
SELECT CASE WHEN id_documento IN {_TOKENS} THEN NULL ELSE id_documento END AS id_documento,
       paciente_idade::DOUBLE AS paciente_idade,
       CASE WHEN paciente_sexo IN {_TOKENS} THEN NULL ELSE paciente_sexo END AS paciente_sexo,
       CASE WHEN paciente_raca_cor IN {_TOKENS} THEN NULL ELSE paciente_raca_cor END AS paciente_raca_cor,
       CASE WHEN id_municipio_estabelecimento IN {_TOKENS} THEN NULL ELSE id_municipio_estabelecimento END
         AS id_municipio_estabelecimento,
       CASE WHEN sigla_uf IN {_TOKENS} THEN NULL ELSE sigla_uf END AS sigla_uf,
       CASE WHEN vacina_nome IN {_TOKENS} THEN NULL ELSE vacina_nome END AS vacina_nome,
       CASE WHEN vacina_dose IN {_TOKENS} THEN NULL ELSE vacina_dose END AS vacina_dose,
       {_DATE_OF_TEXT}::TIMESTAMP AS data_aplicacao,
       timezone('UTC', registrado_em) AS registrado_em,
       data_importacao::TIMESTAMP AS data_importacao,
       CASE WHEN lote IN {_TOKENS} THEN NULL ELSE lote END AS lote,
       aplicada::INT::DOUBLE AS aplicada, valor_dose::DOUBLE AS valor_dose,
       id_sistema_origem::DOUBLE AS id_sistema_origem,
       CASE WHEN observacao IN {_TOKENS} THEN NULL ELSE observacao END AS observacao
FROM vaccine_doses"""

_VACCINE_TEXT_COLUMNS = ("id_documento", "paciente_sexo", "paciente_raca_cor", "id_municipio_estabelecimento",
                         "sigla_uf", "vacina_nome", "vacina_dose", "data_aplicacao", "lote", "observacao")


def _parses(c: str) -> str:
    iso = ("regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?"
           "(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?')").format(c=c)
    return (f"CASE WHEN {iso} THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL "
            f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%d/%m/%Y') IS NOT NULL "
            f"ELSE FALSE END")


DATE_COLUMN_DECISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT({c}) AS non_null, COUNT(*) FILTER (WHERE {_parses(c)}) AS parsed, "
    f"COUNT(*) FILTER (WHERE {_parses(c)}) >= 1 AS converted FROM vaccine_doses"
    for c in _VACCINE_TEXT_COLUMNS)
