"""Jobs across sources: which months each source covers, and one panel per municipality and year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import first_of_month, month_start, parse_date_text
from civiclake.operators.joins import maybe_broadcast
from civiclake.sources.tables import read_municipality_dir, read_table


def source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and state: rows, undated rows, months covered, gaps and lag behind the source's latest month."""
    months = {"benefit_payments": first_of_month("ano_competencia", "mes_competencia"),
              "fleet_counts": first_of_month("ano", "mes"),
              "job_moves": first_of_month("ano", "mes"),
              "vaccine_doses": month_start(parse_date_text("data_aplicacao"))}
    # Counting per month first leaves a few rows per state, so a state with most of the rows costs no more.
    counted = [read_table(spark, base_dir, table).groupBy("sigla_uf", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(table))
               for table, month in months.items()]
    per_state = reduce(DataFrame.unionByName, counted).groupBy("source", "sigla_uf").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("undated"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("month").alias("months"))
    latest = F.max("last_month").over(Window.partitionBy("source"))
    span = F.months_between("last_month", "first_month").cast("long") + 1
    return per_state.withColumn("gaps", span - F.col("months")) \
        .withColumn("lag_months", F.months_between(latest, "last_month").cast("long"))


def municipality_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles in December, benefits, job balance and vaccine doses per listed municipality and year.

    A figure is null where its source has no rows for that municipality and year.
    """
    directory = read_municipality_dir(spark, base_dir)
    vehicles = read_table(spark, base_dir, "fleet_counts").where("mes = 12") \
        .groupBy("id_municipio", "ano").agg(F.sum("quantidade").alias("veiculos"))
    benefits = read_table(spark, base_dir, "benefit_payments") \
        .groupBy("id_municipio", F.col("ano_competencia").alias("ano")) \
        .agg(F.sum("valor_parcela").alias("total_pago"), F.count_distinct("nis_favorecido").alias("favorecidos"))
    jobs = read_table(spark, base_dir, "job_moves") \
        .groupBy(F.col("id_municipio").cast("string").alias("id_municipio"), "ano") \
        .agg(F.sum("saldo_movimentacao").alias("saldo_empregos"))
    codes, _ = maybe_broadcast(directory.select("id_municipio", "id_municipio_6").distinct())
    doses = read_table(spark, base_dir, "vaccine_doses") \
        .select("id_documento", F.col("id_municipio_estabelecimento").alias("id_municipio_6"),
                F.year(parse_date_text("data_aplicacao")).cast("long").alias("ano")) \
        .join(codes, "id_municipio_6").groupBy("id_municipio", "ano") \
        .agg(F.count_distinct("id_documento").alias("doses"))
    figures = ("veiculos", "total_pago", "favorecidos", "saldo_empregos", "doses")
    # Each source gives at most one row per municipality and year, so the maximum is that row's figure.
    panel = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [vehicles, benefits, jobs, doses]) \
        .where("ano IS NOT NULL").groupBy("id_municipio", "ano").agg(*[F.max(c).alias(c) for c in figures])
    names = directory.groupBy("id_municipio").agg(F.min("nome").alias("nome_municipio"),
                                                  F.min("nome_regiao").alias("nome_regiao"))
    return panel.join(names, "id_municipio").select("id_municipio", "ano", "nome_municipio", "nome_regiao", *figures)


# Reference SQL (DuckDB, tables registered as views under their names).

_DAY = r"""CASE WHEN regexp_full_match(data_aplicacao, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_aplicacao, '%Y-%m-%d')
 WHEN regexp_full_match(data_aplicacao, '\d{2}/\d{2}/\d{4}') THEN try_strptime(data_aplicacao, '%d/%m/%Y') END::DATE"""

SOURCE_COVERAGE_SQL = f"""
WITH dated AS (
  SELECT 'benefit_payments' AS source, sigla_uf, CASE WHEN mes_competencia BETWEEN 1 AND 12
    THEN make_date(ano_competencia, mes_competencia, 1) END AS m FROM benefit_payments
  UNION ALL SELECT 'fleet_counts', sigla_uf, CASE WHEN mes BETWEEN 1 AND 12 THEN make_date(ano, mes, 1) END FROM fleet_counts
  UNION ALL SELECT 'job_moves', sigla_uf, CASE WHEN mes BETWEEN 1 AND 12 THEN make_date(ano, mes, 1) END FROM job_moves
  UNION ALL SELECT 'vaccine_doses', sigla_uf, date_trunc('month', {_DAY})::DATE FROM vaccine_doses),
latest AS (SELECT source, MAX(m) AS top FROM dated GROUP BY 1)
SELECT source, sigla_uf, COUNT(*) AS rows, COUNT(*) - COUNT(m) AS undated, MIN(m) AS first_month, MAX(m) AS last_month,
  COUNT(DISTINCT m) AS months, date_diff('month', MIN(m), MAX(m)) + 1 - COUNT(DISTINCT m) AS gaps,
  date_diff('month', MAX(m), ANY_VALUE(top)) AS lag_months
FROM dated JOIN latest USING (source) GROUP BY 1, 2"""

MUNICIPALITY_YEAR_PANEL_SQL = f"""
WITH v AS (SELECT id_municipio, ano, SUM(quantidade)::BIGINT AS veiculos FROM fleet_counts WHERE mes = 12 GROUP BY 1, 2),
b AS (SELECT id_municipio, ano_competencia AS ano, SUM(valor_parcela) AS total_pago,
  COUNT(DISTINCT nis_favorecido) AS favorecidos FROM benefit_payments GROUP BY 1, 2),
j AS (SELECT id_municipio::VARCHAR AS id_municipio, ano, SUM(saldo_movimentacao)::BIGINT AS saldo_empregos
  FROM job_moves GROUP BY 1, 2),
d AS (SELECT m.id_municipio, year({_DAY}) AS ano, COUNT(DISTINCT id_documento) AS doses FROM vaccine_doses
  JOIN municipality_dir m ON m.id_municipio_6 = id_municipio_estabelecimento GROUP BY 1, 2),
k AS (SELECT id_municipio, ano FROM v UNION SELECT id_municipio, ano FROM b UNION SELECT id_municipio, ano FROM j
  UNION SELECT id_municipio, ano FROM d),
n AS (SELECT id_municipio, MIN(nome) AS nome_municipio, MIN(nome_regiao) AS nome_regiao FROM municipality_dir GROUP BY 1)
SELECT id_municipio, ano, nome_municipio, nome_regiao, veiculos, total_pago, favorecidos, saldo_empregos, doses
FROM k JOIN n USING (id_municipio) LEFT JOIN v USING (id_municipio, ano) LEFT JOIN b USING (id_municipio, ano)
LEFT JOIN j USING (id_municipio, ano) LEFT JOIN d USING (id_municipio, ano) WHERE ano IS NOT NULL"""
