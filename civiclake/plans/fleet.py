"""Vehicle fleet jobs: level loads, chart data, pivots and December trends.

``fleet_counts`` holds registered vehicles per municipality, month and
vehicle type; several rows of the same key add up.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake.config import ExtractRequest, Family, Level
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.explore import chart_aggregate, chart_pivot
from civiclake.plans.extract import load_dataset
from civiclake.session import job_dir
from civiclake.sinks import snapshot
from civiclake.sources.tables import read_municipality_dir, read_table

TABLE = "fleet_counts"

# The five vehicle types shown as columns of the region pivot, spelt exactly
# as the register writes them (other spellings are not counted).
PIVOT_TYPES = ("AUTOMOVEL", "MOTOCICLETA", "CAMINHONETE", "CAMINHAO", "ONIBUS")


def fleet_request(level: Level, year_from: int = 2018, state: str | None = "SP",
                  limit: int | None = 50_000) -> ExtractRequest:
    return ExtractRequest(table=TABLE, level=level, year_from=year_from, state=state,
                          limit=limit, family=Family.QUANTITY)


def load_fleet(spark: SparkSession, base_dir: str, request: ExtractRequest,
               observation: Observation | None = None) -> DataFrame:
    """Load vehicle counts for any request (see ``load_dataset``)."""
    facts = read_table(spark, base_dir, TABLE)
    directory = read_municipality_dir(spark, base_dir) if request.level is Level.MUNICIPALITY else None
    return load_dataset(facts, directory, request, observation)


def load_fleet_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per municipality, month and type in SP since 2018, capped at 50,000
    newest groups, named from the directory, dated and delivered oldest first."""
    return load_fleet(spark, base_dir, fleet_request(Level.MUNICIPALITY))


def load_fleet_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per state, month and type since 2018 (no state filter), capped and dated."""
    return load_fleet(spark, base_dir, fleet_request(Level.STATE, state=None))


def load_fleet_national(spark: SparkSession, base_dir: str) -> DataFrame:
    """National vehicles per month and type since 2018; the state choice is ignored."""
    return load_fleet(spark, base_dir, fleet_request(Level.NATIONAL, state="SP"))


def loaded_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the municipality-level load delivers after its cap and name join."""
    return load_fleet_by_municipality(spark, base_dir).agg(F.count(F.lit(1)).alias("rows"))


def snapshot_extract(spark: SparkSession, base_dir: str, root: str | None = None, ttl_seconds: int = 3600,
                     now=time.time) -> DataFrame:
    """The municipality-level load, stored under its request key and reused for an hour.

    The extract is written partitioned by ``ano``; an identical request within
    ``ttl_seconds`` reads the stored rows without touching the sources, and
    after expiry the extract is recomputed and the key points at the new copy.
    """
    request = fleet_request(Level.MUNICIPALITY)
    key = {**request.key(), "source": base_dir}
    root = root or job_dir(spark, "extract_snapshots")
    return snapshot.snapshot_extract(spark, lambda: load_fleet(spark, base_dir, request), root, key,
                                     ttl_seconds=ttl_seconds, partition_by=("ano",), now=now)


def fleet_type_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle-type labels that differ only in accents, case or surrounding spaces.

    One row per spelling whose comparison key has two or more spellings, with
    the rows and vehicles each spelling carries, so the register can be
    cleaned before totals per type are trusted.
    """
    from civiclake.functions.text import label_key
    rows = read_table(spark, base_dir, TABLE).where(F.col("tipo_veiculo").isNotNull())
    per_spelling = rows.groupBy(label_key(F.col("tipo_veiculo")).alias("tipo_normalizado"), "tipo_veiculo").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantidade").alias("quantidade"))
    spellings = per_spelling.groupBy("tipo_normalizado").agg(F.count(F.lit(1)).alias("spellings"))
    return per_spelling.join(spellings.where(F.col("spellings") >= 2), "tipo_normalizado") \
        .select("tipo_normalizado", "tipo_veiculo", "rows", "quantidade", "spellings")


def chart_fleet_by_type(spark: SparkSession, base_dir: str, states=("SP", "RJ", "MG"),
                        year_from: int = 2015, top: int = 10) -> DataFrame:
    """Chart data: totals and spread of vehicle counts per type, top types by total."""
    rows = read_table(spark, base_dir, TABLE).select("sigla_uf", "ano", "tipo_veiculo", "quantidade", "id_municipio")
    return chart_aggregate(
        rows, ["tipo_veiculo"],
        {"total": ("sum", "quantidade"), "rows": ("count", "*"), "municipalities": ("distinct", "id_municipio"),
         "min_qty": ("min", "quantidade"), "max_qty": ("max", "quantidade"), "median_qty": ("median", "quantidade")},
        equals={"sigla_uf": states}, ranges={"ano": (year_from, None)}, top=top, order_by="total")


def pivot_fleet_type_by_region(spark: SparkSession, base_dir: str, year: int = 2024,
                               month: int = 12) -> DataFrame:
    """Table view: one month's vehicles per region (rows) and vehicle type (columns)."""
    rows = (read_table(spark, base_dir, TABLE)
            .where((F.col("ano") == year) & (F.col("mes") == month))
            .select("id_municipio", "tipo_veiculo", "quantidade"))
    named = enrich_municipality(rows, read_municipality_dir(spark, base_dir), names=(("nome_regiao", "nome_regiao"),))
    return chart_pivot(named, ["nome_regiao"], "tipo_veiculo", ("sum", "quantidade"), PIVOT_TYPES)


def fleet_december_trend_by_region(spark: SparkSession, base_dir: str, month: int = 12) -> DataFrame:
    """Historical trend of the December vehicle stock per year and region."""
    rows = read_table(spark, base_dir, TABLE).where(F.col("mes") == month).select("ano", "id_municipio", "quantidade")
    named = enrich_municipality(rows, read_municipality_dir(spark, base_dir), names=(("nome_regiao", "nome_regiao"),))
    return named.groupBy("ano", "nome_regiao").agg(F.sum("quantidade").alias("quantidade"))


# Reference SQL (DuckDB, tables registered as views under their names).

def _fleet_level_sql(keys: str, order_rest: str, where: str, named: bool) -> str:
    join = ("LEFT JOIN municipality_dir m ON c.id_municipio = m.id_municipio" if named else "")
    names = "m.nome AS nome_municipio, m.nome_regiao," if named else ""
    return f"""
WITH capped AS (
  SELECT {keys}, SUM(quantidade) AS quantidade FROM fleet_counts WHERE {where}
  GROUP BY {keys}
  ORDER BY ano DESC NULLS LAST, {order_rest} LIMIT 50000)
SELECT c.*, {names}
       CASE WHEN c.mes BETWEEN 1 AND 12 THEN make_date(c.ano::INT, c.mes::INT, 1) END AS data_referencia
FROM capped c {join}
ORDER BY data_referencia NULLS LAST"""


FLEET_BY_MUNICIPALITY_SQL = _fleet_level_sql(
    "ano, mes, tipo_veiculo, id_municipio",
    "mes ASC NULLS LAST, tipo_veiculo ASC NULLS LAST, id_municipio ASC NULLS LAST",
    "ano >= 2018 AND sigla_uf = 'SP'", named=True)
FLEET_BY_STATE_SQL = _fleet_level_sql(
    "ano, mes, tipo_veiculo, sigla_uf",
    "mes ASC NULLS LAST, tipo_veiculo ASC NULLS LAST, sigla_uf ASC NULLS LAST", "ano >= 2018", named=False)
FLEET_NATIONAL_SQL = _fleet_level_sql(
    "ano, mes, tipo_veiculo", "mes ASC NULLS LAST, tipo_veiculo ASC NULLS LAST", "ano >= 2018", named=False)
FLEET_LOADED_ROWS_SQL = f"SELECT COUNT(*) AS rows FROM ({FLEET_BY_MUNICIPALITY_SQL})"

FLEET_BY_TYPE_CHART_SQL = """
SELECT tipo_veiculo, SUM(quantidade) AS total, COUNT(*) AS rows, COUNT(DISTINCT id_municipio) AS municipalities,
       MIN(quantidade) AS min_qty, MAX(quantidade) AS max_qty, quantile_cont(quantidade, 0.5) AS median_qty
FROM fleet_counts WHERE sigla_uf IN ('SP', 'RJ', 'MG') AND ano >= 2015
GROUP BY tipo_veiculo ORDER BY total DESC NULLS LAST, tipo_veiculo ASC NULLS LAST LIMIT 10"""

FLEET_TYPE_BY_REGION_PIVOT_SQL = """
SELECT m.nome_regiao,
  SUM(CASE WHEN f.tipo_veiculo = 'AUTOMOVEL' THEN f.quantidade END) AS AUTOMOVEL,
  SUM(CASE WHEN f.tipo_veiculo = 'MOTOCICLETA' THEN f.quantidade END) AS MOTOCICLETA,
  SUM(CASE WHEN f.tipo_veiculo = 'CAMINHONETE' THEN f.quantidade END) AS CAMINHONETE,
  SUM(CASE WHEN f.tipo_veiculo = 'CAMINHAO' THEN f.quantidade END) AS CAMINHAO,
  SUM(CASE WHEN f.tipo_veiculo = 'ONIBUS' THEN f.quantidade END) AS ONIBUS
FROM fleet_counts f LEFT JOIN municipality_dir m ON f.id_municipio = m.id_municipio
WHERE f.ano = 2024 AND f.mes = 12 GROUP BY m.nome_regiao"""

FLEET_DECEMBER_BY_REGION_SQL = """
SELECT f.ano, m.nome_regiao, SUM(f.quantidade) AS quantidade
FROM fleet_counts f LEFT JOIN municipality_dir m ON f.id_municipio = m.id_municipio
WHERE f.mes = 12 GROUP BY f.ano, m.nome_regiao"""

FLEET_TYPE_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT upper(trim(translate(tipo_veiculo, 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ',
                                            'AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn'))) AS tipo_normalizado,
         tipo_veiculo, COUNT(*) AS rows, SUM(quantidade) AS quantidade
  FROM fleet_counts WHERE tipo_veiculo IS NOT NULL GROUP BY 1, 2)
SELECT s.*, COUNT(*) OVER (PARTITION BY tipo_normalizado) AS spellings FROM s QUALIFY spellings >= 2"""
