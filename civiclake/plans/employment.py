"""Formal-employment jobs over ``job_moves`` (one row per hiring or separation).

``saldo_movimentacao`` is +1 for a hire and -1 for a separation; rows are
placed in their accrual month (``ano``/``mes``) even when declared late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake.config import ExtractRequest, Family, Level
from civiclake.functions.dates import first_of_month
from civiclake.operators.enrich import code_as_text, enrich_municipality
from civiclake.operators.explore import chart_density
from civiclake.operators.quantiles import exact_percentiles
from civiclake.plans.extract import load_dataset
from civiclake.sources.tables import read_municipality_dir, read_table

TABLE = "job_moves"


def _balance_measures():
    saldo = F.col("saldo_movimentacao")
    return [F.count_if(saldo == 1).alias("admissoes"), F.count_if(saldo == -1).alias("desligamentos"),
            F.sum(saldo).alias("saldo")]


def load_raw_job_moves(spark: SparkSession, base_dir: str, year_from: int = 2018, state: str = "SP",
                       limit: int | None = 50_000, observation: Observation | None = None) -> DataFrame:
    """Newest raw moves of one state since a first year, capped, named and dated.

    The municipality code becomes whole-number text for the name join. An
    ``observation`` receives the delivered row count once the rows are written.
    """
    request = ExtractRequest(table=TABLE, level=Level.RAW, year_from=year_from, state=state,
                             limit=limit, family=Family.RAW)
    return load_dataset(read_table(spark, base_dir, TABLE), read_municipality_dir(spark, base_dir), request,
                        observation)


def employment_balance_by_municipality(spark: SparkSession, base_dir: str,
                                       year_from: int = 2018) -> DataFrame:
    """Hires, separations and net balance per municipality and month, named and dated."""
    rows = read_table(spark, base_dir, TABLE).where(F.col("ano") >= year_from)
    rows = code_as_text(rows.select("ano", "mes", "id_municipio", "saldo_movimentacao"), "id_municipio")
    balance = rows.groupBy("ano", "mes", "id_municipio").agg(*_balance_measures())
    named = enrich_municipality(balance, read_municipality_dir(spark, base_dir))
    return named.withColumn("data_referencia", first_of_month("ano", "mes"))


def employment_balance_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net job balance with hires and separations per state and accrual month, all years."""
    rows = read_table(spark, base_dir, TABLE)
    return rows.groupBy("sigla_uf", "ano", "mes").agg(*_balance_measures())


def late_declarations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of moves declared after their accrual month, and the longest delay, per month."""
    rows = read_table(spark, base_dir, TABLE)
    declared = F.col("competencia_declaracao")
    accrual = F.col("ano") * 100 + F.col("mes")
    delay = (F.floor(declared / 100) * 12 + declared % 100) - (F.col("ano") * 12 + F.col("mes"))
    late = declared > accrual
    out = rows.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(late).alias("late"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("long").alias("max_delay_months"))
    return out.select("ano", "mes", "moves", "late", (F.col("late") / F.col("moves")).alias("late_share"),
                      "max_delay_months")


def job_salary_by_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data: hires, mean, exact median and maximum monthly salary per economic section.

    Count, mean and maximum are computed in the median's sketch pass; the
    table's row count bounds the section sizes.
    """
    moves = read_table(spark, base_dir, TABLE)
    hires = moves.where(F.col("saldo_movimentacao") == 1).select("secao", "salario_mensal")
    out = exact_percentiles(hires, ["secao"], "salario_mensal", {"median_salary": 0.5},
                            max_group_size=moves.count(),
                            extra={"hires": F.count, "mean_salary": F.avg, "max_salary": F.max})
    return out.select("secao", "hires", "mean_salary", "median_salary", "max_salary")


def job_age_salary_density(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Chart data: counts of moves on a bins-by-bins grid of age against salary."""
    return chart_density(read_table(spark, base_dir, TABLE), "idade", "salario_mensal", bins)


def _late_growth(known: DataFrame) -> dict[str, list[float]]:
    """Per kind of move: how much its count grows from a delay of k months to one of k + 1, for k = 0, 1, ...

    Measured on months old enough to have both counts. One row per kind and month of delay is read.
    """
    cells = known.groupBy("kind", "age", "delay").agg(F.count("*").alias("n")).where("age >= 1 and delay <= age")
    steps = cells.withColumn("k", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)))
    sums = steps.groupBy("kind", "k").agg(F.sum("n").alias("then"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n"))).alias("first"))
    growth: dict[str, list[float]] = {}
    for row in sums.orderBy("kind", "k").collect():
        series = growth.setdefault(row["kind"], [])
        series += [1.0] * (row["k"] - len(series)) + [row["then"] / row["first"] if row["first"] else 1.0]
    return growth


def estimate_late_job_moves(spark: SparkSession, base_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    """Hires and separations per state and month, and how many there will be once late declarations are in.

    Only what was declared up to ``year`` and ``month`` is known. A month that is k months
    old grows by what older months still gained after that delay.
    """
    accrued, declared = F.col("ano") * 12 + F.col("mes"), F.col("competencia_declaracao")
    declared = F.floor(declared / 100) * 12 + declared % 100
    now = year * 12 + month
    known = read_table(spark, base_dir, TABLE).where((accrued <= now) & (declared <= now)).select(
        "sigla_uf", "ano", "mes", (now - accrued).alias("age"), F.greatest(declared - accrued, F.lit(0)).alias("delay"),
        F.when(F.col("saldo_movimentacao") == 1, "admissoes").when(F.col("saldo_movimentacao") == -1, "desligamentos").alias("kind"))
    growth = _late_growth(known.where("kind is not null"))

    def estimate(kind: str) -> Column:
        later = [1.0]
        for factor in reversed(growth.get(kind, [])):
            later.append(later[-1] * factor)
        factors = F.array(*map(F.lit, reversed(later)))
        return F.col(kind) * F.coalesce(F.get(factors, F.col("age").cast("int")), F.lit(1.0))

    kinds = ("admissoes", "desligamentos")
    counts = known.groupBy("sigla_uf", "ano", "mes", "age").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    return counts.select("sigla_uf", "ano", "mes", *kinds, estimate("admissoes").alias("admissoes_estimadas"),
                         estimate("desligamentos").alias("desligamentos_estimados"))


# Reference SQL (DuckDB, tables registered as views under their names).  NaN tests go
# through text because DuckDB folds isnan() away using Parquet statistics, which omit NaN.

# Exact while the state holds at most 50,000 rows since the first year.
RAW_JOB_MOVES_SQL = """
WITH capped AS (
  SELECT * REPLACE (id_municipio::VARCHAR AS id_municipio) FROM job_moves
  WHERE ano >= 2018 AND sigla_uf = 'SP' ORDER BY ano DESC, mes DESC LIMIT 50000)
SELECT c.*, m.nome AS nome_municipio, m.nome_regiao,
       CASE WHEN c.mes BETWEEN 1 AND 12 THEN make_date(c.ano::INT, c.mes::INT, 1) END AS data_referencia
FROM capped c LEFT JOIN municipality_dir m ON c.id_municipio = m.id_municipio"""

EMPLOYMENT_BALANCE_BY_MUNICIPALITY_SQL = """
WITH b AS (
  SELECT ano, mes, id_municipio::VARCHAR AS id_municipio,
         COUNT(*) FILTER (WHERE saldo_movimentacao = 1) AS admissoes,
         COUNT(*) FILTER (WHERE saldo_movimentacao = -1) AS desligamentos,
         SUM(saldo_movimentacao) AS saldo
  FROM job_moves WHERE ano >= 2018 GROUP BY 1, 2, 3)
SELECT b.*, m.nome AS nome_municipio, m.nome_regiao,
       CASE WHEN b.mes BETWEEN 1 AND 12 THEN make_date(b.ano::INT, b.mes::INT, 1) END AS data_referencia
FROM b LEFT JOIN municipality_dir m ON b.id_municipio = m.id_municipio"""

EMPLOYMENT_BALANCE_BY_STATE_MONTH_SQL = """
SELECT sigla_uf, ano, mes, COUNT(*) FILTER (WHERE saldo_movimentacao = 1) AS admissoes,
       COUNT(*) FILTER (WHERE saldo_movimentacao = -1) AS desligamentos, SUM(saldo_movimentacao) AS saldo
FROM job_moves GROUP BY 1, 2, 3"""

LATE_DECLARATIONS_BY_MONTH_SQL = """
SELECT ano, mes, COUNT(*) AS moves, COUNT(*) FILTER (WHERE competencia_declaracao > ano * 100 + mes) AS late,
       COUNT(*) FILTER (WHERE competencia_declaracao > ano * 100 + mes) / COUNT(*) AS late_share,
       COALESCE(MAX(CASE WHEN competencia_declaracao > ano * 100 + mes
                         THEN (competencia_declaracao // 100) * 12 + competencia_declaracao % 100 - (ano * 12 + mes)
                    END), 0) AS max_delay_months
FROM job_moves GROUP BY 1, 2"""

SALARY_BY_SECTION_SQL = """
SELECT secao, COUNT(*) AS hires, AVG(salario_mensal) AS mean_salary,
       quantile_cont(salario_mensal, 0.5) AS median_salary, MAX(salario_mensal) AS max_salary
FROM job_moves WHERE saldo_movimentacao = 1 AND salario_mensal IS NOT NULL
  AND NOT isnan(salario_mensal::VARCHAR::DOUBLE)
GROUP BY secao"""

AGE_SALARY_DENSITY_SQL = """
WITH r AS (SELECT idade::DOUBLE AS x, salario_mensal AS y FROM job_moves
           WHERE idade IS NOT NULL AND salario_mensal IS NOT NULL
             AND NOT isnan(salario_mensal::VARCHAR::DOUBLE)),
     b AS (SELECT MIN(x) AS lx, MAX(x) AS hx, MIN(y) AS ly, MAX(y) AS hy FROM r)
SELECT (CASE WHEN hx = lx THEN 0 ELSE least(floor((x - lx) / (hx - lx) * 20), 19) END)::INT AS x_bucket,
       (CASE WHEN hy = ly THEN 0 ELSE least(floor((y - ly) / (hy - ly) * 20), 19) END)::INT AS y_bucket,
       COUNT(*) AS count
FROM r, b GROUP BY 1, 2"""

LATE_JOB_MOVES_SQL = """
WITH known AS (
  SELECT sigla_uf, ano, mes, saldo_movimentacao AS s, 2024 * 12 + 12 - ano * 12 - mes AS age,
         GREATEST(competencia_declaracao // 100 * 12 + competencia_declaracao % 100 - ano * 12 - mes, 0) AS delay
  FROM job_moves WHERE ano * 100 + mes <= 202412 AND competencia_declaracao <= 202412),
growth AS (
  SELECT s, k, COUNT(*) FILTER (delay <= k + 1) / NULLIF(COUNT(*) FILTER (delay <= k), 0) AS g
  FROM known, range(0, 400) AS steps(k) WHERE age >= k + 1 GROUP BY s, k),
later AS (SELECT a AS age, s, PRODUCT(COALESCE(g, 1)) AS f FROM growth, range(0, 400) AS ages(a) WHERE k >= a GROUP BY a, s),
counts AS (SELECT sigla_uf, ano, mes, age, COUNT(*) FILTER (s = 1) AS admissoes, COUNT(*) FILTER (s = -1) AS desligamentos
           FROM known GROUP BY ALL)
SELECT sigla_uf, ano, mes, admissoes, desligamentos, admissoes * COALESCE(h.f, 1) AS admissoes_estimadas,
       desligamentos * COALESCE(d.f, 1) AS desligamentos_estimados
FROM counts c LEFT JOIN later h ON h.age = c.age AND h.s = 1 LEFT JOIN later d ON d.age = c.age AND d.s = -1"""
