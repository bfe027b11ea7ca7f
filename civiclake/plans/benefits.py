"""Benefit payment jobs: level loads, trends, lags and regional spreads.

``benefit_payments`` holds one row per instalment paid to a recipient, with
its accrual month (``ano_competencia``/``mes_competencia``) and payment month
(``ano_referencia``/``mes_referencia``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.config import ExtractRequest, Family, Level
from civiclake.functions.dates import first_of_month
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.joins import maybe_broadcast
from civiclake.operators.ordering import order_keys
from civiclake.plans.extract import load_dataset
from civiclake.sources.tables import read_municipality_dir, read_table

TABLE = "benefit_payments"
PAYMENTS_PER_TASK = 500_000  # payments whose recipients one task tells apart in memory


def benefit_request(level: Level, year_from: int = 2018, state: str | None = "SP",
                    limit: int | None = 50_000) -> ExtractRequest:
    return ExtractRequest(table=TABLE, level=level, year_from=year_from, state=state,
                          limit=limit, family=Family.BENEFITS)


def load_benefits(spark: SparkSession, base_dir: str, request: ExtractRequest,
                  observation: Observation | None = None) -> DataFrame:
    """Load benefit payments for any request (see ``load_dataset``)."""
    facts = read_table(spark, base_dir, TABLE)
    wants_names = request.level in (Level.MUNICIPALITY, Level.RAW)
    directory = read_municipality_dir(spark, base_dir) if wants_names else None
    return load_dataset(facts, directory, request, observation)


def load_benefits_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money paid and recipient rows per municipality and accrual month in SP since 2018,
    capped at the 50,000 newest groups, with names, newest month first."""
    return load_benefits(spark, base_dir, benefit_request(Level.MUNICIPALITY))


def load_benefits_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money paid and recipient rows per state and accrual month since 2018, newest first."""
    return load_benefits(spark, base_dir, benefit_request(Level.STATE, state=None))


def load_benefits_national(spark: SparkSession, base_dir: str) -> DataFrame:
    """National money paid and recipient rows per accrual month since 2018, newest first."""
    return load_benefits(spark, base_dir, benefit_request(Level.NATIONAL, state="SP"))


def load_raw_benefit_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 50,000 raw payment rows of SP with municipality names.

    The raw path looks for a column named ``ano`` only, so this table gets no
    year filter and no order (a warning is logged).
    """
    return load_benefits(spark, base_dir, benefit_request(Level.RAW))


def benefit_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money paid, instalments and distinct recipients per accrual month."""
    rows = read_table(spark, base_dir, TABLE)
    month = first_of_month("ano_competencia", "mes_competencia").alias("mes_inicio")
    return rows.groupBy(month).agg(F.sum("valor_parcela").alias("total_pago"),
                                   F.count(F.lit(1)).alias("parcelas"),
                                   F.count_distinct("nis_favorecido").alias("favorecidos"))


def benefit_payment_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instalments and money per number of months between accrual and payment."""
    rows = read_table(spark, base_dir, TABLE)
    lag = ((F.col("ano_referencia") * 12 + F.col("mes_referencia"))
           - (F.col("ano_competencia") * 12 + F.col("mes_competencia"))).alias("lag_months")
    return rows.groupBy(lag).agg(F.count(F.lit(1)).alias("parcelas"),
                                 F.sum("valor_parcela").alias("total_pago"))


def benefit_top_municipalities(spark: SparkSession, base_dir: str, year: int = 2024,
                               top: int = 20) -> DataFrame:
    """The municipalities receiving the most money in one accrual year, ranked, with names."""
    rows = read_table(spark, base_dir, TABLE).where(
        (F.col("ano_competencia") == year) & F.col("id_municipio").isNotNull())
    totals = rows.groupBy("id_municipio").agg(F.sum("valor_parcela").alias("total_pago"),
                                              F.count_distinct("nis_favorecido").alias("favorecidos"))
    ranked = totals.orderBy(*order_keys(["total_pago"], ["id_municipio"])).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(*order_keys(["total_pago"], ["id_municipio"]))).cast("int"))
    # One listing per code: the smallest name in code-point order.
    directory = read_municipality_dir(spark, base_dir).groupBy("id_municipio").agg(
        F.min(F.struct(F.isnull("nome"), "nome", "nome_regiao")).alias("__d"))
    directory, _ = maybe_broadcast(directory)
    named = ranked.join(directory, "id_municipio", "left")
    return named.select("rank", "id_municipio", "total_pago", "favorecidos",
                        F.col("__d.nome").alias("nome_municipio"),
                        F.col("__d.nome_regiao").alias("nome_regiao"))


def benefit_amount_stats_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data: count, mean, sample deviation, min and max of amounts per region and year."""
    rows = (read_table(spark, base_dir, TABLE).where(F.col("valor_parcela").isNotNull())
            .select("id_municipio", "ano_competencia", F.col("valor_parcela").cast("double").alias("v")))
    named = enrich_municipality(rows, read_municipality_dir(spark, base_dir),
                                names=(("nome_regiao", "nome_regiao"),))
    return named.groupBy("nome_regiao", "ano_competencia").agg(
        F.count(F.lit(1)).alias("parcelas"), F.avg("v").alias("mean_valor"),
        F.stddev_samp("v").alias("stddev_valor"), F.min("v").alias("min_valor"),
        F.max("v").alias("max_valor"))


def benefit_recipients_multi_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipients paid in two or more municipalities in the same accrual month, for review.

    Keyed by the recipient id (``nis_favorecido``), never by the masked tax
    id, which different people can share.  Few recipients have several
    payments in a month, so counting before the shuffle would hold nearly all
    payments of a task in memory and save nothing.  The payments are dealt out
    by recipient and month instead, to more tasks the more there are.
    """
    payments = read_table(spark, base_dir, TABLE)
    recipient = ["ano_competencia", "mes_competencia", "nis_favorecido"]
    rows = payments.where(F.col("id_municipio").isNotNull()).select(*recipient, "id_municipio", "valor_parcela") \
        .repartition(payments.count() // PAYMENTS_PER_TASK + 1, *recipient)
    per_recipient = rows.groupBy(*recipient).agg(
        F.count_distinct("id_municipio").alias("municipalities"), F.count(F.lit(1)).alias("parcelas"),
        F.sum("valor_parcela").alias("total_pago"))
    return per_recipient.where(F.col("municipalities") >= 2)


def approx_distinct_recipients_by_state(spark: SparkSession, base_dir: str,
                                        relative_error: float = 0.01) -> DataFrame:
    """Exact instalments and approximate distinct recipients per state and accrual year.

    HyperLogLog++ sketches merge map-side, so the estimate costs one pass and
    fixed memory per group however many recipients a state has.
    """
    rows = read_table(spark, base_dir, TABLE)
    return rows.groupBy("sigla_uf", "ano_competencia").agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.approx_count_distinct("nis_favorecido", relative_error).alias("approx_recipients"))


def benefit_recipient_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality and accrual month: recipients who join, stay, return, and leave after it.

    A recipient's months are gathered once for the whole table, so moving to another
    municipality is neither joining nor leaving. Leaving is unknown in the latest month.
    """
    month = F.col("ano_competencia") * 12 + F.col("mes_competencia") - 1
    paid = read_table(spark, base_dir, TABLE).select("nis_favorecido", month.alias("month"), "id_municipio")
    latest = paid.agg(F.max("month")).first()[0]
    # A struct keeps null municipalities, which collect_set would drop.
    months = paid.groupBy("nis_favorecido", "month").agg(F.collect_set(F.struct("id_municipio")).alias("places"))
    own = Window.partitionBy("nis_favorecido").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    flows = months.select("month", "places", before.alias("before"), after.alias("after")) \
        .select("month", F.explode("places").alias("place"), "before", "after")
    stayed = F.col("before") == F.col("month") - 1
    leaving = F.count_if(F.col("after").isNull() | (F.col("after") > F.col("month") + 1))
    counted = flows.groupBy("month", F.col("place.id_municipio").alias("id_municipio")).agg(
        F.count("*").alias("recipients"), F.count_if(F.col("before").isNull()).alias("joined"), F.count_if(stayed).alias("stayed"),
        F.count_if(~stayed).alias("returned"), leaving.alias("leaving"))
    return counted.select(
        F.floor(F.col("month") / 12).alias("ano_competencia"), (F.col("month") % 12 + 1).alias("mes_competencia"), "id_municipio",
        "recipients", "joined", "stayed", "returned", F.when(F.col("month") < F.lit(latest), F.col("leaving")).alias("leaving"))


# Reference SQL (DuckDB, tables registered as views under their names).

def _benefit_level_sql(geo: str | None, where: str, named: bool) -> str:
    keys = "ano_competencia, mes_competencia" + (f", {geo}" if geo else "")
    order = "ano_competencia DESC NULLS LAST, mes_competencia DESC NULLS LAST" + (
        f", {geo} ASC NULLS LAST" if geo else "")
    join = "LEFT JOIN municipality_dir m ON c.id_municipio = m.id_municipio" if named else ""
    names = ", m.nome AS nome_municipio, m.nome_regiao" if named else ""
    return f"""
WITH capped AS (
  SELECT {keys}, SUM(valor_parcela) AS total_pago_reais, COUNT(cpf_favorecido) AS total_beneficiarios
  FROM benefit_payments WHERE {where} GROUP BY {keys} ORDER BY {order} LIMIT 50000)
SELECT c.*{names} FROM capped c {join}"""


BENEFITS_BY_MUNICIPALITY_SQL = _benefit_level_sql("id_municipio", "ano_competencia >= 2018 AND sigla_uf = 'SP'",
                                                  named=True)
BENEFITS_BY_STATE_SQL = _benefit_level_sql("sigla_uf", "ano_competencia >= 2018", named=False)
BENEFITS_NATIONAL_SQL = _benefit_level_sql(None, "ano_competencia >= 2018", named=False)

# Exact while the state holds at most 50,000 rows; beyond that any subset of that size is right.
RAW_BENEFIT_PAYMENTS_SQL = """
SELECT b.*, m.nome AS nome_municipio, m.nome_regiao
FROM (SELECT * FROM benefit_payments WHERE sigla_uf = 'SP' LIMIT 50000) b
LEFT JOIN municipality_dir m ON b.id_municipio = m.id_municipio"""

BENEFIT_MONTHLY_TREND_SQL = """
SELECT CASE WHEN mes_competencia BETWEEN 1 AND 12
            THEN make_date(ano_competencia::INT, mes_competencia::INT, 1) END AS mes_inicio,
       SUM(valor_parcela) AS total_pago, COUNT(*) AS parcelas, COUNT(DISTINCT nis_favorecido) AS favorecidos
FROM benefit_payments GROUP BY 1"""

BENEFIT_PAYMENT_LAG_SQL = """
SELECT (ano_referencia * 12 + mes_referencia) - (ano_competencia * 12 + mes_competencia) AS lag_months,
       COUNT(*) AS parcelas, SUM(valor_parcela) AS total_pago
FROM benefit_payments GROUP BY 1"""

BENEFIT_TOP_MUNICIPALITIES_SQL = """
WITH totals AS (
  SELECT id_municipio, SUM(valor_parcela) AS total_pago, COUNT(DISTINCT nis_favorecido) AS favorecidos
  FROM benefit_payments WHERE ano_competencia = 2024 AND id_municipio IS NOT NULL GROUP BY id_municipio),
ranked AS (
  SELECT (row_number() OVER (ORDER BY total_pago DESC NULLS LAST, id_municipio))::INT AS rank, *
  FROM totals QUALIFY rank <= 20),
first_name AS (SELECT id_municipio, MIN(nome) AS nome FROM municipality_dir GROUP BY 1),
listing AS (
  SELECT d.id_municipio, d.nome, MIN(d.nome_regiao) AS nome_regiao
  FROM municipality_dir d JOIN first_name f ON d.id_municipio = f.id_municipio AND d.nome = f.nome
  GROUP BY 1, 2)
SELECT r.rank, r.id_municipio, r.total_pago, r.favorecidos, l.nome AS nome_municipio, l.nome_regiao
FROM ranked r LEFT JOIN listing l ON r.id_municipio = l.id_municipio"""

BENEFIT_AMOUNT_STATS_BY_REGION_SQL = """
SELECT m.nome_regiao, b.ano_competencia, COUNT(*) AS parcelas, AVG(b.valor_parcela::DOUBLE) AS mean_valor,
       STDDEV_SAMP(b.valor_parcela::DOUBLE) AS stddev_valor, MIN(b.valor_parcela)::DOUBLE AS min_valor,
       MAX(b.valor_parcela)::DOUBLE AS max_valor
FROM benefit_payments b LEFT JOIN municipality_dir m ON b.id_municipio = m.id_municipio
WHERE b.valor_parcela IS NOT NULL GROUP BY 1, 2"""

RECIPIENTS_MULTI_MUNICIPALITY_SQL = """
SELECT ano_competencia, mes_competencia, nis_favorecido, COUNT(DISTINCT id_municipio) AS municipalities,
       COUNT(*) AS parcelas, SUM(valor_parcela) AS total_pago
FROM benefit_payments WHERE id_municipio IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT id_municipio) >= 2"""

RECIPIENT_FLOWS_SQL = """
WITH p AS (SELECT DISTINCT ano_competencia * 12 + mes_competencia AS m, ano_competencia, mes_competencia, id_municipio, nis_favorecido
           FROM benefit_payments),
u AS (SELECT DISTINCT m, nis_favorecido FROM p),
f AS (SELECT nis_favorecido, MIN(m) AS first_m FROM u GROUP BY 1)
SELECT ano_competencia, mes_competencia, id_municipio, COUNT(*) AS recipients, COUNT(*) FILTER (first_m = p.m) AS joined,
       COUNT(b.m) AS stayed, COUNT(*) FILTER (first_m < p.m AND b.m IS NULL) AS returned,
       CASE WHEN p.m < (SELECT MAX(m) FROM u) THEN COUNT(*) FILTER (a.m IS NULL) END AS leaving
FROM p JOIN f USING (nis_favorecido) LEFT JOIN u b ON b.nis_favorecido = p.nis_favorecido AND b.m = p.m - 1
LEFT JOIN u a ON a.nis_favorecido = p.nis_favorecido AND a.m = p.m + 1
GROUP BY p.m, ano_competencia, mes_competencia, id_municipio"""
