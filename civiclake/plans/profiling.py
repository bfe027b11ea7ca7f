"""Profiles of the employment table and of the payment table.

The employment table (``job_moves``) is the default subject of the profile
report: its shape, column kinds, numeric statistics, distributions, most
frequent values and associations.  ``profile_report`` cleans an extract
first and saves every profile table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import profile as P
from civiclake.operators.sanitize import sanitize
from civiclake.session import job_dir
from civiclake.sinks.versions import new_version_path, record_version
from civiclake.sources.tables import read_table

TABLE = "job_moves"


def _jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def profile_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, duplicate rows and missing cells of the employment table."""
    return P.profile_overview(_jobs(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present, missing and distinct counts and the kind of every employment column."""
    return P.profile_columns(_jobs(spark, base_dir))


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every numeric employment column, with exact quartiles."""
    return P.profile_numeric(_jobs(spark, base_dir))


def profile_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width buckets per numeric employment column."""
    return P.profile_histograms(_jobs(spark, base_dir), bins=10)


def profile_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent values of every text, integer and boolean employment column."""
    return P.profile_top_values(_jobs(spark, base_dir), k=10)


def assoc_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric employment columns."""
    return P.assoc_numeric(_jobs(spark, base_dir))


def assoc_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncertainty coefficients between categorical employment columns."""
    return P.assoc_categorical(_jobs(spark, base_dir))


def assoc_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation ratios of numeric employment columns given categorical ones."""
    return P.assoc_mixed(_jobs(spark, base_dir))


def approx_profile_columns(spark: SparkSession, base_dir: str, sketch_size: int = 14) -> DataFrame:
    """Exact present/missing counts and approximate distinct counts of the payment table.

    One pass: each column keeps a theta sketch of its values as text, which is
    exact up to 2^(sketch_size-1) distinct values at least and within about 1% above.
    """
    df = read_table(spark, base_dir, "benefit_payments")
    one = df.agg(F.count(F.lit(1)).alias("n"), *[
        a for i, c in enumerate(df.columns) for a in (
            F.count(F.col(f"`{c}`")).alias(f"p{i}"),
            F.theta_sketch_estimate(F.theta_sketch_agg(F.col(f"`{c}`").cast("string"), sketch_size)).alias(f"d{i}"))])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"p{i}").alias("present"), (F.col("n") - F.col(f"p{i}")).alias("missing"),
                 F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("long").alias("approx_distinct"))
        for i, c in enumerate(df.columns)])))


def approx_numeric_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000,
                             probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles (rank error at most 1/accuracy) and exact counts per numeric column."""
    df = _jobs(spark, base_dir)
    names = P.numeric_columns(df)
    aggs = []
    for i, c in enumerate(names):
        aggs += [F.count(P.number(c)).alias(f"n{i}"),
                 F.percentile_approx(P.number(c), list(probs), accuracy).alias(f"q{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[j].alias("value"),
                        F.col(f"n{i}").alias("count"))
               for i, c in enumerate(names) for j, p in enumerate(probs)]
    return one.select(F.inline(F.array(*structs)))


PROFILE_TABLES = ("overview", "columns", "numeric", "histograms", "top_values",
                  "assoc_numeric", "assoc_categorical", "assoc_mixed")


def build_profile(df: DataFrame) -> dict[str, DataFrame]:
    """Every profile table of a cleaned DataFrame, keyed by name.

    The column profile (one row per column) is computed once: it is saved and
    its kinds choose the columns of the association tables.
    """
    columns = P.profile_columns(df)
    rows = columns.collect()  # one row per column of the table
    columns = df.sparkSession.createDataFrame(rows, columns.schema)
    kinds = {r["column"]: r["kind"] for r in rows}
    return {
        "overview": P.profile_overview(df),
        "columns": columns,
        "numeric": P.profile_numeric(df),
        "histograms": P.profile_histograms(df),
        "top_values": P.profile_top_values(df),
        "assoc_numeric": P.assoc_numeric(df),
        "assoc_categorical": P.assoc_categorical(df, kinds),
        "assoc_mixed": P.assoc_mixed(df, kinds),
    }


def export_profile(profile: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each profile table as Parquet in a new run folder under ``out_dir`` and record it
    as the newest report (earlier reports stay where they are)."""
    run = new_version_path(out_dir, "report")
    paths = {}
    for name, table in profile.items():
        path = f"{run}/{name}"
        table.coalesce(1).write.mode("errorifexists").parquet(path)
        paths[name] = path
    if profile:
        record_version(next(iter(profile.values())).sparkSession, out_dir, run, tables=sorted(paths))
    return paths


def profile_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the employment table, build its full profile, save it, and list what was saved.

    Returns one row per saved table with its name, location and row count,
    read back from the saved files.
    """
    cleaned = sanitize(_jobs(spark, base_dir))
    out_dir = out_dir or job_dir(spark, "profile_report", base_dir=base_dir)
    paths = export_profile(build_profile(cleaned), out_dir)
    counts = [spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table"),
                                                                 F.lit(path).alias("path"),
                                                                 F.col("count").alias("rows"))
              for name, path in paths.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# Reference SQL (DuckDB, tables registered as views under their names), written out
# for the employment table's columns.

JOB_COLUMNS = (("ano", "BIGINT"), ("mes", "BIGINT"), ("sigla_uf", "VARCHAR"), ("id_municipio", "BIGINT"),
               ("secao", "VARCHAR"), ("cbo_2002", "VARCHAR"), ("categoria", "BIGINT"),
               ("grau_instrucao", "BIGINT"), ("idade", "BIGINT"), ("sexo", "BIGINT"), ("raca_cor", "BIGINT"),
               ("tipo_movimentacao", "BIGINT"), ("saldo_movimentacao", "BIGINT"), ("salario_mensal", "DOUBLE"),
               ("horas_contratuais", "DOUBLE"), ("competencia_declaracao", "BIGINT"),
               ("indicador_fora_prazo", "BOOLEAN"))
_JOB_NUMERIC = [c for c, t in JOB_COLUMNS if t in ("BIGINT", "DOUBLE")]


def _present(c: str, t: str) -> str:
    if t == "DOUBLE":
        # Through text, because DuckDB folds isnan() away using Parquet statistics, which omit NaN.
        return f"CASE WHEN NOT isnan({c}::VARCHAR::DOUBLE) THEN {c} END"
    if t == "BIGINT":
        return f"{c}::DOUBLE"
    return c


_MISSING = " + ".join(f"(CASE WHEN {_present(c, t)} IS NULL THEN 1 ELSE 0 END)" for c, t in JOB_COLUMNS)

JOB_PROFILE_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS rows, {len(JOB_COLUMNS)}::BIGINT AS columns,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM job_moves)) AS duplicate_rows,
       SUM({_MISSING})::BIGINT AS missing_cells,
       SUM({_MISSING}) / (COUNT(*) * {len(JOB_COLUMNS)}) AS missing_share
FROM job_moves"""


def _column_profile(c: str, t: str) -> str:
    v = _present(c, t)
    if t == "BOOLEAN":
        kind = "'boolean'"
    elif t in ("BIGINT", "DOUBLE"):
        kind = (f"CASE WHEN COUNT(*) FILTER (WHERE {v} IS NOT NULL AND {v} NOT IN (0, 1)) = 0 THEN 'boolean' "
                f"WHEN COUNT(DISTINCT {v}) <= 10 THEN 'categorical' ELSE 'numeric' END")
    else:
        kind = f"CASE WHEN COUNT(DISTINCT {v}) <= 100 THEN 'categorical' ELSE 'text' END"
    return (f"SELECT '{c}' AS column, COUNT({v}) AS present, COUNT(*) - COUNT({v}) AS missing, "
            f"COUNT(DISTINCT {v}) AS distinct, {kind} AS kind FROM job_moves")


JOB_PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_column_profile(c, t) for c, t in JOB_COLUMNS)


def _numeric_profile(c: str, t: str) -> str:
    v = _present(c, t)
    return f"""
SELECT '{c}' AS column, COUNT(v) AS count, MIN(v) AS min, MAX(v) AS max, SUM(v) AS sum, AVG(v) AS mean,
       CASE WHEN COUNT(v) >= 2 THEN VAR_SAMP(v) END AS variance,
       CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS stddev,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
       CASE WHEN SUM((v - m) * (v - m)) > 0
            THEN (SUM((v - m) ^ 3) / COUNT(v)) / ((SUM((v - m) ^ 2) / COUNT(v)) ^ 1.5) END AS skewness,
       CASE WHEN SUM((v - m) * (v - m)) > 0
            THEN (SUM((v - m) ^ 4) / COUNT(v)) / ((SUM((v - m) ^ 2) / COUNT(v)) ^ 2) - 3 END AS kurtosis,
       COUNT(*) FILTER (WHERE v = 0) AS zeros
FROM (SELECT {v} AS v, AVG({v}) OVER () AS m FROM job_moves)"""


JOB_PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(_numeric_profile(c, t) for c, t in JOB_COLUMNS
                                                if t in ("BIGINT", "DOUBLE"))


def _histogram(c: str, t: str) -> str:
    v = _present(c, t)
    return f"""
SELECT '{c}' AS column, bucket, lo + bucket * (hi - lo) / 10 AS lower, lo + (bucket + 1) * (hi - lo) / 10 AS upper,
       COUNT(*) AS count
FROM (SELECT (CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 10), 9) END)::INT AS bucket, lo, hi
      FROM (SELECT {v} AS v, MIN({v}) OVER () AS lo, MAX({v}) OVER () AS hi FROM job_moves) WHERE v IS NOT NULL)
GROUP BY bucket, lo, hi"""


JOB_PROFILE_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_histogram(c, t) for c, t in JOB_COLUMNS
                                                   if t in ("BIGINT", "DOUBLE"))

_TOP_VALUE_COLUMNS = [c for c, t in JOB_COLUMNS if t != "DOUBLE"]

JOB_PROFILE_TOP_VALUES_SQL = """
WITH v AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, {c}::VARCHAR AS value FROM job_moves WHERE {c} IS NOT NULL"
    for c in _TOP_VALUE_COLUMNS) + """),
counts AS (SELECT col, value, COUNT(*) AS count, SUM(COUNT(*)) OVER (PARTITION BY col) AS present
           FROM v GROUP BY 1, 2)
SELECT col AS "column", (row_number() OVER (PARTITION BY col ORDER BY count DESC, value))::INT AS rank,
       value, count, count / present AS share
FROM counts QUALIFY rank <= 10"""


def _correlation(a: str, b: str) -> str:
    ta, tb = dict(JOB_COLUMNS)[a], dict(JOB_COLUMNS)[b]
    x, y = _present(a, ta), _present(b, tb)
    return f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, COUNT(*) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(x) > 0 AND STDDEV_POP(y) > 0
            THEN COVAR_POP(x, y) / (STDDEV_POP(x) * STDDEV_POP(y)) END AS correlation
FROM (SELECT {x} AS x, {y} AS y FROM job_moves) WHERE x IS NOT NULL AND y IS NOT NULL"""


JOB_ASSOC_NUMERIC_SQL = "\nUNION ALL\n".join(
    _correlation(_JOB_NUMERIC[i], _JOB_NUMERIC[j])
    for i in range(len(_JOB_NUMERIC)) for j in range(i + 1, len(_JOB_NUMERIC)))
