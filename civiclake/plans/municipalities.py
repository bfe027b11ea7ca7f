"""Directory checks: unmatched municipality codes and repeated directory codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.keys import municipality_code_text
from civiclake.operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast
from civiclake.sources.tables import read_municipality_dir, read_table

# Fact tables that carry a municipality code: table, code column, and the
# directory column that code must equal.
CODE_LINKS = (
    ("benefit_payments", "id_municipio", "id_municipio"),
    ("fleet_counts", "id_municipio", "id_municipio"),
    ("job_moves", "id_municipio", "id_municipio"),
    ("vaccine_doses", "id_municipio_estabelecimento", "id_municipio_6"),
)


def unmatched_municipality_keys(spark: SparkSession, base_dir: str, links=CODE_LINKS) -> DataFrame:
    """Codes in the fact tables that the directory does not list, with their row counts.

    Each table is first reduced to one row per code (partial aggregation
    absorbs hot codes), then anti-joined with the directory codes.
    """
    directory = read_municipality_dir(spark, base_dir)
    # One size check for the directory; each key column of it is a subset of its rows.
    _, listed = maybe_broadcast(directory)
    parts = []
    for table, column, directory_column in links:
        facts = read_table(spark, base_dir, table)
        code = municipality_code_text(F.col(column), facts.schema[column].dataType)
        counts = facts.where(F.col(column).isNotNull()).groupBy(code.alias("id_municipio")).agg(
            F.count(F.lit(1)).alias("rows"))
        known = directory.select(F.col(directory_column).alias("id_municipio")).distinct()
        if listed <= MAX_BROADCAST_ROWS:
            known = F.broadcast(known)
        parts.append(counts.join(known, "id_municipio", "left_anti")
                     .select(F.lit(table).alias("source"), "id_municipio", "rows"))
    return reduce(DataFrame.unionByName, parts)


def municipality_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory codes listed more than once, with their listings and distinct names."""
    directory = read_municipality_dir(spark, base_dir)
    return (directory.groupBy("id_municipio")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("nome").alias("distinct_names"))
            .where(F.col("listings") >= 2))


# Reference SQL (DuckDB, tables registered as views under their names).

UNMATCHED_MUNICIPALITY_KEYS_SQL = """
SELECT 'benefit_payments' AS source, id_municipio, COUNT(*) AS rows FROM benefit_payments
WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipality_dir) GROUP BY 2
UNION ALL
SELECT 'fleet_counts', id_municipio, COUNT(*) FROM fleet_counts
WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipality_dir) GROUP BY 2
UNION ALL
SELECT 'job_moves', id_municipio::VARCHAR, COUNT(*) FROM job_moves
WHERE id_municipio IS NOT NULL AND id_municipio::VARCHAR NOT IN (SELECT id_municipio FROM municipality_dir)
GROUP BY 2
UNION ALL
SELECT 'vaccine_doses', id_municipio_estabelecimento, COUNT(*) FROM vaccine_doses
WHERE id_municipio_estabelecimento IS NOT NULL
  AND id_municipio_estabelecimento NOT IN (SELECT id_municipio_6 FROM municipality_dir) GROUP BY 2"""

MUNICIPALITY_KEY_DUPLICATES_SQL = """
SELECT id_municipio, COUNT(*) AS listings, COUNT(DISTINCT nome) AS distinct_names
FROM municipality_dir GROUP BY 1 HAVING COUNT(*) >= 2"""
