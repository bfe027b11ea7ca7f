"""Load every table of the catalog at every level it supports, and list what was delivered."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.config import ACCRUAL_ROLES, ColumnRoles, Family, Level, detect_family
from civiclake.functions.dates import first_of_month
from civiclake.operators.aggregate import benefit_measures, quantity_measures, require
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.filters import filter_year_from
from civiclake.operators.ordering import order_keys
from civiclake.sinks.snapshot import snapshot_extract
from civiclake.sources.tables import TableNotFoundError

log = logging.getLogger("civiclake")

EXTRACT_SECONDS = 3600
DIRECTORY_SECONDS = 86_400
RESULT = "table_id string, level string, status string, rows bigint, total decimal(28,2)"


def period_roles(df: DataFrame) -> ColumnRoles:
    """The roles of the reference period, or of the accrual period in a table that has only that."""
    plain = ColumnRoles()
    return ACCRUAL_ROLES if plain.year not in df.columns and ACCRUAL_ROLES.year in df.columns else plain


def supported_levels(table_id: str) -> list[Level]:
    """Every table has its raw rows; those with an aggregation preset also have the other levels."""
    return [Level.RAW] if detect_family(table_id) is Family.RAW else list(Level)


def aggregate_levels(df: DataFrame, table_id: str, year_from: int | None) -> DataFrame:
    """The municipality, state and national aggregates of a table from one scan, told apart by ``level``.

    Rows are summed per municipality and state first, so the grouping sets that derive
    the three levels work on the small aggregate, not on three copies of every row.
    """
    roles = period_roles(df)
    benefits = detect_family(table_id) is Family.BENEFITS
    require(df, table_id, roles.year, *(("valor_parcela", "cpf_favorecido") if benefits else ("quantidade",)))
    period = [c for c in (roles.year, roles.month, "tipo_veiculo") if c in df.columns]
    measures = benefit_measures() if benefits else quantity_measures()
    fine = filter_year_from(df, year_from, roles.year).groupBy(*period, roles.municipality, roles.state).agg(*measures)
    values = [f for f in fine.schema.fields if f.name not in (*period, roles.municipality, roles.state)]
    level = F.when(F.grouping(roles.municipality) == 0, Level.MUNICIPALITY.value) \
        .when(F.grouping(roles.state) == 0, Level.STATE.value).otherwise(Level.NATIONAL.value)
    return fine.groupingSets([[*period, roles.municipality], [*period, roles.state], period], *period, roles.municipality, roles.state) \
        .agg(level.alias("level"), *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])


def finish_extract(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add municipality and region names and ``data_referencia`` where the columns allow; order by month."""
    roles = period_roles(df)
    if roles.municipality in df.columns:
        df = enrich_municipality(df, directory)
    if {"ano", "mes"} <= set(df.columns):
        df = df.withColumn("data_referencia", first_of_month("ano", "mes"))
    period = [c for c in (roles.year, roles.month) if c in df.columns]
    return df.orderBy(*order_keys(ascending=period)) if period else df


def _load_table(spark: SparkSession, table_id: str, df: DataFrame, directory: DataFrame, root: str, year_from: int | None) -> list[tuple]:
    """Save every supported level of one table; one result row per level."""
    request = {"table": table_id, "year_from": year_from}
    keep = lambda compute, level: snapshot_extract(spark, compute, root, request | {"level": level}, EXTRACT_SECONDS, partition_by=())
    raw = keep(lambda: finish_extract(filter_year_from(df, year_from, period_roles(df).year), directory), Level.RAW.value)
    rows = [(table_id, Level.RAW.value, "loaded", raw.count(), None)]
    levels = supported_levels(table_id)[1:]
    if levels:
        together = keep(lambda: aggregate_levels(df, table_id, year_from), "all")
        measure = "total_pago_reais" if "total_pago_reais" in together.columns else "quantidade"
        totals = {r["level"]: r["total"] for r in together.groupBy("level").agg(F.sum(measure).cast("decimal(28,2)").alias("total")).collect()}
        keys = {Level.MUNICIPALITY: "id_municipio", Level.STATE: "sigla_uf"}
        for level in levels:
            others = [column for of, column in keys.items() if of is not level]
            one = keep(lambda: finish_extract(together.where(F.col("level") == level.value).drop("level", *others), directory), level.value)
            rows.append((table_id, level.value, "loaded", one.count(), totals.get(level.value)))
    return rows


def refresh_extracts(entries: DataFrame, read: Callable[[str], DataFrame], directory: DataFrame, root: str,
                     year_from: int | None = None) -> DataFrame:
    """Load each table that ``entries`` (rows of catalog entries) lists, at every level it supports.

    ``read`` opens a table by id.  Extracts are saved under ``root`` and reused for an hour,
    the directory for a day.  Returns per table and level the status (loaded, not_found or
    failed), the extract's rows and, for aggregated levels, the sum of the main measure
    before names are joined.  A table that is missing or fails does not stop the others.
    """
    spark = entries.sparkSession
    directory = snapshot_extract(spark, lambda: directory, root, {"table": "directory"}, DIRECTORY_SECONDS, partition_by=())
    rows: list[tuple] = []
    for entry in entries.groupBy("table_id").agg(F.min(F.struct("theme", "dataset", "label")).alias("path")).orderBy("table_id").collect():
        table_id, failed = entry["table_id"], None
        try:
            rows += _load_table(spark, table_id, read(table_id), directory, root, year_from)
        except TableNotFoundError as error:
            failed = "not_found"
            log.warning("%s: %s", " / ".join(entry["path"]), error)
        except (PySparkException, KeyError):
            failed = "failed"
            log.exception("%s: %s could not be loaded", " / ".join(entry["path"]), table_id)
        if failed:
            rows += [(table_id, level.value, failed, None, None) for level in supported_levels(table_id)]
    return spark.createDataFrame(rows, RESULT)
