"""Extract a table at a level, cap it, name municipalities and date it.

This is the main load path of the panel: a user picks a table, a level
(raw rows, municipality, state or national), a first year and a state; the
job filters, aggregates where the table family allows, keeps the newest
groups up to a cap, joins municipality and region names, adds the first day
of the reference month and delivers rows in chronological order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civiclake.config import ACCRUAL_ROLES, ColumnRoles, ExtractRequest, Family, Level, detect_family
from civiclake.functions.dates import first_of_month
from civiclake.operators.aggregate import (aggregate_by_level, benefit_measures, quantity_measures,
                                           require)
from civiclake.operators.enrich import enrich_municipality
from civiclake.operators.filters import filter_state, filter_year_from
from civiclake.operators.ordering import cap, newest_rows, order_keys

log = logging.getLogger("civiclake")

ROLES = ColumnRoles()


def _state_for(request: ExtractRequest) -> str | None:
    # The national level ignores any state choice.
    return None if request.level is Level.NATIONAL else request.state


def extract_quantity(df: DataFrame, request: ExtractRequest, roles: ColumnRoles = ROLES) -> DataFrame:
    """Sum ``quantidade`` per year (month, vehicle type) and level key, newest years first."""
    require(df, request.table, roles.year, "quantidade")
    period = [roles.year] + [c for c in (roles.month, "tipo_veiculo") if c in df.columns]
    rows = filter_state(filter_year_from(df, request.year_from, roles.year),
                        _state_for(request), roles.state)
    agg, period, geo = aggregate_by_level(rows, period, request.level, roles, quantity_measures())
    return cap(agg, request.limit, order_keys([roles.year], period[1:] + geo))


def extract_benefits(df: DataFrame, request: ExtractRequest, roles: ColumnRoles = ACCRUAL_ROLES) -> DataFrame:
    """Money paid and recipient rows per accrual month and level key, newest months first."""
    require(df, request.table, roles.year, roles.month, "valor_parcela", "cpf_favorecido")
    rows = filter_state(filter_year_from(df, request.year_from, roles.year),
                        _state_for(request), roles.state)
    agg, period, geo = aggregate_by_level(rows, [roles.year, roles.month], request.level, roles,
                                          benefit_measures())
    return cap(agg, request.limit, order_keys(period, geo))


def extract_raw(df: DataFrame, request: ExtractRequest, roles: ColumnRoles = ROLES) -> DataFrame:
    """All columns; the year filter and newest-first order need a column named ``ano``.

    Without a year column no year filter or order applies and any rows up to
    the cap are returned (a warning says so).
    """
    rows = filter_state(filter_year_from(df, request.year_from, roles.year), request.state, roles.state)
    if roles.year not in df.columns or request.limit is None:
        return cap(rows, request.limit)
    periods = [c for c in (roles.year, roles.month) if c in df.columns]
    return newest_rows(rows, request.limit, periods)


def extract(df: DataFrame, request: ExtractRequest) -> DataFrame:
    """Run the quantity, benefit or raw extraction for the request's family and level."""
    family = request.family or detect_family(request.table)
    if request.level is Level.RAW or family is Family.RAW:
        if request.level is not Level.RAW:
            log.warning("table %s has no aggregation preset: returning raw rows", request.table)
        return extract_raw(df, request)
    if family is Family.QUANTITY:
        return extract_quantity(df, request)
    return extract_benefits(df, request)


def load_dataset(df: DataFrame, directory: DataFrame | None, request: ExtractRequest,
                 observation: Observation | None = None) -> DataFrame:
    """Extract, cap, name municipalities, add ``data_referencia`` and order rows.

    Tables with ``ano`` and ``mes`` get the first day of that month and are
    delivered oldest first (undated rows last); aggregated benefit extracts
    are delivered newest accrual month first.  Pass an ``Observation`` to
    receive the delivered row count from the same job that produces the rows.
    """
    family = request.family or detect_family(request.table)
    out = extract(df, request)
    if directory is not None:
        out = enrich_municipality(out, directory)
    roles = ROLES
    if roles.year in out.columns and roles.month in out.columns:
        out = out.withColumn("data_referencia", first_of_month(roles.year, roles.month))
        out = out.orderBy(F.col("data_referencia").asc_nulls_last())
    elif family is Family.BENEFITS and request.level is not Level.RAW:
        geo = [c for c in out.columns if c in (roles.municipality, roles.state)]
        out = out.orderBy(*order_keys([ACCRUAL_ROLES.year, ACCRUAL_ROLES.month], geo))
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    return out


def deliver(df: DataFrame, out_dir: str, observation: Observation) -> tuple[str, int]:
    """Write a load observed with ``observation`` as a new version of ``out_dir``.

    Returns the written folder and the delivered row count, which the
    observation collected while the rows were written (no second pass).
    """
    from civiclake.sinks.versions import write_version
    path = write_version(df, out_dir)
    rows = int(observation.get["rows"])
    log.info("delivered %d rows to %s", rows, path)
    return path, rows
