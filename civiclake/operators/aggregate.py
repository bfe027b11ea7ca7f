"""Level aggregation of quantity and benefit tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.config import ColumnRoles, Level

log = logging.getLogger("civiclake")


class MissingColumnError(KeyError):
    """A column the aggregation needs is absent from the table."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table!r} has no column {column!r}")
        self.table = table
        self.column = column


def geographic_key(df: DataFrame, level: Level, roles: ColumnRoles) -> list[str]:
    """The grouping key of a level, or none when the table lacks its column."""
    wanted = {Level.MUNICIPALITY: roles.municipality, Level.STATE: roles.state}.get(level)
    if wanted is None:
        return []
    if wanted not in df.columns:
        log.warning("level %s asked but column %r is absent: aggregating nationally",
                    level.value, wanted)
        return []
    return [wanted]


def require(df: DataFrame, table: str, *columns: str) -> None:
    """Raise ``MissingColumnError`` for the first absent column."""
    for c in columns:
        if c not in df.columns:
            raise MissingColumnError(table, c)


def aggregate_by_level(df: DataFrame, period: Sequence[str], level: Level, roles: ColumnRoles,
                       measures: Sequence[Column]) -> tuple[DataFrame, list[str], list[str]]:
    """Group by period columns plus the level's geographic key.

    Returns the aggregate, the period keys and the geographic keys.  Spark
    computes partial aggregates in every map task before the shuffle, so a
    municipality holding a large share of rows costs no more than others.
    """
    geo = geographic_key(df, level, roles)
    return df.groupBy(*period, *geo).agg(*measures), list(period), geo


def quantity_measures() -> list[Column]:
    """Vehicle (or other) counts summed over a group; null if all are null."""
    return [F.sum("quantidade").alias("quantidade")]


def benefit_measures() -> list[Column]:
    """Money paid and recipient rows (non-null ids, not distinct people)."""
    return [F.sum("valor_parcela").alias("total_pago_reais"),
            F.count("cpf_favorecido").alias("total_beneficiarios")]
