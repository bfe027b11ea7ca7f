"""Request and column-role settings shared by the extraction jobs."""

from __future__ import annotations

import enum
from dataclasses import dataclass


class Level(enum.Enum):
    """Geographic level of an extract."""

    RAW = "raw"
    MUNICIPALITY = "municipality"
    STATE = "state"
    NATIONAL = "national"


class Family(enum.Enum):
    """How a table is aggregated when a level other than RAW is requested.

    QUANTITY tables sum ``quantidade`` per period (and vehicle type);
    BENEFITS tables sum instalment amounts and count recipient rows per
    accrual month; RAW tables are never aggregated.
    """

    QUANTITY = "quantity"
    BENEFITS = "benefits"
    RAW = "raw"


# Table-id fragments that select a family when the caller names none, checked
# in this order: vehicle fleet and formal-employment registers sum quantities,
# the family-benefit programme sums payments.
FAMILY_BY_ID_FRAGMENT = (("frota", Family.QUANTITY), ("caged", Family.QUANTITY),
                         ("bolsa_familia", Family.BENEFITS))


def detect_family(table_id: str) -> Family:
    """Family of a table from fragments of its id; RAW when none matches."""
    for fragment, family in FAMILY_BY_ID_FRAGMENT:
        if fragment in table_id:
            return family
    return Family.RAW


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the columns that play the period and geography roles."""

    year: str = "ano"
    month: str = "mes"
    state: str = "sigla_uf"
    municipality: str = "id_municipio"


# The accrual period of benefit tables uses its own column names.
ACCRUAL_ROLES = ColumnRoles(year="ano_competencia", month="mes_competencia")


@dataclass(frozen=True)
class ExtractRequest:
    """What a user asks for: a table, a level, a first year, a state and a cap.

    ``limit=None`` returns every group or row; the default cap of 50,000 keeps
    interactive extracts small.  ``state`` is ignored at national level.
    """

    table: str
    level: Level = Level.RAW
    year_from: int | None = 2018
    state: str | None = None
    limit: int | None = 50_000
    family: Family | None = None

    def key(self) -> dict:
        """Plain-value form used to key stored extracts."""
        return {
            "table": self.table,
            "level": self.level.value,
            "year_from": self.year_from,
            "state": self.state if self.level is not Level.NATIONAL else None,
            "limit": self.limit,
            "family": (self.family or detect_family(self.table)).value,
        }
