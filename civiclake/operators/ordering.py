"""Deterministic orderings, caps and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_ROWS = 1_000  # rows that a slice of an oversized period holds on average


def order_keys(descending: Sequence[str] = (), ascending: Sequence[str] = ()) -> list[Column]:
    """Sort keys with nulls last in every key, descending ones first."""
    return ([F.col(c).desc_nulls_last() for c in descending]
            + [F.col(c).asc_nulls_last() for c in ascending])


def cap(df: DataFrame, limit: int | None, keys: Sequence[Column] = ()) -> DataFrame:
    """Keep the first ``limit`` rows in ``keys`` order, or any rows without keys.

    With keys Spark plans a per-partition top-k followed by one bounded merge
    (TakeOrderedAndProject), so no full sort of the input happens.  ``None``
    keeps everything.
    """
    if limit is None:
        return df
    if keys:
        return df.orderBy(*keys).limit(limit)
    return df.limit(limit)


def newest_rows(df: DataFrame, limit: int, periods: Sequence[str]) -> DataFrame:
    """``limit`` rows of the newest periods, newest first (null periods last).

    Every row of a period newer than the one that the limit cuts is kept; of the cut
    period any rows fill the rest. Rows are counted per period first (at most ``limit``
    small rows reach the driver). The counts give a filter that lets hardly more than
    ``limit`` rows reach the task that picks the last ones, however many files the table has.
    """
    counts = df.groupBy(*periods).count().orderBy(*order_keys(periods)).limit(limit).collect()
    wanted = limit
    for cut in counts:
        if cut["count"] >= wanted:
            df = df.where(_up_to(df, {c: cut[c] for c in periods}, wanted, cut["count"], limit))
            break
        wanted -= cut["count"]
    return cap(df, limit, order_keys(periods))


def _up_to(df: DataFrame, period: dict, wanted: int, rows: int, limit: int) -> Column:
    """Whether a row is newer than ``period``, or one of at least ``wanted`` of its ``rows``."""
    newer, same = F.lit(False), F.lit(True)
    for name, value in period.items():
        column = F.col(name)
        newer |= same & (column.isNotNull() if value is None else F.coalesce(column > F.lit(value), F.lit(False)))
        same &= column.eqNullSafe(F.lit(value))
    hashed = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.AtomicType)]
    if rows <= limit:
        return newer | same
    # A period larger than the limit is dealt into slices by the hash of its rows.
    slices = -(-rows // SLICE_ROWS)
    number = F.pmod(F.xxhash64(*hashed), F.lit(slices))
    reach, counts = 2 * wanted // SLICE_ROWS + 10, []
    while sum(r["count"] for r in counts) < wanted:  # many equal rows can leave the first slices short
        counts = df.where(same & (number < reach)).groupBy(number.alias("slice")).count().orderBy("slice").collect()
        reach *= 4
    for last in counts:
        wanted -= last["count"]
        if wanted <= 0:
            break
    return newer | (same & (number <= last["slice"]))
