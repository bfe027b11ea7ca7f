"""The data behind charts: aggregates, pivots, trends and 2-D densities.

These are the computations of a self-service chart builder: the user picks
dimensions and measures, filters values or ranges, and optionally keeps the
top groups.  Every result is small (one row per group or grid cell) and is
computed by partially aggregated groupings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.ordering import order_keys
from civiclake.operators.quantiles import exact_percentiles

# Measure kinds a chart can ask for, as (kind, column) pairs.
SIMPLE_MEASURES = {
    "sum": F.sum, "mean": F.avg, "count": F.count, "distinct": F.count_distinct,
    "min": F.min, "max": F.max, "stddev": F.stddev_samp,
}


def _measure(kind: str, column: str) -> Column:
    """One aggregate; ``("count", "*")`` counts rows."""
    if kind == "count" and column == "*":
        return F.count(F.lit(1))
    return SIMPLE_MEASURES[kind](F.col(column))


def apply_filters(df: DataFrame, equals: Mapping[str, Sequence] | None = None,
                  ranges: Mapping[str, tuple] | None = None) -> DataFrame:
    """Keep rows whose columns take one of the listed values and lie in the given ranges.

    A range is (low, high), either end None for open; both ends are inclusive.
    """
    for column, allowed in (equals or {}).items():
        df = df.where(F.col(column).isin(*allowed))
    for column, (low, high) in (ranges or {}).items():
        if low is not None:
            df = df.where(F.col(column) >= F.lit(low))
        if high is not None:
            df = df.where(F.col(column) <= F.lit(high))
    return df


def chart_aggregate(df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, tuple[str, str]],
                    equals: Mapping[str, Sequence] | None = None, ranges: Mapping[str, tuple] | None = None,
                    top: int | None = None, order_by: str | None = None) -> DataFrame:
    """Measures per combination of dimensions; null is a group of its own.

    ``measures`` maps an output name to (kind, column) with kind one of sum,
    mean, count, distinct, min, max, stddev or median (exact).  With ``top``
    the groups with the largest ``order_by`` measure are kept, ties by the
    dimensions ascending.
    """
    rows = apply_filters(df, equals, ranges)
    simple = {name: spec for name, spec in measures.items() if spec[0] != "median"}
    medians = {name: spec for name, spec in measures.items() if spec[0] == "median"}
    aggs = [_measure(kind, column).alias(name) for name, (kind, column) in simple.items()]
    out = rows.groupBy(*dimensions).agg(*aggs, F.count(F.lit(1)).alias("__n"))
    if top is not None:
        out = out.orderBy(*order_keys([order_by or next(iter(measures))], dimensions)).limit(top)
        # The few groups are read once, so medians don't compute them again.
        out = df.sparkSession.createDataFrame(out.collect(), out.schema) if medians else out
    largest = None
    if medians:
        # The largest group bounds the median work.
        largest = out.agg(F.max("__n")).first()[0] or 0
    out = out.drop("__n")
    for name, (_, column) in medians.items():
        kept = rows
        if top is not None:
            keys = out.select(*[F.col(d).alias("__k_" + d) for d in dimensions])
            kept = rows.join(F.broadcast(keys), [rows[d].eqNullSafe(keys["__k_" + d]) for d in dimensions],
                             "left_semi")
        med = exact_percentiles(kept, list(dimensions), column, {name: 0.5}, max_group_size=largest)
        cond = [out[d].eqNullSafe(med[d]) for d in dimensions]
        out = out.join(med, cond, "left").select(*[out[c] for c in out.columns], med[name])
    return out


def chart_pivot(df: DataFrame, rows: Sequence[str], column: str, measure: tuple[str, str],
                values: Sequence | None = None) -> DataFrame:
    """A rows-by-column cross tabulation of one measure.

    Pass ``values`` to fix the columns (no extra job to find them); without
    it Spark first collects the distinct values of ``column``, which must
    then be few.
    """
    kind, source = measure
    grouped = df.groupBy(*rows).pivot(column, list(values) if values is not None else None)
    return grouped.agg(_measure(kind, source))


def chart_trend(df: DataFrame, time: str, grain: str, measures: Mapping[str, tuple[str, str]],
                by: Sequence[str] = ()) -> DataFrame:
    """Measures per period (day, week, month, quarter or year) of a date or time column."""
    period = F.date_trunc(grain, F.col(time)).cast("date").alias("periodo")
    return df.groupBy(period, *by).agg(*[_measure(kind, column).alias(name)
                                         for name, (kind, column) in measures.items()])


def _bucket(value: Column, lo: float, hi: float, bins: int) -> Column:
    if hi == lo:
        return F.lit(0)
    return F.least(F.floor((value - F.lit(lo)) / (F.lit(hi) - F.lit(lo)) * F.lit(bins)), F.lit(bins - 1)).cast("int")


def chart_density(df: DataFrame, x: str, y: str, bins: int = 20, x_name: str = "x_bucket",
                  y_name: str = "y_bucket") -> DataFrame:
    """Counts of rows on a bins-by-bins grid of two numeric axes (present values only).

    The axis bounds are one aggregated row of four numbers, read once and
    used as literals, so each row falls in its grid cell within the scan's
    stage and only (cell, count) partials are shuffled.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(xv.isNotNull() & ~F.isnan(xv) & yv.isNotNull() & ~F.isnan(yv)) \
        .select(xv.alias("__x"), yv.alias("__y"))
    bounds = rows.agg(F.min("__x"), F.max("__x"), F.min("__y"), F.max("__y")).first()
    if bounds[0] is None:
        return rows.select(F.lit(0).alias(x_name), F.lit(0).alias(y_name)).groupBy(x_name, y_name).count()
    cells = rows.select(_bucket(F.col("__x"), bounds[0], bounds[1], bins).alias(x_name),
                        _bucket(F.col("__y"), bounds[2], bounds[3], bins).alias(y_name))
    return cells.groupBy(x_name, y_name).count()
