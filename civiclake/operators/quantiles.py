"""Exact quantiles per group without gathering a group in one task.

Spark's exact ``percentile`` merges every distinct value of a group in a
single task, which fails for a group holding a large share of the rows.
Here each requested quantile is found in three bounded passes:

1. count values per group, to size the sketch accuracy;
2. ``percentile_approx`` brackets the wanted rank between two values whose
   ranks surely surround it (rank error of the sketch is ``n / accuracy``,
   the bracket is four times wider);
3. rows below and above the bracket are only counted (keeping the value
   next to it), rows inside it are counted per distinct value, and a running
   sum over those few rows finds the exact order statistics.

All passes are partially aggregated hash aggregations; the only window
runs over the distinct values inside one bracket, whose size is bounded by
``max_band_rows``.  Interpolation is linear between the order statistics at
position ``p * (n - 1)`` counted from 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.joins import maybe_broadcast


def present_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys plus ``__v``: the value as double, rows with null or NaN left out."""
    v = F.col(value).cast("double")
    return df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan(F.col("__v")))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                      max_band_rows: int = 2_000_000, max_group_size: int | None = None,
                      extra: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per group with a column per entry of ``probs`` (name -> p).

    Groups whose values are all null or NaN are absent.  Null keys form a
    group of their own.  Callers that already know an upper bound on the
    number of present values in a group (the table's row count will do) pass
    it as ``max_group_size`` and save the first pass.  ``extra`` maps output
    names to aggregates of the present values (for example ``F.avg``); they
    are computed in the same pass as the sketches and returned alongside.
    """
    extra = dict(extra or {})
    names = list(probs)
    if not keys:
        # A whole-table quantile is one group with a constant key.
        return exact_percentiles(df.withColumn("__all", F.lit(0)), ["__all"], value, probs,
                                 max_band_rows, max_group_size, extra).drop("__all")
    keys = list(keys)
    base = present_values(df, keys, value)

    n_max = max_group_size
    if n_max is None:
        n_max = base.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    accuracy = int(min(1_000_000, max(1_000, math.ceil(8 * n_max / max_band_rows))))
    margin = 4.0 / accuracy
    lows = [max(0.0, probs[k] - margin) for k in names]
    highs = [min(1.0, probs[k] + margin) for k in names]

    # One row per group: it feeds the quantile targets and the extra statistics.
    brackets = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", lows + highs, accuracy).alias("__q"),
        *[aggregate(F.col("__v")).alias(name) for name, aggregate in extra.items()])
    per_prob = F.inline(F.array(*[
        F.struct(F.lit(name).alias("__name"), F.lit(float(probs[name])).alias("__p"),
                 F.col("__q")[i].alias("__lo"), F.col("__q")[len(names) + i].alias("__hi"))
        for i, name in enumerate(names)]))
    targets = (brackets.select(*[F.col(k).alias("__t_" + k) for k in keys], "__n", per_prob)
               .withColumn("__pos", F.col("__p") * (F.col("__n") - 1))
               .withColumn("__k0", F.floor("__pos"))
               .withColumn("__k1", F.ceil("__pos")))
    targets, _ = maybe_broadcast(targets)

    cond = [base[k].eqNullSafe(targets["__t_" + k]) for k in keys]
    joined = base.join(targets, cond, "inner")
    # Rows fall in three zones: below the bracket (0), inside it (1) and above
    # it (2).  Zones 0 and 2 collapse to one row each that keeps its count and
    # the value next to the bracket, so a rank just outside it is still found.
    zone = F.when(F.col("__v") < F.col("__lo"), 0).when(F.col("__v") > F.col("__hi"), 2).otherwise(1)
    band = (joined.withColumn("__zone", zone)
            .withColumn("__bv", F.when(F.col("__zone") == 1, F.col("__v")))
            .groupBy(*keys, "__name", "__pos", "__k0", "__k1", "__zone", "__bv")
            .agg(F.count(F.lit(1)).alias("__c"), F.max("__v").alias("__max"), F.min("__v").alias("__min")))
    running = Window.partitionBy(*keys, "__name").orderBy("__zone", "__bv") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("__cum", F.sum("__c").over(running)) \
        .withColumn("__prev", F.col("__cum") - F.col("__c"))

    def at_rank(k: str):
        inside = (F.col("__prev") <= F.col(k)) & (F.col(k) < F.col("__cum"))
        hit = inside & ((F.col("__zone") == 1)
                        | ((F.col("__zone") == 0) & (F.col(k) == F.col("__cum") - 1))
                        | ((F.col("__zone") == 2) & (F.col(k) == F.col("__prev"))))
        value = F.when(F.col("__zone") == 0, F.col("__max")).when(F.col("__zone") == 2, F.col("__min")) \
            .otherwise(F.col("__bv"))
        return F.min(F.when(hit, value))

    found = ranked.groupBy(*keys, "__name", "__pos", "__k0").agg(at_rank("__k0").alias("__v0"),
                                                                at_rank("__k1").alias("__v1"))
    interpolated = F.col("__v0") + (F.col("__pos") - F.col("__k0")) * (F.col("__v1") - F.col("__v0"))
    checked = F.when(F.col("__v0").isNotNull() & F.col("__v1").isNotNull(), interpolated) \
        .otherwise(F.raise_error(F.lit("quantile bracket missed the wanted rank")))
    result = found.withColumn("__q", checked)
    quantiles = result.groupBy(*keys).agg(*[F.max(F.when(F.col("__name") == name, F.col("__q"))).alias(name)
                                            for name in names])
    if not extra:
        return quantiles
    stats = brackets.select(*[F.col(k).alias("__s_" + k) for k in keys], *extra)
    joined = quantiles.join(stats, [quantiles[k].eqNullSafe(stats["__s_" + k]) for k in keys])
    return joined.select(*[quantiles[k] for k in keys], *names, *extra)
