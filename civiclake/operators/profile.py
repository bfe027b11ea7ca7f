"""Table profiles: shape, column kinds, statistics, distributions, associations.

Conventions: numbers are read as doubles and a value is missing when it is
null or NaN.  Statistics that are undefined (no values, one value, zero
deviation) are null.  Variance and deviation are sample statistics;
skewness and excess kurtosis are population statistics.

Per-column statistics are computed in one wide aggregation over the table
(no row expansion); only exact quantiles, value counts and associations,
which need value-level grouping, reshape rows, and each of those is
partially aggregated before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.operators.quantiles import exact_percentiles

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)

# Distinct present values up to which a column counts as categorical.
MAX_CATEGORICAL_NUMBERS = 10
MAX_CATEGORICAL_TEXT = 100


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and fractional columns in table order (booleans are not numeric here)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL_TYPES + FRACTIONAL_TYPES)]


def number(name: str) -> Column:
    """A numeric column as double with NaN turned into null."""
    v = _col(name).cast("double")
    return F.when(~F.isnan(v), v)


def present_value(df: DataFrame, name: str) -> Column:
    """The column's value with missing (null or NaN) as null; numbers as double."""
    t = df.schema[name].dataType
    return number(name) if isinstance(t, INTEGRAL_TYPES + FRACTIONAL_TYPES) else _col(name)


def stack_rows(df: DataFrame, records: list[tuple], names: Sequence[str]) -> DataFrame:
    """One output row per input row and record: ``records`` are equal-length tuples of
    Columns (or plain values), ``names`` their output names.

    Spark's ``stack`` generator turns k records into k rows inside the scan's
    stage; the rows are then aggregated before any shuffle.
    """
    cells = [c if isinstance(c, Column) else F.lit(c) for record in records for c in record]
    return df.select(F.stack(F.lit(len(records)), *cells).alias(*names))


def _rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return one_row.select(F.inline(F.array(*structs)))


def equal_width_bucket(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bucket index of ``x`` among ``bins`` equal-width buckets over [lo, hi].

    ``least(floor((x - lo) / (hi - lo) * bins), bins - 1)``; a constant range
    puts every value in bucket 0.
    """
    if hi == lo:
        return F.lit(0)
    width = float(hi) - float(lo)
    return F.least(F.floor((x - F.lit(float(lo))) / F.lit(width) * F.lit(bins)), F.lit(bins - 1)).cast("int")


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, duplicate rows (null equals null, NaN equals NaN) and missing cells."""
    names = df.columns
    grouped = df.groupBy(*[_col(c) for c in names]).agg(F.count(F.lit(1)).alias("__n"))
    # Null-equals-null grouping keeps the missing pattern of each distinct row.
    grouped_missing = sum((F.when(present_value(df, c).isNull(), 1).otherwise(0) for c in names), F.lit(0))
    shape = grouped.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum(F.col("__n") * grouped_missing).alias("missing_cells"))
    return shape.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(names)).cast("long").alias("columns"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        F.try_divide(F.col("missing_cells"), F.col("rows") * F.lit(len(names))).cast("double").alias("missing_share"))


def _kind(t: T.DataType, distinct: Column, non_binary: Column) -> Column:
    if isinstance(t, T.BooleanType):
        return F.lit("boolean")
    if isinstance(t, INTEGRAL_TYPES + FRACTIONAL_TYPES):
        return (F.when(non_binary == 0, "boolean")
                .when(distinct <= MAX_CATEGORICAL_NUMBERS, "categorical").otherwise("numeric"))
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("datetime")
    return F.when(distinct <= MAX_CATEGORICAL_TEXT, "categorical").otherwise("text")


def approx_distinct_per_column(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(column, approx_distinct) from one HyperLogLog++ sketch per column.

    Each present value is reduced to its 64-bit hash and rows are laid out as
    (column, hash), so every row updates one sketch and the aggregation row
    stays narrow.  Missing values (null or NaN) are left out.
    """
    hashed = stack_rows(df, [(f.name, F.when(present_value(df, f.name).isNotNull(),
                                             F.xxhash64(present_value(df, f.name))))
                             for f in df.schema.fields], ["column", "h"])
    return hashed.groupBy("column").agg(F.approx_count_distinct("h", relative_error).alias("approx_distinct"))


def _value_text(df: DataFrame, field: T.StructField) -> Column:
    """A column's present value as text that is equal exactly when the values are equal.

    Numbers are read as doubles (adding 0.0 folds -0.0 into 0.0), so 1 and
    1.0 are one value, as in the double reading of the column.
    """
    t = field.dataType
    if isinstance(t, INTEGRAL_TYPES + FRACTIONAL_TYPES):
        return (number(field.name) + F.lit(0.0)).cast("string")
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(_col(field.name))
    return _col(field.name).cast("string")


def profile_columns(df: DataFrame, approximate: bool = False, relative_error: float = 0.01) -> DataFrame:
    """Per column: present, missing and distinct counts and the kind.

    Kinds: boolean for a boolean column or numbers whose present values are
    all 0 or 1; categorical for numbers with at most 10 distinct present
    values or text with at most 100; otherwise numeric or text (datetime for
    date and time columns).

    Exact counts come from one shuffle of distinct (column, value) pairs,
    partially aggregated in every task; with ``approximate`` the distinct
    counts come from HyperLogLog++ sketches instead.
    """
    fields = df.schema.fields
    if approximate:
        aggs = [F.count(F.lit(1)).alias("n")]
        for i, f in enumerate(fields):
            v = present_value(df, f.name)
            aggs.append(F.count(v).alias(f"p{i}"))
            aggs.append(F.count_if(v.isNotNull() & ~v.isin(0.0, 1.0)).alias(f"b{i}")
                        if isinstance(f.dataType, INTEGRAL_TYPES + FRACTIONAL_TYPES) else F.lit(1).alias(f"b{i}"))
        counts = _rows(df.agg(*aggs), [F.struct(F.lit(f.name).alias("column"), F.col(f"p{i}").alias("present"),
                                                (F.col("n") - F.col(f"p{i}")).alias("missing"),
                                                F.col(f"b{i}").alias("non_binary")) for i, f in enumerate(fields)])
        distinct = approx_distinct_per_column(df, relative_error).withColumnRenamed("approx_distinct", "distinct")
        stats = counts.join(F.broadcast(distinct), "column")
    else:
        pairs = stack_rows(df, [(f.name, _value_text(df, f)) for f in fields], ["column", "value"])
        per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        present = F.col("value").isNotNull()
        stats = per_value.groupBy("column").agg(
            F.sum(F.when(present, F.col("n")).otherwise(0)).alias("present"),
            F.sum(F.when(~present, F.col("n")).otherwise(0)).alias("missing"),
            F.count("value").alias("distinct"),
            F.count_if(present & ~F.col("value").isin("0.0", "1.0")).alias("non_binary"))
    all_columns = df.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column string, pos int")
    stats = all_columns.join(stats, "column", "left")
    kind = F.lit(None).cast("string")
    for f in reversed(fields):
        distinct_count = F.coalesce(F.col("distinct"), F.lit(0))
        non_binary = F.coalesce(F.col("non_binary"), F.lit(0))
        kind = F.when(F.col("column") == f.name, _kind(f.dataType, distinct_count, non_binary)).otherwise(kind)
    return stats.orderBy("pos").select(
        "column", F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"), kind.alias("kind"))


def column_kinds(df: DataFrame) -> dict[str, str]:
    """Kind of every column, read from the one-row-per-column profile (bounded by width)."""
    return {r["column"]: r["kind"] for r in profile_columns(df).select("column", "kind").collect()}


def profile_numeric(df: DataFrame) -> DataFrame:
    """Count, range, sum, mean, deviation, exact quartiles, shape and zeros per numeric column.

    The moments come from one code-generated grouped pass over (column, value)
    rows; the table's row count bounds the work of the exact quartiles.  (Folding the moments into the quartile sketch pass saves
    a scan but runs them without code generation, which measured slower.)
    """
    names = numeric_columns(df)
    if not names:
        return df.sparkSession.createDataFrame([], _NUMERIC_SCHEMA)
    values = long_numbers(df, names)
    v = F.col("value")
    moments = values.groupBy("column").agg(
        F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"), F.sum(v).alias("sum"),
        F.avg(v).alias("mean"), F.var_samp(v).alias("variance"), F.stddev_samp(v).alias("stddev"),
        F.stddev_pop(v).alias("spread"), F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis"),
        F.count_if(v == 0).alias("zeros"))
    quartiles = exact_percentiles(values, ["column"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75},
                                  max_group_size=df.count())  # no column has more values than the table has rows
    all_columns = df.sparkSession.createDataFrame([(c,) for c in names], "column string")
    stats = all_columns.join(moments, "column", "left").join(quartiles, "column", "left")
    count = F.coalesce(F.col("count"), F.lit(0))
    shaped = (count >= 1) & F.col("spread").isNotNull() & (F.col("spread") > 0)
    return stats.select(
        "column", count.alias("count"), "min", "max", "sum", "mean",
        F.when(count >= 2, F.col("variance")).alias("variance"), F.when(count >= 2, F.col("stddev")).alias("stddev"),
        "q25", "median", "q75", (F.col("q75") - F.col("q25")).alias("iqr"),
        F.when(shaped, F.col("skewness")).alias("skewness"), F.when(shaped, F.col("kurtosis")).alias("kurtosis"),
        F.coalesce(F.col("zeros"), F.lit(0)).alias("zeros"))


_NUMERIC_SCHEMA = ("column string, count bigint, min double, max double, sum double, mean double, "
                   "variance double, stddev double, q25 double, median double, q75 double, iqr double, "
                   "skewness double, kurtosis double, zeros bigint")


def long_numbers(df: DataFrame, names: list[str]) -> DataFrame:
    """(column, value) rows for the present values of the named numeric columns."""
    return stack_rows(df, [(c, number(c)) for c in names], ["column", "value"]).where(F.col("value").isNotNull())


def profile_histograms(df: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width distribution of every numeric column: occupied buckets with bounds and counts.

    Bounds come from one aggregation (one row per column, broadcast); the
    counts come from (column, bucket) groups of the long (column, value)
    layout, partially aggregated in every task.
    """
    names = numeric_columns(df)
    schema = "column string, bucket int, lower double, upper double, count bigint"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    values = long_numbers(df, names)
    bounds = values.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    lo, hi, width = F.col("lo"), F.col("hi"), F.col("hi") - F.col("lo")
    bucket = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - lo) / width * F.lit(bins)), F.lit(bins - 1))).cast("int")
    counts = values.join(F.broadcast(bounds), "column").groupBy("column", "lo", "hi", bucket.alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("count"))
    b = F.col("bucket")
    return counts.select("column", "bucket", (lo + b * width / F.lit(bins)).alias("lower"),
                         (lo + (b + 1) * width / F.lit(bins)).alias("upper"), "count")


def top_values_columns(df: DataFrame) -> list[str]:
    """Text, integer and boolean columns (fractional columns are left out)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.BooleanType) + INTEGRAL_TYPES)]


def profile_top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent present values per column with counts and shares.

    Ties break by value in code-point order.  Values are counted per
    (column, value) with map-side partial aggregation; the rank filter lets
    Spark keep only the top k per column in each task before the final
    window, so a column with billions of distinct values still ships only k
    rows per task.
    """
    names = top_values_columns(df)
    longv = stack_rows(df, [(c, _col(c).cast("string")) for c in names], ["column", "value"]) \
        .where(F.col("value").isNotNull())
    counts = longv.groupBy("column", "value").count()
    order = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # Present values per column come from the same counts (the shuffle is reused), one row per column.
    present = counts.groupBy("column").agg(F.sum("count").alias("present"))
    joined = top.join(F.broadcast(present), "column")
    return joined.select("column", F.col("rank").cast("int").alias("rank"), "value", "count",
                         (F.col("count") / F.col("present")).alias("share"))


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every column pair over a task's rows, as one record per pair.

    In each matrix, cell (a, b) describes column a on the rows where b is present too.
    """
    totals = None
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        present = ~np.isnan(x)
        there, v = present.astype(float), np.where(present, x, 0.0)
        with np.errstate(invalid="ignore"):  # infinite values leave their column's sums undefined
            sums = np.stack([there.T @ there, v.T @ there, (v * v).T @ there, v.T @ v])
        on_rows = [x[present[:, b]] for b in range(x.shape[1])]
        low = np.column_stack([np.fmin.reduce(r, axis=0, initial=np.inf) for r in on_rows])
        high = np.column_stack([np.fmax.reduce(r, axis=0, initial=-np.inf) for r in on_rows])
        totals = (sums, low, high) if totals is None else \
            (totals[0] + sums, np.minimum(totals[1], low), np.maximum(totals[2], high))
    if totals is not None:
        (n, s, ss, sp), low, high = totals
        a, b = np.triu_indices(len(n), 1)  # the order of itertools.combinations
        yield pa.RecordBatch.from_pydict({
            "pair": np.arange(len(a), dtype=np.int32), "n": n[a, b].astype(np.int64), "sx": s[a, b], "sy": s[b, a],
            "sxx": ss[a, b], "syy": ss[b, a], "sxy": sp[a, b],
            "x0": low[a, b], "x1": high[a, b], "y0": low[b, a], "y1": high[b, a]})


_PAIR_SUMS = ("pair int, n bigint, sx double, sy double, sxx double, syy double, sxy double, "
              "x0 double, x1 double, y0 double, y1 double")


def assoc_numeric(df: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over rows where both are present.

    Values are first shifted by their column mean (one small aggregation read
    as one row), so plain sums of products stay accurate. Each task multiplies
    its batches as matrices and passes on one record of sums per pair; those
    add up across tasks. A pair whose values are constant on its rows, or with
    fewer than two rows, has a null correlation.
    """
    names = numeric_columns(df)
    pairs = list(combinations(names, 2))
    schema = "column_a string, column_b string, pairs bigint, correlation double"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    means = df.agg(*[F.avg(number(c)) for c in names]).first()
    shifted = df.select(*[(number(c) - F.lit(float(m) if m is not None and math.isfinite(m) else 0.0)).alias(f"s{i}")
                          for i, (c, m) in enumerate(zip(names, means))])
    sums = shifted.mapInArrow(_pair_sums, _PAIR_SUMS).groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        *[F.min(c).alias(c) for c in ("x0", "y0")], *[F.max(c).alias(c) for c in ("x1", "y1")])
    n = F.col("n")
    cov = F.col("sxy") / n - (F.col("sx") / n) * (F.col("sy") / n)
    vx = F.col("sxx") / n - (F.col("sx") / n) ** 2
    vy = F.col("syy") / n - (F.col("sy") / n) ** 2
    defined = (n >= 2) & (F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1")) & (vx > 0) & (vy > 0)
    stats = sums.select("pair", "n", F.when(defined, cov / F.sqrt(vx * vy)).alias("correlation"))
    names_df = df.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)],
                                               "pair int, column_a string, column_b string")
    joined = names_df.join(stats, "pair", "left")
    return joined.select("column_a", "column_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("pairs"),
                         "correlation")


def _category_text(df: DataFrame, name: str) -> Column:
    # Categories compare as doubles for numbers and exactly for text.
    return present_value(df, name).cast("string")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows per pair of present values, for every pair of columns and batch."""
    for batch in batches:
        columns = []
        for column in batch.columns:
            coded = column.dictionary_encode()
            columns.append((coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary))
        for (a, (codes_a, values_a)), (b, (codes_b, values_b)) in combinations(enumerate(columns), 2):
            both = (codes_a >= 0) & (codes_b >= 0)
            if both.any():
                cells, n = np.unique(codes_a[both] * len(values_b) + codes_b[both], return_counts=True)
                x, y = (pa.repeat(pa.scalar(batch.schema.names[i]), len(cells)) for i in (a, b))
                yield pa.RecordBatch.from_arrays(
                    [x, y, values_a.take(pa.array(cells // len(values_b))), values_b.take(pa.array(cells % len(values_b))),
                     pa.array(n.astype(np.int64))], names=["x", "y", "vx", "vy", "n"])


def assoc_categorical(df: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Uncertainty coefficient u(x|y) = (H(x) + H(y) - H(x,y)) / H(x) for ordered categorical pairs.

    Entropies use natural logarithms over rows where both columns are
    present.  Each task counts the value pairs of every column pair within its
    batches, so only counts are shuffled (at most the product of two cardinalities
    per pair and task).
    """
    kinds = kinds or column_kinds(df)
    cats = [c for c in df.columns if kinds.get(c) == "categorical"]
    schema = "column_x string, column_y string, pairs bigint, u double"
    if len(cats) < 2:
        return df.sparkSession.createDataFrame([], schema)
    counted = df.select(*[_category_text(df, c).alias(c) for c in cats]) \
        .mapInArrow(_pair_counts, "x string, y string, vx string, vy string, n bigint")
    joint = counted.groupBy("x", "y", "vx", "vy").agg(F.sum("n").alias("n"))
    # Summing n * ln(m) over the cells of a value with m rows gives that value's m * ln(m).
    rows_of = lambda value: F.sum("n").over(Window.partitionBy("x", "y", value))
    big_n = F.sum("n")
    entropy = lambda rows: F.log(big_n) - F.sum(F.col("n") * F.log(rows)) / big_n
    ent = joint.withColumn("mx", rows_of("vx")).withColumn("my", rows_of("vy")).groupBy("x", "y").agg(
        big_n.alias("pairs"), entropy("mx").alias("hx"), entropy("my").alias("hy"), entropy("n").alias("hxy"),
        (F.min("vx") < F.max("vx")).alias("x_varies"), (F.min("vy") < F.max("vy")).alias("y_varies"))

    def direction(given: str, other: str) -> Column:
        # A column with one category has no entropy to explain, whatever rounding leaves of it.
        u = F.when(F.col(f"{given}_varies"), (F.col("hx") + F.col("hy") - F.col("hxy")) / F.col(f"h{given}"))
        return F.struct(F.col(given).alias("column_x"), F.col(other).alias("column_y"), "pairs", u.alias("u"))

    known = ent.select(F.inline(F.array(direction("x", "y"), direction("y", "x"))))
    all_pairs = df.sparkSession.createDataFrame([(a, b) for a in cats for b in cats if a != b],
                                                "column_x string, column_y string")
    return all_pairs.join(known, ["column_x", "column_y"], "left").select(
        "column_x", "column_y", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "u")


def assoc_mixed(df: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Correlation ratio eta = sqrt(SS_between / SS_total) of each numeric column given each
    categorical column, over rows where both are present.

    Per (pair, category) the count, mean and population variance are
    aggregated map-side; the sums of squares come from those per-category
    rows, whose number is bounded by the categorical cardinality.
    """
    kinds = kinds or column_kinds(df)
    nums = [c for c in df.columns if kinds.get(c) == "numeric"]
    cats = [c for c in df.columns if kinds.get(c) == "categorical"]
    schema = "column_numeric string, column_category string, pairs bigint, eta double"
    if not nums or not cats:
        return df.sparkSession.createDataFrame([], schema)
    stacked = stack_rows(df, [(v, c, number(v), _category_text(df, c)) for v in nums for c in cats],
                         ["v_name", "c_name", "v", "c"]).where(F.col("v").isNotNull() & F.col("c").isNotNull())
    per_cat = stacked.groupBy("v_name", "c_name", "c").agg(
        F.count(F.lit(1)).alias("nk"), F.avg("v").alias("mk"), F.var_pop("v").alias("vk"),
        F.min("v").alias("low"), F.max("v").alias("high"))
    pair = Window.partitionBy("v_name", "c_name")
    with_mean = per_cat.withColumn("n", F.sum("nk").over(pair)) \
        .withColumn("m", F.sum(F.col("nk") * F.col("mk")).over(pair) / F.col("n"))
    sums = with_mean.groupBy("v_name", "c_name").agg(
        F.first("n").alias("pairs"),
        F.sum(F.col("nk") * (F.col("mk") - F.col("m")) ** 2).alias("ssb"),
        F.sum(F.col("nk") * F.col("vk")).alias("ssw"),
        (F.min("low") < F.max("high")).alias("varies"))
    total = F.col("ssb") + F.col("ssw")
    known = sums.select(F.col("v_name").alias("column_numeric"), F.col("c_name").alias("column_category"),
                        "pairs", F.when(F.col("varies") & (total > 0), F.sqrt(F.col("ssb") / total)).alias("eta"))
    all_pairs = df.sparkSession.createDataFrame([(v, c) for v in nums for c in cats],
                                                "column_numeric string, column_category string")
    return all_pairs.join(known, ["column_numeric", "column_category"], "left").select(
        "column_numeric", "column_category", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        "eta")
