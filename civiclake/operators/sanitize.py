"""Reduce every column to a double, a naive timestamp or text.

Cleaning runs before exploration and profiling: numbers (integers,
decimals, booleans) become doubles; zoned timestamps keep their wall-clock
time in a chosen zone without the zone; dates become midnight; text columns
in which enough values read as dates become timestamp columns; remaining
text keeps its value except the whole-value null tokens.  Names and row
count are unchanged.

Deciding which text columns hold dates needs one aggregation pass; its
one-row result is read once and the projection is built from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.functions.dates import is_date_text, parse_timestamp_text
from civiclake.functions.text import NULL_TOKENS, null_tokens_to_null

log = logging.getLogger("civiclake")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType, T.BooleanType)


def _col(name: str):
    return F.col(f"`{name}`")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def date_parse_counts(df: DataFrame, min_parsed: int = 1) -> DataFrame:
    """Per text column: non-null values, values that read as dates, and the decision.

    A column is converted when at least ``min_parsed`` values parse.  All
    columns are counted in one aggregation pass.
    """
    columns = text_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, non_null bigint, parsed bigint, converted boolean")
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(_col(c)).alias(f"n{i}"), F.count_if(is_date_text(_col(c))).alias(f"p{i}")]
    counts = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_null"),
                                       F.col(f"p{i}").alias("parsed")) for i, c in enumerate(columns)]))
    return counts.select(rows).withColumn("converted", F.col("parsed") >= F.lit(min_parsed))


def sanitize_with_report(df: DataFrame, tokens=NULL_TOKENS, zone: str = "UTC",
                         min_parsed: int = 1) -> tuple[DataFrame, list[str]]:
    """The cleaned DataFrame and the names of text columns converted to timestamps."""
    decisions = date_parse_counts(df, min_parsed).collect() if text_columns(df) else []
    converted = [r["column"] for r in decisions if r["converted"]]
    session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    out = []
    for field in df.schema.fields:
        c, t = _col(field.name), field.dataType
        if isinstance(t, NUMERIC_TYPES):
            expr = c.cast("double")
        elif isinstance(t, T.TimestampType):
            expr = F.convert_timezone(F.lit(session_zone), F.lit(zone), c.cast("timestamp_ntz"))
        elif isinstance(t, (T.DateType, T.TimestampNTZType)):
            expr = c.cast("timestamp_ntz")
        elif isinstance(t, T.StringType) and field.name in converted:
            expr = parse_timestamp_text(c)
        elif isinstance(t, T.StringType):
            expr = null_tokens_to_null(c, tokens)
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            expr = null_tokens_to_null(F.to_json(c), tokens)
        else:
            expr = null_tokens_to_null(c.cast("string"), tokens)
        out.append(expr.alias(field.name))
    if converted:
        log.info("text columns converted to timestamps: %s", ", ".join(converted))
    return df.select(*out), converted


def sanitize(df: DataFrame, tokens=NULL_TOKENS, zone: str = "UTC", min_parsed: int = 1) -> DataFrame:
    """Cleaned copy of ``df`` (see the module docstring)."""
    return sanitize_with_report(df, tokens, zone, min_parsed)[0]
