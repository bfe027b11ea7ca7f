"""Column-wise cleaning of API record tables: named objects and decimal-comma money."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.functions.json import named_object_text
from civiclake.functions.text import decimal_comma_to_double


def flatten_named_objects(df: DataFrame, columns: Sequence[str] | None = None, field: str = "nome") -> DataFrame:
    """Replace object values by their ``field`` text, or by their JSON when it is missing or empty.

    Struct and map columns are objects by type; text columns holding JSON
    objects are decided per value.  Other columns pass through.
    """
    out = df
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.MapType)):
            out = out.withColumn(f.name, named_object_text(F.to_json(c), field))
        elif isinstance(f.dataType, T.StringType):
            out = out.withColumn(f.name, named_object_text(c, field))
    return out


def parse_decimal_comma(df: DataFrame, column: str, thousands: str | None = None) -> DataFrame:
    """Turn a decimal-comma money column into a double; a table without the column is unchanged."""
    if column not in df.columns:
        return df
    return df.withColumn(column, decimal_comma_to_double(F.col(f"`{column}`"), thousands))
