"""Join keys: municipality codes as text and qualified table ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def municipality_code_text(c: Column, data_type: T.DataType) -> Column:
    """A municipality code as the text the directory stores.

    Integers print in plain decimal and whole floating or decimal values go
    through a long first, so 1100015.0 becomes '1100015'; text is kept as
    stored (no trimming or padding); null stays null and never matches.
    """
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def qualify_table_id(c: Column, prefix: str = "lake.") -> Column:
    """Prefix a table id unless it already starts with the prefix.

    The test is case-sensitive and nothing is trimmed, so ' lake.x', 'LAKE.x'
    and the misspelt 'lak.x' all receive the prefix; qualifying twice changes
    nothing.
    """
    return F.when(c.startswith(prefix), c).otherwise(F.concat(F.lit(prefix), c))
