"""Naming municipality codes from the directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.keys import municipality_code_text
from civiclake.operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast, salted_left_join

log = logging.getLogger("civiclake")

# Directory columns attached to facts, with the names they take.
DEFAULT_NAMES = (("nome", "nome_municipio"), ("nome_regiao", "nome_regiao"))


def code_as_text(df: DataFrame, key: str) -> DataFrame:
    """Replace column ``key`` by its text form (see ``municipality_code_text``)."""
    data_type = df.schema[key].dataType
    return df.withColumn(key, municipality_code_text(F.col(key), data_type))


def enrich_municipality(df: DataFrame, directory: DataFrame, key: str = "id_municipio",
                        directory_key: str = "id_municipio", names=DEFAULT_NAMES,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join directory names onto facts by municipality code as text.

    A code listed twice in the directory yields two rows; a null or unknown
    code gets null names.  Names that clash with fact columns are suffixed
    ``_x`` (facts) and ``_y`` (directory).  Facts without ``key`` stay
    unchanged; an empty directory gives null names.  The directory is broadcast only when
    its row count is within ``max_broadcast_rows``, checked with one bounded
    count; a larger directory is joined with salted keys (see
    ``salted_left_join``).
    """
    if key not in df.columns:
        return df
    facts = code_as_text(df, key)
    dim_cols = [F.col(directory_key).cast("string").alias("__dir_key")]
    renamed = []
    for source, target in names:
        out = target
        if target in facts.columns:
            facts = facts.withColumnRenamed(target, target + "_x")
            out = target + "_y"
        dim_cols.append(F.col(source).alias(out))
        renamed.append(out)
    dim = directory.select(*dim_cols)
    dim, n = maybe_broadcast(dim, max_broadcast_rows)
    if n == 0:
        log.warning("municipality directory is empty: all names are null")
    if n > max_broadcast_rows:
        # Too large to broadcast: salt the join so a hot code is spread over several tasks.
        return salted_left_join(facts, dim, key, "__dir_key").drop("__dir_key")
    joined = facts.join(dim, facts[key] == dim["__dir_key"], "left")
    return joined.drop("__dir_key")
