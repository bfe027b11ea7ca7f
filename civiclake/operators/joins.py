"""Joins against small dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.  A
# municipality directory holds a few thousand rows; anything beyond this
# bound goes through a shuffled join that adaptive execution can still turn
# into a broadcast once it has measured the side.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_row_count(df: DataFrame, bound: int) -> int:
    """Number of rows, counted no further than ``bound + 1``."""
    return df.limit(bound + 1).count()


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; return it and the bounded count."""
    n = bounded_row_count(df, max_rows)
    return (F.broadcast(df) if n <= max_rows else df), n


def salted_left_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, salts: int = 16) -> DataFrame:
    """Left equi-join that spreads each key over ``salts`` tasks.

    Every fact row gets a salt hashed from its values, the same in a retried task, and every dimension row is repeated
    once per salt, so a key holding a third of the facts is joined by
    ``salts`` tasks instead of one.  Used when the dimension is too large to
    broadcast; the dimension grows ``salts`` times, the facts not at all.
    """
    salted_facts = facts.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["__salt"] == salted_dim["__salt"])
    return salted_facts.join(salted_dim, cond, "left").drop(salted_facts["__salt"]).drop(salted_dim["__salt"])
