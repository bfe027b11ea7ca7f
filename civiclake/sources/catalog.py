"""Catalog documents: JSON objects theme -> dataset -> label -> table id.

Documents are parsed on the executors with ``from_json`` into nested maps
whose leaves are kept as variants, so one parse both checks the shape
(three object levels with text leaves) and yields keys in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.json import STRICT

CATALOG_SHAPE = "map<string,map<string,map<string,variant>>>"


def _all_leaves_text(tree: Column) -> Column:
    """True when every leaf of the three-level map is a JSON string."""
    return F.forall(F.map_values(tree), lambda datasets: F.forall(
        F.map_values(datasets), lambda labels: F.forall(F.map_values(labels), _is_text_leaf)))


def _is_text_leaf(leaf: Column) -> Column:
    return F.schema_of_variant(leaf) == F.lit("STRING")


def _entry_count(tree: Column) -> Column:
    return F.aggregate(F.map_values(tree), F.lit(0).cast("long"), lambda acc, datasets: acc + F.aggregate(
        F.map_values(datasets), F.lit(0).cast("long"), lambda a2, labels: a2 + F.size(labels)))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``__tree`` (parsed catalog or null), ``readable`` and ``entries`` to each document."""
    # Read as the only element of an array, so that text after the object makes the body unreadable.
    wrapped = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{CATALOG_SHAPE}>", STRICT)
    tree = F.when(F.size(wrapped) == 1, wrapped[0])
    parsed = docs.withColumn("__tree", tree)
    readable = F.col("__tree").isNotNull() & F.coalesce(_all_leaves_text(F.col("__tree")), F.lit(False))
    return (parsed.withColumn("readable", readable)
            .withColumn("__tree", F.when(F.col("readable"), F.col("__tree")))
            .withColumn("entries", F.coalesce(_entry_count(F.col("__tree")), F.lit(0).cast("long"))))


def document_status(docs: DataFrame) -> DataFrame:
    """doc_id, origem and reason ('invalid_json' or 'empty') of documents without entries."""
    parsed = parse_documents(docs)
    reason = F.when(~F.col("readable"), "invalid_json").when(F.col("entries") == 0, "empty")
    return parsed.select("doc_id", "origem", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_entries(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """One row per leaf of every readable document, with keys as decoded text and
    1-based positions of each key within its parent object."""
    parsed = parse_documents(docs).where(F.col("readable"))
    themes = parsed.select(*keep, F.posexplode("__tree").alias("tp", "theme", "__datasets"))
    datasets = themes.select(*keep, "tp", "theme", F.posexplode("__datasets").alias("dp", "dataset", "__labels"))
    labels = datasets.select(*keep, "tp", "theme", "dp", "dataset",
                             F.posexplode("__labels").alias("lp", "label", "__leaf"))
    return labels.select(
        *keep, "theme", "dataset", "label",
        F.col("__leaf").cast("string").alias("table_id"),
        (F.col("tp") + 1).cast("int").alias("theme_pos"),
        (F.col("dp") + 1).cast("int").alias("dataset_pos"),
        (F.col("lp") + 1).cast("int").alias("label_pos"))
