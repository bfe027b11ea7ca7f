"""Catalog jobs: flatten, qualify, audit, drill down, count and publish.

The catalog is a set of published documents (``catalog_docs``), each a JSON
object theme -> dataset -> label -> table id.  Table ids may be short
(``ds.t``) or qualified under the lake prefix; the audit compares qualified
ids with ``table_inventory``, the list of tables that exist.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.keys import qualify_table_id
from civiclake.operators.joins import maybe_broadcast
from civiclake.session import job_dir
from civiclake.sinks.versions import new_version_path, record_version, write_version
from civiclake.sources import catalog as C
from civiclake.sources.tables import read_table

log = logging.getLogger("civiclake")

LAKE_PREFIX = "lake."


class BrokenCatalogError(RuntimeError):
    """Raised by ``validate_catalog`` when entries do not resolve."""

    def __init__(self, broken: int):
        super().__init__(f"{broken} catalog entries do not resolve to an existing table")
        self.broken = broken


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_docs")


def entries_of(docs: DataFrame) -> DataFrame:
    return C.catalog_entries(docs)


def qualified(entries: DataFrame, prefix: str = LAKE_PREFIX) -> DataFrame:
    return entries.withColumn("qualified_id", qualify_table_id(F.col("table_id"), prefix))


def audit(entries: DataFrame, inventory: DataFrame, prefix: str = LAKE_PREFIX) -> DataFrame:
    """Entries with ``qualified_id`` and ``ok`` (the id exists in the inventory).

    The inventory is reduced to distinct ids first, so repeated ids never
    multiply entries; the join is planned by Spark (shuffled, or broadcast
    once adaptive execution has measured the inventory).
    """
    known = inventory.select(F.col("table_id").alias("__known")).distinct().withColumn("__hit", F.lit(True))
    q = qualified(entries, prefix)
    joined = q.join(known, q["qualified_id"] == known["__known"], "left")
    return joined.withColumn("ok", F.coalesce(F.col("__hit"), F.lit(False))).drop("__known", "__hit")


def catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalog entry with its keys and positions in document order."""
    return entries_of(_docs(spark, base_dir))


def qualify_table_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry with its table id as written and fully qualified under the lake prefix."""
    return qualified(entries_of(_docs(spark, base_dir))).select(
        "doc_id", "theme", "dataset", "label", "table_id", "qualified_id")


def catalog_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry marked as resolving (ok) or broken against the table inventory."""
    out = audit(entries_of(_docs(spark, base_dir)), read_table(spark, base_dir, "table_inventory"))
    return out.select("doc_id", "theme", "dataset", "label", "qualified_id", "ok")


def validate_catalog(spark: SparkSession, base_dir: str, raise_on_broken: bool = False,
                     quarantine_dir: str | None = None) -> DataFrame:
    """The broken entries; the catalog is healthy when there are none.

    Unreadable documents are written to a quarantine folder, the number of
    broken entries is logged, and with ``raise_on_broken`` a broken catalog
    raises ``BrokenCatalogError`` so a scheduler marks the run failed.  A
    missing inventory or catalog raises ``TableNotFoundError``.
    """
    docs = _docs(spark, base_dir)
    inventory = read_table(spark, base_dir, "table_inventory")
    quarantine_dir = quarantine_dir or job_dir(spark, "catalog_quarantine", base_dir=base_dir)
    write_version(C.document_status(docs), quarantine_dir)
    broken = audit(entries_of(docs), inventory).where(~F.col("ok")).select(
        "doc_id", "theme", "dataset", "label", "qualified_id")
    count = audit_summary(audit(entries_of(docs), inventory)).first()["broken"]
    log.warning("catalog validation: %d broken entries", count) if count else log.info("catalog is healthy")
    if count and raise_on_broken:
        raise BrokenCatalogError(count)
    return broken


def catalog_unreadable_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that cannot be read ('invalid_json') or hold no entries ('empty')."""
    return C.document_status(_docs(spark, base_dir))


def catalog_drilldown(entries: DataFrame, theme: str | None = None, dataset: str | None = None,
                      label: str | None = None) -> DataFrame:
    """Children of a catalog path, or the table ids a full path resolves to.

    With no theme the children are themes; with a theme, its datasets; with
    a dataset, its labels.  Each child comes with its entry count and first
    position, in document order.  With a label, the rows are the table ids
    listed under the full path.
    """
    chosen = entries
    for column, value in (("theme", theme), ("dataset", dataset), ("label", label)):
        if value is not None:
            chosen = chosen.where(F.col(column) == F.lit(value))
    if label is not None:
        return chosen.select("table_id").distinct()
    level = "dataset" if dataset is None and theme is not None else ("label" if dataset is not None else "theme")
    position = {"theme": "theme_pos", "dataset": "dataset_pos", "label": "label_pos"}[level]
    return chosen.groupBy(F.col(level).alias("child")).agg(
        F.count(F.lit(1)).alias("entries"), F.min(F.struct("doc_id", position)).alias("first_seen"))


def audit_summary(audited: DataFrame) -> DataFrame:
    """One row: entries, broken entries and whether the catalog is healthy (no broken entry)."""
    return audited.agg(F.count(F.lit(1)).alias("entries"), F.count_if(~F.col("ok")).alias("broken")) \
        .withColumn("healthy", F.col("broken") == 0)


def catalog_children(spark: SparkSession, base_dir: str, theme: str = "Saúde Coletiva") -> DataFrame:
    """Datasets under one theme (exact text) with how many entries each holds."""
    return catalog_drilldown(entries_of(_docs(spark, base_dir)), theme=theme).select("child", "entries")


def catalog_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct themes, distinct (theme, dataset) pairs, entries and readable documents."""
    parsed = C.parse_documents(_docs(spark, base_dir))
    documents = parsed.agg(F.count_if(F.col("readable")).alias("documents"))
    entries = entries_of(_docs(spark, base_dir)).agg(
        F.count_distinct("theme").alias("themes"), F.count_distinct("theme", "dataset").alias("datasets"),
        F.count(F.lit(1)).alias("entries"))
    both = entries.unionByName(documents, allowMissingColumns=True)
    return both.agg(F.max("themes").alias("themes"), F.max("datasets").alias("datasets"),
                    F.max("entries").alias("entries"), F.max("documents").alias("documents"))


def catalog_broken_by_theme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per theme: entries, broken entries and the broken share."""
    checked = audit(entries_of(_docs(spark, base_dir)), read_table(spark, base_dir, "table_inventory"))
    out = checked.groupBy("theme").agg(F.count(F.lit(1)).alias("entries"), F.count_if(~F.col("ok")).alias("broken"))
    return out.withColumn("broken_share", F.col("broken") / F.col("entries"))


def merged_entries(docs: DataFrame) -> DataFrame:
    """One entry per (theme, dataset, label): the table id of the latest published document
    (ties: highest doc_id)."""
    entries = C.catalog_entries(docs, keep=("doc_id", "publicado_em"))
    winner = F.max_by(F.col("table_id"), F.struct("publicado_em", "doc_id"))
    return entries.groupBy("theme", "dataset", "label").agg(winner.alias("table_id"))


def _by_key(key: str, value: str):
    """Aggregate rows into a map from ``key`` to ``value``, keys in code-point order."""
    pairs = F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v")))
    return F.map_from_entries(F.array_sort(
        pairs, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)))


def _nested_themes(entries: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` and theme with ``doc``, a map dataset -> label -> table id."""
    per_dataset = entries.groupBy(*keys, "theme", "dataset").agg(_by_key("label", "table_id").alias("labels"))
    return per_dataset.groupBy(*keys, "theme").agg(_by_key("dataset", "labels").alias("doc"))


def nest_catalog(entries: DataFrame) -> DataFrame:
    """One row per theme with its JSON document dataset -> label -> table id.

    Keys are sorted in code-point order at every level and non-ASCII text is
    written as is.  Labels are gathered per dataset first and datasets per
    theme second, so no task holds more than one theme's document.
    """
    return _nested_themes(entries).select("theme", F.to_json("doc").alias("document"))


def publish_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all documents and write one nested UTF-8 JSON document per theme.

    Each publication is a new version folder of JSON lines, one per theme with its
    name and document, so any text can be a name; recording it replaces the previous
    publication as the current one (see ``sinks.versions``).  The returned
    rows are read back from the written files.
    """
    out_dir = out_dir or job_dir(spark, "published_catalog", base_dir=base_dir)
    nested = nest_catalog(merged_entries(_docs(spark, base_dir)))
    path = new_version_path(out_dir, "catalog")
    nested.select("theme", "document").write.mode("errorifexists").option("encoding", "UTF-8").json(path)
    record_version(spark, out_dir, path)
    return spark.read.schema("theme string, document string").json(path)


def repaired_entries(entries: DataFrame, inventory: DataFrame, prefix: str = LAKE_PREFIX) -> DataFrame:
    """Entries with ``status`` and ``repaired_id``, the existing table each one means.

    ``ok``: the qualified id exists.  ``repaired``: its last two parts name an existing
    table when case and surrounding white space are ignored (of several, the smallest id).
    ``missing``: neither, and ``repaired_id`` is null.
    """
    def last_two(c):
        parts = F.split(F.lower(F.regexp_replace(c, r"^\s+|\s+\z", "")), r"\.")
        return F.when(F.size(parts) >= 2, F.concat_ws(".", F.slice(parts, -2, 2)))

    known = inventory.where("table_id IS NOT NULL")
    exact, _ = maybe_broadcast(known.select(F.col("table_id").alias("qualified_id")).distinct()
                               .withColumn("__exact", F.col("qualified_id")))
    alike, _ = maybe_broadcast(known.groupBy(last_two(F.col("table_id")).alias("__name"))
                               .agg(F.min("table_id").alias("__alike")))
    found = qualified(entries, prefix).withColumn("__name", last_two(F.col("table_id"))) \
        .join(exact, "qualified_id", "left").join(alike, "__name", "left")
    status = F.when(F.col("__exact").isNotNull(), "ok").when(F.col("__alike").isNotNull(), "repaired").otherwise("missing")
    return found.select("doc_id", "theme", "dataset", "label", "table_id", status.alias("status"),
                        F.coalesce("__exact", "__alike").alias("repaired_id"), "theme_pos", "dataset_pos", "label_pos")


def repair_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct misspelt table ids from the inventory, write the repaired documents, return every entry.

    Documents are written as UTF-8 JSON lines (doc_id, body); missing entries keep their id,
    and documents without entries are left out.  Of a key listed twice in one object the last
    entry is written.  The number of missing entries is logged.
    """
    out_dir = out_dir or job_dir(spark, "repaired_catalog", base_dir=base_dir)
    checked = repaired_entries(entries_of(_docs(spark, base_dir)), read_table(spark, base_dir, "table_inventory"))
    entries = spark.read.parquet(write_version(checked, f"{out_dir}/entries"))
    log.warning("catalog repair: %d entries stay missing", entries.where("status = 'missing'").count())
    place = ["theme_pos", "dataset_pos", "label_pos"]
    last = entries.groupBy("doc_id", "theme", "dataset", "label").agg(
        F.max_by(F.coalesce("repaired_id", "table_id"), F.struct(*place)).alias("table_id"))
    themes = _nested_themes(last, "doc_id")
    bodies = themes.groupBy("doc_id").agg(_by_key("theme", "doc").alias("doc")).select("doc_id", F.to_json("doc").alias("body"))
    write_version(bodies, f"{out_dir}/documents", fmt="json")
    return entries.drop(*place)
