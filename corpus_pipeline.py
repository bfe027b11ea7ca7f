"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept: toxic documents go, one document of each
group of near duplicates stays, documents with benchmark text go, personal data is
masked, and the rest is packed into windows of token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.benchmark_overlap import remove_benchmark_documents
from civiclake.llm.common import stored
from civiclake.llm.near_duplicates import near_duplicates
from civiclake.llm.packing import pack_documents
from civiclake.llm.personal_data import mask_personal_data
from civiclake.llm.tokens import tokenizer_file
from civiclake.llm.toxicity import CATEGORIES, labelled_documents, remove_toxic, train_chain
from civiclake.sources.tables import read_table

END_OF_TEXT = 49407  # the tokenizer's own end mark


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents of the lake and drop what the chain rejects."""
    return remove_toxic(docs, train_chain(labelled_documents(spark, sf_dir), CATEGORIES))


def _row_id(docs: DataFrame) -> Column:
    """An id per document and text, in the order of doc_id; rows without one come last."""
    text = F.xxhash64(docs["text"])
    doc_id = docs["doc_id"].cast("long")
    return F.when(doc_id.between(-(1 << 40), 1 << 40), F.shiftleft(doc_id, 21) + F.pmod(text, F.lit(1 << 21))) \
        .otherwise(F.lit(1 << 62) + F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << 62)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and one row of it.

    Rows that share an id but not their text are judged apart. A document without an id
    ranks after all that have one, so it stays only if its group has none with an id.
    """
    surplus = near_duplicates(docs.select(_row_id(docs).alias("doc_id"), "text")).where("not kept")
    return docs.join(surplus, _row_id(docs) == surplus["doc_id"], "left_anti").dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_benchmark_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and bring the character count in line."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, packed into windows of 4096 token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
