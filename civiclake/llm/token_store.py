"""Token ids of a corpus in wavelet-matrix shards, written and read by Spark.

Documents are sorted by id over range partitions; each partition writes shards of a
bounded number of tokens. A shard is one record of a Parquet file: the documents it
holds, their lengths, and the ids as a wavelet matrix, which answers token access,
counts and occurrence positions without being unpacked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import work_folder
from civiclake.llm.tokens import ID_TYPE, read_definition, tokenizer_file, worker_encoder
from civiclake.llm.wavelet import WaveletMatrix, encode_matrix
from civiclake.sources.tables import read_table

SHARD_TOKENS = 1 << 22
SHARD_SCHEMA = ("part int, first_doc_id long, part_start long, n_tokens long, "
                "doc_ids array<long>, lengths array<long>, matrix binary")


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, ``end_id`` after each, to ``path``.

    A null or empty text gives the end id alone. Rows that repeat a doc_id are
    kept, next to each other. Other columns are ignored. No rows give no shards.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], ID_TYPE).tobytes()

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, pieces, size = [], [], 0

        def shard() -> pa.RecordBatch:
            lengths = [len(p) // ID_TYPE.itemsize for p in pieces]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first_doc_id": pa.array([doc_ids[0]], pa.int64()),
                "part_start": pa.array([start], pa.int64()), "n_tokens": pa.array([size], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "matrix": pa.array([encode_matrix(np.frombuffer(b"".join(pieces), ID_TYPE))], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                pieces.append(encoder.encode(text.as_py()) + end)
                size += len(pieces[-1]) // ID_TYPE.itemsize
                if size >= shard_tokens:
                    yield shard()
                    start, doc_ids, pieces, size = start + size, [], [], 0
        if pieces:
            yield shard()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(build, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _part_starts(shards: DataFrame) -> dict[int, int]:
    """Tokens before each written partition; there is one entry per partition, whatever its size."""
    parts = shards.groupBy("part").agg(F.min("first_doc_id").alias("first"), F.sum("n_tokens").alias("n")) \
        .orderBy(F.col("first").asc_nulls_first(), "part").collect()
    starts, total = {}, 0
    for row in parts:
        starts[row["part"]] = total
        total += row["n"]
    return starts


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read back from the shards: doc_id, start, n_tokens, token_ids.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    starts = _part_starts(shards)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, part_start, doc_ids, lengths, matrix = (batch.column(i)[row] for i in range(5))
                ids = WaveletMatrix(matrix.as_py()).decode().astype(ID_TYPE)
                sizes = np.asarray(lengths.values)
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends]).astype(np.int32) * ID_TYPE.itemsize
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(starts[part.as_py()] + part_start.as_py() + ends - sizes),
                    pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ], ["doc_id", "start", "n_tokens", "token_ids"])

    return shards.select("part", "part_start", "doc_ids", "lengths", "matrix") \
        .mapInArrow(unpack, "doc_id long, start long, n_tokens long, token_ids binary")


def token_occurrences(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Every position of one token, found by select on the shards: (position, doc_id)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    starts = _part_starts(shards)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["matrix"])
                at = np.array([matrix.select(token_id, k) for k in range(matrix.count(token_id))], np.int64)
                doc = np.searchsorted(np.cumsum(row["lengths"]), at, "right")
                yield pa.RecordBatch.from_pydict({
                    "position": pa.array(at + starts[row["part"]] + row["part_start"]),
                    "doc_id": pa.array([row["doc_ids"][i] for i in doc], pa.int64())})

    return shards.select("part", "part_start", "doc_ids", "lengths", "matrix") \
        .mapInArrow(find, "position long, doc_id long")


def stored_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents as shards, read them back and give each document's place and checksum."""
    path = work_folder(spark, "token-shards")
    write_token_shards(read_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_shards(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
