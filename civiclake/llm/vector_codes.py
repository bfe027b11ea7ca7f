"""Compress vectors to short codes, in whole numbers, so that every run gives the same codes.

Vectors are cut into parts, and each part is replaced by the number of the closest entry
of its codebook. Distances come from matrix products in floating point, which are exact
while all sums stay below 2^53: larger integers are split into limbs, each pair of limbs
is multiplied on its own, and the products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import stored
from civiclake.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
ROWS = 2000  # vectors that a task compares at once
LARGEST = 1 << 27  # whole numbers below this keep all distances within 64 bits


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, through float64 products that are all exact.

    The result must itself fit in 64 bits.
    """
    bits = max(1, (53 - int(a.shape[1]).bit_length()) // 2)

    def limbs(m: np.ndarray) -> list[np.ndarray]:
        """Low limbs first, each from 0 to 2^bits - 1; the last one carries the sign."""
        out = []
        while m.size and max(-int(m.min()), int(m.max())) >= 1 << bits:
            out.append((m & ((1 << bits) - 1)).astype(np.float64))
            m = m >> bits
        return [*out, m.astype(np.float64)]

    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b)
    for i, low in enumerate(limbs(a)):
        for j, high in enumerate(right):
            if (i + j) * bits < 64:
                total += (low @ high.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's closest entry, the first of equals, and the squared distance to it."""
    distance = (parts ** 2).sum(1)[:, None] + (entries ** 2).sum(1) - 2 * exact_products(parts, entries)
    nearest = distance.argmin(1)
    return nearest, distance[np.arange(len(parts)), nearest]


def _whole_parts(column: pa.Array, parts: int) -> np.ndarray:
    """The column's vectors times ``SCALE``, rounded down, as an array of parts by vectors by width."""
    scaled = np.floor(column.flatten().to_numpy() * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(column), parts, -1).transpose(1, 0, 2)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding holds only finite numbers and has the dimension of most rows."""
    known = vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usual = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return known.where(F.size("embedding") == (usual["size"] if usual else 0))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """One codebook per part of ``vectors`` (vec_id, embedding), as parts by entries by width.

    Starts with the rows of the smallest vec_ids. In each round all vectors are assigned,
    and every entry becomes the mean of its parts, rounded down; an unused entry stays.
    Tasks return sums and counts alone, so what is gathered depends on the codebooks' size only.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 1), np.int64)
    if len(first["embedding"][0]) % parts:
        raise ValueError(f"vectors of {len(first['embedding'][0])} components cannot be cut into {parts} equal parts")
    books = _whole_parts(first["embedding"].combine_chunks(), parts)
    for _ in range(rounds):
        sent = vectors.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = sent.value
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last column counts
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    for part, (values, book) in enumerate(zip(_whole_parts(batch.column(0).slice(at, ROWS), len(books)), books)):
                        np.add.at(sums[part], nearest_entries(values, book)[0], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

        totals = vectors.select("embedding").mapInArrow(add_up, "place long, total long") \
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        sums.ravel()[totals["place"].to_numpy()] = totals["total"].to_numpy()
        counts = sums[:, :, -1:]
        books = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` of ``vectors``, and each embedding's code and error.

    The code has two hexadecimal digits per part, the number of the closest entry; the
    error is the squared distance between the vector and those entries.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                found = [nearest_entries(v, b) for v, b in zip(_whole_parts(rows.column(len(keep)), len(books)), books)]
                numbers = np.stack([n for n, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array([code.tobytes().hex() for code in numbers]), pa.array(sum(e for _, e in found))],
                    [*keep, "code", "error"])

    kept = vectors.select(*keep, "embedding")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(encode, f"{fields}, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of its whole label, and a checksum of the codebooks.

    Rows whose vector is null or holds null or non-finite components are left out, as are
    those of another dimension than most. Embeddings without a label count as one label.
    """
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"))
    codebooks = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors, codebooks, ("vec_id", "label")), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
