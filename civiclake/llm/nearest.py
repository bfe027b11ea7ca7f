"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

Vectors are spread over lists around centroids; one near a border joins a second list
whose centroid is almost as close. Long lists are split into blocks of bounded size. A
query walks an in-memory graph of the centroids and searches the lists whose distance is
within a ratio of the best. The ratio is not guessed: it is the one that finds enough of
the true neighbours in a sample. The closest lists are searched first; the others only
return what beats the best found there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.llm.common import stored
from civiclake.sources.tables import read_table

SAMPLE_VECTORS = 20_000  # largest number of vectors the centroids are fitted on
SAMPLE_QUERIES = 2000  # sampled vectors whose true neighbours set the search ratio
SAMPLE_RECALL = 0.94  # share of them that the searched lists must hold
LISTS_PER_ROOT = 0.25  # lists for each unit of the square root of the number of vectors
SAMPLE_PER_LIST = 8
BLOCK_VECTORS = 20_000  # largest part of a list that one task holds at once
BLOCK_QUERIES = 50_000  # about as many queries at most meet a block in one task
REPLICAS = 2
REPLICA_RATIO = 1.05
FIRST_LISTS = 2  # closest lists, whose results the others must beat
GRAPH_LINKS = 24


class Centroids(NamedTuple):
    """Centres of the lists, and for each the centres closest to it."""

    points: np.ndarray
    links: np.ndarray

    def search(self, query: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """The centres within ``ratio`` of the closest, found by a best-first walk, nearest first, with their distances."""
        distance = lambda at: np.sqrt(((self.points[at] - query) ** 2).sum(-1))
        seen = np.zeros(len(self.points), bool)
        start = np.arange(0, len(self.points), max(1, len(self.points) // 16))
        seen[start] = True
        frontier = list(zip(distance(start).tolist(), start.tolist()))
        heapq.heapify(frontier)
        closest, found = np.inf, []
        while frontier:
            d, i = heapq.heappop(frontier)
            if d > closest * ratio and len(found) >= GRAPH_LINKS:
                break
            closest = min(closest, d)
            found.append((d, i))
            new = self.links[i][~seen[self.links[i]]]
            seen[new] = True
            for pair in zip(distance(new).tolist(), new.tolist()):
                heapq.heappush(frontier, pair)
        found = sorted((d, i) for d, i in found if d <= closest * ratio)
        return np.array([i for _, i in found]), np.array([d for d, _ in found])

    def lists_for(self, query: np.ndarray, held: np.ndarray, wanted: int, ratio: float) -> np.ndarray:
        """The lists to search: all within the ratio of the closest, and the next until they hold ``wanted`` ids."""
        found, _ = self.search(query, ratio)
        if held[found].sum() >= wanted:
            return found
        order = np.argsort(((self.points - query) ** 2).sum(1), kind="stable")
        return order[:max(len(found), np.searchsorted(np.cumsum(held[order]), wanted) + 1)]


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> Centroids:
    """k-means on a sample, then links from every centre to its closest ones."""
    points = sample[np.linspace(0, len(sample) - 1, min(lists, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([_squared_distances(sample[at:at + 2000], points).argmin(1) for at in range(0, len(sample), 2000)])
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(points))[:, None]
        points = np.where(counts > 0, sums / np.maximum(counts, 1), points)
    links = np.argsort(_squared_distances(points, points), axis=1)[:, 1:GRAPH_LINKS + 1]
    return Centroids(points, links)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate that gives all vectors the same length; the closest is then the largest product."""
    rest = np.maximum(0, longest - (vectors ** 2).sum(1))
    return np.column_stack([vectors, np.sqrt(rest)])


def _close_lists(lifted: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that each vector may join, closest first, and whether it does."""
    distance = np.sqrt(_squared_distances(lifted, points))
    near = np.argsort(distance, axis=1, kind="stable")[:, :REPLICAS]
    ranked = np.take_along_axis(distance, near, 1)
    return near, ranked <= ranked[:, :1] * REPLICA_RATIO


def fit_ratio(sample: np.ndarray, longest: float, centroids: Centroids, share: float, k: int) -> float:
    """How much farther than the closest list a query must search to find ``SAMPLE_RECALL`` of its neighbours.

    The sample is ``share`` of all vectors, so that share of the ``k`` neighbours is looked at, and one at least.
    """
    wanted = min(len(sample) - 1, max(1, round(k * share)))
    if wanted < 1:
        return 1.0
    parts = [_close_lists(_lifted(sample[at:at + 2000], longest), centroids.points) for at in range(0, len(sample), 2000)]
    near, joined = (np.concatenate(column) for column in zip(*parts))
    needed = []
    for at in range(0, min(len(sample), SAMPLE_QUERIES), 200):
        asked = sample[at:min(at + 200, SAMPLE_QUERIES)]
        row = np.arange(len(asked))
        product = asked @ sample.T
        product[row, at + row] = -np.inf
        best = np.argpartition(product, -wanted, axis=1)[:, -wanted:]
        scaled = asked * np.sqrt(longest / (asked ** 2).sum(1))[:, None]
        distance = np.sqrt(_squared_distances(np.pad(scaled, ((0, 0), (0, 1))), centroids.points))
        ratio = distance / np.maximum(distance.min(1, keepdims=True), 1e-9)
        needed.append(np.where(joined[best], ratio[row[:, None, None], near[best]], np.inf).min(2).ravel())
    return float(np.quantile(np.concatenate(needed), SAMPLE_RECALL)) * (1 + 1e-9)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has the usual dimension, only finite components, and not only zeros."""
    known = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
               " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usual = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return known.where(F.size("embedding") == (usual["size"] if usual else 0))


def _postings(distinct: DataFrame, centroids, longest: float) -> DataFrame:
    """One row per vector and list it belongs to; ``first`` marks the list with the closest centre."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = centroids.value.points
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                near, joined = _close_lists(_lifted(_matrix(part.column(1)), longest), points)
                row, place = np.nonzero(joined)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near[row, place].astype(np.int32)), pa.array(place == 0), *part.take(pa.array(row)).columns],
                    ["list", "first", "ids", "embedding"])

    return distinct.select("ids", "embedding") \
        .mapInArrow(assign, "list int, first boolean, ids array<long>, embedding array<double>")


def _probes(queries: DataFrame, centroids, blocks: dict[int, int], held: np.ndarray, wanted: int,
            longest: float, ratio: float) -> DataFrame:
    """One row per query and block of a list to search; ``bar`` is the score that results of later lists must reach."""

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists, parts = [], [], []
            first = batch.schema.get_field_index("bar") < 0
            for row, query in enumerate(_matrix(batch.column(1))):
                # The order of inner products does not depend on the query's length; give it that of the vectors.
                query *= np.sqrt(longest / (query ** 2).sum())
                found = centroids.value.lists_for(np.append(query, 0.0), held, wanted, ratio).tolist()
                for i in found[:FIRST_LISTS] if first else found[FIRST_LISTS:]:
                    for part in range(blocks.get(i, 0)):
                        rows.append(row)
                        lists.append(i)
                        parts.append(part)
            chosen = batch.take(pa.array(rows, pa.int64())).columns
            bar = [pa.array(np.full(len(rows), -np.inf))] if first else []
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), pa.array(parts, pa.int32()), *chosen, *bar],
                                             ["list", "block", "query", "embedding", "bar"])

    return queries.mapInArrow(route, "list int, block int, query long, embedding array<double>, bar double")


def _best_of_block(wanted: int):
    """The best ``wanted`` ids of one block for each query that probes it, if they reach its bar; of equal scores, the smallest ids."""

    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query", "vec_id", "score"]
        if not vectors.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        points = _matrix(vectors["embedding"].combine_chunks())
        asked = _matrix(queries["embedding"].combine_chunks())
        ids = vectors["ids"].combine_chunks().to_pylist()
        bars = queries["bar"].to_numpy()
        out = [[], [], []]
        last = max(0, len(points) - wanted)
        longest = np.sqrt((points ** 2).sum(1).max())
        for start in range(0, len(asked), 256):
            product = asked[start:start + 256] @ points.T
            bar = np.partition(product, last, axis=1)[:, last]
            for i, (row, least) in enumerate(zip(product, bar), start):
                rounding = 1e-15 * points.shape[1] * longest * np.sqrt((asked[i] ** 2).sum())
                near = np.flatnonzero(row >= max(least, bars[i]) - rounding)
                score = (points[near] * asked[i]).sum(1)
                found = sorted((-s, v) for s, n in zip(score.tolist(), near.tolist()) for v in ids[n])[:wanted]
                out[0] += [queries["query"][i].as_py()] * len(found)
                out[1] += [v for _, v in found]
                out[2] += [-s for s, _ in found]
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names)

    return best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both hold vec_id and embedding. Returns query_id, rank (from 1), vec_id and score,
    the product in double precision; equal scores rank by vec_id, and a query never finds
    its own vec_id. Vectors that are null, zero, of another dimension than most, or
    hold null or non-finite components take no part. Equal vectors are searched once: of
    each, the k + 1 smallest ids can appear. Other columns are ignored.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(_usable(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                      .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = stored(_usable(queries).distinct(), "queries")
    size = distinct.agg(F.count("*").alias("n"), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda total, x: total + x * x)).alias("longest")).first()
    longest = size["longest"] or 0.0
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _matrix(sample["embedding"].combine_chunks())
    lists = max(1, min(len(points) // SAMPLE_PER_LIST, round(LISTS_PER_ROOT * size["n"] ** 0.5)))
    centroids = fit_centroids(_lifted(points, longest), lists)
    ratio = fit_ratio(points, longest, centroids, len(points) / size["n"], k)
    centroids = spark.sparkContext.broadcast(centroids)

    postings = stored(_postings(distinct, centroids, longest), "postings")
    sizes = postings.groupBy("list").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("first"), F.size("ids")).otherwise(0)).alias("held")).collect()
    blocks = {row["list"]: -(-row["n"] // BLOCK_VECTORS) for row in sizes}
    held = np.zeros(len(centroids.value.points), np.int64)  # each vector counts in one list only
    held[[row["list"] for row in sizes]] = [row["held"] for row in sizes]
    parts = F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("list"))
    postings = postings.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), parts).cast("int"))
    distinct_queries = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "distinct-queries")
    turns = -(-distinct_queries.count() // BLOCK_QUERIES) or 1
    keys = ["list", "block", "turn"]
    dealt = postings.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).groupBy(*keys)

    def search(queries: DataFrame) -> DataFrame:
        probes = _probes(queries, centroids, blocks, held, k + 1, longest, ratio) \
            .withColumn("turn", F.pmod(F.xxhash64("query"), F.lit(turns)).cast("int"))
        return dealt.cogroup(probes.groupBy(*keys)).applyInArrow(_best_of_block(k + 1), "query long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        return found.groupBy("query").agg(F.slice(F.array_sort(F.collect_set(
            F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k + 1).alias("best"))

    first = stored(ranked(search(distinct_queries.select("query", "embedding"))), "first-lists")
    reached = F.when(F.size("best") > k, -F.element_at("best", -1)["order"]).otherwise(-np.inf)
    later = search(distinct_queries.join(first.select("query", reached.alias("bar")), "query", "left")
                   .select("query", "embedding", F.coalesce("bar", F.lit(-np.inf)).alias("bar")))
    best = ranked(later.unionByName(first.select("query", F.explode("best").alias("b"))
                                    .select("query", "b.vec_id", (-F.col("b.order")).alias("score"))))
    own = asked.join(distinct_queries, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return own.join(best, "query").select("query_id", F.posexplode(others).alias("place", "hit")) \
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.order")).alias("score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
