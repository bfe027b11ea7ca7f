"""Benchmark passages in training documents, found with suffix arrays of the documents.

Every task turns the documents it reads into shards of bounded size and sorts the
positions where benchmark text could start by the words that follow: a suffix array,
cut to the length of one window. Each benchmark suffix is then looked up by binary
search. Neighbouring hits join into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import alphanumeric_words
from civiclake.sources.tables import read_table

WINDOW_WORDS = 10
SHARD_WORDS = 1_000_000
# Largest benchmark that is sent to every worker; larger suites go in several calls.
MAX_BENCHMARK_BYTES = 256 << 20

MATCHES = "array<struct<item_id:string,doc_start:long,item_start:long,n_words:long>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("doc_start", pa.int64()),
                                  ("item_start", pa.int64()), ("n_words", pa.int64())]))


class BenchmarkSuffixes(NamedTuple):
    """Windows of all items: their words as numbers, where each lies, and the items' ids."""

    vocabulary: dict[bytes, int]
    words: np.ndarray  # one row per distinct window, zeros after a short one
    lengths: np.ndarray
    owners: np.ndarray  # rows of (window, item, start), sorted by window
    item_ids: list[str | None]


def benchmark_suffixes(items: list[tuple], window: int) -> BenchmarkSuffixes:
    """Index items of (item_id, text); an item shorter than a window is one window of its own length."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple, int] = {}
    owners, ids = [], []
    for item_id, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in alphanumeric_words((text or "").encode())]
        ids.append(None if item_id is None else str(item_id))
        for start in range(max(1, len(words) - window + 1) if words else 0):
            key = tuple(words[start:start + window])
            owners.append((found.setdefault(key, len(found)), len(ids) - 1, start))
    rows = np.zeros((len(found), window), np.uint32)
    for key, row in found.items():
        rows[row, :len(key)] = key
    return BenchmarkSuffixes(vocabulary, rows, (rows > 0).sum(1), np.array(sorted(owners), np.int64).reshape(-1, 3), ids)


def _sort_keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


class ShardMatches(NamedTuple):
    n_words: np.ndarray
    n_hit: np.ndarray
    matches: list[list[tuple]]


def match_shard(documents: list[list[bytes]], index: BenchmarkSuffixes) -> ShardMatches:
    """Look every benchmark suffix up in the suffix array of some documents' words."""
    window = index.words.shape[1]
    sizes = np.array([len(words) for words in documents], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # an unknown word ends every document
    total = int((sizes + 1).sum())
    numbers = np.zeros(total + window, np.uint32)
    for start, words in zip(starts, documents):
        numbers[start:start + len(words)] = np.fromiter(
            map(index.vocabulary.get, words, repeat(0)), np.uint32, len(words))
    matches: list[list[tuple]] = [[] for _ in documents]
    if not len(index.words):
        return ShardMatches(sizes, np.zeros_like(sizes), matches)

    shortest = int(index.lengths.min())
    known = np.concatenate([[0], np.cumsum(numbers > 0)])
    suffixes = np.flatnonzero(known[shortest:total + shortest] - known[:total] == shortest)
    keys = _sort_keys(np.lib.stride_tricks.sliding_window_view(numbers, window)[suffixes])
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    beyond = np.where(index.words > 0, index.words, np.uint32(0xFFFFFFFF))
    low = np.searchsorted(keys, _sort_keys(index.words), "left")
    high = np.searchsorted(keys, _sort_keys(beyond), "right")

    found = np.flatnonzero(high > low)
    counts = high[found] - low[found]
    ranks = np.repeat(low[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    at, of = suffixes[ranks], np.repeat(found, counts)
    edges = np.zeros(total + window + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + index.lengths[of], -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    n_hit = covered[starts + sizes] - covered[starts]

    # One row per hit and item that has the window; hits on one diagonal form one match.
    first = np.searchsorted(index.owners[:, 0], of, "left")
    shared = np.searchsorted(index.owners[:, 0], of, "right") - first
    owner = index.owners[np.repeat(first - np.cumsum(shared) + shared, shared) + np.arange(shared.sum())]
    at, length = np.repeat(at, shared), np.repeat(index.lengths[of], shared)
    order = np.lexsort((at, at - owner[:, 2], owner[:, 1]))
    at, owner, length = at[order], owner[order], length[order]
    if len(at):
        new = np.concatenate([[True], (owner[1:, 1] != owner[:-1, 1]) | (at[1:] != at[:-1] + 1)
                              | (owner[1:, 2] != owner[:-1, 2] + 1)])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        doc = np.searchsorted(starts, at[begin], "right") - 1
        for d, b, e in zip(doc, begin, end):
            matches[d].append((index.item_ids[owner[b, 1]], int(at[b] - starts[d]), int(owner[b, 2]),
                               int(at[e] - at[b] + length[e])))
    return ShardMatches(sizes, n_hit, matches)


def _matched(batch: pa.RecordBatch, texts: pa.Array, index: BenchmarkSuffixes) -> Iterator[tuple[pa.RecordBatch, ShardMatches]]:
    """Split a batch into shards of at most ``SHARD_WORDS`` words (or one document) and match each."""
    documents, size, start = [], 0, 0
    for row, text in enumerate(texts):
        documents.append(alphanumeric_words(text.as_py() or b""))
        size += len(documents[-1])
        if size >= SHARD_WORDS or row == len(texts) - 1:
            yield batch.slice(start, len(documents)), match_shard(documents, index)
            documents, size, start = [], 0, row + 1


def _broadcast_index(benchmark: DataFrame, window: int):
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text, over {MAX_BENCHMARK_BYTES}; pass it in parts")
    items = [tuple(row) for row in benchmark.select(F.col("item_id").cast("string"), "text").collect()]
    return benchmark.sparkSession.sparkContext.broadcast(benchmark_suffixes(items, window))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where texts of ``benchmark`` (item_id, text) occur in ``docs`` (doc_id, text).

    Words are lower-cased runs of letters and digits. Returns per document n_words,
    n_hit (words inside a shared window) and matches: the longest verbatim matches of
    ``window`` words or more, with their places in document and item. An item with
    fewer words matches as a whole. Null and empty texts have no words and match
    nothing; items that repeat an id or a text each count under their id; repeated
    documents each give a row; other columns are ignored.
    """
    index = _broadcast_index(benchmark, window)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _matched(batch, batch.column(1), index.value):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(found.n_words), pa.array(found.n_hit), pa.array(found.matches, _MATCH_TYPE)],
                    ["doc_id", "n_words", "n_hit", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(match, f"doc_id long, n_words long, n_hit long, matches {MATCHES}")


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with all its columns, without the documents that share a window with ``benchmark``."""
    index = _broadcast_index(benchmark, window)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
            for rows, found in _matched(batch, texts, index.value):
                yield rows.filter(pc.equal(pa.array(found.n_hit), 0))

    return docs.mapInArrow(clean, docs.schema)


def documents_with_benchmark_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they come from."""
    matches = benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return matches.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
