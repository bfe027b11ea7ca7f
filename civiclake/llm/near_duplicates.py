"""Near-duplicate documents: one-permutation MinHash, banded buckets, exact confirmation.

One hash of every shingle is split over a fixed number of bins, and the smallest
value per bin forms the signature. An empty bin borrows the value of another bin,
chosen by a hash of its own number, which keeps the estimate unbiased for short
texts. Bands of the signature name buckets. Inside a bucket every document is first
compared with one central document only, so a bucket of n documents gives n - 1
candidate pairs, confirmed on their whole shingle sets. That links most groups. Where a
bucket still holds several, all pairs of documents from different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import mix, stored, window_hashes, word_hashes
from civiclake.llm.components import component_labels
from civiclake.sources.tables import read_table

BANDS, ROWS = 32, 5
# Orders in which a bucket's centre is chosen; more orders give a document more centres.
CENTRES = 4
# Comparisons with centres before the pairs that are left are compared one by one.
CENTRE_ROUNDS = 2
# Up to so many documents outside a bucket's largest group are paired with all others as rows.
FEW = 8
# Larger rests are compared in blocks of about so many documents and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 2_000_000
# Shingles in more sets of a block than this are counted by a matrix product.
RARE = 64


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text.lower())
    if not len(words):
        return np.empty(0, np.uint64)
    if len(words) < size:
        return mix(window_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(window_hashes(words, size))


@lru_cache(maxsize=512)
def _donors(bins: int, block: int) -> np.ndarray:
    """For 128 attempts per bin: the bin to borrow from."""
    attempts = np.arange(block * 128, block * 128 + 128, dtype=np.uint64)[:, None]
    return (mix(attempts * np.uint64(bins) + np.arange(bins, dtype=np.uint64) + np.uint64(1)) % np.uint64(bins)) \
        .astype(np.int64)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each of ``bins`` ranges of the hash space, empty bins filled from others."""
    of = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
    values, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    at = of[first].astype(np.int64)
    values[at], filled[at] = shingles[first], True
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        donors = _donors(bins, block)[:, empty]
        usable = filled[donors]
        found = usable.any(0)
        values[empty[found]] = values[donors[usable.argmax(0), np.arange(len(empty))][found]]
        empty, block = empty[~found], block + 1
    return values


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band of the signature."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _fingerprints(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document: n_shingles, a key of the whole set (null if empty), its bucket keys and a sketch.

    The sketch keeps one byte of every signature value, enough to estimate similarity.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, set_keys, buckets, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", size)
                values = signature(shingles, bands * rows) if len(shingles) else None
                counts.append(len(shingles))
                set_keys.append(None if values is None else xxhash.xxh3_128_digest(shingles.tobytes()))
                buckets.append(None if values is None else band_keys(values, bands).view(np.int64))
                sketches.append(None if values is None else values.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(set_keys, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "buckets", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(build, "doc_id long, n_shingles long, set_key binary, buckets array<long>, sketch binary")


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Members (node, n_shingles, band, bucket) of the buckets that hold two sets or more."""
    members = sets.select("node", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(shared, "bucket", "left_semi")


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` with the component and weight of their group; unlinked ones form their own."""
    if groups is None:
        return members.withColumns({"component": F.col("node"), "weight": F.lit(1)})
    return members.join(groups, "node", "left").withColumns({
        "component": F.coalesce("component", "node"), "weight": F.coalesce("weight", F.lit(1))})


def _stars(members: DataFrame, groups: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's centre and the members of other groups, each pair once.

    The centre comes from the smallest group in the bucket, so that documents which
    earlier centres did not link get their turn.
    """
    members = _grouped(members, groups)
    order = F.xxhash64("node", F.col("band") % CENTRES, F.lit(turn))
    centres = members.groupBy("bucket").agg(
        F.min(F.struct("weight", order.alias("order"), "node", "n_shingles", "component")).alias("centre"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    small, large = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
    return members.join(centres.select("bucket", "centre"), "bucket") \
        .where(F.col("component") != F.col("centre.component")).where(100 * small >= percent * large) \
        .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct()


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sketches differ far too much.

    The bar lies 15 points, over four standard errors of the estimate, below ``percent``.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).mean(1) * 100 >= percent - 15))

    return pairs.join(sketches.toDF("a", "a_sketch"), "a").join(sketches.toDF("b", "b_sketch"), "b") \
        .select("a", "b", "a_sketch", "b_sketch").mapInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_set = None, None
        for batch in batches:
            keep = []
            for a_text, b_text in zip(batch.column(2), batch.column(3)):
                a_text = a_text.as_py() or b""
                if a_text != last:
                    last, first_set = a_text, shingle_set(a_text, size)
                second_set = shingle_set(b_text.as_py() or b"", size)
                both = len(np.intersect1d(first_set, second_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(first_set) + len(second_set) - both) > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(texts.toDF("b", "b_text"), "b").join(texts.toDF("a", "a_text"), "a") \
        .select("a", "b", "a_text", "b_text").mapInArrow(confirm, "a long, b long")


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups; ``other`` marks those outside the largest one.

    n_others counts them; other_parts and main_parts say in how many blocks both sides are compared.
    Buckets of two are settled, as their only pair has been compared.
    """
    members = _grouped(members, groups)
    held = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    buckets = held.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "shingles")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
    parts = lambda n, shingles: F.ceil(F.greatest(n / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")
    buckets = buckets.where("n > 2 and n > main.n").select(
        "bucket", F.col("main.component").alias("main"), (F.col("n") - F.col("main.n")).alias("n_others"),
        parts(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("other_parts"),
        parts(F.col("main.n"), F.col("main.shingles")).alias("main_parts"))
    return members.join(buckets, "bucket").withColumn("other", F.col("component") != F.col("main")) \
        .select("bucket", "node", "n_shingles", "component", "other", "n_others", "other_parts", "main_parts")


def _rest_pairs(unsettled: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups of a bucket, each pair once."""
    others = unsettled.where("other").select(
        "bucket", F.col("node").alias("a"), F.col("n_shingles").alias("a_shingles"), F.col("component").alias("a_component"))
    small, large = F.least("n_shingles", "a_shingles"), F.greatest("n_shingles", "a_shingles")
    return unsettled.join(others, "bucket").where("component != a_component and (a < node or not other)") \
        .where(100 * small >= percent * large) \
        .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _blocks(unsettled: DataFrame) -> DataFrame:
    """Rows (bucket, low, high, node): two parts of a bucket that are compared with each other.

    Every part of the others meets all parts, those of the largest group meet only the others.
    """
    spread, ends = F.xxhash64("node"), F.col("other_parts") + F.col("main_parts") - 1
    part = F.when(F.col("other"), F.pmod(spread, "other_parts")) \
        .otherwise(F.col("other_parts") + F.pmod(spread, "main_parts")).cast("int")
    partners = F.filter(F.sequence(F.lit(0), F.when(F.col("other"), ends).otherwise(F.col("other_parts") - 1)),
                        lambda q: q != F.col("part"))
    return unsettled.withColumn("part", part).select("bucket", "node", "part", F.explode(partners).alias("partner")) \
        .select("bucket", F.least("part", "partner").alias("low"), F.greatest("part", "partner").alias("high"), "node")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A symmetric matrix: which pairs of non-empty shingle sets are at least ``percent`` per cent alike."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    number = np.cumsum(np.concatenate([[False], shingles[1:] != shingles[:-1]]))
    counts = np.bincount(number)
    common = counts > RARE
    column = np.where(common, np.cumsum(common) - 1, -1)[number]
    both = np.zeros((n, n), np.float32)
    for start in range(0, int(common.sum()), 4096):
        inside = (column >= start) & (column < start + 4096)
        holds = np.zeros((n, 4096), np.float32)
        holds[owner[inside], column[inside] - start] = 1
        both += holds @ holds.T
    owner, number = owner[column < 0], number[column < 0]
    for step in range(1, RARE):  # sets that share a rare shingle lie next to each other, in ascending order
        same = number[step:] == number[:-step]
        if not same.any():
            break
        np.add.at(both.reshape(-1), owner[:-step][same] * n + owner[step:][same], np.float32(1))
    shared = both.astype(np.int64)
    similar = np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1)
    return similar | similar.T


def spanning_links(similar: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what the matrix connects, fewer than it has rows."""
    a, b, fresh = [], [], np.ones(len(similar), bool)
    for start in range(len(similar)):
        reached, fresh[start] = [start] if fresh[start] else [], False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(similar[at] & fresh)
            fresh[new] = False
            a += [at] * len(new)
            b += new.tolist()
            reached += new.tolist()
    return a, b


def _block_links(blocks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each block, found on their whole shingle sets."""

    def compare(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        a, b = spanning_links(similar_sets([shingle_set(t.as_py() or b"", size) for t in rows["text"]], percent))
        return pa.table({"a": nodes[np.array(a, int)], "b": nodes[np.array(b, int)]})

    return blocks.join(texts, "node").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups (node, component, weight) after ``links`` join some of them."""
    if groups is not None:
        if links.isEmpty():
            return groups
        links = links.union(groups.select("node", "component"))
    labels = component_labels(links)
    names = labels.groupBy("label").agg(F.min("node").alias("component"), F.count("*").alias("weight"))
    return stored(labels.join(names, "label").select("node", "component", "weight"), "groups")


def _linked_groups(sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Linked sets as (node, component, weight): the group's smallest node and its number of nodes."""
    members = stored(_shared_buckets(sets), "buckets")
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary"))
                   .join(members.select("node").distinct(), "node", "left_semi"), "candidate-texts")
    sketches = sets.select("node", "sketch").join(members.select("node").distinct(), "node", "left_semi")
    confirmed = lambda pairs: stored(
        _confirmed(stored(_likely(pairs, sketches, percent), "candidates"), texts, size, percent), "links")
    groups = None
    for turn in range(CENTRE_ROUNDS):
        groups = _merged(groups, confirmed(_stars(members, groups, turn, percent)))
    unsettled = stored(_unsettled(members, groups), "unsettled")
    links = confirmed(_rest_pairs(unsettled.where(F.col("n_others") <= FEW), percent))
    large = unsettled.where(F.col("n_others") > FEW)
    if not large.isEmpty():
        links = links.union(stored(_block_links(_blocks(large), texts, size, percent), "block-links"))
    return _merged(groups, links)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents (doc_id, text) that chains of similar pairs connect.

    Two documents are linked when the Jaccard similarity of their sets of
    lower-cased word shingles is at least ``percent`` per cent. Returns per
    document n_shingles, component_id (the group's smallest doc_id) and kept (true
    for that document). Null, empty and blank texts have no shingles and stand
    alone. Equal texts form one set and are never compared in pairs. Rows that
    repeat a doc_id share its group. Other columns are ignored.
    """
    prints = stored(_fingerprints(docs, shingle_words, bands, rows), "fingerprints")
    sets = prints.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "buckets", "sketch")))
    linked = _linked_groups(sets, docs, shingle_words, percent)
    groups = sets.select("set_key", "node").join(linked, "node", "left") \
        .select("set_key", F.coalesce("component", "node").alias("component_id"))
    return prints.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80 % alike."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4)
