"""Remove passages that occur more than once in a corpus, whole windows of words at a time.

Every window of words is represented by its anchor: the smallest hash among the short
word groups inside it. Equal windows have equal anchors, and neighbouring windows
mostly share one, so anchors are few. Only stretches whose anchor occurs again anywhere
are compared window by window. Stretches with equal content are counted once, so a
passage that very many documents share costs no more than its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import space_words, stored, window_hashes, word_hashes
from civiclake.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
STRETCH_WINDOWS = 48  # longer stretches with one anchor are cut; a bit mask marks their windows


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values, by doubling."""
    length, lowest = 1, values
    while 2 * length <= size:
        lowest = np.minimum(lowest[:-length], lowest[length:])
        length *= 2
    return np.minimum(lowest[:len(values) - size + 1], lowest[size - length:])


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Each window's anchor; equal windows have equal anchors."""
    group = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return np.empty(0, np.uint64)
    return _sliding_min(window_hashes(words, group), window - group + 1)


def _stretches(anchors: np.ndarray) -> np.ndarray:
    """Where runs of windows with one anchor begin, cut after ``STRETCH_WINDOWS``, and the end of the last."""
    begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    ends = np.append(begins[1:], len(anchors))
    pieces = -(-(ends - begins) // STRETCH_WINDOWS)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(begins, pieces) + within * STRETCH_WINDOWS, len(anchors))


def _digest(words: Iterable[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _survey(docs: DataFrame, window: int) -> DataFrame:
    """Per document: its word count, the checksum of all its words, and the anchors of its stretches."""

    def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[], [], []]
            for text in batch.column(2):
                content = text.as_py() or b""
                words, hashes = space_words(content), word_hashes(content)
                anchors = window_anchors(hashes, window)
                found = anchors[:0]
                if len(anchors):
                    _, first, n = np.unique(window_hashes(hashes, window), return_index=True, return_counts=True)
                    # A window that starts twice inside one stretch makes its anchor count twice.
                    found = np.concatenate([anchors[_stretches(anchors)[:-1]], anchors[first[n > 1]]])
                for column, value in zip(rows, (len(words), _digest(words), found.view(np.int64))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(rows[0], pa.int64()), pa.array(rows[1]),
                 pa.array(rows[2], pa.list_(pa.int64()))], ["key", "doc_id", "n_words", "kept_sha256", "anchors"])

    return docs.mapInArrow(survey, "key long, doc_id long, n_words long, kept_sha256 string, anchors array<long>")


def _content(candidates: DataFrame, window: int, with_windows: bool) -> DataFrame:
    """Stretches whose anchor occurs again: their place, a digest of their windows, and the windows if asked."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = word_hashes(batch.column(1)[row].as_py())
                anchors, windows = window_anchors(hashes, window), window_hashes(hashes, window)
                bounds = _stretches(anchors)
                shared = np.isin(anchors[bounds[:-1]], batch.column(2)[row].values.to_numpy().view(np.uint64))
                begins, ends = bounds[:-1][shared], bounds[1:][shared]
                digests = [xxhash.xxh3_64_intdigest(windows[b:e].tobytes()) for b, e in zip(begins, ends)]
                columns = [pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(ends - begins)]
                if with_windows:
                    columns.append(pa.array([windows[b:e].view(np.int64) for b, e in zip(begins, ends)], pa.list_(pa.int64())))
                else:
                    columns += [pa.array(np.full(len(begins), batch.column(0)[row].as_py(), np.int64)), pa.array(begins)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["digest", "size", *(["windows"] if with_windows else ["key", "start"])]
    kinds = "digest long, size long, " + ("windows array<long>" if with_windows else "key long, start long")
    return candidates.select("key", "text", "anchors").mapInArrow(cut, kinds)


def _repeated_content(candidates: DataFrame, window: int) -> DataFrame:
    """Per content digest: a bit mask of its windows that start more than once in the corpus."""
    content = stored(_content(candidates, window, with_windows=True).groupBy("digest").agg(
        F.count("*").alias("n"), F.first("size").alias("size"), F.first("windows").alias("windows")), "content")
    whole = content.where("n > 1").select("digest", F.expr("shiftleft(1L, int(size)) - 1").alias("mask"))
    repeated = content.select("n", F.explode("windows").alias("window")) \
        .groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    partly = content.where("n = 1").select("digest", F.posexplode("windows").alias("at", "window")) \
        .join(repeated, "window", "left_semi") \
        .groupBy("digest").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("mask"))
    return whole.union(partly)


def _without_marked(marked: DataFrame, window: int) -> DataFrame:
    """Drop the words under marked windows; ``text`` then holds the kept words."""

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[], [], [], []]
            for text, marks in zip(batch.column(1), batch.column(2)):
                words = space_words(text.as_py())
                edges = np.zeros(len(words) + window + STRETCH_WINDOWS + 1, np.int64)
                if marks.is_valid:
                    starts, masks = (marks.values.field(name).to_numpy() for name in ("start", "mask"))
                    mark, offset = np.nonzero(masks[:, None] >> np.arange(STRETCH_WINDOWS) & 1)
                    edges[starts[mark] + offset] += 1
                    edges[starts[mark] + offset + window] -= 1
                kept = [w for w, covered in zip(words, np.cumsum(edges) > 0) if not covered]
                for column, value in zip(rows, (len(words), len(words) - len(kept), _digest(kept), b" ".join(kept))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(r, k) for r, k in zip(rows, (pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return marked.select("doc_id", "text", "marks").mapInArrow(
        drop, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) under a window that starts elsewhere too.

    A window is ``window`` consecutive words between white space; elsewhere includes the
    same document. All windows are judged on the input, so no copy survives. Returns per
    row n_words, n_removed, kept_sha256 (checksum of the kept words, joined by one
    space) and kept (those words; null where nothing was removed). Null, empty and short
    texts lose nothing. Repeated rows are occurrences of their own. Other columns are ignored.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    survey = stored(_survey(texts, window), "anchors")
    repeated = survey.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where("count > 1")
    shared = stored(survey.select("key", F.explode(F.array_distinct("anchors")).alias("anchor"))
                    .join(repeated, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors")),
                    "shared-anchors")
    candidates = stored(texts.join(shared, "key"), "candidates")
    marks = _content(candidates, window, with_windows=False).join(_repeated_content(candidates, window), "digest") \
        .groupBy("key").agg(F.collect_set(F.struct("start", "mask")).alias("marks"))
    changed = _without_marked(candidates.drop("anchors").join(marks, "key", "left"), window)
    same = survey.join(shared, "key", "left_anti") \
        .select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.lit(None).cast("binary").alias("kept"))
    return same.unionByName(changed)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words repeated passages of 35 words or more cover, and a checksum of the rest."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"), window=35).drop("kept")
