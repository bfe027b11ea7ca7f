"""Remove every string of a number of bytes that occurred earlier in a corpus.

Prefix-free parsing: where a rolling hash is smallest nearby, a trigger ends one phrase and
starts the next. A phrase reaches as far into the next ones as a string is long, so each
string lies in exactly one phrase, and equal strings lie in phrases with equal triggers.
The dictionary holds each distinct phrase once, with the place where the parse has it
first; all later copies are known to be repeated without looking inside. Only dictionary
phrases that share a trigger can still share strings. These are sorted suffix by suffix,
as deep as a string is long, which brings equal strings together in corpus order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import BLOCK, byte_hashes, stored
from civiclake.sources.tables import read_table

STRING_BYTES = 100
PHRASE_STRINGS = 64  # at most as many strings start in a phrase; a bit mask marks them
LEAST_TRIGGER = 8
# From so many dictionary phrases with one trigger on, each of their strings is dealt out on its own.
LARGE_GROUP = 20_000
SORTED_BYTES = 4 << 20  # dictionary text that is sorted at once, and the rest of its last trigger's phrases


def _smallest_places(hashes: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of each ``size`` consecutive hashes is, the first of equals."""
    low = np.uint64(2 * BLOCK - 1)
    lowest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    length = 1
    while length < size:
        step = min(length, size - length)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        length += step
    return (lowest & low).astype(np.int64)


def phrases(text: bytes, size: int) -> np.ndarray:
    """The phrases of a text: where their strings start and end, the trigger's hash and the content's."""
    trigger = max(min(size, LEAST_TRIGGER), size - PHRASE_STRINGS + 1)
    found = [np.empty((4, 0), np.int64)]
    for at in range(0, len(text) - size + 1, BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK + size - 1], np.uint8)
        hashes = byte_hashes(codes, slice(len(codes) - trigger + 1), slice(trigger, None))
        places = _smallest_places(hashes, size - trigger + 1)
        begins = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        ends = np.append(begins[1:], len(places))
        content = byte_hashes(codes, begins, ends + size - 1)
        found.append(np.stack([begins + at, ends + at, hashes[places[begins]].view(np.int64), content.view(np.int64)]))
    return np.concatenate(found, axis=1)


def _parse(texts: DataFrame, size: int) -> DataFrame:
    """One row per document and distinct phrase in it, with the number of its occurrences there."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                parts, lengths = [np.empty((3, 0), np.int64)], []
                for text in rows.column(1):
                    _, _, triggers, content = phrases(text.as_py() or b"", size)
                    _, first, n = np.unique(content, return_index=True, return_counts=True)
                    parts.append(np.stack([triggers[first], content[first], n]))
                    lengths.append(len(first))
                owner = pa.array(np.repeat(np.arange(rows.num_rows), lengths))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(owner), *map(pa.array, np.concatenate(parts, axis=1))],
                                                 ["place", "trigger", "phrase", "n"])

    return texts.select("place", "text").mapInArrow(parse, "place long, trigger long, phrase long, n long")


def _shared_phrases(parse: DataFrame) -> DataFrame:
    """Per document: its phrases that occur earlier or again, those to compare, and those to compare string by string."""
    repeated = parse.groupBy("trigger").agg(F.sum("n").alias("total")).where("total > 1").select("trigger")
    parse = stored(parse.join(repeated, "trigger", "left_semi"), "shared-triggers")
    dictionary = parse.groupBy("trigger", "phrase").agg(F.min("place").alias("first"))
    variants = dictionary.groupBy("trigger").agg(F.count("*").alias("variants"))
    late = F.col("place") > F.col("first")
    kind = F.when(late, "late").when(F.col("variants") > LARGE_GROUP, "single").when(F.col("variants") > 1, "mixed").otherwise("first")
    marked = parse.join(dictionary.join(variants, "trigger"), ["trigger", "phrase"]) \
        .withColumn("kind", kind).where("kind != 'first' or n > 1")
    listed = lambda name: F.collect_list(F.when(F.col("kind") == name, F.col("phrase"))).alias(name)
    return marked.groupBy("place").agg(*map(listed, ("late", "mixed", "single")))


def _to_compare(candidates: DataFrame, size: int) -> DataFrame:
    """Dictionary phrases that share a trigger with others, at the place where the parse has them first.

    Phrases of a very common trigger are taken apart: each of their strings is a row, with
    a digest instead of its bytes, in a group of its own.
    """
    names = ["in_group", "place", "key", "start", "strings", "content"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, out = row["text"], []
                begins, ends, triggers, content = phrases(text, size)
                _, first = np.unique(content, return_index=True)
                for i in first[np.isin(content[first], row["mixed"])].tolist():
                    begin, end = int(begins[i]), int(ends[i])
                    out.append((int(triggers[i]), begin, end - begin, text[begin:end + size - 1]))
                for i in first[np.isin(content[first], row["single"])].tolist():
                    for start in range(int(begins[i]), int(ends[i])):
                        digest = xxhash.xxh3_128_digest(text[start:start + size])
                        out.append((int.from_bytes(digest[:8], "big", signed=True), start, 1, digest))
                if out:
                    groups, starts, strings, contents = zip(*out)
                    same = lambda name: pa.array([row[name]] * len(out), pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(groups, pa.int64()), same("place"), same("key"), pa.array(starts, pa.int64()),
                        pa.array(strings, pa.int64()), pa.array(contents, pa.binary())], names)

    return candidates.select("key", "place", "text", "mixed", "single").mapInArrow(
        cut, "in_group long, place long, key long, start long, strings long, content binary")


def _repeats(block: pa.Table, size: int) -> pa.RecordBatch:
    """Sort the strings of some dictionary phrases and mark those that an earlier place has too."""
    strings, lengths = (np.asarray(c) for c in (block["strings"], pc.binary_length(block["content"])))
    masks = np.zeros(len(strings), np.uint64)
    text = np.frombuffer(b"".join(block["content"].to_pylist()), np.uint8)
    offsets = np.cumsum(lengths) - lengths
    depth = lengths - strings + 1
    for deep in np.unique(depth):  # whole strings, and digests of strings
        rows = np.flatnonzero(depth == deep)
        owner = np.repeat(rows, strings[rows])
        within = np.arange(len(owner)) - np.repeat(np.cumsum(strings[rows]) - strings[rows], strings[rows])
        suffixes = np.lib.stride_tricks.sliding_window_view(text, deep)[offsets[owner] + within]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{deep}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, owner, within = suffixes[order], owner[order], within[order]
        place, key = (np.asarray(block[name])[owner] for name in ("place", "key"))
        start = np.asarray(block["start"])[owner] + within
        same = np.concatenate([[False], suffixes[1:] == suffixes[:-1]])
        leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(owner))))
        again = np.zeros(len(owner), bool)
        again[1:] = same[1:] & (key[1:] == key[:-1]) & (start[1:] > start[:-1])
        found = again | (place > place[leader])
        np.bitwise_or.at(masks, owner[found], np.uint64(1) << within[found].astype(np.uint64))
    hit = np.flatnonzero(masks)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.asarray(block[name])[hit]) for name in ("place", "key", "start")), pa.array(masks[hit].view(np.int64))],
        ["place", "key", "start", "mask"])


def _sorted_repeats(dictionary: DataFrame, size: int) -> DataFrame:
    """Strings of dictionary phrases that start earlier too, as places and bit masks."""

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.nbytes
            if held >= SORTED_BYTES:
                block = pa.Table.from_batches(waiting)
                groups = np.asarray(block["in_group"])
                whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on in the next batch
                if whole:
                    yield _repeats(block.slice(0, whole), size)
                waiting = block.slice(whole).to_batches()
                held = sum(b.nbytes for b in waiting)
        if waiting:
            yield _repeats(pa.Table.from_batches(waiting), size)

    return dictionary.repartition("in_group").sortWithinPartitions("in_group", "place", "key", "start") \
        .mapInArrow(sort, "place long, key long, start long, mask long")


def _covered(text: bytes, size: int, late: list[int] | None, marks: list[dict]) -> np.ndarray:
    """Which bytes lie in late phrases, in phrases that the text itself repeats, or in marked strings."""
    edges = np.zeros(len(text) + 1, np.int64)
    begins, ends, _, content = phrases(text, size)
    again = np.ones(len(content), bool)
    again[np.unique(content, return_index=True)[1]] = False
    again |= np.isin(content, late or [])
    np.add.at(edges, begins[again], 1)
    np.add.at(edges, ends[again] + size - 1, -1)
    for mark in marks:
        bits = np.uint64(mark["mask"] % (1 << 64)) >> np.arange(PHRASE_STRINGS, dtype=np.uint64) & np.uint64(1)
        starts = mark["start"] + np.flatnonzero(bits)
        edges[starts] += 1
        edges[starts + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def _without_repeats(marked: DataFrame, size: int) -> DataFrame:
    """Cut the late phrases and marked strings out of each text."""
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
             "kept_sha256": pa.string(), "kept": pa.binary()}

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(at, 500).to_pylist():
                    text, kept, removed, spans = row["text"], None, 0, 0
                    if row["late"] is not None:
                        gone = _covered(text, size, row["late"], [m for m in row["marks"] or [] if m["key"] == row["key"]])
                        removed, spans = int(gone.sum()), int(np.diff(gone, prepend=False, append=False).sum()) // 2
                        if removed:
                            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    digest = hashlib.sha256(text if kept is None else kept).hexdigest()
                    rows.append((row["doc_id"], len(text), removed, spans, digest, kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    return marked.select("key", "doc_id", "text", "late", "marks").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) that lies in a string of ``size`` bytes that starts earlier too.

    Earlier means in a document with a smaller doc_id, or further up in the same document.
    Strings never cross documents and are judged on the input; their first occurrence
    stays. Returns per row n_bytes, n_removed, n_spans (stretches removed), kept_sha256
    and kept, the bytes that stay (null where nothing was removed). Null texts count as
    empty; short texts lose nothing. Rows that share a doc_id are not earlier than each
    other; documents without one come last, in the order of a hash. Other columns are ignored.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))).alias("place"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    shared = stored(_shared_phrases(_parse(texts, size)), "shared-phrases")
    candidates = texts.join(shared.where("size(mixed) + size(single) > 0"), "place")
    marks = _sorted_repeats(_to_compare(candidates, size), size) \
        .groupBy("place").agg(F.collect_set(F.struct("key", "start", "mask")).alias("marks"))
    changes = stored(shared.select("place", "late").join(marks, "place", "left"), "repeated-strings")
    return _without_repeats(texts.join(changes, "place", "left"), size)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many bytes earlier strings of 100 bytes cover, and a checksum of the rest."""
    return remove_repeated_strings(read_table(spark, sf_dir, "documents")).drop("kept")
