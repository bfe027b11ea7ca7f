"""Training texts for infilling: the middle of a document moves behind its two ends.

Where a document is cut is drawn in words, so words must be counted and found again in
every text. A rolling hash cuts texts into chunks at places that depend on content alone,
so shared passages give equal chunks. Each worker remembers, under a chunk's content, how
many words end in it and what its borders look like. The counts of a text's chunks add up
to its number of words and lead to the chunk that holds a cut; only that one is searched.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import BLOCK, byte_hashes
from civiclake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
TRIGGER_BYTES = 32
MEAN_CHUNK = 512  # a power of two
CACHED_BYTES = 64 << 20  # content that a worker remembers
_SPACES = b" \t\n\v\f\r"
_WORD_END = re.compile(rb"(?<=[^ \t-\r])(?=[ \t-\r])")


class Chunk(NamedTuple):
    """What must be known of a chunk to count and find words in a text that holds it."""

    ends: int  # words that end inside, before more of the chunk
    opens_in_word: bool
    closes_in_word: bool


class ChunkCache(dict):
    """Summaries by content; emptied when the content grows beyond ``limit`` bytes."""

    def __init__(self, limit: int = CACHED_BYTES):
        super().__init__()
        self.limit, self.held = limit, 0

    def __missing__(self, content: bytes) -> Chunk:
        closes = content[-1] not in _SPACES
        chunk = Chunk(len(content.split()) - closes, content[0] not in _SPACES, closes)
        if len(content) <= 16 * MEAN_CHUNK:
            self.held += len(content)
            if self.held > self.limit:
                self.clear()
                self.held = len(content)
            self[content] = chunk
        return chunk


def chunk_bounds(text: bytes) -> list[int]:
    """Where chunks begin and end: wherever the hash of the bytes before a place has its low bits clear."""
    bounds = [np.zeros(1, np.int64)]
    for at in range(0, len(text) - TRIGGER_BYTES, BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK + TRIGGER_BYTES], np.uint8)
        clear = byte_hashes(codes, slice(len(codes) - TRIGGER_BYTES + 1), slice(TRIGGER_BYTES, None)) % np.uint64(MEAN_CHUNK) == 0
        # In a run of one repeated byte all places are alike; only the first may count.
        bounds.append(np.flatnonzero(clear[1:] & ~clear[:-1]) + (at + 1 + TRIGGER_BYTES))
    found = np.concatenate(bounds)
    return [*found[found < len(text)].tolist(), len(text)]


class WordMap:
    """Finds the ends of a text's units: each word with the white space before it, then white space at the end."""

    def __init__(self, text: bytes, cache: ChunkCache):
        self.text = text
        self.bounds = chunk_bounds(text) if text else [0]
        chunks = [cache[text[a:b]] for a, b in pairwise(self.bounds)]
        self.before = [0]  # words that end before or at each bound
        for chunk, follower in zip(chunks, [*chunks[1:], None]):
            at_border = chunk.closes_in_word and not (follower and follower.opens_in_word)
            self.before.append(self.before[-1] + chunk.ends + at_border)
        self.units = self.before[-1] + (bool(chunks) and not chunks[-1].closes_in_word)

    def end_of(self, unit: int) -> int:
        """The byte after the first ``unit`` units."""
        if unit == 0:
            return 0
        if unit > self.before[-1]:
            return len(self.text)
        i = bisect_left(self.before, unit) - 1
        rank = unit - self.before[i]
        for found in _WORD_END.finditer(self.text, self.bounds[i], self.bounds[i + 1]):
            # A word that the chunk before closed does not count again.
            if found.start() > self.bounds[i]:
                rank -= 1
                if not rank:
                    return found.start()
        return self.bounds[i + 1]


class Settings(NamedTuple):
    """Shares in per cent of texts that are cut, and of those that start with the suffix."""

    seed: int = 42
    cut: int = 50
    suffix_first: int = 80


def rearrange(doc_id: int | None, text: bytes, cache: ChunkCache, settings: Settings = Settings()) -> tuple:
    """Number of units, form, characters of prefix and middle, and the new text."""
    draw = hashlib.sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, cut, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    words = WordMap(text, cache)
    if not text or cut % 100 >= settings.cut or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return words.units, "plain", None, None, text.decode()
    start, end = (words.end_of(unit) for unit in sorted((first % (words.units + 1), second % (words.units + 1))))
    prefix, middle, suffix = text[:start].decode(), text[start:end].decode(), text[end:].decode()
    if order % 100 < settings.suffix_first:
        return words.units, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return words.units, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Rearrange ``docs`` (doc_id, text) for infilling, decided by a hash of the seed and doc_id.

    Returns per row: doc_id, n (words, and one more for white space at the end), form,
    prefix_chars, middle_chars and output. Form plain keeps the text; psm writes prefix,
    suffix, middle, each after its mark; spm starts with the suffix. Empty texts, null
    ones, read as empty, and texts that hold a mark stay plain. Rows with one doc_id draw
    alike, and those without share one draw. Other columns are ignored.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(at, 500).columns
                rows = [rearrange(i, text.as_py() or b"", cache, settings) for i, text in zip(ids.to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text before ``fill_in_middle``, from its output and form."""
    ends, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    begin = F.lit(len(PREFIX) + 1)

    def sides(second: str) -> tuple[Column, Column]:
        head = F.substring_index(ends, second, 1)
        return F.substr(head, begin), F.substring_index(ends, second, -1)

    (prefix, suffix), (late_suffix, late_prefix) = sides(SUFFIX), sides(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)) \
        .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)


def documents_for_infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's form for infilling, with checksums of the new text and of the text rebuilt from it."""
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"),
        sha256(original_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
