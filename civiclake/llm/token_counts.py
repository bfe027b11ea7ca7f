"""Exact token counts of texts without moving any word between tasks.

A first pass counts space-separated units (a run of non-space characters with the
space before it) inside every task and merges only each task's most frequent ones.
Their token counts form a compact table that is broadcast. The counting pass looks
units up there, then in the worker's own cache, and encodes only what both miss.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civiclake.llm.tokens import read_definition, tokenizer_file
from civiclake.sources.tables import read_table

# Unicode white space, which byte-level tokenizers split at.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token spans two of these units: a word with the single space before it, or
# white space up to the last character before a word.
UNIT = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

FREQUENT_UNITS = 50_000
CACHED_UNITS = 1_000_000


def frequent_units(docs: DataFrame, size: int = FREQUENT_UNITS) -> list[str]:
    """Up to ``size`` frequent units of all texts.

    Every task reads all its texts and passes on at most ``size`` units with their
    counts. The list only speeds counting up; no result depends on it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(UNIT.findall(text.as_py() or ""))
                if len(counts) > 20 * size:
                    counts = Counter(dict(counts.most_common(10 * size)))
        top = [(u, n) for u, n in islice(counts.most_common(size), size) if n > 1 and len(u) <= 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([u for u, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["unit", "n"])

    rows = docs.select("text").mapInArrow(count, "unit string, n long") \
        .groupBy("unit").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "unit").limit(size).collect()
    return [row["unit"] for row in rows]


class UnitLengths(dict):
    """Token counts by unit: the broadcast table first, then what this worker has encoded itself."""

    def __init__(self, definition: str, units: str, lengths: bytes, limit: int = CACHED_UNITS):
        super().__init__(zip(units.split("\0"), lengths) if lengths else ())
        self.frequent, self.limit = (units, lengths), limit
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = re.compile("|".join(map(re.escape, (
            token.content for token in self.tokenizer.get_added_tokens_decoder().values()))) or r"(?!)")

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, unit: str) -> int:
        length = self.encoded(unit)
        if len(unit) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.update(zip(self.frequent[0].split("\0"), self.frequent[1]) if self.frequent[1] else ())
            self[unit] = length
        return length

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special.search(text):  # a special token also ends the white space before it
            return self.encoded(text)
        return sum(map(self.__getitem__, UNIT.findall(text)))


_WORKER_LENGTHS: dict[tuple, UnitLengths] = {}


def _worker_lengths(*key) -> UnitLengths:
    """The worker's table for these inputs; tasks that follow in the same worker reuse its cache."""
    if key not in _WORKER_LENGTHS:
        _WORKER_LENGTHS.clear()
        _WORKER_LENGTHS[key] = UnitLengths(*key)
    return _WORKER_LENGTHS[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_tokens and whether it exceeds ``limit`` tokens.

    Null and empty texts have no tokens. Repeated rows each give a row. Other
    columns are ignored. The tokenizer must split texts at white space the way
    byte-level tokenizers do.
    """
    context = docs.sparkSession.sparkContext
    definition = read_definition(tokenizer_path)
    lengths = UnitLengths(definition, "", b"")
    known = [(u, n) for u, n in ((u, lengths[u]) for u in frequent_units(docs) if "\0" not in u) if n < 256]
    table = context.broadcast((definition, "\0".join(u for u, _ in known), bytes(n for _, n in known)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _worker_lengths(*table.value)
        for batch in batches:
            texts = batch.column(1)
            n_tokens = pa.array([lengths.of(text.as_py()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), n_tokens,
                pc.greater(n_tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
