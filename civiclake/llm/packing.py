"""Pack documents into fixed training windows with the sum-of-squares rule.

Each task packs the documents it reads, one after another. Full windows are cut
off long documents; the rest goes to the fill level that keeps the sum of squared
counts of partly filled windows smallest, so that no level piles up and later
documents find a gap that fits. Windows still open at the end give up the pieces of
the emptiest to fill the fullest; the last one is cut into power-of-two sequences,
which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.tokens import ID_TYPE, read_definition, tokenizer_file, worker_encoder
from civiclake.sources.tables import read_table

WINDOW = 4096
PIECE_SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
                "sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, n: int) -> tuple[Piece, Piece]:
        at = n * ID_TYPE.itemsize
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + n, ids=self.ids[at:])


class SumOfSquaresPacker:
    """Online packing of pieces; yields each finished window as a list of pieces.

    ``max_open`` bounds memory: when so many windows are partly filled, they are
    merged at once instead of at the end.
    """

    def __init__(self, window: int = WINDOW, max_open: int = 1024):
        self.window, self.max_open = window, max_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.size >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        size = piece.size
        if not size:
            return
        level = self._level_for(size)
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
            return
        self._put(level + size, pieces)
        if self.n_open >= self.max_open:
            yield from self._merge_open()

    def _level_for(self, size: int) -> int:
        """The fill level to add to (0: a new window) that keeps the sum of squared counts smallest."""
        levels = np.flatnonzero(self.levels[:self.window - size + 1])
        if not len(levels):
            return 0
        growth = 2 * (self.levels[levels + size] - self.levels[levels]) + 2
        growth[levels + size == self.window] -= 1
        best = len(levels) - 1 - int(np.argmin(growth[::-1]))
        return int(levels[best]) if growth[best] <= 2 * self.levels[size] + 1 else 0

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self.levels[level] += 1
        self.n_open += 1
        self.open[level].append(pieces)

    def _merge_open(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with pieces of the emptiest; at most one stays open."""
        waiting = [(level, pieces) for level in np.flatnonzero(self.levels) for pieces in self.open[int(level)]]
        self.levels[:] = 0
        self.open.clear()
        self.n_open = 0
        low, spare = 0, []
        while len(waiting) > low:
            level, pieces = waiting.pop()
            gap = self.window - int(level)
            while gap and (spare or low < len(waiting)):
                if not spare:
                    spare = waiting[low][1]
                    low += 1
                piece = spare.pop()
                if piece.size > gap:
                    piece, rest = piece.cut(gap)
                    spare.append(rest)
                pieces.append(piece)
                gap -= piece.size
            if gap:
                self._put(self.window - gap, pieces)
            else:
                yield pieces
        if spare:
            self._put(sum(p.size for p in spare), spare)

    def finish(self) -> Iterator[list[Piece]]:
        """Close all open windows; what fills none is cut into sequences of power-of-two lengths."""
        while self.n_open > 1:
            yield from self._merge_open()
        left = [p for windows in self.open.values() for pieces in windows for p in pieces]
        total = sum(p.size for p in left)
        while total:
            room = 1 << total.bit_length() - 1
            total -= room
            sequence = []
            while room:
                piece = left.pop(0)
                if piece.size > room:
                    piece, rest = piece.cut(room)
                    left.insert(0, rest)
                sequence.append(piece)
                room -= piece.size
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text), ``end_id`` after each document.

    Returns one row per piece: the document, where the piece starts in it, its ids
    (little-endian unsigned 32-bit), the document's token count, the sequence and the
    offset there. Null and empty texts give the end id alone; repeated rows are
    packed each; other columns are ignored; no rows give no sequences.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], ID_TYPE).tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(definition.value), SumOfSquaresPacker(window)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(sequences: Iterable[list[Piece]]) -> None:
            nonlocal sequence_id
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, p.size, p.ids, p.doc_tokens, sequence_id, offset))
                    offset += p.size
                sequence_id += 1

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                place(packer.add(Piece(doc_id, 0, ids, len(ids) // ID_TYPE.itemsize)))
                if len(rows) >= 2000:
                    yield flush()
        place(packer.finish())
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, one row per piece with its checksum."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
