"""Helpers shared by the text operators: work folders, word splitting, word hashes."""

from __future__ import annotations

import re
import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from civiclake.session import shared_dir

# Bytes that separate words when only letters, digits and non-ASCII characters form them;
# A-Z is folded to a-z in the same step.
_ALPHANUMERIC = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256))


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's files, in the storage that all executors share."""
    return f"{shared_dir(spark)}/civiclake/llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared storage and read it back.

    Later steps then start from files, so a lost executor never triggers the
    recomputation of everything before.
    """
    path = work_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def space_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (space, tab, line breaks, vertical tab, form feed)."""
    return text.split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALPHANUMERIC).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of an odd 64-bit number and of its inverse, extended when a longer input comes."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def first(self, n: int) -> list[np.ndarray]:
        if n > len(self.tables[0]):
            size = 1 << (n - 1).bit_length()
            self.tables = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in self.bases]
        return [table[:n] for table in self.tables]


# Texts and word lists are hashed in blocks, so that the tables of powers stay small.
BLOCK = 1 << 16
LONG_WORD_BYTES = 1024
_WHITE_SPACE = b" \t\n\v\f\r"
_NEXT_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.isin(np.arange(256), list(_WHITE_SPACE))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_POWERS, _WORD_POWERS = Powers(0x9E3779B97F4A7C15), Powers(0xC2B2AE3D27D4EB4D)


def _range_hashes(values: np.ndarray, begins, ends, powers: Powers) -> np.ndarray:
    """A hash of each range of ``values``, from differences of one running polynomial sum.

    Equal ranges hash alike wherever they lie: the inverse power takes the position out.
    """
    up, down = powers.first(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def byte_hashes(codes: np.ndarray, begins, ends) -> np.ndarray:
    """A 64-bit hash of each range of ``codes``, the bytes of a text or of a block of it."""
    return _range_hashes(_BYTE_VALUES[codes], begins, ends, _BYTE_POWERS)


def _block_word_hashes(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8)
    space = np.ones(len(codes) + 2, bool)
    space[1:-1] = _IS_SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    begins, ends = edges[::2], edges[1::2]
    hashes = _range_hashes(_BYTE_VALUES[codes], begins, ends, _BYTE_POWERS)
    for i in np.flatnonzero(ends - begins > LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(text[begins[i]:ends[i]])
    return hashes


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``space_words(text)``, the same in every process."""
    parts, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        gap = _NEXT_SPACE.search(text, at + BLOCK)
        cut = end = gap.start() if gap else len(text)
        if end - at > 2 * BLOCK:  # the last word is longer than a block
            cut = max(at, 1 + max(text.rfind(bytes([c]), at, at + BLOCK) for c in _WHITE_SPACE))
        parts.append(_block_word_hashes(text[at:cut]))
        if cut < end:
            parts.append(np.array([xxhash.xxh3_64_intdigest(text[cut:end])], np.uint64))
        at = end
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes (none if there are fewer)."""
    out = np.empty(max(0, len(words) - size + 1), np.uint64)
    for at in range(0, len(out), BLOCK):
        part = words[at:at + BLOCK + size - 1]
        out[at:at + BLOCK] = _range_hashes(part, slice(len(part) - size + 1), slice(size, None), _WORD_POWERS)
    return out
