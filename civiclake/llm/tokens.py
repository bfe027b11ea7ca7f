"""Token ids of whole texts, from a tokenizer definition that travels with the job."""

from __future__ import annotations

import os
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# Byte-level tokenizers write each byte as one printable character: these bytes, in order, as U+0100 and up.
_BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
MARKS = ".,;:!?%$#&*|"  # marks that end a word; none of them starts a contraction


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON definition, read where the job starts and sent to the workers."""
    with open(path, encoding="utf-8") as source:
        return source.read()


class TokenEncoder(dict):
    """Encodes texts; remembers the ids of space-separated chunks up to ``limit`` chunks.

    Most tokenizers with word-end marks drop white space, so a text's ids are the
    ids of its chunks in a row. Where that does not hold, whole texts are encoded.
    If the tokenizer also folds case and splits punctuation off, a chunk such as
    "Word," is put together from the ids of "word" and ",".
    """

    def __init__(self, definition: str, limit: int = 1_500_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # Marks such as an end of text are only found as written, so texts that hold one in any case keep theirs.
        self.marks = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_chunk = self._ids("so  it's 1 a") == b"".join(map(self._ids, ("so", "", "it's", "1", "a")))
        self.by_word = all(self._ids("É" + word + mark) == self._ids("é" + word) + self._ids(mark)
                           for word in ("t", "tude", "OH") for mark in (".", ",;", "%%%", "|"))
        self.by_model = self.by_word and all(
            self._word_ids(word) == self._ids(word) for word in ("a", "tude", "été", "größe", "àß", "слово"))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Ids of a lower-case word straight from the model, which skips the steps that change nothing in it."""
        characters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return np.array([token.id for token in self.model.tokenize(characters)], ID_TYPE).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(MARKS)
        plain = word.lower()
        if not (self.by_word and plain.isalpha() and word.isalpha() and "Σ" not in word and is_normalized("NFC", plain)):
            ids = self._ids(chunk)
        elif plain != chunk:
            ids = self[plain] + self[chunk[len(word):]] if word != chunk else self[plain]
        else:
            ids = self._word_ids(chunk) if self.by_model else self._ids(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if not self.by_chunk:
            return self._ids(text)
        if self.by_word and "Σ" not in text and "İ" not in text:
            folded = text.lower()
            if any(mark in folded for mark in self.marks):
                return self._ids(text)
            # Folding first can join a letter and its accent that the tokenizer keeps apart.
            if is_normalized("NFC", folded):
                text = folded
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORKER_ENCODERS: dict[str, TokenEncoder] = {}


def worker_encoder(definition: str) -> TokenEncoder:
    """The worker's encoder for a definition; tasks that follow in the same worker reuse it."""
    if definition not in _WORKER_ENCODERS:
        _WORKER_ENCODERS.clear()
        _WORKER_ENCODERS[definition] = TokenEncoder(definition)
    return _WORKER_ENCODERS[definition]
