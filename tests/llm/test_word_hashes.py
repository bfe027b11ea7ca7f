"""Word and window hashes depend on the words alone, not on their place in the text."""

from __future__ import annotations

import random

import numpy as np

from civiclake.llm.common import BLOCK, LONG_WORD_BYTES, space_words, window_hashes, word_hashes


def test_equal_words_hash_alike_and_others_differ():
    rng = random.Random(5)
    texts = [b"", b" \n", b"x" * LONG_WORD_BYTES + b"\t" + b"x" * (LONG_WORD_BYTES + 1),
             b"q " + b"y" * (3 * BLOCK) + b" z", b"y" * (3 * BLOCK), b" " * (3 * BLOCK) + b"z",
             b" ".join(b"%d" % rng.randrange(5000) for _ in range(3 * BLOCK))]
    texts += [bytes(rng.choice(b"ab \n\r\x0b\x0c\x1c\x00\x85") for _ in range(rng.randrange(200))) for _ in range(200)]
    seen: dict[bytes, int] = {}
    for text in texts:
        words, hashes = space_words(text), word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(seen.setdefault(word, value) == value for word, value in zip(words, hashes))
    assert len(set(seen.values())) == len(seen)


def test_windows_hash_alike_across_blocks():
    words = np.random.default_rng(3).integers(0, 1 << 63, 2 * BLOCK + 50).astype(np.uint64)
    hashes = window_hashes(words, 35)
    assert len(hashes) == len(words) - 34 and len(window_hashes(words[:34], 35)) == 0
    for at in (0, 1, BLOCK - 1, BLOCK, len(hashes) - 1):
        assert window_hashes(words[at:at + 35], 35)[0] == hashes[at]
