"""Repeated strings against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from civiclake.llm import repeated_strings


def brute_force(texts: dict[int, bytes], size: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        gone = set()
        for i in range(len(text) - size + 1):
            if text[i:i + size] in seen:
                gone.update(range(i, i + size))
            seen.add(text[i:i + size])
        kept = bytes(c for i, c in enumerate(text) if i not in gone)
        out[doc_id] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(size: int) -> list[str | None]:
    draw = random.Random(7)
    letters = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passage, line = letters(6 * size), letters(size - 1)
    page = letters(20 * size)
    near = list(page)
    for i in range(0, len(near), 3 * size):
        near[i] = "X"
    return [None, "", "a", letters(size), page, page, "".join(near), letters(50) + passage, passage[9:] + letters(70), "a" * 5 * size,
            "b" + "a" * 3 * size, "xyz" * 2 * size, "zxy" * size, letters(30) + line * 5, passage * 2,
            *(letters(size) + line + letters(size) for _ in range(30)), letters(40) + passage[size:3 * size] + letters(40) + page[:2 * size]]


@pytest.mark.parametrize(("size", "large"), [(100, 20_000), (100, 5), (17, 20_000), (5, 20_000)])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, size, large):
    monkeypatch.setattr(repeated_strings, "LARGE_GROUP", large)
    monkeypatch.setattr(repeated_strings, "SORTED_BYTES", 3000)
    texts = made_up_texts(size)
    docs = spark.createDataFrame([(3 * i - 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    expected = brute_force({3 * i - 7: (t or "").encode() for i, t in enumerate(texts)}, size)
    rows = repeated_strings.remove_repeated_strings(docs, size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert len(rows) == len(texts) and all((r.kept is None) == (r.n_removed == 0) for r in rows)


def test_long_texts_and_repeated_rows(spark):
    draw = random.Random(1)
    text = "".join(draw.choice("abcd") for _ in range(150_000))
    rows = [(1, text), (1, text), (2, "new " + text), (None, text[:200]), (None, None)]
    found = repeated_strings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 150_000), (9, 0), (9, 200)]
    assert repeated_strings.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
