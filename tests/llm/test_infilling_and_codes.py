"""Infilling texts and vector codes against plain Python versions, odd rows included. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm import fill_in_middle, vector_codes

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["ça", "va", "lion", "x", "n'est", "日本", "a\x1cb", " ", "\n\n", "\t"]
    prose = [" ".join(draw.choice(words) for _ in range(n)) for n in (1, 2, 3, 7, 40, 400, 400, 9000)]
    shared = prose[6]
    return [None, "", " ", "\n \t", "one", " one ", "<P>", "a <S> b", "a" * 70_000, "a b" * 30_000, "a " * 40_000 + "é",
            *prose, *(f"{i} {shared} {shared[:i]}" for i in range(40))]


def expected_form(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_plain_version_and_can_be_undone(spark):
    texts = dict(enumerate(made_up_texts() * 3))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, output string, n int")
    rows = fill_in_middle.fill_in_middle(docs).withColumn(
        "restored", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_form(r.doc_id, text)
        assert r.restored == text
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0
    assert fill_in_middle.fill_in_middle(docs.selectExpr("cast(null as long) doc_id", "text")).count() == len(texts)


def test_products_of_large_integers_are_exact():
    draw = np.random.default_rng(1)
    for size in (1, 200, 1 << 20, 1 << 29):
        a, b = (draw.integers(-size, size + 1, (50, 5)) for _ in range(2))
        exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
        assert vector_codes.exact_products(a, b).tolist() == exact


def plain_codes(vectors: list[list[int]], parts: int, entries: int, rounds: int) -> tuple[list[str], list[int], list]:
    width = len(vectors[0]) // parts
    codes, errors, books = [""] * len(vectors), [0] * len(vectors), []
    for p in range(parts):
        pieces = [v[p * width:(p + 1) * width] for v in vectors]
        book = [list(piece) for piece in pieces[:entries]]
        closest = lambda piece: min((sum((x - y) ** 2 for x, y in zip(piece, e)), i) for i, e in enumerate(book))
        for _ in range(rounds):
            members = [[] for _ in book]
            for piece in pieces:
                members[closest(piece)[1]].append(piece)
            book = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
        for i, piece in enumerate(pieces):
            error, entry = closest(piece)
            codes[i] += f"{entry:02x}"
            errors[i] += error
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("scale", [1, 90_000])
def test_codes_equal_a_plain_version(spark, scale):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 8)) * scale).round(3)
    vectors[50:60] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [], "x"), (-3, [1.0] * 7 + [None], "x"), (-4, [float("nan")] * 8, "x"), (-5, [1.0], None)]
    table = spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<double>, code string").repartition(3)
    usable = vector_codes.usable_vectors(table)
    books = vector_codes.fit_codebooks(usable, parts=4, entries=9, rounds=2)
    codes, errors, expected = plain_codes(np.floor(vectors * 256).astype(int).tolist(), 4, 9, 2)
    assert books.tolist() == expected
    got = sorted(map(tuple, vector_codes.encode_vectors(usable, books).collect()))
    assert got == [(i, c, e) for i, (c, e) in enumerate(zip(codes, errors))]


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    usable = vector_codes.usable_vectors(table)
    assert vector_codes.encode_vectors(usable, vector_codes.fit_codebooks(usable)).count() == 0
