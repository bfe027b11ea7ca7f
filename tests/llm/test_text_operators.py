"""Text operators against brute force on small rows, odd ones included.

All texts are made up for the tests, identifiers and insults too.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from civiclake.llm import (benchmark_overlap, near_duplicates, packing, personal_data, repeated_passages, token_counts,
                           token_store, toxicity)
from civiclake.llm.tokens import TokenEncoder, read_definition, tokenizer_file
from civiclake.llm.wavelet import WaveletMatrix, encode_matrix

WORDS = [a + b for a in ("ka", "lo", "mé", "ti", "ru", "Sol") for b in ("ba", "do", "fi", "gu", "n's", "x,")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


TEXTS = [None, "", "  \n", "one", prose(1, 30), prose(1, 30), prose(2, 9000), prose(3, 90) + " " + prose(4, 60),
         "x　y\x1cz  <|endoftext|>  b", prose(4, 60) + "\n\n" + prose(5, 40), "a " * 80, prose(3, 90) + " tail"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents, one of them twice, with extra columns that operators use inside."""
    rows = [(i, text, "k", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def ids_of(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_token_ids_equal_the_library_for_odd_texts():
    encoder = TokenEncoder(read_definition(tokenizer_file("word_bpe_49k.json")))
    pieces = ["<|EndOfText|>", "<|endoftext|>", "<|startOFtext|>x", "J\u030c", "H\u0331a", "T\u0308", "E\u0301", "\u0301", "É", "Ω", "\u212b", "\ufb01",
              "İ", "ΣΑΣ", "Word,", "n't", "a", " ", "\n", "\t", "ß.", "ẞ", "日本", "1st", "!!", "\u00a0", "\x1c", "|"]
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randrange(8)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of("word_bpe_49k.json", text), ascii(text)


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(3).integers(0, 40, 3000)
    matrix = WaveletMatrix(encode_matrix(values))
    assert (matrix.decode() == values).all() and matrix.count(99) == 0
    for value in (0, 7, 39):
        places = np.flatnonzero(values == value)
        assert matrix.count(value) == len(places) and matrix.rank(value, 1234) == (places < 1234).sum()
        assert [matrix.select(value, k) for k in range(len(places))] == places.tolist()
    assert [matrix.access(i) for i in range(0, 3000, 77)] == values[::77].tolist()
    assert len(WaveletMatrix(encode_matrix(np.array([], int))).decode()) == 0


def test_token_shards_round_trip(spark, docs, none, tmp_path):
    path = str(tmp_path / "shards")
    token_store.write_token_shards(docs.union(docs.where("doc_id = 4")), path, tokenizer_file("word_bpe_49k.json"), 1, shard_tokens=500)
    rows = token_store.read_token_shards(spark, path).orderBy("start").collect()
    start, everything = 0, []
    for row, i in zip(rows, sorted([*range(len(TEXTS)), 4]), strict=True):
        ids = ids_of("word_bpe_49k.json", TEXTS[i]) + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
        everything += ids
    token = everything[40]
    found = token_store.token_occurrences(spark, path, token).collect()
    assert sorted(r.position for r in found) == [i for i, t in enumerate(everything) if t == token]
    token_store.write_token_shards(none, path + "-none", tokenizer_file("word_bpe_49k.json"), 1)
    assert token_store.read_token_shards(spark, path + "-none").count() == 0


def test_token_counts(docs, none):
    for row in token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        n = len(ids_of("byte_bpe_50k.json", TEXTS[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((TEXTS[row.doc_id] or "").encode()), n, n > 512)
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_packing_keeps_every_token_once_without_padding(docs, none):
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, window=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_document[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in parts), "<u4").tolist()
        assert ids == ids_of("word_bpe_49k.json", text) + [2] and parts[0].doc_tokens == len(ids)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        size = sum(p.length for p in parts)
        assert size <= 256 and size & size - 1 == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0


def test_repeated_windows_go(docs, none):
    window = 35
    words = [re.findall("[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for row in repeated_passages.remove_repeated_passages(docs, window).collect():
        own = words[row.doc_id]
        gone = {i + k for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for k in range(window)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        if gone:
            assert row.kept.decode() == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert repeated_passages.remove_repeated_passages(none, window).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    template = prose(900, 400)
    # Made-up pages: any two are 78 % alike, but a page and its revision are 88 % alike.
    texts = {i: " ".join([template, prose(1000 + i // 2, 28), prose(2000 + i, 28)]) for i in range(600)}
    pages = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # Keys of one value put most pages into each bucket.
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(pages, rows=1).collect()}
    assert found == {i: i - i % 2 for i in texts}


def test_benchmark_passages(spark, docs, none):
    inner = " ".join(TEXTS[6].split()[100:125])
    items = spark.createDataFrame([(1, inner), (1, inner), (2, "never seen anywhere"), (3, None), (4, "ONE!")], "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_overlap.benchmark_matches(docs, items).collect()}
    assert [i for i, r in rows.items() if r.n_hit] and {i for i, r in rows.items() if r.n_hit} == {3, 6}
    match = rows[6].matches[0]
    assert match.item_id == "1" and match.item_start == 0 and match.n_words == rows[6].n_hit >= 25
    assert rows[3].matches[0].item_id == "4"
    kept = benchmark_overlap.remove_benchmark_documents(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2
    assert benchmark_overlap.benchmark_matches(docs, items.where("false")).where("n_hit > 0").count() == 0
    assert benchmark_overlap.benchmark_matches(none, items).count() == 0


@pytest.mark.parametrize("text, masked", [
    ("write to a.b@mail.example.com.", "write to <EMAIL>."), ("ip 10.0.0.256 or 10.0.0.25", "ip 10.0.0.256 or <IP>"),
    ("4111 1111 1111 1111", "<CARD>"), ("4111 1111 1111 1112", "4111 1111 1111 1112"), ("+1 (555) 010-9999 x", "<PHONE> x"),
    ("jo (at) example (dot) com", "<EMAIL>"), ("jо@exаmple.com", "<EMAIL>"), ("look at example.com", "look at example.com"),
    ("plus one five five five zero one two three four five six", "<PHONE>"), ("", ""),
    ("at 10[.]0[.]0[.]1 now", "at <IP> now"), ("10 dot 0 dot 0 dot 1", "<IP>"), ("john (dot) smith@example.com", "<EMAIL>"),
    ("take 10 dot 5 of 12 30", "take 10 dot 5 of 12 30"), ("+1 555 zero 142 three 990", "<PHONE>"), ("host 10.0.zero.1 is up", "host <IP> is up")])
def test_identifiers_and_their_disguises(text, masked):
    assert personal_data.mask_text(text) == masked


def test_masking_keeps_rows_and_columns(docs, none):
    assert personal_data.mask_personal_data(docs).orderBy("doc_id").collect() == docs.orderBy("doc_id").collect()
    assert {len(r.spans) for r in personal_data.find_personal_data(docs).collect()} == {0}
    assert personal_data.find_personal_data(none).count() == 0


def test_toxic_texts_go_and_others_stay(spark, docs, none):
    def text(i):
        words = prose(100 + i, 60).split()
        return " ".join(words[:20] + ["dreckskerl"] + words[20:50] + ["widerling"] + words[50:] if i % 4 == 0 else words)

    made = spark.createDataFrame([(i, text(i), float(i % 4 == 0), float(i % 3 == 0)) for i in range(400)],
                                 "doc_id long, text string, toxic double, low_quality double")
    chain = toxicity.train_chain(made.where("doc_id < 300"), ["low_quality", "toxic"])
    left = toxicity.remove_toxic(made.where("doc_id >= 300"), chain)
    assert {r.doc_id for r in left.collect()} == {i for i in range(300, 400) if i % 4}
    assert toxicity.remove_toxic(docs, chain).count() == len(TEXTS)
    assert toxicity.train_chain(made.where("false"), ["toxic"]) == [] and toxicity.remove_toxic(docs, []).count() == len(TEXTS)
    assert toxicity.score_toxicity(none, chain, ["low_quality", "toxic"]).count() == 0
