"""Main text of pages, nearest vectors and the corpus pipeline on small made-up input."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from civiclake.llm import nearest
from civiclake.llm.html_blocks import page_blocks
from civiclake.llm.main_text import decide, extract_main_text
from civiclake.llm.nearest import nearest_neighbours

PAGE = """<html><head><title>T</title><script>if (a < b) {}</script></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>
<p>First <b>bold</b>\n line.<br>More<p>Second, with <a href="x>y">link</a> inside.</p><aside>Read also</aside></article>
<section id=comments><p>Nice!</p></section><form>Name <input></form><footer>&copy; Site</footer></body>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<article><p>cut off &am", 5)],
                                  "page_id long, url string, html string, text long")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts == {1: "A & B\n\nFirst bold line. More\n\nSecond, with link inside.", 2: "", 3: "", 4: "cut off &am"}
    assert extract_main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<body><div class="layout has-sidebar"><article><p>A long story.</p></article></div>', "A long story."),
    ("<body><form><nav><a href=/>Home</a></nav><article><p>A long story.</p></article><p>Name <input></p></form>", "A long story."),
    ('<article><p>A long story.</p><p class="advert">Buy it!</p><p>The end.</p></article>', "A long story.\n\nThe end."),
    ('<article><section id="related-work"><p>Others did it.</p></section></article>', "Others did it."),
    ('<article><p>A long story.</p></article><div id="comments"><article><p>Nice!</p></article></div>', "A long story.")])
def test_wrappers_keep_the_article_and_marked_blocks_go(page, text):
    tree = (0, -0.5, 0.0, 1.0)  # by place alone
    assert "\n\n".join(b.text for b in page_blocks(page) if decide(tree, [b.place])) == text


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(1500, 8)) * draw.uniform(0.5, 2, (1500, 1))
    points[700:760] = points[3]  # copies tie, the smaller ids come first
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5001, None), (5002, [0.0] * 8), (5003, [None] + [1.0] * 7), (5004, [float("nan")] * 8), (5005, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 or vec_id in (3, 5001, 5004)"), k=10).collect()
    hits = total = 0
    for query in sorted({r.query_id for r in found}):
        score = (points * points[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(score)), -score))[:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11)) and all(abs(score[r.vec_id] - r.score) < 1e-9 for r in got)
        hits, total = hits + len({r.vec_id for r in got} & set(best.tolist())), total + 10
    assert total == 310 and hits >= 0.9 * total
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_queries_in_small_lists_find_all_neighbours_they_ask_for(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LISTS_PER_ROOT", 3)
    draw = np.random.default_rng(6)
    points = np.repeat(draw.normal(size=(200, 6)), 5, axis=0) + draw.normal(size=(1000, 6)) * 1e-4  # groups of five near copies
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(0, 1000, 20), 20)


def test_most_neighbours_are_found_though_most_lists_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 100)
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 300)
    draw = np.random.default_rng(8)
    points = draw.normal(size=(60, 16))[draw.integers(0, 60, 20_000)] + draw.normal(size=(20_000, 16)) * 0.4
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 80 = 0"), k=20).collect()
    score = points[::80] @ points.T
    score[np.arange(250), np.arange(0, 20_000, 80)] = -np.inf
    true = {(80 * q, int(v)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :20]) for v in row}
    assert len(found) == len(true) and len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
    centroids = nearest.fit_centroids(nearest._lifted(points[:5000], (points ** 2).sum(1).max()), 35)
    ratio = nearest.fit_ratio(points[:5000], (points ** 2).sum(1).max(), centroids, 0.25, 20)
    scaled = points[:200] * np.sqrt((points ** 2).sum(1).max() / (points[:200] ** 2).sum(1))[:, None]
    assert np.mean([len(centroids.search(np.append(q, 0), ratio)[0]) for q in scaled]) < 15


def test_equal_scores_rank_by_id(spark):
    # Distinct whole-number vectors that all have the same product with the query.
    rows = [(1000 - i, [1.0, float(i)]) for i in range(200)] + [(5000, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 5000"), k=10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(801, 811))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"),
            (None, "g h i j k l"), (None, "g h i j k l"), (None, "m n o p q r"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d e f"), (3, None), (None, "g h i j k l"), (None, "m n o p q r")]


def test_rows_that_share_an_id_but_not_their_text_are_judged_apart(spark):
    x, y = "a b c d e f", "u v w x y z"
    docs = spark.createDataFrame([(3, x, 1), (5, x, 2), (5, y, 3)], "doc_id long, text string, surplus_id int")
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())) == [(3, x, 1), (5, y, 3)]


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
