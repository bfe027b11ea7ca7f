"""Main text of web pages: flat blocks judged by a decision tree.

A block is described by its own word count and link density, those of its neighbours,
and whether the page names its surroundings. The tree is trained with Spark on the
small labelled table below and applied where the pages are parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.html_blocks import Block, page_blocks
from civiclake.sources.tables import read_table

# Invented pages, one per line, labelled by hand. Each block reads place:words/linked
# (place 1: inside an article, -1: inside a part named as surroundings, 0: neither),
# with + before the blocks that belong to the main text.
LABELLED_PAGES = """
-1:1/1 -1:1/1 -1:2/2 -1:9/0 +1:7/0 +1:45/0 +1:80/2 +1:12/0 -1:14/1
-1:3/3 -1:2/2 +1:5/0 +1:1/0 +1:3/0 +1:120/4 +1:2/0 -1:60/0 -1:25/3
-1:2/2 -1:2/2 -1:30/0 +1:9/0 +1:8/8 +1:66/1 +1:150/9 -1:40/0 -1:35/0 -1:4/4
0:1/1 0:1/1 0:2/2 0:3/3 +0:8/0 +0:55/0 +0:90/3 +0:70/0 0:4/4 0:3/3 0:6/2
0:2/2 0:1/1 0:1/1 +0:40/0 +0:35/1 +0:110/0 +0:25/0 0:5/5 0:2/2 0:2/2
-1:5/5 -1:18/0 +1:2/0 +1:4/0 -1:8/0 +1:30/0 +1:6/0 -1:90/0 -1:11/0
-1:1/1 -1:40/2 +0:6/0 +0:48/0 +0:85/5 +0:33/0 -1:12/2 -1:7/7
0:3/3 0:2/2 0:2/2 0:2/2 +0:60/0 +0:75/2 0:8/8 0:9/9 0:3/2
-1:15/15 +1:1/0 -1:20/1 -1:5/0
-1:4/4 +1:11/0 +1:250/0 +1:18/6 +1:40/0 +1:3/3 -1:3/0 -1:70/2
+0:10/0 +0:65/0 +0:42/0 +0:95/1
0:1/1 0:1/1 0:1/1 +0:7/0 +0:100/0 +0:22/0 +0:58/4 0:1/1 0:2/2 0:5/4
-1:2/0 -1:2/2 +1:14/0 +1:14/0 +1:9/0 +1:5/0 +1:28/0 -1:8/0
"""


def block_features(blocks: list[tuple]) -> list[list[float]]:
    """Per block (text, words, linked, place): place, then words and link density of it, the one before, the one after."""
    own = [(float(words), linked / words) for _, words, linked, _ in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [[float(block[3]), *around[i + 1], *around[i], *around[i + 2]] for i, block in enumerate(blocks)]


def labelled_blocks(pages: str = LABELLED_PAGES) -> list[tuple[list[float], float]]:
    """The labelled table as (features, 1 for main text) rows."""
    rows = []
    for page in pages.split("\n"):
        parsed = re.findall(r"(\+?)(-?\d):(\d+)/(\d+)", page)
        features = block_features([("", int(words), int(linked), int(place)) for _, place, words, linked in parsed])
        rows += [(f, float(bool(main))) for f, (main, *_) in zip(features, parsed)]
    return rows


def train_tree(spark: SparkSession, rows: list[tuple[list[float], float]]) -> tuple | float:
    """A decision tree over block features as nested (feature, threshold, low branch, high branch)."""
    table = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1) \
        .select(array_to_vector("features").alias("features"), "label")
    model = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=2, seed=1).fit(table)
    lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|(Else)|Predict: (\S+)", model.toDebugString))

    def node() -> tuple | float:
        feature, threshold, _, label = next(lines)
        if label:
            return float(label)
        low = node()
        next(lines)  # the line that opens the other branch
        return int(feature), float(threshold), low, node()

    return node()


def decide(tree: tuple | float, features: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree > 0.5


def main_blocks(html: str | None, tree: tuple | float) -> list[Block]:
    """The blocks of a page that the tree takes for main text."""
    blocks = page_blocks(html or "")
    return [b for b, f in zip(blocks, block_features(blocks)) if decide(tree, f)]


def _extract(batches: Iterable[pa.RecordBatch], tree: tuple | float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n\n".join(b.text for b in main_blocks(html.as_py(), tree)) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): the main text, its blocks joined by an empty line.

    Null, empty and text-free pages give an empty text; cut-off pages are read as far
    as they go; repeated rows each give a row; other columns are ignored.
    """
    tree = train_tree(pages.sparkSession, labelled_blocks())
    return pages.select(F.col("page_id").cast("long"), "url", "html") \
        .mapInArrow(partial(_extract, tree=tree), "page_id long, url string, text string")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
