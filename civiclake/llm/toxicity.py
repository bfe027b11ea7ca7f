"""Toxic documents: a chain of linear classifiers over the words of a text.

Categories are predicted one after another. Each model sees how much of the text each
word stem makes up, and the probabilities of all categories before its own. While the
chain is trained, those probabilities come from models that did not see the document,
as they will later.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.common import alphanumeric_words
from civiclake.sources.tables import read_table

# Largest number of labelled documents that the models are fitted on.
TRAINING_DOCUMENTS = 12_000
FOLDS = 4
STEM_BYTES = 6
STEMS_PER_CATEGORY = 400
RIDGE = 0.1
# Probability of the last category from which a document is rejected.
REJECT_FROM = 0.4
CATEGORIES = ["low_quality", "toxic"]


class LinearModel(NamedTuple):
    """Logistic regression on the shares of ``stems`` and the probabilities before it."""

    stems: dict[bytes, int]
    weights: np.ndarray  # stems, then earlier probabilities, then the intercept

    def probabilities(self, stems: list[list[bytes]], earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_inputs(stems, self.stems, earlier) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _stems(text: bytes | None) -> list[bytes]:
    return [word[:STEM_BYTES] for word in alphanumeric_words(text or b"")]


def _inputs(documents: list[list[bytes]], stems: dict[bytes, int], earlier: np.ndarray) -> np.ndarray:
    """One row per document: each stem's share of the words in per cent, 1 at most, and the other inputs."""
    shares = np.zeros((len(documents), len(stems)))
    for row, words in enumerate(documents):
        known = np.fromiter(map(stems.get, words, repeat(len(stems))), np.int64, len(words))
        shares[row] = np.minimum(1, np.bincount(known, minlength=len(stems) + 1)[:-1] * 100 / max(1, len(words)))
    return np.hstack([shares, earlier, np.ones((len(documents), 1))])


def _telling_stems(documents: list[list[bytes]], labels: np.ndarray) -> dict[bytes, int]:
    """The stems whose share differs most between the two classes, in standard errors."""
    numbers: dict[bytes, int] = {}
    per_class = ([], [])
    for words, label in zip(documents, labels):
        coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        stem, n = np.unique(coded, return_counts=True)
        per_class[int(label)].append((stem, np.minimum(1, n * 100 / max(1, len(words)))))
    means, errors, seen = [], [], 0
    for rows in per_class:
        stem = np.concatenate([np.empty(0, np.int64), *(r[0] for r in rows)])
        share = np.concatenate([np.empty(0), *(r[1] for r in rows)])
        mean = np.bincount(stem, share, len(numbers)) / max(1, len(rows))
        square = np.bincount(stem, share ** 2, len(numbers)) / max(1, len(rows))
        seen = seen + np.bincount(stem, minlength=len(numbers))
        means.append(mean)
        errors.append((square - mean ** 2 + 1e-4) / max(1, len(rows)))
    score = np.where(seen >= 3, np.abs(means[1] - means[0]) / np.sqrt(errors[0] + errors[1]), 0)
    best = set(np.argsort(-score, kind="stable")[:STEMS_PER_CATEGORY].tolist())
    return {stem: i for i, stem in enumerate(s for s, n in numbers.items() if n in best and score[n] > 0)}


def fit_linear(documents: list[list[bytes]], earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Ridge logistic regression, solved by Newton steps."""
    stems = _telling_stems(documents, labels)
    x = _inputs(documents, stems, earlier)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (p - labels) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(stems, weights)


def fit_chain(documents: list[list[bytes]], labels: np.ndarray, folds: int = FOLDS) -> list[LinearModel]:
    """One model per column of ``labels``; later ones see out-of-fold probabilities of earlier ones."""
    fold = np.arange(len(documents)) % folds
    earlier = np.empty((len(documents), 0))
    chain = []
    for column in labels.T:
        chain.append(fit_linear(documents, earlier, column))
        unseen = np.zeros(len(documents))
        if len(chain) < labels.shape[1]:
            for k in range(folds):
                rest, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                if len(rest) and len(held):
                    model = fit_linear([documents[i] for i in rest], earlier[rest], column[rest])
                    unseen[held] = model.probabilities([documents[i] for i in held], earlier[held])
        earlier = np.column_stack([earlier, unseen])
    return chain


def train_chain(labelled: DataFrame, categories: list[str], max_documents: int = TRAINING_DOCUMENTS) -> list[LinearModel]:
    """Train on ``labelled`` (doc_id, text and one 0/1 column per category) in one task.

    At most ``max_documents`` rows are used, chosen by a hash of doc_id. Rows with a
    null label are left out. Without any labelled row the chain is empty.
    """

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, labels = [], []
        for batch in batches:
            documents += [_stems(text.as_py()) for text in batch.column(0)]
            labels.append(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]))
        if documents:
            yield pa.RecordBatch.from_pydict({"chain": [pickle.dumps(fit_chain(documents, np.vstack(labels)))]})

    sample = labelled.select(F.col("text").cast("binary"), *(F.col(c).cast("double") for c in categories),
                             F.xxhash64("doc_id", F.lit(17)).alias("order"), "doc_id") \
        .dropna(subset=categories).orderBy("order", "doc_id").limit(max_documents).drop("order", "doc_id")
    rows = sample.coalesce(1).mapInArrow(fit, "chain binary").collect()
    return pickle.loads(rows[0]["chain"]) if rows else []


def _score_batches(batches: Iterable[pa.RecordBatch], chain: list[LinearModel]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with one column of probabilities per category."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
        for start in range(0, batch.num_rows, 1000):
            part = [_stems(text.as_py()) for text in texts.slice(start, 1000)]
            scores = np.empty((len(part), 0))
            for model in chain:
                scores = np.column_stack([scores, model.probabilities(part, scores)])
            yield batch.slice(start, 1000), scores


def score_toxicity(docs: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): one probability per category.

    Null and empty texts are scored as texts without words; repeated rows each give a
    row; other columns are ignored. An empty chain gives null probabilities.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in _score_batches(batches, model.value):
            columns = [pa.array(c) for c in scores.T] or [pa.nulls(rows.num_rows, pa.float64())] * len(categories)
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", *categories])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(score, ", ".join(["doc_id long", *(f"{c} double" for c in categories)]))


def remove_toxic(docs: DataFrame, chain: list[LinearModel], threshold: float = REJECT_FROM) -> DataFrame:
    """``docs`` with all its columns, without those whose last category reaches ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in _score_batches(batches, model.value):
            yield rows.filter(pc.less(pa.array(scores[:, -1]), threshold)) if model.value else rows

    return docs.mapInArrow(clean, docs.schema)


def labelled_documents(spark: SparkSession, folder: str, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Up to ``max_documents`` documents with the categories that people marked: low_quality and toxic.

    They are chosen by a hash of their ids, before any text is read, so the ids can be
    broadcast and the other texts never leave the tasks that read them.
    """
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chosen = labels.dropna().join(documents.select("doc_id"), "doc_id", "left_semi") \
        .orderBy(F.xxhash64(F.col("doc_id").cast("long"), F.lit(17)), "doc_id").limit(max_documents)
    return documents.join(F.broadcast(chosen), "doc_id")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of low quality and of toxicity for every document, and whether it is rejected as toxic."""
    chain = train_chain(labelled_documents(spark, sf_dir), CATEGORIES)
    return score_toxicity(read_table(spark, sf_dir, "documents"), chain, CATEGORIES) \
        .withColumn("rejected", F.coalesce(F.col("toxic") >= REJECT_FROM, F.lit(False)))
