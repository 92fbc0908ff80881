"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Reviewers confirm toxic texts; everything else is unlabelled rather than
clean.  A logistic model over the presence of words is therefore trained with
the non-negative positive-unlabelled risk: with the class prior ``p``, loss
``l`` and scores ``g``::

    p * E_toxic[l(g, 1)] + max(0, E_unlabelled[l(g, 0)] - p * E_toxic[l(g, 0)])

The second part estimates the risk on clean text.  When it falls below zero
the model is fitting noise, and that step is taken backwards.

Words are lower-cased (A to Z) and free of ASCII punctuation.  The vocabulary
holds words that toxic texts have far more often than unlabelled ones, so a
text's length does not move its score.  Fitting takes at most ``max_toxic``
toxic and ``max_unlabelled`` other texts, the first ones by a hash of their
id; scoring takes every whole text.

NULL and empty texts get the score of a text without any known word.  Without
toxic examples every score is 0.  Repeated rows are scored each; an empty table
gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import id_and_text, table
from rollcall.llm.hashing import SPACE, word_hashes

MAX_TOXIC, MAX_UNLABELLED = 4000, 12_000
#: A text with at least this score counts as toxic.
THRESHOLD = 0.7
_BREAKS = SPACE | np.isin(np.arange(256), list(string.punctuation.encode()))


class ToxicityModel(NamedTuple):
    words: np.ndarray  # sorted word hashes
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        if not len(self.words):
            return 0.0
        found = distinct_words(text)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        total = self.bias + self.weights[at[self.words[at] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def distinct_words(text: str) -> np.ndarray:
    return np.unique(word_hashes(text.encode().lower(), _BREAKS))


def fit_positive_unlabelled(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Fit the model on the distinct word hashes of each text."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    words, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    others, in_others = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(others, words), len(others) - 1)
    expected = (np.where(others[at] == words, in_others[at], 0) + 1) / len(unlabelled) * len(toxic)
    # Standard errors by which a word's count among toxic texts exceeds its count elsewhere.
    excess = (in_toxic - expected) / np.sqrt(expected + 1)
    words = words[(excess > 4) & (in_toxic >= 5)]
    if not len(words):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)

    def rows_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        flat, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.minimum(np.searchsorted(words, flat), len(words) - 1)
        known = words[at] == flat
        return row[known], at[known], len(texts)

    def scores(rows, weights, bias):
        return 1 / (1 + np.exp(-(bias + np.bincount(rows[0], weights[rows[1]], rows[2]))))

    def slope(rows, per_text):
        return np.append(np.bincount(rows[1], per_text[rows[0]], len(words)), per_text.sum()) / rows[2]

    p_rows, u_rows = rows_of(toxic), rows_of(unlabelled)
    theta, mean, square = np.zeros(len(words) + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = scores(p_rows, theta[:-1], theta[-1]), scores(u_rows, theta[:-1], theta[-1])
        clean_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        clean_slope = slope(u_rows, u) - prior * slope(p_rows, p)
        grad = prior * slope(p_rows, p - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        grad = grad + decay * np.append(theta[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta = theta - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(words, theta[:-1], float(theta[-1]))


def _word_sets(texts: DataFrame) -> list[np.ndarray]:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([distinct_words(x.as_py()).tobytes() for x in batch["text"]], pa.binary())], ["words"])

    return [np.frombuffer(r["words"], np.uint64) for r in texts.select("text").mapInArrow(words, "words binary").collect()]


def train(docs: DataFrame, confirmed: DataFrame, prior: float, max_toxic: int = MAX_TOXIC,
          max_unlabelled: int = MAX_UNLABELLED, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on the texts whose ids ``confirmed`` (one column) lists and on other texts of ``docs``.

    ``docs`` should hold only texts that may be learned from.
    """
    texts = id_and_text(docs, id_col, text_col)
    mixed = F.xxhash64("doc_id")
    ids = confirmed.select(F.col(confirmed.columns[0]).alias("doc_id")).dropna().distinct()
    toxic = F.broadcast(ids.orderBy(mixed, "doc_id").limit(max_toxic))  # at most max_toxic ids
    others = F.broadcast(texts.select("doc_id").dropna().distinct().orderBy(mixed, "doc_id").limit(max_unlabelled))
    return fit_positive_unlabelled(_word_sets(texts.join(toxic, "doc_id", "left_semi")),
                                   _word_sets(texts.join(others, "doc_id", "left_semi")), prior)


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([model.score(x.as_py()) for x in batch["text"]], pa.float64())],
                ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``threshold``."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(x.as_py() or "") < threshold for x in batch[text_col]], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled rows that are not held out; their share of toxic texts is the class prior."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~is_held_out(F.col("doc_id")))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    return train(docs.where(~is_held_out(F.col("doc_id"))), known.where("toxic = 1").select("doc_id"), prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and decision."""
    docs = table(spark, tables_dir, "documents")
    model = train_from_labels(docs, table(spark, tables_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
