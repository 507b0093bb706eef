"""Toxicity scores from class-conditional Kneser-Ney character models.

One model learns toxic texts and one ordinary texts; both back off to the same
symbol counts, so expressions that neither has seen weigh little.  A text is
as toxic as its most toxic passage: the difference of the two log-likelihoods,
divided by the passage's length, is taken over every run of ``window`` words,
and a logistic curve fitted on texts kept out of the models turns the largest
difference into a probability.  A long text with one abusive sentence is
therefore found, and its length alone doesn't raise its score.

Null and empty texts, and texts without letters, get the share of toxic
labels as their score (at most 0.49, so they are never rejected).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm import letters
from promiselens.llm.kneser_ney import KneserNey
from promiselens.llm.rows import labelled_sample, one_array, per_text, read_table, where_text
from promiselens.llm.texts import SLICE_BYTES, slices

#: The models learn from at most so many labelled texts of each class.
SAMPLE_PER_CLASS = 1000
ORDER = 5
WINDOW_WORDS = 8
REJECT_AT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    letters: KneserNey | None
    slope: float
    shift: float
    share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """A probability per text that it is toxic."""
        found = np.full(len(texts), min(self.share, 0.49))
        if self.letters is not None:
            worst, known = worst_passage(self.letters, texts)
            z = np.clip(self.slope * worst[known] + self.shift, -500, 500)
            found[known] = 1 / (1 + np.exp(-z))
        return found


def worst_passage(model: KneserNey, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the largest length-normalised difference of any run of words; and whether it has letters."""
    words = letters.words_of(texts)
    logs = words.log_probability(model)
    sizes = words.lengths[words.which]
    told = np.concatenate([[0], np.cumsum((logs[:, 1] - logs[:, 0])[words.which])])
    length = np.concatenate([[0], np.cumsum(sizes)])
    first, last = words.firsts[:-1], words.firsts[1:]
    n = last - first
    end = np.minimum(np.arange(len(sizes)) + WINDOW_WORDS, np.repeat(last, n))
    start = np.maximum(end - WINDOW_WORDS, np.repeat(first, n))
    each = (told[end] - told[start]) / np.maximum(length[end] - length[start], WINDOW_WORDS)
    worst = np.full(len(n), -np.inf)
    if len(each):
        worst[n > 0] = np.maximum.reduceat(each, first[n > 0])
    return worst, length[last] > length[first]


def fit(texts: pa.Array, toxic: np.ndarray, share: float) -> ToxicityModel:
    """Learns from labelled texts; ``share`` is how often texts are toxic in the corpus."""
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(None, 0, 0, share)
    turn = np.zeros(len(toxic), int)
    for c in (0, 1):
        turn[toxic == c] = np.arange((toxic == c).sum()) % 4
    kept_out = turn == 3
    if len(np.unique(toxic[kept_out])) < 2:
        kept_out[:] = True
    learned = ~kept_out if not kept_out.all() else kept_out
    model = letters.fit(texts.filter(pa.array(learned)), toxic[learned], 2, ORDER)
    parts = [worst_passage(model, rows.column("text")) for rows in
             slices([pa.record_batch([texts.filter(pa.array(kept_out))], names=["text"])], limit=SLICE_BYTES // 8)]
    worst, known = (np.concatenate(x) for x in zip(*parts, strict=True))
    slope, shift = _logistic(worst[known], toxic[kept_out][known], share)
    return ToxicityModel(model, slope, shift, share)


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, classes weighted by their share in the corpus."""
    if len(np.unique(y)) < 2:
        return 0.0, math.log(max(share, 1e-3) / max(1 - share, 1e-3))
    share = min(max(share, 0.01), 0.99)
    weight = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    a = np.stack([x, np.ones(len(x))], 1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        slope = a.T @ (weight * (y - p)) - 0.01 * b
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        b += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learns from a bounded sample of ``docs``; ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null)."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    share = marked.agg(F.avg("label")).first()[0] or 0.0
    sample = labelled_sample(docs, marked, per_class)
    return fit(one_array(sample["text"]), sample["label"].to_numpy().astype(int), share)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    return per_text(docs, "score double", lambda texts: [model.score(texts)])


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents, with all their columns, that score below ``reject_at``."""
    return where_text(docs, lambda texts: model.score(texts) < reject_at)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents that models may learn from; a fifth, chosen by id, stays for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity, and says which ones no model has learned from."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, fit_on(docs, learning_labels(spark, data_dir)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
