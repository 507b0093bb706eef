"""Language identification with one Kneser-Ney character model per language.

A text gets the language whose model has the lowest cross-entropy per letter.
``score`` is that language's share among all, judged as if every text had
``EVIDENCE`` letters.  A text that even its best model finds stranger than
nearly all known texts of that language is marked ``rejected``; its best guess
stays in ``lang_pred``.

Texts that are null or have no letter get ``und``, score 0 and rejected.  So do
all texts when there is nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm import letters
from promiselens.llm.kneser_ney import KneserNey
from promiselens.llm.rows import labelled_sample, one_array, per_text, read_table
from promiselens.llm.texts import SLICE_BYTES, slices, totals

#: The models learn from at most so many labelled texts of each language.
SAMPLE_PER_LANGUAGE = 600
ORDER = 4
EVIDENCE = 30
#: The share of a language's own texts that may be marked as rejected.
REJECTED_SHARE = 0.005
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    letters: KneserNey | None
    limits: np.ndarray

    def identify(self, texts: pa.Array) -> list:
        """Per text: language, score and whether it is rejected."""
        if self.letters is None:
            n = len(texts)
            return [[UNKNOWN] * n, np.zeros(n), np.ones(n, bool)]
        entropy, known = _cross_entropy(self.letters, texts)
        best = entropy.argmin(1)
        least = entropy.min(1)
        score = np.where(known, 1 / np.exp(EVIDENCE * (least[:, None] - entropy)).sum(1), 0)
        names = np.array([*self.languages, UNKNOWN], object)[np.where(known, best, len(self.languages))]
        return [names, score, ~known | (least > self.limits[best])]


def _cross_entropy(model: KneserNey, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Nats per letter of each text under each language, and whether the text has letters."""
    words = letters.words_of(texts)
    sums = totals(words.log_probability(model)[words.which], words.firsts)
    length = totals(words.lengths[words.which], words.firsts)
    return -sums / np.maximum(length, 1)[:, None], length > 0


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Learns the models from three quarters of the texts and the limits of rejection from the rest."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], None, np.zeros(0))
    label = np.array([names.index(x) for x in languages])
    turn = np.zeros(len(label), int)
    for c in range(len(names)):
        turn[label == c] = np.arange((label == c).sum()) % 4
    learned = pa.array(turn != 3)
    model = letters.fit(texts.filter(learned), label[turn != 3], len(names), ORDER)
    limits = np.full(len(names), np.inf)
    if (turn == 3).any():
        parts = [_cross_entropy(model, rows.column("text")) for rows in
                 slices([pa.record_batch([texts.filter(pa.array(turn == 3))], names=["text"])], limit=SLICE_BYTES // 8)]
        entropy, known = (np.concatenate(x) for x in zip(*parts, strict=True))
        for c in range(len(names)):
            own = entropy[known & (label[turn == 3] == c), c]
            if len(own):
                limits[c] = np.quantile(own, 1 - REJECTED_SHARE)
    return LanguageModel(names, model, limits)


def fit_on(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from a bounded sample of the rows of ``docs`` that have a ``lang``."""
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = labelled_sample(docs, labels, per_language)
    return fit(one_array(sample["text"]), sample["label"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every document."""
    return per_text(docs, "lang_pred string, score double, rejected boolean", model.identify)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts every document's language; a fifth of them, chosen by id, stays out of the learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, fit_on(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")
