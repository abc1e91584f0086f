"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if any of its sentences is, so sentence probabilities combine by
noisy-or: ``1 - prod(1 - p)``.  Trained from document labels alone, the gradient falls on the
sentences that explain a label, and afterwards their scores locate the offending ones.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import Memo, fold, labelled_sample, per_text, table

#: Labelled documents of each class used for fitting, at most.
PER_CLASS = 3000
#: Documents of the fitting sample that a feature must occur in.
LEAST_DOCS = 3
STEPS, RATE, SHRINK = 200, 0.3, 2e-5

_SENTENCE = re.compile(r"(?<=[.!?…。！？])\s+|\n+")
_EDGES = re.compile(r"^\W+|\W+$")


def sentences(text: str) -> list[str]:
    return [s for s in _SENTENCE.split(text) if s and not s.isspace()]


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which stand for inflected forms; none for a mere symbol."""
    word = _EDGES.sub("", word.lower())
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)] if word else []


def fit(texts: list[str], labels: list[int], class_weight: tuple[float, float] = (1, 1)) -> dict[str, float]:
    """Feature weights by gradient descent on the noisy-or likelihood of document labels; "" holds the bias."""
    ids: dict[str, int] = {}
    word_of: dict[str, int] = {}
    of_word, sentence_words, sentence_doc = [], [], []
    n_docs: list[int] = []
    for d, text in enumerate(texts):
        seen: set[int] = set()
        for sentence in sentences(text or ""):
            sentence_doc.append(d)
            found = []
            for word in set(sentence.split()):
                if word not in word_of:
                    word_of[word] = len(of_word)
                    of_word.append([ids.setdefault(f, len(ids)) for f in word_features(word)])
                found.append(word_of[word])
                seen.update(of_word[found[-1]])
            sentence_words.append(found)
        n_docs.extend([0] * (len(ids) - len(n_docs)))
        for f in seen:
            n_docs[f] += 1
    names = list(ids)
    if not sentence_doc:
        return {"": -10.0}
    common = np.array(n_docs) >= LEAST_DOCS
    w_row, w_col = np.repeat(np.arange(len(of_word)), [len(f) for f in of_word]), np.array([f for fs in of_word for f in fs], int)
    w_row, w_col = w_row[common[w_col]], w_col[common[w_col]]
    known = np.bincount(w_row, minlength=len(of_word)) > 0
    row, col = np.repeat(np.arange(len(sentence_doc)), [len(f) for f in sentence_words]), np.array([w for ws in sentence_words for w in ws], int)
    row, col = row[known[col]], col[known[col]]
    doc, y = np.array(sentence_doc), np.array(labels, float)
    pull = np.where(y == 1, class_weight[1], class_weight[0]) / len(y)
    weight, bias = np.zeros(len(names)), -4.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, STEPS + 1):
        of = np.bincount(w_row, weight[w_col], len(of_word))
        z = np.clip(bias + np.bincount(row, of[col], len(doc)), -30, 30)
        clean = np.exp(-np.bincount(doc, np.logaddexp(0, z), len(y)))  # the probability that no sentence is toxic
        slope = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * pull
        by_sentence = slope[doc] / (1 + np.exp(-z))
        by_word = np.bincount(col, by_sentence[row], len(of_word))
        grad = np.append(np.bincount(w_col, by_word[w_row], len(names)) + SHRINK * weight, by_sentence.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        move = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    kept = np.flatnonzero(common & (np.abs(weight) > 0.05))
    return {"": float(bias)} | {names[i]: float(weight[i]) for i in kept}


def _sentence_scorer(model: dict[str, float]):
    weight = Memo(lambda word: sum(model.get(f, 0.0) for f in word_features(word)))
    bias = model[""]
    return lambda sentence: bias + sum(map(weight.__getitem__, set(sentence.split())))


def toxicity(text: Column, model: dict[str, float]) -> Column:
    """Column: the probability that a whole text has a toxic sentence; 0 for null and wordless texts."""

    def make():
        score = _sentence_scorer(model)

        def of(text: str | None) -> float:
            return float(np.logaddexp(0, [score(s) for s in sentences(text or "")]).sum())

        return lambda texts: pa.array(1 - np.exp(-np.array([of(t) for t in texts], float)), pa.float64())

    return per_text(make, "double")(text)


def offending_sentences(docs: DataFrame, model: dict[str, float], least: float = 0.5) -> DataFrame:
    """(doc_id, position, sentence, score) of sentences with a score of ``least`` or more; position counts sentences from 0."""
    kind = pa.struct([("position", pa.int32()), ("sentence", pa.string()), ("score", pa.float64())])

    def make():
        score = _sentence_scorer(model)

        def of(text: str | None) -> list[dict]:
            scored = ((i, s, 1 / (1 + np.exp(-score(s)))) for i, s in enumerate(sentences(text or "")))
            return [{"position": i, "sentence": s, "score": p} for i, s, p in scored if p >= least]

        return lambda texts: pa.array([of(t) for t in texts], pa.list_(kind))

    found = per_text(make, "array<struct<position: int, sentence: string, score: double>>")
    return docs.select("doc_id", F.inline(found("text")))


def train(docs: DataFrame, labels: DataFrame, fits: Column | None = None, per_class: int = PER_CLASS) -> dict[str, float]:
    """Fit on at most ``per_class`` labelled documents of each class among the rows of ``labels`` that ``fits`` allows.

    Classes are weighted back to their shares among those labels.
    """
    shares = {r["toxic"]: r["count"] for r in labels.filter(F.lit(True) if fits is None else fits).groupBy("toxic").count().collect()}
    rows = labelled_sample(docs, labels, "toxic", per_class, fits).collect()
    y = [r["label"] for r in rows]
    weight = [shares.get(k, 0) / max(1, y.count(k)) * len(y) / max(1, shares.get(0, 0) + shares.get(1, 0)) for k in (0, 1)]
    return fit([r["text"] for r in rows], y, tuple(weight))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from labels outside the held-out fifth of ids.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).
    """
    docs, held_out = table(spark, base_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = train(docs, table(spark, base_dir, "labels"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
