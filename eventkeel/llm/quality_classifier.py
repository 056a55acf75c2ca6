"""Quality score of documents by regularised quadratic discriminant analysis.

Each class of labelled documents gets a mean and a covariance over transformed
text statistics; the covariance is shrunk towards its diagonal and the classes'
common variances.  A document's score is the logistic of the difference of its
two log-densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventkeel.llm import words
from eventkeel.llm.tables import materialise, read

ACCEPTED = 0.7
SHRINKAGE = 0.1

_KINDS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "stop": ".,;:!?\"'()-", "mark": "!?",
          "symbol": "#*$%&|<>{}[]=+_~^@/\\"}
_BYTES = np.zeros((len(_KINDS), 256), bool)
for _row, _chars in enumerate(_KINDS.values()):
    _BYTES[_row, list(_chars.encode())] = True
FEATURES = 5 + len(_KINDS)

# What an ordinary text has: bytes a word, and shares of short words, of line ends a word and of each kind of byte.
# Every text counts as if it went on with so many ordinary words, so that very short ones don't look extreme.
_ORDINARY_WORDS, _WORD_BYTES, _SHORT, _LINES = 30, 5.0, 0.3, 0.03
_SHARES = np.array([0.025, 0.001, 0.025, 0.0, 0.0])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and its transformed statistics (one row a text)."""
    found, counts = [], []
    for _, data, offsets in words.chunks(texts):
        at = words.find(data, offsets)
        n = np.diff(at.first)
        size, more = np.diff(offsets), _ORDINARY_WORDS * (_WORD_BYTES + 1)
        shares = []
        for kind, usual in zip(_BYTES, _SHARES):
            sums = np.concatenate(([0], np.cumsum(kind[data])))
            shares.append((sums[offsets[1:]] - sums[offsets[:-1]] + usual * more) / (size + more))
        row = np.repeat(np.arange(len(n)), n)
        code = at.code
        again = np.zeros(len(code), bool)
        again[1:] = (code[1:] == code[:-1]) & (row[1:] == row[:-1])
        short = at.end - at.start <= 2
        distinct = np.array([len(np.unique(code[a:b])) for a, b in zip(at.first[:-1], at.first[1:])])
        lines = np.concatenate(([0], np.cumsum(data == 10)))
        lines = lines[offsets[1:]] - lines[offsets[:-1]]

        def per_word(count: np.ndarray, usual: float) -> np.ndarray:
            return (count + usual * _ORDINARY_WORDS) / (n + _ORDINARY_WORDS)

        columns = [np.log(per_word(np.bincount(row, at.end - at.start, len(n)), _WORD_BYTES)),
                   np.sqrt(per_word(np.bincount(row, again, len(n)), 0)),
                   np.sqrt(per_word(np.bincount(row, short, len(n)), _SHORT)),
                   np.log(per_word(distinct, 1)), np.sqrt(per_word(lines, _LINES)), *np.sqrt(shares)]
        found.append(np.stack(columns, axis=1))
        counts.append(n)
    if not found:
        return np.zeros(0, np.int64), np.zeros((0, FEATURES))
    return np.concatenate(counts), np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, found = text_features(batch.column(1))
        starts = np.arange(len(batch) + 1, dtype=np.int32) * FEATURES
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(starts), pa.array(found.ravel()))],
            ["doc_id", "n_words", "features"])


def statistics(docs: DataFrame) -> DataFrame:
    """Number of words and transformed statistics of every row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe, "doc_id long, n_words long, features array<double>")


class Model(NamedTuple):
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and constant of the log-density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        distance = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors)]
        density = [c - 0.5 * d.sum(axis=1) for c, d in zip(self.constants, distance)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))

    def of_texts(self, text: Column) -> Column:
        """Score of a text column; a text without words scores 0."""
        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            counts, found = text_features(texts)
            return pa.array(np.where(counts > 0, self.score(found), 0.0))

        return score(text)


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Model:
    """Fit on all rows of ``examples`` (features, label 0 or 1); only sums reach the driver."""
    x = [F.col("features")[i] for i in range(FEATURES)]
    pairs = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
    sums = {r.label: r for r in examples.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("first"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("second")).collect()}
    if not {0, 1} <= set(sums):
        raise ValueError("both classes need labelled documents")
    means, covariances = [], []
    for label in (0, 1):
        n, mean = sums[label].n, np.array(sums[label].first) / sums[label].n
        square = np.zeros((FEATURES, FEATURES))
        for (i, j), value in zip(pairs, sums[label].second):
            square[i, j] = square[j, i] = value / n
        means.append(mean)
        covariances.append(square - np.outer(mean, mean))
    weights = np.array([sums[label].n for label in (0, 1)], float)
    common = np.average([np.diag(c) for c in covariances], axis=0, weights=weights) + 1e-4
    factors, constants = [], []
    for covariance, share in zip(covariances, weights / weights.sum()):
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(common)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(share) - np.log(np.diag(lower)).sum())
    return Model(np.array(means), np.array(factors), np.array(constants))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(rows: DataFrame, labels: DataFrame) -> Model:
    """Fit to the described documents ``rows`` that ``labels`` (doc_id, quality) covers and that aren't held out.

    Null labels are ignored; a document labelled more than once has its lowest label.
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return fit(rows.filter(~is_held_out(F.col("doc_id")) & (F.col("n_words") > 0)).join(known, "doc_id"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) with a model learned from ``labels`` (doc_id, quality).

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of
    0.7).  Repeated documents are scored each time.  Null, empty and blank texts
    score 0.  Other columns are not read.
    """
    rows = materialise(statistics(docs), "features")
    model = learn(rows, labels)

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features.to_numpy())) if len(features) else [], dtype="float64")

    rows = rows.withColumn("score", F.when(F.col("n_words") > 0, score("features")).otherwise(F.lit(0.0)))
    return rows.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                       (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score is below 0.7; all columns stay."""
    model = learn(statistics(docs), labels)
    return docs.filter(model.of_texts(F.col("text")) >= ACCEPTED)


def classified_documents(spark, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from the ``labels`` table."""
    return classify(read(spark, folder, "documents"), read(spark, folder, "labels"))
