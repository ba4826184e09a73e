"""Quality scores from naive Bayes support vectors.

The features say which n-grams of words and of word shapes a text holds. Each is scaled by
the logarithm of how much more often it occurs in good texts than in poor ones,
and a linear hinge-loss model is fitted on top by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import labelled_sample
from orderlens.llm.textscan import Hasher, distinct, mix, scan_words, text_slices, windows

TRAINING_ROWS = 20_000
FEATURE_BITS = 20
SHAPE_GRAMS = 3
LEAST_TEXTS = 5
COST = 0.1


class QualityModel(NamedTuple):
    """Margin of a text: bias plus the weights of its features; slope and shift turn it into a score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice: first row, rows, and the row and number of each n-gram. They may repeat.

    A word's shape is the marks it ends with, whether it holds two capitals or
    more, a digit, or any letter at all, and whether it repeats the word before.
    """
    for piece in text_slices(texts):
        data, words = piece.data, scan_words(piece)
        capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
        letter = capital | digit | ((data >= 97) & (data <= 122)) | (data >= 128)
        last = np.maximum.accumulate(np.r_[0, np.where(letter, np.arange(1, len(data) + 1), 0)])
        marks = np.maximum(last[words.end], words.start)

        def within(flag):
            total = np.r_[0, np.cumsum(flag)]
            return total[words.end] - total[words.start]

        repeats = np.zeros(len(words.row), bool)
        repeats[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        shape = (within(capital) >= 2) * 1 + (within(digit) > 0) * 2 + (within(letter) > 0) * 4 + repeats * 8
        shapes = words._replace(hash=mix(Hasher(data).spans(marks, words.end) + shape.astype(np.uint64)))
        grams = [(words.row, words.hash)] + [windows(shapes, size) for size in range(1, SHAPE_GRAMS + 1)]
        number = np.concatenate([mix(hashed + np.uint64(k)) for k, (_, hashed) in enumerate(grams)])
        yield (piece.first, piece.rows, np.concatenate([row for row, _ in grams]),
               (number >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def coordinate_descent(offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, signs: np.ndarray,
                       size: int, cost: float = COST, passes: int = 8) -> np.ndarray:
    """Weights of the linear model with squared hinge loss, one dual variable per text."""
    weights, dual = np.zeros(size), np.zeros(len(signs))
    rows = [(columns[a:b], values[columns[a:b]]) for a, b in zip(offsets, offsets[1:])]
    curvature = np.array([value @ value for _, value in rows]) + 1 / (2 * cost)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(signs)):
            column, value = rows[i]
            gradient = signs[i] * (weights[column] @ value) - 1 + dual[i] / (2 * cost)
            new = max(dual[i] - gradient / curvature[i], 0.0)
            if new != dual[i]:
                weights[column] += (new - dual[i]) * signs[i] * value
                dual[i] = new
    return weights


def fit(offsets: np.ndarray, features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the model; row i has the different features features[offsets[i]:offsets[i + 1]].

    Every fifth text is kept back to turn margins into scores. Without both
    labels the score is the smoothed share of ones for every text.
    """
    size = 1 << FEATURE_BITS
    share = (labels.sum() + 1) / (len(labels) + 2)
    flat = QualityModel(np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    back = np.arange(len(labels)) % 5 == 4
    if min((labels[~back] == 0).sum(), (labels[~back] == 1).sum()) == 0:
        return flat
    row = np.repeat(np.arange(len(labels)), np.diff(offsets))
    learn = ~back[row]
    good = np.bincount(features[learn], weights=labels[row[learn]], minlength=size)
    found = np.bincount(features[learn], minlength=size)
    rate_good, rate_poor = (good + 1) / (labels[~back].sum() + 2), (found - good + 1) / ((1 - labels[~back]).sum() + 2)
    ratio = np.where(found >= LEAST_TEXTS, np.log(rate_good / rate_poor), 0.0)
    keep = ratio[features] != 0
    row, features = row[keep], features[keep]
    # One more feature in every text takes the place of a bias.
    ratio = np.r_[ratio, 1.0]
    row, features = np.r_[row, np.arange(len(labels))], np.r_[features, np.full(len(labels), size)]
    order = np.argsort(row, kind="stable")
    row, features = row[order], features[order]
    chosen = ~back[row]
    starts = np.r_[0, np.cumsum(np.bincount(row[chosen], minlength=len(labels))[~back])]
    weights = coordinate_descent(starts, features[chosen], ratio, 2 * labels[~back] - 1, size + 1) * ratio
    margin = np.bincount(row, weights=weights[features], minlength=len(labels))
    slope, shift = _logistic_line(margin[back], labels[back])
    return QualityModel(weights[:-1], float(weights[-1]), slope, shift)


def _logistic_line(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that best turn margins into probabilities, with a slight pull to slope 1."""
    line = np.array([1.0, 0.0])
    inputs = np.c_[margin, np.ones(len(margin))]
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        gradient = inputs.T @ (chance - labels) + [line[0] - 1, line[1]]
        line = line - np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2), gradient)
    return max(float(line[0]), 0.01), float(line[1])


def train(docs: DataFrame, labels: DataFrame, usable=lambda id_col: F.lit(True), rows: int = TRAINING_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on at most `rows` labelled documents for whose id `usable` holds; only their features reach the driver."""
    sample = labelled_sample(labels, "quality", usable, rows)
    texts = docs.select(F.col(id_col).alias("text_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(sample), F.col("text_id") == F.col("label_id")).select("label", "text")

    def features(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for first, count, row, feature in text_features(batch.column(1)):
                row, feature = distinct(row, feature)
                cuts = np.searchsorted(row, np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.ListArray.from_arrays(pa.array(cuts), pa.array(feature))],
                    names=["label", "features"])

    table = texts.mapInArrow(features, "label int, features array<int>").toArrow()
    lists = table.column("features").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit(np.r_[0, np.cumsum(lengths)].astype(np.int64), lists.flatten().to_numpy(),
               table.column("label").to_numpy().astype(float))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The score of each text; empty and null texts get that of a text without features."""
    scores = np.full(len(texts), model.bias)
    for first, rows, row, feature in text_features(texts):
        counts = model.weights[feature] != 0
        row, feature = distinct(row[counts], feature[counts])
        scores[first:first + rows] += np.bincount(row, weights=model.weights[feature], minlength=rows)
    return 1 / (1 + np.exp(-np.clip(model.slope * scores + model.shift, -30, 30)))


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the quality score, 0 to 1, of every whole text. Null texts count as empty."""

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        return pd.Series(score_texts(pa.array(text, pa.large_string()), model))

    return docs.withColumn(score_col, scored(F.coalesce(F.col(text_col), F.lit(""))))
