"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

A sparse logistic model over the words of a text. Sentences of the labelled
documents that mention a group are also read with the group's name swapped for
another, and training penalises every change of score this makes, so a neutral
mention of a group does not count against a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import labelled_sample
from orderlens.llm.textscan import distinct, is_letter, mix, scan_words, text_slices

# Names of groups that may stand in for each other within a row.
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "atheisten"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "athées"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "ateos"),
)
TRAINING_ROWS = 30_000
FEATURE_BITS = 20
PREFIX_BYTES = 7
SPARSITY = 1e-4
SWAP_PENALTY = 1.0


class ToxicityModel(NamedTuple):
    """Log-odds of a text: the bias plus the weight of each different feature in it."""

    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of lower-case texts: first row, rows, and the row and number of each word feature.

    A word gives one feature for itself and one for its beginning, which it
    shares with its inflections. Features may repeat within a row.
    """
    from orderlens.llm.textscan import Hasher

    for piece in text_slices(texts):
        words = scan_words(piece, is_letter)
        long = words.end - words.start > PREFIX_BYTES
        start = words.start[long]
        prefix = mix(Hasher(piece.data).spans(start, start + PREFIX_BYTES) + np.uint64(1))
        feature = np.r_[words.hash, prefix] >> np.uint64(64 - FEATURE_BITS)
        yield piece.first, piece.rows, np.r_[words.row, words.row[long]], feature.astype(np.int32)


def swap_differences() -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """For the word feature of each group name: the features it loses and gains in every swap."""
    swaps: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for group in GROUPS:
        features = [next(text_features(pa.array([name])))[3] for name in group]
        for own in features:
            swaps.setdefault(int(own[0]), []).extend((own, other) for other in features if other is not own)
    return swaps


def fit_logistic(offsets: np.ndarray, features: np.ndarray, labels: np.ndarray, sparsity: float = SPARSITY,
                 swap_penalty: float = SWAP_PENALTY, steps: int = 300) -> ToxicityModel:
    """Fit the model by accelerated proximal gradient steps.

    Row i of the training texts has the different features
    features[offsets[i]:offsets[i + 1]]. Features found in fewer than three
    texts are left out, except those of group names. Without both labels the
    score is the smoothed share of ones for every text.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    found = np.bincount(features, minlength=1 << FEATURE_BITS)
    row = np.repeat(np.arange(len(labels)), np.diff(offsets))
    # What a feature could change at first. Below the sparsity, it would stay at zero.
    pull = np.abs(np.bincount(features, weights=(labels - labels.mean())[row], minlength=1 << FEATURE_BITS))
    keep = (found >= 3) & (pull > sparsity * len(labels))
    swapped = [(own, other, found[name]) for name, pairs in swap_differences().items() if found[name]
               for own, other in pairs]
    for own, other, _ in swapped:
        keep[own] = keep[other] = True
    used = np.flatnonzero(keep)
    number = np.cumsum(keep) - 1
    row, column = row[keep[features]], number[features[keep[features]]]
    mentions = sum(times for *_, times in swapped) or 1
    changes = np.zeros((len(swapped), len(used)))
    for k, (own, other, times) in enumerate(swapped):
        np.add.at(changes[k], number[other], np.sqrt(times / mentions))
        np.subtract.at(changes[k], number[own], np.sqrt(times / mentions))

    def margins(w):
        return np.bincount(row, weights=w[column], minlength=len(labels))

    # The row sums of X'X/4n bound the curvature along each feature.
    sizes = np.bincount(row, minlength=len(labels))
    curvature = np.bincount(column, weights=sizes[row], minlength=len(used)) / (4 * len(labels))
    curvature += 2 * swap_penalty * np.abs(changes).T @ np.abs(changes).sum(axis=1) + 1e-9
    w, ahead, momentum = np.zeros(len(used)), np.zeros(len(used)), 1.0
    bias = float(np.log(share / (1 - share)))
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(margins(ahead) + bias, -30, 30)))
        gradient = np.bincount(column, weights=(score - labels)[row], minlength=len(used)) / len(labels)
        gradient += 2 * swap_penalty * (changes.T @ (changes @ ahead))
        moved = ahead - gradient / curvature
        moved = np.sign(moved) * np.maximum(np.abs(moved) - sparsity / curvature, 0)
        bias -= float((score - labels).mean())
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - w)
        w, momentum = moved, following
    weights[used] = w
    return ToxicityModel(weights, bias)


def train(docs: DataFrame, labels: DataFrame, usable=lambda id_col: F.lit(True), rows: int = TRAINING_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most `rows` labelled documents for whose id `usable` holds.

    Only the features of that bounded sample reach the driver.
    """
    sample = labelled_sample(labels, "toxic", usable, rows)
    texts = docs.select(F.col(id_col).alias("text_id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    texts = texts.join(F.broadcast(sample), F.col("text_id") == F.col("label_id")).select("label", "text")

    def features(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for first, rows, row, feature in text_features(batch.column(1)):
                row, feature = distinct(row, feature)
                cuts = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.ListArray.from_arrays(pa.array(cuts), pa.array(feature))],
                    names=["label", "features"])

    table = texts.mapInArrow(features, "label int, features array<int>").toArrow()
    lists = table.column("features").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit_logistic(np.r_[0, np.cumsum(lengths)].astype(np.int64), lists.flatten().to_numpy(),
                        table.column("label").to_numpy().astype(float))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The score of each lower-case text; empty and null texts get the bias alone."""
    scores = np.zeros(len(texts))
    for first, rows, row, feature in text_features(texts):
        counts = model.weights[feature] != 0
        row, feature = distinct(row[counts], feature[counts])
        total = np.bincount(row, weights=model.weights[feature], minlength=rows)
        scores[first:first + rows] = 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))
    return scores


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the toxicity score, 0 to 1, of every whole text. Null texts count as empty."""

    @F.pandas_udf("double")
    def scored(text):
        import pandas as pd

        return pd.Series(score_texts(pa.array(text, pa.large_string()), model))

    return docs.withColumn(score_col, scored(F.lower(F.coalesce(F.col(text_col), F.lit("")))))
