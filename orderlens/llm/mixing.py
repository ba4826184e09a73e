"""Sample a corpus so that its token shares follow targets for source, language and topic.

Iterative proportional fitting rakes the expected tokens of every (source,
language, topic) cell to all three sets of shares at once. What it needs is
one total per cell; each document is then kept or not by its cell's
probability and a number drawn from its id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.textscan import is_letter, scan_words, text_slices

# A target share is the natural share to this power: below 1, small groups gain.
FLATTENING = {"source": 0.7, "lang": 0.7, "topic": 0.9}
KEPT_TOKENS = 0.8
TOPICS = 16
TOPIC_WORD_BYTES = 8
# Cells that may be brought to the driver and broadcast, about 30 MB.
MAX_CELLS = 500_000


def topics_and_tokens(texts: pa.Array) -> pd.DataFrame:
    """Topic and word count of each lower-case text.

    The topic is a bucket of the text's most frequent long word, so texts that
    dwell on the same subject share one; -1 if no word is long enough.
    """
    topic, tokens = np.full(len(texts), -1, np.int32), np.zeros(len(texts), np.int64)
    for piece in text_slices(texts):
        words = scan_words(piece, is_letter)
        tokens[piece.first:piece.first + piece.rows] = np.bincount(words.row, minlength=piece.rows)
        long = words.end - words.start >= TOPIC_WORD_BYTES
        row, hashed = words.row[long], words.hash[long]
        order = np.lexsort((hashed, row))
        row, hashed = row[order], hashed[order]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])]) if len(row) else order
        count = np.diff(np.r_[new, len(row)])
        row, hashed = row[new], hashed[new]
        best = np.lexsort((hashed, -count, row))
        row, hashed = row[best], hashed[best]
        top = np.r_[True, row[1:] != row[:-1]] if len(row) else np.zeros(0, bool)
        topic[piece.first + row[top]] = (hashed[top] % np.uint64(TOPICS)).astype(np.int32)
    return pd.DataFrame({"topic": topic, "tokens": tokens})


def rake(totals: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], kept: float = KEPT_TOKENS,
         rounds: int = 200) -> np.ndarray:
    """Probability for each cell so that the expected tokens of every group follow its target share.

    `groups` numbers each cell's group per dimension, and `targets` gives the
    groups' shares. No probability exceeds 1: a group with fewer tokens than
    its target is kept whole, and the sample is then smaller than asked.
    """
    chance = np.full(len(totals), float(kept))
    budget = kept * totals.sum()
    for _ in range(rounds):
        before = chance
        for group, target in zip(groups, targets):
            now = np.bincount(group, weights=chance * totals, minlength=len(target))
            factor = np.divide(target * budget, now, out=np.ones(len(target)), where=now > 0)
            chance = np.minimum(chance * factor[group], 1.0)
        if np.abs(chance - before).max(initial=0) < 1e-6:
            break
    return chance


def cell_probabilities(cells: pd.DataFrame, flattening: dict[str, float], kept: float) -> np.ndarray:
    """Probabilities for a table with one row per cell: its groups and its tokens."""
    totals = cells["tokens"].to_numpy(float)
    groups, targets = [], []
    for name, power in flattening.items():
        group = pd.factorize(cells[name], use_na_sentinel=False)[0]
        share = np.bincount(group, weights=totals) / max(totals.sum(), 1)
        target = np.where(share > 0, share, 0) ** power * (share > 0)
        groups.append(group)
        targets.append(target / max(target.sum(), 1e-300))
    return rake(totals, groups, targets, kept)


def mix_sources(docs: DataFrame, flattening: dict[str, float] | None = None, kept: float = KEPT_TOKENS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the topic, tokens, probability and kept flag of every document to its columns.

    About a share `kept` of all tokens is kept. Null sources and languages are
    groups of their own. Documents without words are always kept, as they
    weigh nothing. Rows that repeat an id share its fate. More than `MAX_CELLS`
    cells are refused: group the rarest sources first. A column of `docs` named
    like an added one is replaced.
    """
    flattening = FLATTENING if flattening is None else flattening

    @F.pandas_udf("topic int, tokens long")
    def described(text: pd.Series) -> pd.DataFrame:
        return topics_and_tokens(pa.array(text, pa.large_string()))

    added = ("topic", "tokens", "probability", "kept")
    marked = docs.drop(*added).withColumn("_text", described(F.lower(F.coalesce(F.col(text_col), F.lit("")))))
    marked = marked.withColumns({"topic": F.col("_text.topic"), "tokens": F.col("_text.tokens")}).drop("_text")
    names = list(flattening)
    cells = marked.groupBy(*names).agg(F.sum("tokens").alias("tokens")).limit(MAX_CELLS + 1).toArrow().to_pandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(names)}; group the rarest ones first")
    if not len(cells):
        return marked.withColumns({"probability": F.lit(1.0), "kept": F.lit(True)})
    cells = cells.sort_values(names, ignore_index=True)
    cells["probability"] = cell_probabilities(cells, flattening, kept)
    schema = ", ".join(f"_{name} {marked.schema[name].dataType.simpleString()}" for name in names)
    rows = [tuple(None if pd.isna(value) else value for value in row)
            for row in cells[[*names, "probability"]].astype(object).itertuples(index=False)]
    chances = docs.sparkSession.createDataFrame(rows, f"{schema}, probability double")
    same = [marked[name].eqNullSafe(chances[f"_{name}"]) for name in names]
    joined = marked.join(F.broadcast(chances), same, "left").drop(*[f"_{name}" for name in names])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(1 << 40)) / float(1 << 40)
    return joined.withColumn("kept", (F.col("tokens") == 0) | (draw < F.col("probability")))
