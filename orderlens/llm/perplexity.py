"""Reject documents by simple text rules and by how a language model reads them.

The model predicts each character from the ones before it, with modified
Kneser-Ney smoothing. Every character counts as itself, and Spark counts the
n-grams of every document per language, however many there are. The probability
of each is computed by joining the n-gram tables level by level. Frequent
n-grams are sent to all tasks; the others are joined with the documents that
hold them. A document is rejected when its perplexity lies outside the band
usual for its language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import store
from orderlens.llm.textscan import is_space, mix, scan_words, text_slices, windows
from orderlens.session import materialize

ORDER = 4
# Three characters fill a long: an n-gram is the long `newer` of its last three and the long `older` of those before.
CHARACTER_BITS = 21
# So many n-grams at most are sent to all tasks.
SENT_GRAMS = 3_000_000
# A task adds up the counts of about so many n-grams before it hands them on.
HELD_GRAMS = 1_000_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A band reaches this many spreads from the median, plus this share of a spread per 1/sqrt(characters).
BAND_SPREADS = 5.0
SHORT_TEXT_SPREAD = 1.5
SYMBOLS = "#*$%&|<>"
GRAM = ["language", "older", "newer"]


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, older and newer part of the n-gram that ends at each character.

    A character is its code point plus one; 0 stands before the start of a text.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    lengths = np.array([len(text) for text in texts], np.int64)
    row = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(row)) + (row + 1) * (ORDER - 1)
    padded = np.zeros(len(row) + (len(texts) + 1) * (ORDER - 1), np.int64)
    padded[at] = points.astype(np.int64) + 1
    parts = [np.zeros(len(padded), np.int64), np.zeros(len(padded), np.int64)]
    for back in range(ORDER):
        parts[back // 3][back:] |= padded[:len(padded) - back] << CHARACTER_BITS * (back % 3)
    return row, parts[1][at], parts[0][at]


def gram_keys(salts: np.ndarray, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """One number per n-gram and language."""
    return mix((older.view(np.uint64) + salts) * np.uint64(0x9E3779B97F4A7C15) ^ newer.view(np.uint64)).view(np.int64)


def language_salts(languages: list[str]) -> np.ndarray:
    """A number for the language of each row."""
    salts = {name: int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little") for name in set(languages)}
    return np.array([salts[name] for name in languages], np.uint64)


def different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, a position of each, and which of them stands at each position."""
    coded = pa.array(keys).dictionary_encode()
    which = coded.indices.to_numpy()
    position = np.zeros(len(coded.dictionary), np.int64)
    position[which] = np.arange(len(which))
    return coded.dictionary.to_numpy(), position, which


def add_up(tables: list[pa.Table]) -> pa.Table:
    """One row per n-gram with the sum of its counts."""
    return pa.concat_tables(tables).group_by(GRAM, use_threads=False).aggregate([("seen", "sum")]).rename_columns([*GRAM, "seen"])


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language's documents hold each n-gram. `docs` has language and text."""

    def counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for whole in stream:
            for first in range(0, whole.num_rows, 256):
                languages, texts = (column.to_pylist() for column in whole.slice(first, 256).columns)
                row, older, newer = character_grams(texts)
                _, position, which = different(gram_keys(language_salts(languages)[row], older, newer))
                waiting.append(pa.table([pa.array(languages, pa.string()).take(pa.array(row[position])), pa.array(older[position]),
                                         pa.array(newer[position]), pa.array(np.bincount(which, minlength=len(position)))],
                                        names=[*GRAM, "seen"]))
                held += len(position)
                if held > HELD_GRAMS:
                    waiting = [add_up(waiting)]
                    held = len(waiting[0])
                    if held > HELD_GRAMS // 2:
                        yield from waiting.pop().to_batches()
                        held = 0
        if waiting:
            yield from add_up(waiting).to_batches()

    return (docs.mapInArrow(counts, "language string, older long, newer long, seen long")
            .groupBy(*GRAM).agg(F.sum("seen").alias("seen")))


def last_characters(size: int) -> list[Column]:
    """The parts older and newer of the n-grams of `size` characters that end the given ones."""
    return [F.col(name).bitwiseAND(F.lit((1 << CHARACTER_BITS * min(max(kept, 0), 3)) - 1)).alias(name)
            for name, kept in (("older", size - 3), ("newer", size))]


def kneser_ney(grams: DataFrame) -> DataFrame:
    """The probability of the last character of each n-gram given the ones before it, from the n-grams' counts.

    Shorter n-grams count the different characters seen before them. Three
    discounts per length and language, for counts of one, two and more, follow
    from how many n-grams occur one to four times. What they take away is shared
    out by the next shorter n-gram; single characters share theirs evenly.
    """
    levels = [grams]
    for size in range(ORDER - 1, 0, -1):
        shorter = levels[-1].select("language", *last_characters(size)).groupBy(*GRAM).agg(F.count(F.lit(1)).alias("seen"))
        levels.append(store(shorter, "shorter-grams"))
    known = None
    for size, level in enumerate(reversed(levels), 1):
        n1, n2, n3, n4 = (F.greatest(F.count_if(F.col("seen") == times), F.lit(1)) for times in (1, 2, 3, 4))
        ratio = n1 / (n1 + 2 * n2)
        discounts = [F.greatest(F.lit(0.1), F.least(F.lit(most), value)).alias(name) for name, most, value in (
            ("once", 0.9, 1 - 2 * ratio * n2 / n1), ("twice", 1.9, 2 - 3 * ratio * n3 / n2), ("more", 2.9, 3 - 4 * ratio * n4 / n3))]
        level = level.join(level.groupBy("language").agg(*discounts, (1 / F.count(F.lit(1))).alias("even")), "language")
        if known is None:
            level = level.withColumn("lower", F.col("even"))
        else:
            older, newer = last_characters(size - 1)
            level = level.withColumns({"short_older": older, "short_newer": newer}).join(
                known, ["language", "short_older", "short_newer"])
        history = Window.partitionBy("language", "older", F.shiftright("newer", CHARACTER_BITS))
        discount = F.when(F.col("seen") == 1, F.col("once")).when(F.col("seen") == 2, F.col("twice")).otherwise(F.col("more"))
        level = level.withColumn("discount", discount).select(*GRAM, "seen", (
            (F.col("seen") - F.col("discount") + F.sum("discount").over(history) * F.col("lower"))
            / F.sum("seen").over(history)).alias("probability"))
        known = level.select("language", F.col("older").alias("short_older"), F.col("newer").alias("short_newer"),
                             F.col("probability").alias("lower"))
    return level


def frequent_grams(model: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sorted keys and log probabilities of the most frequent n-grams, and whether these are all."""
    total = model.count()
    if total > SENT_GRAMS:
        least = model.agg(F.percentile_approx("seen", 1 - SENT_GRAMS / total, 10_000)).first()[0]
        frequent = model.where(F.col("seen") > least)
    else:
        frequent = model

    def keyed(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            languages, older, newer, logs = batch.columns
            keys = gram_keys(language_salts(languages.to_pylist()), older.to_numpy(), newer.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), logs], names=["key", "log"])

    sent = frequent.select(*GRAM, F.col("log").cast("float")).mapInArrow(keyed, "key long, log float").toArrow()
    # A last key that is above all others, so that every search ends at a key.
    keys, logs = np.r_[sent["key"].to_numpy(), np.iinfo(np.int64).max], np.r_[sent["log"].to_numpy(), np.float32(0)]
    order = np.argsort(keys)
    return keys[order], logs[order], total <= SENT_GRAMS


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Five counts per text, as columns: words, their characters, symbols, repeated lines, repeated words.

    A line counts as repeated if it has a word and equals an earlier line. A
    word counts as repeated if it lies in a run of five words that the text
    holds twice or more.
    """
    result = np.zeros((len(texts), 5), np.int64)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    for piece in text_slices(texts):
        words, own = scan_words(piece), slice(piece.first, piece.first + piece.rows)
        result[own, 0] = np.bincount(words.row, minlength=piece.rows)
        for column, counted in ((1, ~is_space(piece.data) & (piece.data & 0xC0 != 0x80)), (2, symbol[piece.data])):
            before = np.r_[0, np.cumsum(counted)]
            result[own, column] = before[piece.offsets[1:]] - before[piece.offsets[:-1]]
        lines = scan_words(piece, lambda data: data != 10)
        blank = np.r_[0, np.cumsum(~is_space(piece.data))]
        filled = blank[lines.end] > blank[lines.start]
        row, hashed = lines.row[filled], lines.hash[filled]
        result[own, 3] = np.bincount(row, minlength=piece.rows) - np.bincount(
            row[np.unique(mix(hashed + row.astype(np.uint64)), return_index=True)[1]], minlength=piece.rows)
        row, hashed = windows(words, REPEAT_WINDOW)
        if len(row):
            _, at, times = np.unique(mix(hashed + row.astype(np.uint64)), return_inverse=True, return_counts=True)
            fits = np.zeros(len(words.row), bool)
            fits[:len(words.row) - REPEAT_WINDOW + 1] = words.row[REPEAT_WINDOW - 1:] == words.row[:len(words.row) - REPEAT_WINDOW + 1]
            change = np.zeros(len(words.row) + 1, np.int64)
            starts = np.flatnonzero(fits)[times[at] > 1]
            change[starts] += 1
            change[starts + REPEAT_WINDOW] -= 1
            result[own, 4] = np.bincount(words.row[np.cumsum(change)[:-1] > 0], minlength=piece.rows)
    return result


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Apply the text rules and the perplexity bands to every whole text.

    Returns one row per input row: the id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, perplexity per letter, the
    band's lower and upper end for this text, and kept. Words are runs of
    characters other than ASCII white space; a null text has none. Null
    languages form a group of their own. The band is the median log perplexity
    of the language's texts that pass the text rules, give or take some
    spreads; short texts, whose perplexity varies more, get a wider one.

    Perplexity is the negative log probability of a text per letter or digit.
    Marks add to the sum and not to the count, so strewing them through a text
    makes it look as odd as it is, however predictable the marks are.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("language"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grams = store(count_grams(rows.select("language", "text")), "grams")
    model = store(kneser_ney(grams).select(*GRAM, "seen", F.log("probability").alias("log")), "gram-model")
    *frequent, complete = frequent_grams(model)
    sent = docs.sparkSession.sparkContext.broadcast(frequent)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = sent.value
        for whole in stream:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                counts = text_statistics(batch.column(2))
                texts = batch.column(2).to_pylist()
                row, older, newer = character_grams(texts)
                found, _, which = different(gram_keys(language_salts(batch.column(1).to_pylist())[row], older, newer))
                at = np.searchsorted(keys, found)
                held = keys[at] == found
                log = np.where(held, logs[at], 0.0)
                last = (newer & (1 << CHARACTER_BITS) - 1) - 1
                folded = last | 32
                letter = (last >= 128) | (last >= 48) & (last < 58) | (folded >= 97) & (folded < 123)
                rare = np.flatnonzero(~held[which])
                others = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row[rare], np.arange(len(texts) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(older[rare]), pa.array(newer[rare])], ["older", "newer"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *(pa.array(column) for column in counts.T),
                     pa.array(np.bincount(row, minlength=len(texts))), pa.array(np.bincount(row[letter], minlength=len(texts))),
                     pa.array(np.bincount(row, weights=log[which], minlength=len(texts)).astype(float)), others],
                    names=["id", "language", *names, "chars", "letters", "log", "others"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(
        score, f"id {id_type}, language string, {', '.join(f'{name} long' for name in names)}, "
               "chars long, letters long, log double, others array<struct<older: long, newer: long>>"))
    if not complete:
        scored = scored.withColumn("row", F.monotonically_increasing_id())
        others = scored.select("row", "language", F.inline("others")).join(model.select(*GRAM, F.col("log").alias("other")), GRAM)
        scored = scored.drop("others").join(others.groupBy("row").agg(F.sum("other").alias("other")), "row", "left").withColumn(
            "log", F.col("log") + F.coalesce("other", F.lit(0.0)))
        scored = materialize(scored)
    scored = scored.withColumn("log_perplexity", -F.col("log") / F.greatest("letters", F.lit(1)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    quartiles = scored.where("not base_failed").groupBy("language").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"))
    bands = quartiles.select(F.col("language"), F.col("q")[1].alias("middle"),
                             F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.005)).alias("spread"))
    reach = BAND_SPREADS * F.col("spread") + SHORT_TEXT_SPREAD / F.sqrt(F.greatest("chars", F.lit(1)))
    lower, upper = F.col("middle") - reach, F.col("middle") + reach
    usual = F.coalesce(F.col("log_perplexity").between(lower, upper), F.lit(False))
    # As small as the models above: one row per language.
    return scored.join(F.broadcast(bands), "language", "left").select(
        F.col("id").alias(id_col), *names, "base_failed", F.exp("log_perplexity").alias("perplexity"),
        F.exp(lower).alias("lower"), F.exp(upper).alias("upper"), (~F.col("base_failed") & usual).alias("kept"))
