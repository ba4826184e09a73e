"""Phrases whose words occur together more often than their parts suggest.

N-grams are counted per language in three passes: words, pairs, and longer
phrases. Every shard of documents builds a weighted automaton of its sorted
n-grams. The automata are cut at common prefix bounds, and each range of
prefixes is united with summed weights, so a task only ever holds one range.
A phrase can only be frequent if its parts are. A bit table of fixed size
remembers the frequent n-grams of a pass, and the next pass skips what has no
chance; a wrong hit in it costs time and changes no result. At the end the
parts of all candidates are looked up by composing them with the automata.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import store
from orderlens.llm.textscan import Slice, text_slices
from orderlens.llm.transducer import (Counts, Transducer, extract, gram_hashes, label_hashes, one_list, packed, places,
                                      relabelled, union, unpacked)

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase is dropped if a longer one holds this share of its occurrences.
INSIDE_PERCENT = 80
SLICE_BYTES = 8 << 20
# N-grams of all shards that one task unites. Shards report their order in steps of a 200th of that.
RANGE_GRAMS = 1_000_000
FILTER_BITS = 26
LOTS = 64
CHUNK_BITS = 16

DEPTH = 1 + MAX_WORDS
COUNT_ROW = ("range_no int, automaton binary, grams long, sample array<array<string>>, langs array<string>, "
             "totals array<long>")


class Words(NamedTuple):
    """The words of a slice: their row, their stretch between punctuation marks, and their label."""

    row: np.ndarray
    stretch: np.ndarray
    label: np.ndarray
    labels: pa.StringArray


def read_words(piece: Slice) -> Words:
    """Cut texts into words at blanks and tabs, and into stretches at marks and line breaks.

    Only the letters A to Z are lower-cased.
    """
    data = np.where((piece.data >= 65) & (piece.data <= 90), piece.data + 32, piece.data).astype(np.uint8)
    breaks = (data >= 10) & (data <= 13)
    for mark in b".,;:!?":
        breaks |= data == mark
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(breaks | (data == 32) | (data == 9))
    edge = inside[1:] != inside[:-1]
    starts, ends = edge & inside[1:], edge & inside[:-1]
    cut = piece.offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts[cut] = ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    if not len(start):
        return Words(start, start, start, pa.array([], pa.string()))
    row = np.searchsorted(piece.offsets, start, "right") - 1
    # Words and the gaps between them lie behind each other, so one array of offsets covers both.
    bounds = np.stack([start, end], axis=1).ravel().astype(np.int64)
    spans = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = spans.dictionary_encode()
    label = coded.indices.to_numpy(zero_copy_only=False)[::2]
    return Words(row, np.cumsum(breaks)[start] + row * (len(data) + 1), label, coded.dictionary.cast(pa.string()))


def phrases_of(words: Words, langs: pa.Array, sizes: Sequence[int], frequent: np.ndarray | None) -> Counts:
    """Count the phrases of the given sizes in a slice, each behind its language.

    With a bit table of frequent n-grams one word shorter than the least size,
    phrases that hold an infrequent one are left out.
    """
    known = langs.dictionary_encode()
    labels = pa.concat_arrays([words.labels, known.dictionary.cast(pa.string())])
    lang = known.indices.to_numpy(zero_copy_only=False)[words.row] + len(words.labels)
    count, part = len(words.row), min(sizes) - 1
    hopeful = np.ones(count, bool)
    if frequent is not None and count >= part:
        hashes = label_hashes(labels)
        columns = [hashes[lang], *[hashes[words.label[k:]] for k in range(part)]]
        fits = count - part + 1
        hopeful[fits:] = False
        hopeful[:fits] = is_frequent(frequent, gram_hashes(column[:fits] for column in columns))
    grams = []
    for size in sizes:
        last = count - size + 1
        if last < 1:
            continue
        whole = words.stretch[:last] == words.stretch[size - 1:]
        if frequent is not None:
            for k in range(size - part + 1):
                whole &= hopeful[k:k + last]
        first = np.flatnonzero(whole)
        rows = np.full((len(first), 1 + max(sizes)), -1, np.int32)
        rows[:, 0] = lang[first]
        for k in range(size):
            rows[:, k + 1] = words.label[first + k]
        grams.append(rows)
    rows = np.concatenate(grams) if grams else np.zeros((0, 1 + max(sizes)), np.int32)
    return relabelled(labels, rows, np.ones(len(rows), np.int64))


def is_frequent(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def as_lists(counts: Counts) -> pa.ListArray:
    """The n-grams as lists of their labels."""
    present = counts.grams >= 0
    offsets = np.r_[0, np.cumsum(present.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), counts.labels.take(pa.array(counts.grams[present])))


def count_row(counts: Counts, range_grams: int, range_no: int = 0,
              totals: tuple[pa.Array, np.ndarray] | None = None) -> pa.RecordBatch:
    """Counts as one row: their automaton, and n-grams at even steps to tell how they are spread."""
    step = slice(range_grams // 400, None, max(range_grams // 200, 1))
    sample = as_lists(Counts(counts.labels, counts.grams[step], counts.weights[step]))
    langs, sums = totals or (pa.array([], pa.string()), np.zeros(0, np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array([range_no], pa.int32()), pa.array([packed(counts)], pa.binary()), pa.array([len(counts.grams)], pa.int64()),
         one_list(sample), one_list(langs), one_list(sums)],
        names=["range_no", "automaton", "grams", "sample", "langs", "totals"])


def read_counts(rows: pa.RecordBatch | pa.Table) -> Iterator[Transducer]:
    """The automaton of each row."""
    for value in rows["automaton"]:
        yield unpacked(value.as_buffer())


def shard_counts(docs: DataFrame, sizes: Sequence[int], frequent: np.ndarray | None = None,
                 range_grams: int = RANGE_GRAMS) -> DataFrame:
    """One automaton of counted phrases per slice of documents. `docs` has the columns lang and text."""
    shipped = docs.sparkSession.sparkContext.broadcast(frequent) if frequent is not None else None

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped.value if shipped else None
        for batch in stream:
            langs = batch.column(0).cast(pa.string())
            for piece in text_slices(batch.column(1), SLICE_BYTES):
                words = read_words(piece)
                if len(words.row):
                    yield count_row(phrases_of(words, langs.slice(piece.first, piece.rows), sizes, table), range_grams)

    return docs.select("lang", "text").mapInArrow(count, COUNT_ROW)


def prefix_bounds(shards: DataFrame, range_grams: int) -> list[list[str]]:
    """N-grams that cut those of all shards into ranges of about `range_grams`."""
    ranges = -(-(shards.agg(F.sum("grams")).first()[0] or 0) // range_grams)
    if ranges < 2:
        return []
    keys = shards.select(F.explode("sample").alias("key")).repartitionByRange(ranges, "key")
    firsts = keys.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).orderBy("key")
    return [list(row.key) for row in firsts.collect()][1:]


def united_counts(shards: DataFrame, min_count: int, range_grams: int = RANGE_GRAMS,
                  depth: int = DEPTH) -> tuple[DataFrame, list[list[str]]]:
    """Cut the stored automata of all shards at common bounds and unite each range, keeping frequent n-grams.

    Returns a stored row per range, numbered in order, and the bounds between
    them. `depth` is the most labels of an n-gram. `totals` sums up all weights of each language, infrequent ones too.
    """
    bounds = prefix_bounds(shards, range_grams)

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for automaton in read_counts(batch):
                counts = automaton.counts(depth)
                at = [0, *places(counts, bounds), len(counts.grams)]
                for number, (low, high) in enumerate(zip(at, at[1:])):
                    if high > low:
                        yield count_row(extract(counts, slice(low, high)), range_grams, number)

    def unite(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        counts = union((automaton.counts(depth) for automaton in read_counts(rows)), depth)
        first = np.flatnonzero(np.r_[True, counts.grams[1:, 0] != counts.grams[:-1, 0]])
        totals = counts.labels.take(pa.array(counts.grams[first, 0])), np.add.reduceat(counts.weights, first)
        frequent = extract(counts, counts.weights >= min_count)
        return pa.Table.from_batches([count_row(frequent, range_grams, rows["range_no"][0].as_py(), totals)])

    parts = shards.mapInArrow(cut, COUNT_ROW) if bounds else shards
    return store(parts.groupBy("range_no").applyInArrow(unite, COUNT_ROW), "range-counts"), bounds


def frequent_table(counts: DataFrame) -> np.ndarray:
    """A bit for the hash of every n-gram in `counts`: 2^FILTER_BITS bits, however many there are."""
    chunks, size = FILTER_BITS - CHUNK_BITS, 1 << (CHUNK_BITS - 3)

    def mark(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FILTER_BITS, bool)
        for batch in stream:
            for automaton in read_counts(batch):
                found = automaton.counts(DEPTH)
                hashes = label_hashes(found.labels)
                depth = int((found.grams >= 0).sum(axis=1).max(initial=0))
                at = gram_hashes(hashes[column] for column in found.grams[:, :depth].T) if depth else np.zeros(0, np.uint64)
                table[(at >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        bits = np.packbits(table, bitorder="little").reshape(1 << chunks, size)
        used = np.flatnonzero(bits.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([bits[n].tobytes() for n in used], pa.binary())],
                                         names=["chunk", "bits"])

    def merge(rows: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(value, np.uint8) for value in rows["bits"].to_pylist()])
        return pa.table({"chunk": rows["chunk"].slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary())})

    schema = "chunk int, bits binary"
    table = np.zeros((1 << chunks, size), np.uint8)
    for row in counts.mapInArrow(mark, schema).groupBy("chunk").applyInArrow(merge, schema).toLocalIterator():
        table[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def listed_phrases(counts: DataFrame) -> DataFrame:
    """Every counted phrase as lang, words and its count a."""

    def listed(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for automaton in read_counts(batch):
                found = automaton.counts(DEPTH)
                yield pa.RecordBatch.from_arrays([as_lists(found), pa.array(found.weights)], names=["key", "a"])

    rows = counts.mapInArrow(listed, "key array<string>, a long")
    return rows.select(F.element_at("key", 1).alias("lang"), F.slice("key", 2, MAX_WORDS).alias("words"), "a")


def part_counts(parts: DataFrame, counts: DataFrame, bounds: list[list[str]]) -> DataFrame:
    """Look up distinct parts, given as lang and words, by composing them with the automaton of their range."""
    key = F.concat(F.array("lang"), F.col("words"))
    range_no = F.lit(0)
    for bound in bounds:
        range_no = range_no + (key >= F.array(*map(F.lit, bound))).cast("int")

    def compose(asked: pa.Table, automata: pa.Table) -> pa.Table:
        asked, automata = asked.combine_chunks(), automata.combine_chunks()
        keys = asked["key"].chunk(0) if asked.num_rows else pa.array([], pa.list_(pa.string()))
        sizes = np.diff(keys.offsets.to_numpy())
        grams = np.full((len(keys), DEPTH), -1, np.int64)
        row = np.repeat(np.arange(len(keys)), sizes)
        grams[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.arange(len(row))
        queries = relabelled(keys.flatten().cast(pa.string()), grams, np.ones(len(keys), np.int64))
        found = sum((automaton.compose(queries) for automaton in read_counts(automata)), np.zeros(len(queries.grams), np.int64))
        return pa.table({"key": as_lists(queries), "f": found})

    asked = parts.select(range_no.alias("range_no"), key.alias("key"))
    answers = asked.groupBy("range_no").cogroup(counts.select("range_no", "automaton").groupBy("range_no")).applyInArrow(
        compose, "key array<string>, f long")
    return answers.select(F.element_at("key", 1).alias("lang"), F.slice("key", 2, MAX_WORDS).alias("words"), "f")


def score_phrases(phrases: DataFrame, lookup) -> DataFrame:
    """Score each phrase by its weakest cut: 2,000,000 a / (l + r), rounded down; the earliest cut wins ties.

    `phrases` has lang, words and the count a. `lookup` gives the counts f of
    distinct parts. The arithmetic is exact.
    """
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("words")).distinct()
    found = store(lookup(parts), "part-counts")
    scored = cuts.join(found.select("lang", F.col("words").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        found.select("lang", F.col("words").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) AS DECIMAL(38, 0)) div (l + r)")
    return scored.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "cut.l", "cut.r", "cut.score")


def inner_phrases(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of these."""
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1),
        length -> transform(sequence(1, size(words) - length + 1), at -> slice(words, at, length))))""")
    longer = phrases.where(F.size("words") > 2)
    return longer.select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("outer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                 text_col: str = "text", lang_col: str = "lang", range_grams: int = RANGE_GRAMS) -> DataFrame:
    """The `top` collocations of two to four words of every language.

    Null languages count as 'und' and null texts as empty. Repeated rows count
    each time, long texts count whole, and an empty table has no phrases. A
    phrase needs `min_count` occurrences, which may overlap, and is left out if
    a longer one makes up most of them. Returns lang, rank, phrase, its count a,
    the counts l and r of the parts at its weakest cut, the language's words n,
    and the score. Ties in score go to the higher count, then to the phrase
    first in byte order.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    passes, frequent = [], None
    for sizes in ([1], [2], [3, 4]):
        counts, _ = united_counts(
            store(shard_counts(texts, sizes, frequent, range_grams), "shard-counts"), min_count, range_grams, 1 + max(sizes))
        passes.append(counts)
        if max(sizes) < MAX_WORDS:
            frequent = frequent_table(counts)
    words = passes[0].select(F.explode(F.arrays_zip("langs", "totals")).alias("t")).groupBy(
        F.col("t.langs").alias("lang")).agg(F.sum("t.totals").alias("n"))
    # One set of ranges for phrases of all sizes, for the lookup of their parts.
    together = store(passes[0].union(passes[1]).union(passes[2]).withColumn("range_no", F.lit(0)), "frequent-counts")
    counts, bounds = united_counts(together, min_count, range_grams)
    phrases = store(listed_phrases(counts).where(F.size("words") > 1), "phrases")
    scored = score_phrases(phrases, lambda parts: part_counts(parts, counts, bounds))
    standing = scored.join(inner_phrases(phrases), ["lang", "words"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < INSIDE_PERCENT * F.col("a")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = standing.withColumns({"phrase": F.concat_ws(" ", "words"), "lot": F.xxhash64("words") % LOTS})
    # A language's phrases are ranked in lots first, so that no task sorts all of them.
    for lot in (["lang", "lot"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*lot).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
