"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles, weighted by TF-IDF.
Improved consistent weighted sampling draws samples that two documents share
with a probability equal to their weighted Jaccard similarity; bands of samples
propose pairs, and the exact weighted Jaccard similarity decides on each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.graph import connected_components
from orderlens.llm.tables import sent_if_short, store
from orderlens.llm.textscan import mix, scan_words, text_slices, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
BAND_SAMPLES = 4
# Shingles in more than this share of the documents weigh less than others.
FREQUENT_SHARE = 0.01
# Texts of a bucket that are all compared with each other, in the first turn and later.
FEW_TEXTS = 4
MORE_TEXTS = 16
# Texts of the largest component that the others of a larger bucket are compared with.
CENTRES = 16
# Shingle sets in each of the two parts that one task compares.
CELL_SETS = 1000
# Texts on either side of one cell when the texts that hold a shingle are paired.
CELL_TEXTS = 256


class FrequentShingles(NamedTuple):
    """Sorted hashes of the frequent shingles and their damped inverse document frequency."""

    hashes: np.ndarray
    idf: np.ndarray


def _shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice: its first row, its rows, and the row, hash and count of each different shingle."""
    for piece in text_slices(texts):
        row, hashed = windows(scan_words(piece), SHINGLE_WORDS, short=True)
        order = np.lexsort((hashed, row))
        row, hashed = row[order], hashed[order]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])]) if len(row) else order
        yield piece.first, piece.rows, row[new], hashed[new], np.diff(np.r_[new, len(row)])


def _weights(hashed: np.ndarray, count: np.ndarray, frequent: FrequentShingles) -> np.ndarray:
    """TF-IDF weights: a damped count times the inverse document frequency."""
    weight = 1 + np.log(count)
    if len(frequent.hashes):
        at = np.minimum(np.searchsorted(frequent.hashes, hashed), len(frequent.hashes) - 1)
        weight = np.where(frequent.hashes[at] == hashed, weight * frequent.idf[at], weight)
    return weight


def frequent_shingles(texts: DataFrame, share: float = FREQUENT_SHARE) -> FrequentShingles:
    """Shingles found in more than `share` of the documents, with exact document counts.

    The inverse document frequency is damped to 1 / (1 + df / 4N), from 1 for
    rare shingles to 0.8 for one in every document. A plain logarithm would
    weigh the text shared by a large group of copies so low that their few
    edits kept them apart. The first pass counts, in blocks of documents, the
    shingles that could be frequent; the second counts those exactly. Both
    tables are bounded: at most 2 / share times the shingles of a document.
    """

    def block_counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit():
            hashed, count = np.unique(np.concatenate(held), return_counts=True)
            often = count > share * rows / 2
            return pa.RecordBatch.from_arrays(
                [pa.array(hashed[often].view(np.int64)), pa.array(count[often])], names=["shingle", "seen"])

        held, rows, size = [], 0, 0
        for batch in stream:
            for _, more, _, hashed, _ in _shingles(batch.column(0)):
                held.append(hashed)
                rows, size = rows + more, size + len(hashed)
                if size > 4_000_000:
                    yield emit()
                    held, rows, size = [], 0, 0
        if rows:
            yield emit()

    total = texts.count()
    blocks = texts.select("text").mapInArrow(block_counts, "shingle long, seen long")
    # A block leaves out a shingle only below half the share, so its sum is at most that much too low.
    likely = blocks.groupBy("shingle").agg(F.sum("seen").alias("seen")).where(F.col("seen") > share * total / 2)
    wanted = np.sort(likely.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))
    if not len(wanted):
        return FrequentShingles(wanted, np.zeros(0))

    def exact_counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(wanted), np.int64)
        for batch in stream:
            for _, _, _, hashed, _ in _shingles(batch.column(0)):
                at = np.minimum(np.searchsorted(wanted, hashed), len(wanted) - 1)
                count += np.bincount(at[wanted[at] == hashed], minlength=len(wanted))
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count[found])], names=["at", "seen"])

    counted = texts.select("text").mapInArrow(exact_counts, "at long, seen long").groupBy("at").agg(F.sum("seen").alias("seen"))
    table = counted.where(F.col("seen") > share * total).orderBy("at").toArrow()
    seen = table.column("seen").to_numpy()
    return FrequentShingles(wanted[table.column("at").to_numpy()], 1 / (1 + seen / (4 * total)))


def _quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Values of a Gamma(2, 1) variable at 65,536 evenly spaced probabilities, and their logarithms."""
    grid = np.linspace(0, 40, 400_001)
    below = 1 - np.exp(-grid) * (1 + grid)
    values = np.interp((np.arange(65_536) + 0.5) / 65_536, below, grid)
    return values.astype(np.float32), np.log(values).astype(np.float32)


def sample_bands(row: np.ndarray, hashed: np.ndarray, weight: np.ndarray, rows: int,
                 gamma: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Band keys, one row per document, from improved consistent weighted sampling.

    For every sample each shingle draws r and c from Gamma(2, 1) and b from
    [0, 1), all fixed by its hash. With t = floor(ln w / r + b) it scores
    ln c - r (t - b) - r; the smallest score is the document's sample. Scores
    carry no trace of the exact weight, so equal ones mean the same (shingle, t).
    """
    values, logs = gamma
    keys = np.zeros((rows, BANDS), np.uint64)
    if not len(row):
        return keys
    firsts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    present = row[firsts]
    log_weight = np.log(weight).astype(np.float32)
    even = not log_weight.any()
    factors = mix(np.arange(1, 2 * BANDS * BAND_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    for band in range(BANDS):
        key = np.full(len(firsts), band + 1, np.uint64)
        for sample in range(band * BAND_SAMPLES, (band + 1) * BAND_SAMPLES):
            # The upper three 16-bit parts of the product are the draws for r, c and b.
            draw = ((hashed ^ factors[2 * sample]) * factors[2 * sample + 1]).view(np.uint16).reshape(-1, 4)
            r, c = values.take(draw[:, 3]), logs.take(draw[:, 2])
            b = draw[:, 1].astype(np.float32) / np.float32(65_536)
            score = c - r * (1 - b) if even else c - r * (np.floor(log_weight / r + b) - b + 1)
            lowest = np.minimum.reduceat(score, firsts).view(np.uint32).astype(np.uint64)
            key = mix(key * np.uint64(0xD6E8FEB86659FD93) + lowest)
        keys[present, band] = key
    return keys


def _band_keys(texts: DataFrame, frequent: FrequentShingles) -> DataFrame:
    gamma = _quantiles()

    def keys(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for first, rows, row, hashed, count in _shingles(batch.column(1)):
                made = sample_bands(row, hashed, _weights(hashed, count, frequent), rows, gamma)
                filled = np.zeros(rows, bool)
                filled[row] = True
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, filled.sum() * BANDS + 1, BANDS), pa.int32()),
                    pa.array(made[filled].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows).filter(pa.array(filled)), lists], names=["node", "bands"])

    return texts.select("node", "text").mapInArrow(keys, "node binary, bands array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """The shingles of each text with their counts, as binary columns of hashes and counts."""

    def sets(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for first, rows, row, hashed, count in _shingles(batch.column(1)):
                cuts = np.searchsorted(row, np.arange(rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows)]
                    + [pa.array([part[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                       for part in (hashed, count.astype(np.uint32))],
                    names=["node", "shingles", "counts"])

    return texts.select("node", "text").mapInArrow(sets, "node binary, shingles binary, counts binary")


def weighted_jaccard(a: np.ndarray, b: np.ndarray, a_weight: np.ndarray, b_weight: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger weights of two sorted shingle sets."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    same = b[at] == a
    shared = np.minimum(a_weight[same], b_weight[at[same]]).sum()
    return float(shared / (a_weight.sum() + b_weight.sum() - shared))


def _similar(pairs: DataFrame, sets: DataFrame, frequent: FrequentShingles, similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity reaches the threshold.

    Texts are dealt to parts by their digest, and pairs to the cells of a grid
    of parts. A shingle set is sent once to each cell that needs it, not once
    for each of its pairs, and a cell never holds more than two parts.
    """
    parts = max(-(-sets.count() // CELL_SETS), 1)

    def part(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(parts))

    pairs = store(pairs.withColumns({"row": part("a"), "column": part("b")}), "candidate-pairs")
    wanted = pairs.select("row", "column", F.explode(F.array("a", "b")).alias("wanted")).distinct()
    needed = sets.join(sent_if_short(store(wanted, "wanted-sets")), F.col("node") == F.col("wanted")).drop("wanted")

    def check(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        place = {node: n for n, node in enumerate(sets["node"].to_pylist())}
        shingles = [np.frombuffer(value.as_buffer(), np.uint64) for value in sets["shingles"]]
        weights = [_weights(hashed, np.frombuffer(value.as_buffer(), np.uint32), frequent)
                   for hashed, value in zip(shingles, sets["counts"])]
        both = pairs.select(["a", "b"])
        kept = [weighted_jaccard(shingles[x], shingles[y], weights[x], weights[y]) >= similarity
                for x, y in zip(*([place[node] for node in column.to_pylist()] for column in both.columns))]
        return both.filter(pa.array(kept, pa.bool_()))

    cell = ["row", "column"]
    return pairs.groupBy(*cell).cogroup(needed.groupBy(*cell)).applyInArrow(check, "a binary, b binary")


def _candidates(active: DataFrame, few: int, turn: int) -> DataFrame:
    """Pairs (a, b) of texts from different components of a bucket.

    A bucket of at most `few` texts gives all such pairs. In a larger one every
    component is paired through one of its texts with up to CENTRES texts of the
    largest component, and with all other components where these are few. The
    texts chosen share bands with many others, as the origin of a group of
    edited copies does, and come from other parts of the component each turn.
    """
    draw = F.xxhash64("node", F.lit(turn))
    chosen = F.array_compact(F.array(*[
        F.max_by("node", F.when(F.pmod(draw, F.lit(CENTRES)) == part, F.struct("ties", draw))) for part in range(CENTRES)]))
    named = active.where(F.col("texts") > few).groupBy("band", "root").agg(
        chosen.alias("chosen"), F.struct(F.count(F.lit(1)), F.max("ties"), "root").alias("rank"))
    buckets = named.groupBy("band").agg(
        F.count(F.lit(1)).alias("components"), F.max_by(F.struct("root", "chosen"), "rank").alias("largest"))
    named = store(named.join(buckets.where("components > 1"), "band").select(
        "band", "root", F.col("chosen")[0].alias("node"), "components", "largest"), "near-duplicate-buckets")
    outside = named.where("root <> largest.root").select("node", F.explode("largest.chosen").alias("centre"))
    listed = active.where(F.col("texts") <= few).select("band", "root", "node").union(
        named.where(F.col("components") <= few).select("band", "root", "node"))
    others = listed.select("band", F.col("root").alias("centre_root"), F.col("node").alias("centre"))
    among = listed.join(others, "band").where("node > centre and root <> centre_root").select("node", "centre")
    return outside.union(among).select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()


def _weighted_shingles(texts: DataFrame, frequent: FrequentShingles) -> DataFrame:
    """One row for each shingle of a text with its weight and the weight of the whole text.

    `texts` has node, root, shingles and counts.
    """

    def weigh(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for k in range(batch.num_rows):
                hashed = np.frombuffer(batch.column(2)[k].as_buffer(), np.uint64)
                weight = _weights(hashed, np.frombuffer(batch.column(3)[k].as_buffer(), np.uint32), frequent)
                own = pa.array(np.full(len(hashed), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(hashed.view(np.int64)),
                     pa.array(weight), pa.array(np.full(len(hashed), weight.sum()))],
                    names=["node", "root", "shingle", "weight", "total"])

    return texts.select("node", "root", "shingles", "counts").mapInArrow(
        weigh, "node binary, root binary, shingle long, weight double, total double")


def _across(texts: DataFrame, frequent: FrequentShingles, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts from different components, among them every similar one.

    Only shingles found in more than one component can be shared by such a pair.
    They are put in one order, rare ones first. What two texts share lies at or
    after their first common shingle, so the weight left there bounds their
    similarity, and only pairs whose bound reaches the threshold are given. The
    texts that hold a shingle are paired in cells of a grid, so a common shingle
    is spread over many tasks. Texts of its largest component are never paired
    with each other.
    """
    weighted = _weighted_shingles(texts, frequent)
    between = weighted.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("held"), F.min("root").alias("low"), F.max("root").alias("high"))
    between = between.where("low <> high").select("shingle", "held")
    onwards = Window.partitionBy("node").orderBy(F.desc("held"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    least = similarity * (1 - 1e-9)
    keys = weighted.join(between, "shingle").withColumn("left", F.sum("weight").over(onwards))
    keys = store(keys.where(F.col("left") >= least * F.col("total")).select("shingle", "node", "root", "left", "total"),
                 "rare-shingles")
    held = keys.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("texts")).groupBy("shingle").agg(
        F.sum("texts").alias("texts"), F.max(F.struct("texts", "root")).alias("main")).where("texts > main.texts")
    rows = F.ceil((F.col("texts") - F.col("main.texts")) / CELL_TEXTS).cast("int")
    columns = F.ceil(F.col("texts") / CELL_TEXTS).cast("int")
    held = held.select("shingle", F.col("main.root").alias("main"), rows.alias("rows"), columns.alias("columns"))
    keys = keys.join(held, "shingle")
    draw = F.xxhash64("node", "shingle")
    outside = keys.where("root <> main").select(
        "shingle", F.pmod(draw, "rows").cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
        F.struct("node", "root", "left", "total").alias("x"))
    everyone = keys.select(
        "shingle", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(draw, "columns").cast("int").alias("column"),
        F.struct("node", "root", "left", "total").alias("y"))
    reach = F.least("x.left", "y.left") * (1 + least) >= least * (F.col("x.total") + F.col("y.total"))
    paired = outside.join(everyone, ["shingle", "row", "column"]).where((F.col("x.root") != F.col("y.root")) & reach)
    return paired.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def _linked(members: DataFrame, sets: DataFrame, frequent: FrequentShingles, similarity: float) -> DataFrame | None:
    """Components of the similar pairs among texts that share a band.

    The first turn collapses groups of copies at about one comparison per text
    and bucket; later ones compare what remains between components, never all
    texts of a group. Small buckets are compared in full by the second turn and
    then left out. When a turn brings no new pair, the texts of larger buckets
    that still hold several components are searched for every pair between these.
    """
    components, known, turn = None, None, 0

    def rooted(texts: DataFrame) -> DataFrame:
        if components is None:
            return texts.withColumn("root", F.col("node"))
        return texts.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def join_up(found: DataFrame) -> DataFrame:
        return connected_components(found if known is None else known.union(found))

    while True:
        few = MORE_TEXTS if turn else FEW_TEXTS
        found = store(_similar(_candidates(rooted(members), few, turn), sets, frequent, similarity), "near-duplicate-pairs")
        members = members.where(F.col("texts") > few)
        if not found.isEmpty():
            components = join_up(found)
            known = components.select(F.col("node").alias("a"), F.col("root").alias("b"))
        elif turn:
            break
        turn += 1
    rest = rooted(members)
    open_bands = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rest = store(rest.join(open_bands, "band", "left_semi").select("node", "root").distinct(), "unsettled-texts")
    if rest.isEmpty():
        return components
    found = store(_similar(_across(rest.join(sets, "node"), frequent, similarity), sets, frequent, similarity),
                  "near-duplicate-pairs")
    return components if found.isEmpty() else join_up(found)


def _classes(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """Columns id, node (text digest), root (digest naming the class), class_id and class_size of each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("node"), F.lower(text).alias("text"))
    frequent = frequent_shingles(rows)
    bands = _band_keys(rows, frequent).select("node", F.explode("bands").alias("band")).distinct()
    bands = store(bands, "text-bands")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = store(bands.join(shared, "band"), "shared-bands")
    ties = store(shared.groupBy("node").agg(F.sum("texts").alias("ties")), "shared-texts")
    members = store(shared.join(ties, "node"), "bucket-members")
    # One row of each text that shares a band; only rows that repeat an id and a text are still there twice.
    picked = rows.groupBy("node").agg(F.min("id").alias("picked_id")).join(ties, "node", "left_semi")
    picked = store(picked.withColumnRenamed("node", "picked"), "picked-texts")
    involved = rows.join(sent_if_short(picked), (F.col("node") == F.col("picked")) & F.col("id").eqNullSafe(F.col("picked_id")))
    sets = store(_shingle_sets(involved.select("node", "text")), "shingle-sets")
    if sets.count() > picked.count():
        sets = store(sets.dropDuplicates(["node"]), "shingle-sets")
    components = _linked(members, sets, frequent, similarity)
    keys = rows.select("id", "node")
    if components is not None:
        keys = keys.join(components, "node", "left").select("id", "node", F.coalesce("root", "node").alias("root"))
    else:
        keys = keys.withColumn("root", F.col("node"))
    keys = store(keys, "text-classes")
    classes = keys.groupBy("root").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return keys.join(classes, "root")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: documents connected by near-duplicate pairs.

    Words are runs of characters other than ASCII white space, in lower case; a
    text of fewer than five words is one shingle. Equal texts are always one
    class, and a null text counts as empty. Returns one row per input row: the
    id, text_key (a digest of the text, to tell rows apart that repeat an id),
    class_id (the smallest id of the class) and class_size (its rows). Other
    columns are ignored; an empty table gives no rows.
    """
    classes = _classes(docs, id_col, text_col, similarity)
    return classes.select(F.col("id").alias(id_col), F.col("node").alias("text_key"), "class_id", "class_size")


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the smallest id, in all its columns."""
    classes = _classes(docs, id_col, text_col, similarity).where(F.col("id").eqNullSafe(F.col("class_id")))
    kept = classes.groupBy("root").agg(F.min("node").alias("kept_key"), F.min("id").alias("kept_id"))
    keyed = docs.withColumn("_text_key", F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))))
    same = keyed[id_col].eqNullSafe(kept["kept_id"]) & (keyed["_text_key"] == kept["kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "_text_key"]).drop("_text_key")
