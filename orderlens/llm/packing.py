"""Pack tokenised documents into fixed-length training sequences.

Documents become pieces of at most `capacity` tokens. Which lengths share a
sequence is decided on the histogram of piece lengths alone, whose size depends
on `capacity` and not on the corpus: a configuration linear program, solved by
multiplicative weights with a knapsack dynamic program as the pricing step, and
rounded to whole sequences. Every piece then finds its place from its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import store
from orderlens.llm.token_ids import encoder

CAPACITY = 2048
DOCUMENT_END = 0


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token pieces of every document.

    A document's ids are those of its whole text followed by one end id; a null
    or empty text is that end id alone. Only longer documents are cut, into
    pieces of `capacity`; the last may be shorter. Repeated rows are separate
    documents. Returns the id column, piece, start, length, token_ids
    (little-endian unsigned 32-bit), and the pair (part, place) that numbers
    the pieces of each length within the task that made them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in stream:
            for first, ids, begins in encoder(shipped.value).encode(batch.column(1), DOCUMENT_END):
                totals = np.diff(begins)
                pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(totals[row] - piece * capacity, capacity)
                place = np.empty(len(row), np.int64)
                for n, size in enumerate(length.tolist()):
                    place[n] = seen[size]
                    seen[size] += 1
                # The ids of a slice lie in the order of its pieces, so they are one buffer with offsets.
                bounds = pa.py_buffer(np.r_[0, 4 * np.cumsum(length)].astype(np.int64))
                tokens = pa.Array.from_buffers(pa.large_binary(), len(row), [None, bounds, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                     pa.array(length), tokens.cast(pa.binary()), pa.array(np.full(len(row), part, np.int32)), pa.array(place)],
                    names=["id", "piece", "start", "length", "token_ids", "part", "place"])

    made = rows.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, token_ids binary, "
                                "part int, place long")
    return made.withColumnRenamed("id", id_col)


def price(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best value for every size, and the length to take first (0: none)."""
    lengths = np.flatnonzero(values > 0)
    gains = values[lengths]
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        fitting = np.searchsorted(lengths, size, "right")
        if fitting:
            totals = best[size - lengths[:fitting]] + gains[:fitting]
            chosen = int(totals.argmax())
            best[size], take[size] = totals[chosen], lengths[chosen]
    return best, take


def fractional_configurations(counts: np.ndarray, capacity: int, step: float = 0.1,
                              rounds: int = 60) -> dict[tuple[int, ...], float]:
    """Approximately solve the configuration linear program for a length histogram.

    Lengths covered less than others weigh more. Each round prices all
    configurations at the current weights, takes those within `step` of the
    best, and covers no length by more than a share `step` of its pieces.
    """
    demand = counts.astype(float)
    wanted = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    used: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        ratio = covered[wanted] / demand[wanted]
        if ratio.min(initial=1) >= 1:
            break
        weights = np.zeros(capacity + 1)
        weights[wanted] = wanted * np.exp(-(ratio - ratio.min())) * (ratio < 1)
        best, take = price(weights, capacity)
        room = step * demand
        worth = weights[wanted] + best[capacity - wanted]
        for length in wanted[np.argsort(-worth, kind="stable")]:
            if weights[length] + best[capacity - length] < (1 - step) * best[capacity] or not weights[length]:
                continue
            items, size = [int(length)], capacity - int(length)
            while take[size]:
                items.append(int(take[size]))
                size -= int(take[size])
            kinds, times = np.unique(items, return_counts=True)
            amount = float((room[kinds] / times).min())
            if amount > 0:
                room[kinds] -= amount * times
                covered[kinds] += amount * times
                key = tuple(sorted(items, reverse=True))
                used[key] = used.get(key, 0.0) + amount
    return used


def whole_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how often to use each, holding every piece of the histogram exactly once.

    The fractional solution is rounded down; what is left goes, longest first,
    into the fullest sequence that still has room, counted by configuration.
    """
    left = counts.astype(np.int64).copy()
    shapes: dict[tuple[int, ...], int] = {}
    solution = fractional_configurations(counts, capacity)
    for items, amount in sorted(solution.items(), key=lambda x: (sum(x[0]), x[1], x[0]), reverse=True):
        kinds, times = np.unique(items, return_counts=True)
        copies = min(int(amount), int((left[kinds] // times).min()))
        if copies > 0:
            left[kinds] -= copies * times
            shapes[items] = copies
    open_shapes: dict[int, dict[tuple[int, ...], int]] = {}
    for items, copies in shapes.items():
        open_shapes.setdefault(capacity - sum(items), {})[items] = copies
    spaces = sorted(open_shapes)
    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                items, copies = open_shapes[space].popitem()
                moved, added = min(copies, waiting), 1
                if copies > moved:
                    open_shapes[space][items] = copies - moved
                elif not open_shapes[space]:
                    del open_shapes[space], spaces[at]
            else:
                space, items = capacity, ()
                added = min(capacity // length, waiting)
                moved = waiting // added
            waiting -= moved * added
            items, space = items + (length,) * added, space - length * added
            if space not in open_shapes:
                bisect.insort(spaces, space)
            group = open_shapes.setdefault(space, {})
            group[items] = group.get(items, 0) + moved
    return [(items, copies) for space in spaces for items, copies in open_shapes[space].items()]


def places(shapes: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Runs of ranks per length, sorted by length and first rank, with the sequence and offset of the first."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for items, copies in shapes:
        offset = 0
        for length in items:
            first = used.get(length, 0)
            runs.append((length, first, sequence, offset))
            used[length] = first + copies
            offset += length
        sequence += copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    `pieces` needs the columns length, part and place of `token_pieces`, comes
    from a stored table, and may carry any others. Each sequence holds at most
    `capacity` tokens without gaps. Adds sequence_id and offset; an empty table
    stays empty.
    """
    counted = store(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, total in counted.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = total
    lengths, firsts, sequences, offsets = places(whole_sequences(counts, capacity))
    # Ranks of one length stay below 2^44, so (length, rank) fits one sortable number.
    keys = (lengths << 44) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - firsts[run], "offset": offsets[run]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("slot", find("length", F.col("before") + F.col("place")))
    kept = [name for name in pieces.columns if name not in ("part", "place")]
    return ranked.select(*kept, "slot.sequence_id", "slot.offset")
