"""Pack tokenised documents into windows with minimum bin slack.

A document longer than a window fills whole windows first, so every document
leaves at most one piece shorter than a window. Windows for those are chosen on
the histogram of their lengths, whose size depends on the window and not on the
corpus: the longest length left is joined by the multiset of other lengths that
comes closest to a full window. A subset-sum dynamic program on bitsets finds
it, and backtracking gives how often each length is taken; the same window is
then used as often as the histogram allows. Pieces that fit no full window are
laid end to end and cut at the window borders, and what remains at the end is
cut into powers of two, so that no window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.byte_tokens import encoder
from orderlens.llm.tables import store

CAPACITY = 1024
DOCUMENT_END = 0
ROWS_AT_ONCE = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token pieces of every document: whole windows, then the rest of it.

    A document's ids are those of its whole text followed by one end id; a null
    or empty text is that end id alone. Repeated rows are separate documents,
    and an empty table gives no pieces. Returns the id column, doc_tokens,
    start, length, token_ids (little-endian unsigned 32-bit), and the pair
    (part, place) that numbers the pieces of each length within the task that
    made them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = encoder(shipped.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([DOCUMENT_END], "<u4")
        for batch in stream:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                coded = [np.concatenate([tokenizer.ids(text), end]) for text in some.column(1).to_pylist()]
                totals = np.array([len(ids) for ids in coded], np.int64)
                pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(coded)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(totals[row] - start, capacity)
                place = np.empty(len(row), np.int64)
                for n, size in enumerate(length.tolist()):
                    place[n] = seen[size]
                    seen[size] += 1
                # The ids of the batch lie in the order of its pieces, so they are one buffer with offsets.
                bounds = pa.py_buffer(np.r_[0, 4 * np.cumsum(length)].astype(np.int64))
                ids = pa.Array.from_buffers(pa.large_binary(), len(row), [None, bounds, pa.py_buffer(np.concatenate(coded))])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row)), pa.array(totals[row]), pa.array(start), pa.array(length),
                     ids.cast(pa.binary()), pa.array(np.full(len(row), part, np.int32)), pa.array(place)],
                    names=["id", "doc_tokens", "start", "length", "token_ids", "part", "place"])

    made = rows.mapInArrow(cut, f"id {id_type}, doc_tokens long, start long, length long, token_ids binary, "
                                "part int, place long")
    return made.withColumnRenamed("id", id_col)


def closest_fill(counts: np.ndarray, room: int) -> tuple[int, dict[int, int]]:
    """The largest sum of at most `room` that lengths can make, and how often each is taken.

    `counts[length]` pieces of each length may be used. Bit s of a set tells
    whether the lengths so far can make s. Longer lengths come first, so short
    pieces are left for windows that need them.
    """
    full = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in (np.flatnonzero(counts[1:room + 1]) + 1)[::-1].tolist():
        copies = min(int(counts[length]), room // length)
        steps.append((length, reached))
        group = 1
        while copies:
            # Groups of 1, 2, 4 ... pieces make every number of copies up to the limit.
            group = min(group, copies)
            reached |= (reached << (group * length)) & full
            copies -= group
            group *= 2
        if reached >> room:
            break
    best = left = reached.bit_length() - 1
    taken: dict[int, int] = {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return best, taken


class Plan(NamedTuple):
    """Where pieces go, by their length and their rank among pieces of that length.

    Runs of equal windows are sorted by `key`, which joins length and first
    rank; `step` is 1 where each next rank goes to the next window, and 0 where
    ranks follow each other in the stream that is cut at `borders`.
    """

    key: np.ndarray
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    step: np.ndarray
    borders: np.ndarray
    cut_window: int


def plan_windows(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Choose windows for a histogram of piece lengths; counts[length] is the number of pieces."""
    left = counts.astype(np.int64).copy()
    used = np.zeros(capacity + 1, np.int64)
    runs, windows, cut = [], 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            others = left.copy()
            others[longest] -= 1
            best, taken = closest_fill(others, capacity - longest)
            if longest + best < capacity:
                # Nothing completes a window with this length any more: its pieces are cut.
                cut.append(longest)
                left[longest] = 0
                break
            taken[longest] = taken.get(longest, 0) + 1
            copies = min(int(left[length]) // times for length, times in taken.items())
            offset = 0
            for length, times in sorted(taken.items(), reverse=True):
                for _ in range(times):
                    runs.append((length, int(used[length]), windows, offset, 1))
                    used[length] += copies
                    offset += length
                left[length] -= copies * times
            windows += copies
    stream = 0
    for length in cut:
        runs.append((length, int(used[length]), 0, stream, 0))
        stream += int(counts[length] - used[length]) * length
    whole, rest = divmod(stream, capacity)
    tail = [1 << bit for bit in range(capacity.bit_length() - 1, -1, -1) if rest >> bit & 1]
    borders = whole * capacity + np.cumsum([0, *tail])
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return Plan((table[:, 0] << 44) + table[:, 1], table[:, 1], table[:, 2], table[:, 3], table[:, 4], borders, windows)


def place_pieces(plan: Plan, capacity: int, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split pieces as planned: the piece, the place in it, the length, the window and the offset of every part."""
    run = np.searchsorted(plan.key, (length << 44) + rank, "right") - 1
    since = rank - plan.first[run]
    # Pieces of the stream lie behind each other; the others start at their window's offset.
    lined_up = plan.step[run] == 0
    begin = plan.offset[run] + np.where(lined_up, since * length, 0)
    whole, tail = plan.borders[0] // capacity, plan.borders

    def slot(at):
        return np.where(at < tail[0], at // capacity, whole + np.searchsorted(tail, at, "right") - 1)

    low = np.where(lined_up, slot(begin), 0)
    parts = np.where(lined_up, slot(begin + length - 1) - low + 1, 1)
    piece = np.repeat(np.arange(len(length)), parts)
    number = low[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
    opens = np.where(number < whole, number * capacity, tail[np.clip(number - whole, 0, len(tail) - 1)])
    closes = np.where(number < whole, opens + capacity, tail[np.clip(number - whole + 1, 0, len(tail) - 1)])
    start = np.where(lined_up[piece], np.maximum(begin[piece], opens), begin[piece])
    stop = np.where(lined_up[piece], np.minimum(begin[piece] + length[piece], closes), begin[piece] + length[piece])
    window = np.where(lined_up[piece], plan.cut_window + number, plan.window[run][piece] + since[piece])
    return piece, start - begin[piece], stop - start, window, np.where(lined_up[piece], start - opens, start)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its window and its offset there, and cut the few that no full window takes.

    `pieces` comes from a stored table with the columns of `token_pieces` and
    may carry others. Windows hold `capacity` tokens without gaps; only the last
    ones may be shorter, each a power of two. Adds sequence_id and offset; an
    empty table stays empty.
    """
    counted = store(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, total in counted.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = total
    plan = plan_windows(counts, capacity)

    @F.arrow_udf("array<struct<skip: long, taken: long, sequence_id: long, offset: long>>")
    def find(length: pa.Array, rank: pa.Array) -> pa.Array:
        piece, *columns = place_pieces(plan, capacity, length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        parts = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                           names=["skip", "taken", "sequence_id", "offset"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(piece, np.arange(len(length) + 1)), pa.int32()), parts)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    parts = pieces.join(before, ["part", "length"]).withColumn("found", F.explode(find("length", F.col("before") + F.col("place"))))
    skip, taken = F.col("found.skip"), F.col("found.taken")
    changed = {
        "start": F.col("start") + skip,
        "length": taken,
        "token_ids": F.when(taken == F.col("length"), F.col("token_ids")).otherwise(
            F.substring("token_ids", (4 * skip + 1).cast("int"), (4 * taken).cast("int"))),
    }
    kept = [changed[name].alias(name) if name in changed else F.col(name) for name in pieces.columns
            if name not in ("part", "place")]
    return parts.select(*kept, "found.sequence_id", "found.offset")
