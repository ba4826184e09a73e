"""Weighted acyclic automata that map sequences of labels to counts.

A transducer holds a set of n-grams with their counts. Reading an n-gram leads
from the root along one arc per label; the last arc carries the count. States
with the same arcs are stored once, so common endings share their states. An
automaton is built from n-grams in sorted order, level by level from the leaves,
with numpy throughout.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.textscan import Hasher, mix

_STEP = np.uint64(0xD6E8FEB86659FD93)


class Counts(NamedTuple):
    """Distinct n-grams in sorted order with their counts.

    Each row of `grams` holds positions in `labels`, which are sorted by their
    UTF-8 bytes; shorter n-grams end in -1.
    """

    labels: pa.StringArray
    grams: np.ndarray
    weights: np.ndarray


def sort_keys(grams: np.ndarray, labels: int) -> list[np.ndarray]:
    """The columns of `grams` packed into as few sortable numbers as they fit, the most significant first."""
    bits = max(int(labels + 1).bit_length(), 1)
    per_key = max(63 // bits, 1)
    keys = []
    for first in range(0, grams.shape[1], per_key):
        key = np.zeros(len(grams), np.int64)
        for column in range(first, min(first + per_key, grams.shape[1])):
            key = (key << bits) | (grams[:, column].astype(np.int64) + 1)
        keys.append(key)
    return keys


def summed(labels: pa.StringArray, grams: np.ndarray, weights: np.ndarray) -> Counts:
    """Sort n-grams and add up the weights of equal ones."""
    keys = sort_keys(grams, len(labels))
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return Counts(labels, grams[order[first]], np.add.reduceat(weights[order], first) if len(first) else weights[:0])


def sorted_labels(values: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The distinct values by their bytes, and the position there of each given value."""
    coded = values.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy(zero_copy_only=False)]


def relabelled(labels: pa.StringArray, grams: np.ndarray, weights: np.ndarray) -> Counts:
    """Counts of n-grams whose labels are in any order and may repeat or go unused."""
    used = np.zeros(len(labels) + 1, bool)
    used[grams] = True
    used = np.flatnonzero(used[:-1])
    kept, rank = sorted_labels(labels.take(pa.array(used)))
    position = np.full(len(labels) + 1, -1, np.int32)
    position[used] = rank
    return summed(kept, position[grams], weights)


def extract(counts: Counts, chosen: slice | np.ndarray) -> Counts:
    """Some of the n-grams, in their order, with only the labels that they use."""
    grams = counts.grams[chosen]
    used = np.zeros(len(counts.labels) + 1, bool)
    used[grams] = True
    used[-1] = False
    position = np.cumsum(used, dtype=np.int32) - 1
    position[-1] = -1
    return Counts(counts.labels.take(pa.array(np.flatnonzero(used))), position[grams], counts.weights[chosen])


def same_values(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal pairs of hashes: the first position of each different pair, and every pair's number."""
    _, first, number = np.unique(one, return_index=True, return_inverse=True)
    if (other != other[first][number]).any():
        pairs = np.rec.fromarrays([one, other])
        _, first, number = np.unique(pairs, return_index=True, return_inverse=True)
    return first, number


def build(counts: Counts) -> dict[str, pa.Array | np.ndarray]:
    """The minimal transducer of sorted n-grams: its labels, and its arcs by state and label."""
    grams, depth = counts.grams, counts.grams.shape[1]
    new = np.zeros((depth + 1, len(grams)), bool)
    new[:, :1] = True
    for level in range(1, depth + 1):
        new[level, 1:] = new[level - 1, 1:] | (grams[1:, level - 1] != grams[:-1, level - 1])
    arcs, states = [], 1
    below = np.zeros(len(grams), np.int64)  # for each row, the state after its first `level` labels
    for level in range(depth, 0, -1):
        first = np.flatnonzero(new[level] & (grams[:, level - 1] >= 0))
        ends_here = grams[first, level] < 0 if level < depth else np.ones(len(first), bool)
        label, target = grams[first, level - 1], below[first]
        weight = np.where(ends_here, counts.weights[first], 0)
        # Arcs of one state are those of the rows that share the labels before this level.
        owner = np.cumsum(new[level - 1])[first]
        opens = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(first) else first
        one = mix(label.astype(np.uint64) * _STEP + target.astype(np.uint64)) + weight.astype(np.uint64)
        two = (np.add.reduceat(mix(one), opens), np.add.reduceat(mix(one * _STEP), opens)) if len(opens) else (one, one)
        kind, same = same_values(*two)
        sizes = np.diff(np.r_[opens, len(first)])
        distinct = np.zeros(len(opens), bool)
        distinct[kind] = True
        taken = np.repeat(distinct, sizes)
        numbers = np.repeat(states + same, sizes)
        arcs.append(np.stack([numbers, label, weight, target])[:, taken])
        # Rows that go on below this level carry the state of their group upwards; others end in state 0.
        group = np.full(int(new[level - 1].sum()) + 1, 0, np.int64)
        group[owner[opens]] = states + same
        below = group[np.cumsum(new[level - 1])]
        states += len(kind)
    state, label, weight, target = np.concatenate(arcs, axis=1) if arcs else np.zeros((4, 0), np.int64)
    order = np.argsort((state << 32) | label, kind="stable")
    return {"labels": counts.labels, "state": state[order].astype(np.int32), "label": label[order].astype(np.int32),
            "weight": weight[order], "target": target[order].astype(np.int32)}


def one_list(values) -> pa.ListArray:
    """An array with a single element: the list of the given values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(counts: Counts) -> bytes:
    """The transducer of sorted n-grams as compressed bytes."""
    columns = build(counts)
    batch = pa.RecordBatch.from_arrays([one_list(column) for column in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: pa.Buffer) -> Transducer:
    """The transducer that `packed` wrote."""
    batch = pa.ipc.open_stream(data).read_next_batch()
    labels, *arcs = (column[0].values for column in batch.columns)
    return Transducer(labels, *(column.to_numpy(zero_copy_only=False) for column in arcs))


class Transducer:
    """A transducer read from the columns that `build` gives. Its root is the state with the highest number."""

    def __init__(self, labels, state, label, weight, target):
        self.labels, self.label, self.weight, self.target = labels, label, weight, target.astype(np.int64)
        self.root = int(state[-1]) if len(state) else 0
        self.opens = np.searchsorted(state, np.arange(self.root + 2))
        self.key = (state.astype(np.int64) << 32) | label

    def counts(self, depth: int) -> Counts:
        """All n-grams of at most `depth` labels with a count, sorted."""
        grams, states = np.full((1, depth), -1, np.int32), np.array([self.root])
        found, weights = [], []
        for level in range(depth):
            sizes = self.opens[states + 1] - self.opens[states]
            arc = np.repeat(self.opens[states] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            grams = np.repeat(grams, sizes, axis=0)
            grams[:, level] = self.label[arc]
            counted = self.weight[arc] > 0
            found.append(grams[counted])
            weights.append(self.weight[arc][counted])
            states = self.target[arc]
            grams, states = grams[states > 0], states[states > 0]
        levels = [level for level, part in enumerate(found) if len(part)]
        if len(levels) == 1:
            # N-grams of one length are met in their order.
            return Counts(self.labels, found[levels[0]], weights[levels[0]])
        return summed(self.labels, np.concatenate(found), np.concatenate(weights))

    def compose(self, queries: Counts) -> np.ndarray:
        """The count of each n-gram in `queries`, 0 where the transducer does not accept it."""
        if not len(self.key):
            return np.zeros(len(queries.grams), np.int64)
        known = pc.index_in(queries.labels, self.labels).fill_null(-1).to_numpy(zero_copy_only=False)
        grams = np.where(queries.grams >= 0, known[queries.grams], -2)
        states, result = np.full(len(grams), self.root, np.int64), np.zeros(len(grams), np.int64)
        alive = np.ones(len(grams), bool)
        for column in grams.T:
            # -2 stands after the end of an n-gram, -1 for a label that no arc carries.
            reading = alive & (column != -2)
            wanted = (states << 32) | np.maximum(column, 0)
            arc = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            hit = reading & (column >= 0) & (self.key[arc] == wanted)
            result = np.where(hit, self.weight[arc], np.where(reading, 0, result))
            states, alive = np.where(hit, self.target[arc], 0), alive & (hit | ~reading)
        return result


def union(parts: Iterable[Counts], depth: int) -> Counts:
    """All n-grams of several counts, with the weights of equal ones summed."""
    parts = [part for part in parts if len(part.grams)]
    if not parts:
        return Counts(pa.array([], pa.string()), np.zeros((0, depth), np.int32), np.zeros(0, np.int64))
    labels, rank = sorted_labels(pa.concat_arrays([part.labels for part in parts]))
    grams, before = [], 0
    for part in parts:
        position = np.r_[rank[before:before + len(part.labels)], np.int32(-1)]
        grams.append(position[part.grams])
        before += len(part.labels)
    return summed(labels, np.concatenate(grams), np.concatenate([part.weights for part in parts]))


def places(counts: Counts, bounds: Sequence[Sequence[str]]) -> list[int]:
    """How many n-grams sort before each bound, a sequence of labels."""
    labels = _Bytes(counts.labels)
    result = []
    for bound in bounds:
        low, high = 0, len(counts.grams)
        for level, text in enumerate(bound):
            rank = bisect_left(labels, text.encode())
            column = counts.grams[low:high, level]
            after = low + int(np.searchsorted(column, rank, "left"))
            if rank == len(labels) or labels[rank] != text.encode():
                low = after
                break
            low, high = after, low + int(np.searchsorted(column, rank, "right"))
        result.append(low)
    return result


class _Bytes:
    """The UTF-8 bytes of a string array's values, one at a time."""

    def __init__(self, values: pa.StringArray):
        self.values = values

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, at: int) -> bytes:
        return self.values[at].as_py().encode()


def label_hashes(labels: pa.Array) -> np.ndarray:
    """A 64-bit hash of each label's bytes, the same in every process."""
    labels = pa.concat_arrays([labels.cast(pa.large_binary())])
    _, offsets, data = labels.buffers()
    offsets = np.frombuffer(offsets, np.int64)[labels.offset:labels.offset + len(labels) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    data = data[offsets[0]:offsets[-1]] if len(labels) else data
    at = offsets - offsets[0] if len(labels) else np.zeros(1, np.int64)
    # The size sets apart texts that differ only in trailing or leading zero bytes.
    return mix(Hasher(data).spans(at[:-1], at[1:]) + np.diff(at).astype(np.uint64))


def gram_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of sequences, given the hashes of their labels column by column."""
    total = np.uint64(0)
    for column in columns:
        total = mix(total * _STEP + column)
    return total
