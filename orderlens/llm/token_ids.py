"""Token ids of whole Arrow batches, encoding each distinct stretch of text once.

A text is cut before every blank that a visible character follows, between a
letter and a mark, and around single line breaks. The pre-tokenizers of
word-level and byte-level BPE never join characters across such a place, so the
ids of a text are those of its stretches in order. Arrow
finds the distinct stretches of a batch, only new ones reach the tokenizer, and
numpy gathers the ids. Texts that hold a special token's name are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.textscan import text_slices

SLICE_BYTES = 2 << 20
REMEMBERED = 200_000
REMEMBERED_BYTES = 64
# Stretches are encoded many at a time, with this mark between those that are not plain words.
MARK = " ~"

_encoders: dict[int, "BatchEncoder"] = {}


class BatchEncoder:
    """Encodes string arrays with a tokenizer, given as its JSON definition.

    Ids of short stretches are remembered from batch to batch. When the memory
    is full, the half that was not used lately is forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = [b"~", *(special.encode() for special in self.specials)]
        # Where capitals do not count, texts are folded first, so that fewer stretches differ.
        self.folds = '"Lowercase"' in definition
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        # Which ids end a word, where the tokenizer marks them.
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        if suffix:
            self.last[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per slice of rows: the first row, the ids of all its texts, and where each text's ids start.

        Every text's ids are followed by `end`. A null text counts as empty.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        for piece in text_slices(texts, SLICE_BYTES):
            data, some = piece.data, texts.slice(piece.first, piece.rows)
            special = np.zeros(piece.rows, bool)
            for name in self.specials:
                special |= pc.match_substring(some, name, ignore_case=True).to_numpy(zero_copy_only=False)
            if self.folds and not special.any():
                data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            starts = self._cuts(data, piece.offsets, special)
            bounds = np.r_[starts, len(data)].astype(np.int64)
            stretches = pa.Array.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
            coded = stretches.dictionary_encode()
            codes = self._codes(coded.dictionary.to_pylist(), special.any() or (data == 126).any()) + [np.array([end], "<u4").tobytes()]
            sizes = np.array([len(code) for code in codes], np.int64) // 4
            pool = np.frombuffer(b"".join(codes), "<u4")
            last = np.searchsorted(starts, piece.offsets[1:])
            order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), last, len(codes) - 1)
            taken = sizes[order]
            ends = np.cumsum(taken)
            where = np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - taken), taken)
            ids = pool[where + np.arange(len(where))]
            yield piece.first, ids, np.r_[0, ends[last + np.arange(piece.rows)]]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, special: np.ndarray) -> np.ndarray:
        """Where the stretches start: at every text, and where no token reaches across.

        Lead bytes C2, E1, E2 and E3 can begin Unicode white space, so a
        character that starts with one of them is left with what precedes it.
        """
        marks = np.zeros(len(data) + 1, bool)
        plain = (data > 32) & (data < 127)
        visible = plain | ((data > 0xC2) & ((data < 0xE1) | (data > 0xE3)))
        folded = data | 32
        letter = (folded >= 97) & (folded <= 122) & (data < 127)
        # An apostrophe may belong to the letters around it.
        mark = plain & ~letter & (data != 39) & ((data < 48) | (data > 57))
        marks[:max(len(data) - 1, 0)] = (data[:-1] == 32) & visible[1:]
        marks[1:len(data)] |= letter[:-1] & mark[1:]
        line = np.flatnonzero((data[1:-1] == 10) & plain[:-2] & visible[2:]) + 1
        marks[line] = marks[line + 1] = True
        for row in np.flatnonzero(special):
            marks[offsets[row]:offsets[row + 1]] = False
        marks[offsets] = True
        return np.flatnonzero(marks[:-1])

    def _ids(self, text: str) -> np.ndarray:
        """The ids of one text, by the call that does not keep where each token lies."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _codes(self, stretches: list[bytes], careful: bool) -> list[bytes]:
        """The ids of stretches. With `careful`, some may hold the mark or the name of a special token."""
        if len(self.known) > REMEMBERED // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        known.update((stretch, older[stretch]) for stretch in stretches if stretch in older)
        missing = [stretch for stretch in stretches if stretch not in known]
        words, joined, single = [], [], []
        marked = self.last.any()
        for stretch in missing:
            if marked and stretch[:1] == b" " and (stretch[1:].isalpha() or stretch[1:].decode().isalpha()):
                words.append(stretch)
                continue
            opens = stretch[:1].isalpha() or (stretch[:1] == b" " and stretch[1:2] > b" ")
            fits = opens and not (careful and any(text in stretch for text in self.apart))
            (joined if fits else single).append(stretch)
        for first in range(0, len(words), 1000):
            some = words[first:first + 1000]
            ids = self._ids(b"".join(some).decode())
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(some):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                known.update(zip(some, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends))))
            else:
                # Some stretch is more than one word to the tokenizer.
                joined += some
        for first in range(0, len(joined), 1000):
            some = joined[first:first + 1000]
            ids = self._ids(MARK.join(stretch.decode() for stretch in some))
            marks, data = np.flatnonzero(ids == self.mark), ids.tobytes()
            known.update(zip(some, (data[4 * a:4 * b] for a, b in zip([0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]))))
        encoded = self.tokenizer.encode_batch_fast([stretch.decode() for stretch in single], add_special_tokens=False)
        known.update(zip(single, (np.array(code.ids, "<u4").tobytes() for code in encoded)))
        codes = [known[stretch] for stretch in stretches]
        for stretch in missing:
            if len(stretch) > REMEMBERED_BYTES:
                del known[stretch]
        return codes


def encoder(definition: str) -> BatchEncoder:
    """This process's encoder for a tokenizer definition."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = BatchEncoder(definition)
    return _encoders[key]
