"""Window packing: every token once, full windows, and the tokenizer's own ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from orderlens.llm import slack_packing
from orderlens.llm.byte_tokens import ByteEncoder
from orderlens.llm.tables import store

CAPACITY = 64


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(seed: int, count: int) -> list[str]:
    """Texts of letters, marks and white space of many scripts, and a special token's name."""
    parts = [*"aB '’.,\n\t12_-!", "é", "İ", "Σς", "中", " ", "　", "́", "  ", "'s", " the", "<|endoftext|>"]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(count)]


def test_byte_encoder_gives_the_tokenizers_ids(tokenizer_file):
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder, tokenizer = ByteEncoder(definition), Tokenizer.from_str(definition)
    assert encoder.fast is not None
    for text in odd_texts(1, 3000):
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_lies_in_one_window(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [None, "", *odd_texts(2, 150), "word " * 700]
    rows = [(n, text, 5, "x") for n, text in enumerate(texts)] + [(7, "again", 5, "x")] * 2
    # Two columns share names with columns that the packing adds.
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, offset string")
    pieces = store(slack_packing.token_pieces(docs, tokenizer_file, CAPACITY), "pieces")
    got = slack_packing.pack(pieces, CAPACITY).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    wanted = sorted((n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for n, text, *_ in rows)
    found = {}
    for r in got:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length
        found.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
    for n, ids in wanted:
        if n != 7:
            parts = sorted(found[n])
            assert sum((part for _, part, _ in parts), []) == ids and {p[2] for p in parts} == {len(ids)}
            assert [p[0] for p in parts] == np.cumsum([0] + [len(p[1]) for p in parts[:-1]]).tolist()
    assert sum(r.length for r in got) == sum(len(ids) for _, ids in wanted)
    windows = {}
    for r in got:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in windows.values():
        parts.sort()
        size = sum(length for _, length in parts)
        assert [at for at, _ in parts] == np.cumsum([0] + [length for _, length in parts[:-1]]).tolist()
        assert size == CAPACITY or size & (size - 1) == 0
    assert slack_packing.pack(store(pieces.limit(0), "none"), CAPACITY).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_closest_fill_equals_brute_force(seed):
    rng = np.random.default_rng(seed)
    room = int(rng.integers(0, 40))
    counts = np.where(rng.random(41) < 0.15, rng.integers(0, 4, 41), 0)
    counts[0] = 0
    sums = {0}
    for length, count in enumerate(counts):
        sums |= {s + length * k for s in sums for k in range(count + 1)}
    best, taken = slack_packing.closest_fill(counts, room)
    assert best == max(s for s in sums if s <= room) == sum(length * k for length, k in taken.items())
    assert all(k <= counts[length] for length, k in taken.items())


def test_short_documents_stay_whole():
    # Lengths that fill windows exactly are never cut, however often they occur.
    counts = np.zeros(11, np.int64)
    counts[[7, 3, 5]] = 10**9
    plan = slack_packing.plan_windows(counts, 10)
    assert plan.borders.tolist() == [0] and plan.cut_window == 10**9 + 10**9 // 2
