"""Batch encoding gives the ids of the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from orderlens.llm import token_ids
from orderlens.llm.token_ids import BatchEncoder
from tests.llm.test_slack_packing import odd_texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_texts_get_the_tokenizers_ids(name):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    texts = ["MÜŞTERİ, sipariş", "Σίγμας. ΣΑΣ, ", None, "a~b ~ c", "x\n\ny\nz \n.", "<|EndOfText|>", *odd_texts(4, 4000)]
    tokenizer, got = Tokenizer.from_str(definition), []
    encoder = BatchEncoder(definition)
    # Texts come in slices of an array, as in a task, and again when stretches are remembered.
    for array in (pa.array(texts[:2000] + ["end"]).slice(0, 2000), pa.array(texts[2000:]), pa.array(texts[:50])):
        for _, ids, begins in encoder.encode(array, 7):
            got += [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
    for text, ids in zip(texts + texts[:50], got, strict=True):
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], repr(text)


def test_plain_words_are_encoded_once_and_without_marks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = BatchEncoder(file.read())
    sent, encode = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: sent.append(text) or encode(text))
    monkeypatch.setattr(token_ids, "REMEMBERED", 2)
    for text in (" often seldom été", " often rarely", " often never", " often always"):
        list(encoder.encode(pa.array([text]), 0))
    assert sent == [" often seldom été", " rarely", " never", " always"]
