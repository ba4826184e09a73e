"""Collocations and count automata against plain dictionaries. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import collocations, transducer
from orderlens.llm.tables import store


def brute_collocations(rows, min_count, top):
    counts, words_in = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at:at + size])] += 1
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        outer = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    outer[p[at:at + size]] = max(outer[p[at:at + size]], a)
        kept = []
        for p, a in phrases.items():
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            if 100 * outer[p] < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words_in[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(5)
    words = ["ab", "AB", "c", "é", "İz", "zz", "en", "\x01", " ", "le", "-"]
    gaps = [" ", " ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    rows = [(None, "en"), ("", None), ("New York is new york, New York!", "de")]
    for n in range(400):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", "of the order of the order", "New York City"]), rng.choice(["en", "en", "de", None])))
    return rows + rows[3:6] + [("of the order " * 5000, "fr")]


@pytest.mark.parametrize("range_grams, top", [(1_000_000, 2000), (700, 25)])
def test_collocations_equal_brute_force(spark, range_grams, top):
    # The second case cuts the n-grams into many ranges.
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, a int, words string").repartition(4)
    got = sorted(map(tuple, collocations.collocations(docs, 12, top, range_grams=range_grams).collect()))
    assert got == brute_collocations(rows, 12, top)
    assert len(got) > 60


def test_bounds_cut_the_order_into_even_ranges(spark):
    docs = spark.createDataFrame([(text, lang or "und") for text, lang in made_up_rows()], "text string, lang string")
    shards = store(collocations.shard_counts(docs.repartition(3), [2], None, 300), "shards")
    counts, bounds = collocations.united_counts(shards, 1, 300)
    sizes = [row.grams for row in counts.orderBy("range_no").collect()]
    assert len(bounds) + 1 == len(sizes) > 2 and max(sizes) < 600


def test_no_documents_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def counted(seed: int, count: int, depth: int):
    rng = random.Random(seed)
    names = ["en", "a", "b", "é", "zz", "的", "the", "B"]
    plain = Counter(tuple(rng.choices(names, k=rng.randint(1, depth))) for _ in range(count))
    grams = np.full((len(plain), depth), -1, np.int64)
    for row, gram in enumerate(plain):
        grams[row, :len(gram)] = [names.index(name) for name in gram]
    return plain, transducer.relabelled(pa.array(names), grams, np.array(list(plain.values()), np.int64))


def as_dict(counts):
    labels = counts.labels.to_pylist()
    return {tuple(labels[n] for n in gram if n >= 0): int(weight) for gram, weight in zip(counts.grams, counts.weights)}


@pytest.mark.parametrize("count", [0, 1, 40, 2000])
@pytest.mark.parametrize("depth", [1, 2, 5])
def test_automata_give_back_unite_and_look_up_counts(count, depth):
    plain, counts = counted(1, count, depth)
    other_plain, other = counted(2, count // 2 + 1, depth)
    automaton = transducer.Transducer(**transducer.build(counts))
    assert as_dict(automaton.counts(depth)) == plain
    assert as_dict(transducer.union([counts, other], depth)) == plain + other_plain
    assert automaton.compose(other).tolist() == [plain[gram] for gram in as_dict(other)]
    assert len(automaton.key) <= sum(map(len, plain))
