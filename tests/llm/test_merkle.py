"""The Merkle manifest against a tree built by hand. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import merkle
from orderlens.llm.queries import merkle_manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf its (left, right) siblings from the bottom up."""
    ways, spots, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, at in zip(ways, spots):
            begin = at // fanout * fanout
            way.append(("".join(nodes[begin:at]), "".join(nodes[at + 1:begin + fanout])))
        spots = [at // fanout for at in spots]
        nodes = [sha("".join(nodes[at:at + fanout])) for at in range(0, len(nodes), fanout)]
    return nodes[0], ways


@pytest.mark.parametrize("fanout, block_leaves", [(2, 4), (3, 3), (2, 1 << 14)])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout, block_leaves):
    sizes = {"-": 1, "=": 2, "=de": 5, "=en": 37, "=fr": 16}
    rows = [(tree, sha(f"{tree}{n}"), n * 3) for tree, size in sizes.items() for n in range(size)]
    frame = spark.createDataFrame(rows[::-1], "tree string, leaf string, doc_id long").repartition(5)
    # Every seventh row is presented with another digest than it was stored with.
    frame = frame.withColumn("presented", F.when(F.col("doc_id") % 7 == 6, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    got = {r.leaf: r for r in merkle.manifest(frame, "doc_id", fanout, block_leaves).collect()}
    assert len(got) == len(rows)
    trees = {tree: brute_tree([leaf for t, leaf, _ in rows if t == tree], fanout) for tree in sizes}
    root, tops = brute_tree([trees[tree][0] for tree in sizes], fanout)
    for (tree, (subroot, ways)), top in zip(trees.items(), tops):
        for (_, leaf, doc_id), way in zip([r for r in rows if r[0] == tree], ways):
            r = got[leaf]
            assert (r.doc_id, r.subroot, r.root) == (doc_id, subroot, root)
            assert r.proof_sha256 == sha("".join(left + right for left, right in way + top))
            assert r.verified == (doc_id % 7 != 6) == (r.folded_root == root)


def test_documents_with_nulls_repeats_and_extra_columns(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"
    rows = [(1, "aé", "en", "web", 2, "x", 1), (2, None, None, None, None, "x", 1), (2, None, None, None, None, "x", 1),
            (None, "", "en", "", 0, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle_manifest(spark, str(tmp_path)).collect()
    leaves = sorted((r.doc_id is not None, r.doc_id, r.leaf) for r in got)
    assert [leaf for *_, leaf in leaves] == [sha("-0:2:en1:00:"), sha("1:13:web2:en1:23:aé"), sha("1:2----"), sha("1:2----")]
    assert len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 2 and all(r.verified for r in got)


def test_no_rows_no_proofs(spark):
    empty = spark.createDataFrame([], "tree string, leaf string, presented string, doc_id long")
    assert merkle.manifest(empty, "doc_id").count() == 0
