"""Membership proofs against trees built in plain Python.  All rows are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from padron.llm.merkle import dataset_manifest, folded, leaf_digest, level_sizes, missing_nodes

SCHEMA = "doc_id long, lang string, text string, size long, block string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fan: int) -> tuple[str, list[list[str]]]:
    """The root and every leaf's siblings, level by level."""
    proofs, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for start in range(0, len(leaves), fan):
            run = leaves[start : start + fan]
            for i in range(len(run)):
                for leaf in groups[start + i]:
                    proofs[leaf].append("".join(run[:i] + run[i + 1 :]))
        groups = [sum(groups[i : i + fan], []) for i in range(0, len(groups), fan)]
        leaves = [digest(*leaves[i : i + fan]) for i in range(0, len(leaves), fan)]
    return leaves[0], proofs


def made_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for lang, count in (("en", 200), (None, 9), ("é", 1), ("z", 64), ("", 3), ("-", 17)):
        rows += [(doc_id, lang, rng.choice(["Some Text", "", None, "日本"]), 1, "x", None) for doc_id in rng.sample(range(-500, 500), count)]
    return rows + [rows[0], rows[0], (None, "en", "no id", None, None, None)]


@pytest.mark.parametrize("fan, depth", [(8, 4), (8, 1), (2, 2), (3, 2)])
def test_proofs_equal_those_of_a_plain_tree(spark, fan, depth):
    rows = made_rows()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest(field(row[0]), field(row[2]))
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    own, expected = {}, []
    for lang in langs:
        own[lang] = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {lang: tree([leaf(r) for r in group], fan) for lang, group in own.items()}
    root, above = tree([trees[lang][0] for lang in langs], fan)
    for lang, rest in zip(langs, above):
        expected += [(str(r[0]), str(lang), leaf(r), trees[lang][0], root, tuple(proof + rest)) for r, proof in zip(own[lang], trees[lang][1])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = dataset_manifest(docs, F.col("lang"), F.col("doc_id"), leaf_digest(F.col("doc_id"), F.col("text")), fan, depth)
    found = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn("wrong", folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert sorted((str(r.doc_id), str(r.lang), r.leaf, r.subroot, r.root, tuple(s.others for s in r.proof)) for r in found) == sorted(expected)
    assert all(r.again == r.root != r.wrong for r in found)


def test_an_empty_table_and_a_single_row(spark):
    build = lambda rows: dataset_manifest(spark.createDataFrame(rows, SCHEMA), F.col("lang"), F.col("doc_id"), leaf_digest(F.col("text"))).collect()
    assert build([]) == []
    (only,) = build([(None,) * 6])
    assert only.leaf == only.subroot == only.root == digest("-") and only.proof == []


def test_missing_nodes_are_the_fewest_that_lead_to_the_root():
    assert list(missing_nodes([0], 0, 1, 8)) == []
    assert list(missing_nodes(range(8), 0, 8, 8)) == []
    assert list(missing_nodes([0, 1, 2], 0, 20, 8)) == [(0, p) for p in range(3, 8)] + [(1, 1), (1, 2)]
    assert list(missing_nodes([0, 19], 0, 20, 8)) == [(0, p) for p in (*range(1, 8), 16, 17, 18)] + [(1, 1)]
    assert level_sizes(65, 8) == [65, 9, 2, 1]
