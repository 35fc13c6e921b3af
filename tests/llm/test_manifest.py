"""The Merkle manifest against a plain recursive version.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm.manifest import build_manifest, fold, leaf_digest, proof_digest

ROWS = "doc_id long, lang string, text string, row string, _child string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The top digest, and each node's siblings from the lowest level up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for i, owned in enumerate(owners[start : start + fanout]):
                for leaf in owned:
                    proofs[leaf] += run[:i] + run[i + 1 :]
            parents.append(sha(*run))
            above.append(sum(owners[start : start + fanout], []))
        nodes, owners = parents, above
    return nodes[0], proofs


def brute(rows, fanout):
    groups = defaultdict(list)
    for doc, lang, text, *_ in rows:
        groups[lang].append((doc is not None, doc or 0, leaf_of(doc, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names}
    root, outer = tree([inner[g][0] for g in names], fanout)
    return sorted(
        (leaf, inner[g][0], root, sha(*inner[g][1][i], *outer[at])) for at, g in enumerate(names) for i, (*_, leaf) in enumerate(sorted(groups[g]))
    )


def manifest_of(spark, rows, fanout):
    table = spark.createDataFrame(rows, ROWS).withColumn("leaf", leaf_digest([F.col("doc_id"), F.col("text")]))
    return build_manifest(table, "lang", "doc_id", fanout=fanout)


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_recursive_version(spark, fanout):
    texts = ["a", "", None, "Üb:er", "long " * 5000]
    rows = [(i * 3, lang, texts[i % 5], "r", None) for lang, n in [("en", 75), (None, 9), ("", 1), ("éa", 8), ("z", 2), ("Z", 17)] for i in range(n)]
    rows += [(None, "en", "no id", "r", None), (None, "en", None, "r", None), (3, "en", "", "r", None), (3, "en", "", "r", None)]
    found = manifest_of(spark, rows, fanout)
    assert found.columns == ["doc_id", "lang", "text", "row", "_child", "leaf", "subroot", "root", "path"]
    got = found.select("leaf", "subroot", "root", proof_digest(F.col("path")), (fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert all(r.ok for r in got)
    assert sorted(tuple(r)[:4] for r in got) == brute(rows, fanout)


def test_changed_rows_miss_the_root(spark):
    found = manifest_of(spark, [(i, "en", f"Text {i}", None, None) for i in range(20)], 8)
    now = leaf_digest([F.col("doc_id"), F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))])
    assert [r.doc_id for r in found.where(fold(now, F.col("path")) != F.col("root")).collect()] == [7]


def test_small_tables(spark):
    assert manifest_of(spark, [], 8).count() == 0
    lone = manifest_of(spark, [(1, None, "x", None, None)], 8).first()
    assert lone.leaf == lone.subroot == lone.root == leaf_of(1, "x") and lone.path == []
