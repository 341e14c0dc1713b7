"""Merkle manifests against a plain tree over the same rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tradewell.llm import manifest as merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf its siblings from the bottom up."""
    proofs, row, level = [[] for _ in leaves], leaves, 0
    while len(row) > 1:
        for k, proof in enumerate(proofs):
            if (k >> level ^ 1) < len(row):
                proof.append(row[k >> level ^ 1])
        row, level = [digest(*row[k:k + 2]) for k in range(0, len(row), 2)], level + 1
    return row[0], proofs


def plain_manifest(rows):
    leaf = lambda r: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]))
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r))) for lang in langs}
    built = {lang: plain_tree([leaf(r) for r in trees[lang]]) for lang in langs}
    root, upper = plain_tree([built[lang][0] for lang in langs])
    return sorted((r[0], leaf(r), built[lang][0], root, digest(*proof, *upper[k]))
                  for k, lang in enumerate(langs) for r, proof in zip(trees[lang], built[lang][1]))


@pytest.mark.parametrize("levels", [10, 2])  # with 2, tall trees are built in several passes
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(8)
    rows = [(k, rng.choice(["a", "é", None]), rng.choice([None, "", "en", "en", "en", "é"]), rng.choice([None, k]),
             rng.choice([None, "", "line\nline", "中"]), "clash") for k in range(150)]
    rows += [(900, "s", "xx", 1, "alone", "clash"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = merkle.manifest(docs, "tree").withColumns({"proof": merkle.proof_digest("path"), "again": merkle.folded_root("leaf", "path")})
    got = got.collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == plain_manifest(rows)
    assert all(r["again"] == r["root"] and r["tree"] == "clash" for r in got)


def test_a_changed_row_gives_another_root(spark):
    docs = spark.createDataFrame([(k, "s", "en", k, "t") for k in range(9)], "doc_id long, source string, lang string, n_chars long, text string")
    changed = merkle.leaf_digest("doc_id", "source", "lang", F.col("n_chars") + (F.col("doc_id") == 4).cast("int"), "text")
    proved = merkle.manifest(docs.withColumn("received", changed), "received")
    bad = proved.where(merkle.folded_root("received", "path") != F.col("root")).collect()
    assert [r["doc_id"] for r in bad] == [4]


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(None, None, None, None, None, "")], COLUMNS)
    (row,) = merkle.manifest(one).withColumn("proof", merkle.proof_digest("path")).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("-----") and row["proof"] == digest()
    assert merkle.manifest(one.limit(0)).count() == 0
