"""SimHash fingerprints and their groups, against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64

from tradewell.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_every_close_pair_agrees_under_some_mask():
    masks = simhash.covering_masks(2)
    for a in range(64):
        for b in range(64):
            assert any(not mask & (1 << a | 1 << b) for mask in masks)
    assert all(mask.bit_count() >= 32 for mask in masks)


@pytest.mark.parametrize("bucket", [1000, 3])  # with 3, full buckets are dealt out again
def test_near_duplicates_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", " \t\n", "Ab", "aB", "a b", "É é x", "x y z"]  # made-up odd texts
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, print string")
    prints = [plain_fingerprint(t) for t in texts]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    groups = plain_groups(prints, 2)
    assert len(set(groups)) > 5
    assert got == {k: (f"{prints[k]:016x}", groups[k]) for k in range(len(texts))}


def test_many_neighbours_in_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    # Fingerprints that differ in the low twelve bits only share many buckets.
    prints = [0xF0F0 << 40 | k for k in range(0, 4096, 5)]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    from tradewell.operators.graph import components

    got = {r["node"]: r["component"] for r in components(simhash.links(df, 1)).collect()}
    label = plain_groups(prints, 1)
    assert {p: got.get(p, p) for p in prints} == {p: prints[k] for p, k in zip(prints, label)}


def test_without_rows_and_with_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "q r s t u"), (0, None)], "doc_id long, text string")
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r["doc_id"] is None, r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()
                  if r["doc_id"] is not None) == [(False, 0, 0), (False, 1, 1), (False, 1, 1)]


def test_long_text_in_blocks():
    text = " ".join(f"w{k % 70001}" for k in range(100_000))
    words = text.split()
    hashes = np.array([xxh64(" ".join(words[k:k + 3]), seed=42).intdigest() for k in range(len(words) - 2)], np.uint64)
    want = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
