"""Operators that compare or combine rows, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tradewell.llm import chat_tree, jobs, ngram_join, packing, token_rollup, tokens, vector_search


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(2)
    # Made-up words; copies with few changes, exact copies, short and empty texts.
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (60, 60, 200, 5, 3)]
    texts = [None, "", " ", "w1", "W1"]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(9)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit("clash"))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[a]] == label[a] for a in range(len(texts))):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in range(len(texts))}
    kept = ngram_join.without_copies(docs.unionByName(docs.where("doc_id in (3, 7)")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_pieces_fill_sequences_and_keep_every_id(spark):
    texts = ["word " * n for n in (0, 1, 5, 40, 63, 64, 200)] * 3 + [None, "中文 १२ <|endoftext|>", "a  b \n\n c"]
    docs = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string")
    pieces = tokens.token_pieces(docs, 64)
    encoder = tokens.Encoder(os.environ["TOKENIZER_DIR"])
    expected = sorted(encoder.encode(t or "") + b"\x02\0\0\0" for t in texts)
    for pack in (packing.linear_grouping, packing.best_fit_decreasing):
        placed = packing.packed(pieces, 64, pack)
        filled = defaultdict(list)
        for r in placed.collect():
            filled[r["sequence_id"]].append((r["offset"], r["length"]))
        for parts in filled.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 64
        assert sum(n for ps in filled.values() for _, n in ps) == sum(map(len, expected)) // 4
        assert len(filled) <= sum(map(len, expected)) / 4 / 64 + 2
    rows = packing.id_matrix(placed, 64).collect()
    positions = [np.frombuffer(r["position_ids"], "<u4").tolist() for r in rows]
    held = []
    for r, position in zip(rows, positions):
        ends = r["cumulative_lengths"]
        held += [bytes(r["input_ids"][4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
        assert not any(r["input_ids"][4 * ends[-1]:]) and position == [k for a, b in zip(ends, ends[1:]) for k in range(b - a)]
    assert sorted(held) == sorted(bytes(r["ids"]) for r in pieces.collect())
    assert all(len(r["input_ids"]) == 256 and r["cumulative_lengths"][0] == 0 and len(r["doc_ids"]) == p.count(0) for r, p in zip(rows, positions))
    assert packing.packed(pieces.limit(0), 64).count() == 0


def test_encoder_agrees_with_the_tokenizers_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    rng, letters = random.Random(1), list("ab Z9é€ñ'\n\t.,<|>中१😀  ") + ["'s", "  ", "<|endoftext|>"]
    for _ in range(300):
        text = "".join(rng.choices(letters, k=rng.randrange(40)))
        ids = np.frombuffer(tokens.Encoder(folder).encode(text) if _ == 0 else ENCODER.encode(text), "<u4").tolist()
        assert ids == exact.encode(text, add_special_tokens=False).ids, repr(text)


ENCODER = tokens.Encoder(os.environ["TOKENIZER_DIR"])


def test_conversations_read_back_from_shared_branches(spark):
    # Made-up turns, some with control strings.
    first = ("user", "Hello <|end|> \\ <| there")
    talks = {1: [first, ("assistant", "one")], 2: [first, ("assistant", "one"), ("user", "more")], 3: [first, ("assistant", "two")],
             4: [("user", None)], 5: [first, ("assistant", "one")], 6: [("<|text|>", "")]}
    rows = [(c, t, *turn) for c, ts in talks.items() for t, turn in enumerate(ts)] + [(None, 0, "user", "nobody")]
    trees = chat_tree.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = {r["conv_id"]: r for r in chat_tree.read_back(*trees).collect()}
    assert {c: chat_tree.turns(r["formatted"]) for c, r in back.items()} == {c: [(a, b or "") for a, b in ts] for c, ts in talks.items()}
    assert back[2]["learned"] == ["one"] and back[3]["learned"] == ["two"] and back[4]["learned"] == []
    distinct = {tuple(ts[:k + 1]) for ts in talks.values() for k in range(len(ts))}
    ids = b"".join(r["input_ids"] for r in trees[0].collect())
    assert ENCODER.decode(np.frombuffer(ids, "<u4")).count(chat_tree.END) == len(distinct)


def test_nearest_vectors_find_most_of_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16))
    points[700:1000] = points[0]  # one vector many times
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (None, rows[1][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(dict)
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got[r["query_id"]][r["rank"]] = r["vec_id"]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(1500), -near))[:5]
        hits += len(set(best.tolist()) & set(got[q].values()))
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
    assert len(got) == 30 and hits >= 0.9 * 150
    few = vector_search.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_one_list_is_searched_without_holding_all_scores():
    points, k = np.random.default_rng(6).normal(size=(8000, 16)), 6
    unit, ids = points / np.linalg.norm(points, axis=1, keepdims=True), pa.array(np.arange(8000))
    rows = pa.RecordBatch.from_pydict({"id": ids, "entry": ids, "vector": pa.array(points.tolist())})
    centres, blocks = vector_search.Centres.learned(unit, 1), np.ones(vector_search.SHELVES, np.int64)
    posted = list(vector_search._posted(centres, blocks)([rows]))
    asked = list(vector_search._asked(centres, blocks, unit[:2000].astype(np.float32), k)([rows]))
    tracemalloc.start()
    found = pa.Table.from_batches(vector_search._closest(k)([*posted, *asked]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8000 * 8000 * 8 / 4
    near, scores = np.array(found["vec_id"]).reshape(8000, k), np.array(found["score"]).reshape(8000, k)
    for q in range(0, 8000, 400):
        best = np.argsort(-(unit @ unit[q]))[:k]
        assert near[q].tolist() == best.tolist() and np.allclose(scores[q], unit[best] @ unit[q], rtol=0, atol=1e-14)


def test_nearest_vectors_rank_repeated_and_parallel_vectors(spark):
    axes = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [1.0, 1.0], 4: [0.0, 3.0], 5: [1e200, 0.0]}
    rows = [*axes.items(), (2, [2.0, 0.0]), (3, [9.0, 1.0]), (6, [1.0, 0.0, 0.0])] + [(k, [0.0, 3.0]) for k in range(10, 30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id").isin(1, 29), 3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in got] == [
        (1, 1, 2, 1.0), (1, 2, 5, 1.0), (1, 3, 3, round(0.5 ** 0.5, 9)), (29, 1, 4, 1.0), (29, 2, 10, 1.0), (29, 3, 11, 1.0)]


def test_token_totals_follow_changes_once(spark, scratch):
    rows = [("one two", "s", "en", 1), ("three", "s", "en", 1), (None, None, "en", 1)]
    schema = "text string, source string, lang string, sign int"
    load, drop = spark.createDataFrame(rows, schema), spark.createDataFrame([("three", "s", "en", -1), (None, None, "en", -1)], schema)
    for batch, changes in (("a", load), ("b", drop), ("a", load)):
        token_rollup.commit(changes, scratch, batch, ["byte_bpe_50k"])
    assert [tuple(r) for r in token_rollup.totals(spark, scratch).collect()] == [("s", "en", "byte_bpe_50k", 1, len(ENCODER.encode("one two")) // 4)]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()


def test_pipeline_stages_with_odd_rows_and_names(spark, data_root):
    # Made-up rows: nulls, empty texts, repeated rows, and columns named like those that a stage might add.
    clash = ["_id", "_key", "_found", "_spans", "row", "found", "spans", "text_key", "component", "id", "key"]
    texts = [None, "", " ", "one two three four five six", "one two three four five six", "key: password=hunter2x"]
    rows = [(k if k != 2 else None, t, "en", None, len(t or ""), *clash) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{c}` string" for c in clash))
    want = {"toxicity": 7, "near copies": 5, "benchmark decontamination": 7, "credentials": 7}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert len(found) == want[name] and all(r[5:] == tuple(clash) for r in found), name
        assert stage(spark, docs.limit(0), os.path.join(data_root, "sf0.001")).count() == 0
        if name == "credentials":
            assert {r["text"] for r in found} == {*texts[:5], "key: [credential]"}


def test_pipeline_ends_in_sequences_that_hold_their_tokens(spark):
    texts = ["one two three", "", "word " * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, pack = corpus_pipeline.STAGES[-1]
    ids = defaultdict(bytes)
    for r in pack(spark, docs, "").orderBy("doc_id", "start").collect():
        assert len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]] += r["ids"]
    assert ids == {k: ENCODER.encode(t) + b"\x02\0\0\0" for k, t in enumerate(texts)}


def test_id_matrix_is_written_to_the_shared_folder(spark, scratch):
    spark.createDataFrame([(1, "one two"), (2, "word " * 1500)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    matrix = jobs.id_matrices(spark, scratch)
    assert matrix.inputFiles() and all("/id-matrix/" in f for f in matrix.inputFiles())
    assert [len(r["input_ids"]) for r in matrix.collect()] == [4 * jobs.SEQUENCE] * 2
