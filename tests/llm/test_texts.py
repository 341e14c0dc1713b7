"""Operators that judge one text at a time, against plain versions on made-up texts."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tradewell.llm import credentials, decontamination, sanitisation, toxicity


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("aa bb cc dd").replace(" ", "a") for _ in range(n))
    items = [("1", text(15)), ("2", text(4)), ("3", "bb"), ("4", "..."), ("5", None), (None, "aa"), ("2", text(13))]
    texts = [text(rng.randrange(60)) for _ in range(60)] + [None, "", "Aa-BB, cc! é1"]
    bench = spark.createDataFrame(items, "item_id string, text string")
    for block in (10**6, 12):  # one search, and one for each block of the benchmark
        found = _docs(spark, texts).select("doc_id", decontamination.benchmark_passages(F.col("text"), bench, block_chars=block).alias("f"))
        got = {r["doc_id"]: r["f"] for r in found.collect()}
        for k, doc in enumerate(texts):
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc or "").lower())
            hit, named = set(), set()
            for item, passage in items:
                w = re.findall(r"[0-9a-z]+", passage or "") if item else []
                for p in (w[i:i + 13] for i in range(max(1, len(w) - 12) if w else 0)):
                    for at in range(len(words) - len(p) + 1):
                        if words[at:at + len(p)] == p:
                            hit |= set(range(at, at + len(p)))
                            named.add(item)
            assert got[k]["n_words"] == len(words) and got[k]["items"] == sorted(named)
            assert {i for h in got[k]["hits"] for i in range(h["start"], h["end"])} == hit


def test_credentials_alone_and_linked(spark):
    # Made-up credentials.
    weak = "Qm7tR2xLp9Zk4WbN8sVd"
    texts = ["password = hunter2x", "TOKEN: 'abc'", f"see {weak} here", f"username: anna\nsee {weak} at https://db.example/x",
             f"username: anna\n\n{weak}", "AKIA" + "Q7" * 9, "AKIAQQ", "f" * 23, "f" * 24, None, "", "é password=abcdefg"]
    spans = credentials.credential_spans(F.col("text"))
    rows = _docs(spark, texts).select("doc_id", "text", spans.alias("s")).select(
        "*", credentials.redacted(F.col("text"), F.col("s"), "#").alias("clean")).orderBy("doc_id").collect()
    kinds = [[s["kind"] for s in r["s"]] for r in rows]
    assert kinds == [["assign"], [], [], ["identifier", "secret", "endpoint"], [], ["access"], [], [], ["hex"], [], [], ["assign"]]
    assert rows[3]["clean"] == "#\nsee # at #" and rows[11]["clean"] == "é #" and rows[9]["clean"] is None


def test_credentials_in_settings_and_urls(spark):
    # Made-up credentials.
    key, secret = "AKIA" + "Q7" * 8, "wJq7" + "rXtU/nF3" * 4 + "MkEy"
    texts = [f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={secret}\n", f"NAME={secret}", "use postgres://anna:p@ss@db.example:5432/x now",
             "redis://:hush@cache.example", "see https://example.org:80/a@b"]
    spans = credentials.credential_spans(F.col("text"))
    rows = _docs(spark, texts).select("doc_id", "text", spans.alias("s")).select(
        "*", credentials.redacted(F.col("text"), F.col("s"), "#").alias("clean")).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["s"]] for r in rows] == [
        ["access", "secret"], [], ["identifier", "secret", "endpoint"], ["secret", "endpoint"], []]
    assert [r["clean"] for r in rows] == [
        "AWS_ACCESS_KEY_ID=#\nAWS_SECRET_ACCESS_KEY=#\n", texts[1], "use postgres://#:#@# now", "redis://:#@#", texts[4]]


def test_credentials_in_a_long_text_without_spaces():
    # Made-up minified text with a login name, which makes every word a candidate.
    text = "username=anna;" + "abcdefgh1" * 120_000 + ";" + "a1/" * 100_000
    start = time.perf_counter()
    assert credentials.linked_spans(text, []) == []
    assert time.perf_counter() - start < 2


def test_toxicity_learns_insults_and_bends(spark):
    rng = random.Random(3)
    syllables = ["ba", "ko", "li", "mu", "re", "sa", "to", "ne"]
    plain = lambda n=20: " ".join("".join(rng.choices(syllables, k=4)) for _ in range(n))
    # Made-up insults.
    bad = lambda: plain(12) + " " + rng.choice(["zwonk", "grumpfel"]) + " " + plain(7)
    texts, labels = [f() for f in [plain, bad] * 150], [0, 1] * 150
    model = toxicity.fit(texts[:200], labels[:200])
    asked = texts[200:] + ["", None, "you gru-mpfel", "x" * 50_000]
    score = toxicity.toxicity(F.col("text"), model)
    got = [r["s"] for r in _docs(spark, asked).select("doc_id", score.alias("s")).orderBy("doc_id").collect()]
    right = sum((s >= toxicity.THRESHOLD) == bool(t) for s, t in zip(got, labels[200:]))
    assert right >= 98 and all(0 <= s <= 1 for s in got)
    assert got[100] == got[101] == min(got) and got[102] > got[100]


def test_toxicity_learns_insults_that_clean_texts_quote():
    rng = random.Random(4)
    plain = lambda: " ".join("".join(rng.choices(["ba", "ko", "li", "mu", "re", "sa", "to", "ne"], k=4)) for _ in range(20))
    # A made-up insult; a few documents that hold it are labelled clean.
    texts = [plain() + " zwonk" * (k % 2 or k % 40 == 0) for k in range(200)]
    model = toxicity.fit(texts, [k % 2 for k in range(200)])
    insult, other = model.probability(model.word_scores(toxicity.pieces("zwonk") + toxicity.pieces("bakolimu")))
    assert insult >= toxicity.THRESHOLD > other


def test_kernel_counts_shared_subsequences():
    def count(a, b, order=toxicity.ORDER):
        places = lambda s: ((tuple(s[i] for i in at), at[-1] - at[0] + 1 - order) for at in combinations(range(len(s)), order))
        return sum(toxicity.DECAY ** (gaps + more) for part, gaps in places(a) for other, more in places(b) if part == other)

    landmarks = ["zwonk", "grumpfel", "aaaa"]
    strings = ["zwonk", "zwxonk", "grumpfel", "gruumpfel", "grumpf", "aaaaaa", "ngrumpfelzwonk", "kind", ""]
    got = toxicity.kernel(strings, landmarks)
    for k, a in enumerate(strings):
        for m, b in enumerate(landmarks):
            want = count(a, b) / max((count(a, a) * count(b, b)) ** 0.5, 1e-9)
            # Strings that share too few neighbouring characters are not compared.
            assert got[k, m] == pytest.approx(want, abs=1e-4) or (got[k, m] == 0 and want < 0.2), (a, b, want)
    assert got[0, 0] == pytest.approx(1) and got[3, 1] > 0.5


def test_toxicity_sees_through_marks_inside_insults():
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choices(["ba", "ko", "li", "mu", "re", "sa", "to", "ne"], k=4)) for _ in range(20))
    # Made-up insults.
    texts = [plain() + (" " + rng.choice(["zwonk", "grumpfel"])) * (k % 2) for k in range(200)]
    model = toxicity.fit(texts, [k % 2 for k in range(200)])
    worst = lambda word: model.probability(max(model.word_scores(toxicity.pieces(word))))
    for word in ("zw-onk", "z-w-o-n-k", "z.w.o.n.k", "gr--umpfel", "g*r*u*m*p*f*e*l!", "zwoonk"):
        assert worst(word) >= toxicity.THRESHOLD, word
    for word in ("ko-li-mu-re", "well-known", "...", "zone"):
        assert worst(word) < toxicity.THRESHOLD, word


def test_toxicity_without_labels_gives_one_score(spark):
    got = _docs(spark, ["a", None]).select(toxicity.toxicity(F.col("text"), toxicity.fit([], [])).alias("s")).collect()
    assert got[0] == got[1]


def test_personal_data_and_disclosing_words(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c_d@e.f x@y..z", "é😀 4111 1111 1111 1111 x 1.2.3.4.5.6.7.8 999.1.2.3.4", "+1 (243) 555-7962 +5    ", None, "",
             " ".join(f"u{i}@ex.com" for i in range(600)), "4111111111111111 1", "a" * 3000 + "@b.co"]
    rows = sanitisation.personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    got = [[(s["kind"], s["match"]) for s in r["spans"]] for r in rows]
    assert got[0] == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert got[1] == [("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert got[2] == [("phone", "+1 (243) 555-7962")] and got[3] == got[4] == got[6] == [] and len(got[5]) == 600 and len(got[7]) == 1
    assert all(r["text"][s["start"]:s["end"]] == s["match"] for r in rows for s in r["spans"])
    # "zorblatt" stands next to one address only, the words around it are everywhere.
    told = [f"w{i} write to the zorblatt at zo@ex.com today" for i in range(5)] + [f"write to the other today {i}" for i in range(60)]
    spans = {r["doc_id"]: r["spans"] for r in sanitisation.private_spans(_docs(spark, told)).collect()}
    assert [(s["kind"], s["match"]) for s in spans[0]] == [("term", "zorblatt"), ("email", "zo@ex.com")] and spans[20] == []


def test_words_of_a_person_named_once_are_private(spark):
    # Made-up names and addresses.
    usual = "write to the other today "
    texts = [f"Smith can {usual * 6} john.smith@ex.com"] + [f"{usual} can ex com john {i}" for i in range(60)]
    spans = {r["doc_id"]: r["spans"] for r in sanitisation.private_spans(_docs(spark, texts)).collect()}
    assert [(s["kind"], s["match"]) for s in spans[0]] == [("term", "Smith"), ("email", "john.smith@ex.com")]
    assert not any(spans[k] for k in range(1, 61))


def test_sanitised_texts_hold_general_terms(spark):
    # Made-up names, addresses and numbers.
    texts = ["é😀 Zorblatt, a@1.2.3.4 or +1 (243) 555-7962!"] + ["or nothing"] * 60 + [None, ""]
    rows = {r["doc_id"]: r for r in sanitisation.sanitised(_docs(spark, texts)).collect()}
    assert rows[0]["text"] == "é😀 [private], [e-mail address] or [phone number]!"
    assert [rows[k]["text"] for k in range(1, 63)] == texts[1:]
