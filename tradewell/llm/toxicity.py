"""Score texts for toxicity with a subsequence string kernel.

The kernel compares two strings by the subsequences of ``ORDER`` characters they
share; each gap inside one costs a factor ``DECAY``, so an insult keeps most of
its similarity when characters are inserted, repeated or left out.  A linear
support vector machine works on the Nystroem features of that kernel: the
similarities to a few landmark strings, whitened by the landmarks' own kernel.

Labels mark whole documents.  Landmarks are the character strings that together
cover the most toxic training documents and hardly occur in clean ones; the words
that hold them are the positive examples, words of clean documents the negative
ones.  A document is as toxic as its worst word, mapped to a probability by a
logistic curve fitted on the training documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER, DECAY = 4, 0.7
LANDMARKS = 40  # at most 64
#: Training documents of each label at most; more labelled rows are not read for training.
SAMPLE = 1000
#: Words of clean documents that the classifier is trained on: those most like a landmark.
NEGATIVES = 20_000
#: Insults of which forms with one inserted or doubled character are trained on as well.
ALTERED = 500
#: Neighbouring characters of a landmark that a string must hold to be compared with it.
PAIRS = 3
#: Longer words are cut into pieces of this many characters that overlap by half.
PIECE = 12
#: How many times more often toxic documents must hold an insult than clean ones, which may quote it or be mislabelled.
RATIO = 4
THRESHOLD = 0.3

START, END = "\x02", "\x03"
_MARKS = " .,;:!?\"'()[]{}<>|*_-~`«»…"
_INNER = re.compile(r"[\W_]+")
_SPELLED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")


def units(text: str) -> set[str]:
    """The distinct words of a text in lower case, and words spelled out with spaces, joined."""
    low = text.lower()
    return set(low.split()) | {re.sub(r"\s", "", m[0]) for m in _SPELLED.finditer(low)}


def pieces(unit: str) -> list[str]:
    """The word between a start and an end mark, cut if it is long; where marks stand inside it, also without them."""
    bare = unit.strip(_MARKS)
    forms = [bare] if bare.isalnum() else [bare, _INNER.sub("", bare)]
    words = [f"{START}{form}{END}" for form in forms]
    return [word[k:k + PIECE] for word in words for k in range(0, max(1, len(word) - PIECE // 2), PIECE // 2)]


def _codes(strings: list[str], pad: int) -> np.ndarray:
    width = max(map(len, strings), default=1) or 1
    out = np.full((len(strings), width), pad, np.uint32)
    for row, s in zip(out, strings):
        row[:len(s)] = np.frombuffer(s.encode("utf-32-le", "surrogatepass"), np.uint32)
    return out


def kernel(strings: list[str], landmarks: list[str], order: int = ORDER, decay: float = DECAY) -> np.ndarray:
    """Similarity of every string and landmark, 0 to 1: shared subsequences, weighted by their gaps, normalised.

    It is 0 where a string holds fewer than ``PAIRS`` of the landmark's neighbouring
    characters in order, with one character between them at most.
    """
    marks = _codes(landmarks, 0xFFFFFFFF)
    size = np.sqrt(_shared(_codes(landmarks, 0xFFFFFFFE), marks[:, None], order, decay)[:, 0])
    bits = np.uint64(1) << np.arange(len(landmarks), dtype=np.uint64)
    holders = np.zeros(1 << 16, np.uint64)
    for k, mark in enumerate(landmarks):
        at = _pairs(marks[k, None, :len(mark)], 1)[0]
        holders[at] |= bits[k]
    out = np.zeros((len(strings), len(landmarks)), np.float32)
    by_length = sorted(range(len(strings)), key=lambda k: len(strings[k]))
    for first in range(0, len(strings), 8192):
        chosen = np.array(by_length[first:first + 8192])
        codes = _codes([strings[k] for k in chosen], 0xFFFFFFFE)
        near = _often(holders[np.hstack([_pairs(codes, 1), _pairs(codes, 2)])])
        row, mark = np.nonzero(near[:, None] & bits)
        some = np.unique(row)
        own = np.ones(len(chosen), np.float32)
        padded = np.where(codes == 0xFFFFFFFE, 0xFFFFFFFF, codes).astype(np.uint32)
        own[some] = np.sqrt(_shared(codes[some], padded[some, None], order, decay)[:, 0])
        alike = _shared(codes[row], marks[mark, None], order, decay)[:, 0]
        out[chosen[row], mark] = alike / np.maximum(own[row] * size[mark], 1e-9)
    return out


def _pairs(codes: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of the characters that stand ``apart`` from each other."""
    return (codes[:, :-apart] * np.uint32(40503) + codes[:, apart:]) & np.uint32(0xFFFF)


def _often(masks: np.ndarray) -> np.ndarray:
    """The bits that are set in at least ``PAIRS`` = 3 columns, counted in two bits for all landmarks at once."""
    ones, twos, often = (np.zeros(len(masks), np.uint64) for _ in range(3))
    for mask in masks.T:
        carry = ones & mask
        ones ^= mask
        often |= twos & carry
        twos ^= carry
        often |= ones & twos
    return often


def _shared(codes: np.ndarray, marks: np.ndarray, order: int, decay: float) -> np.ndarray:
    """Gap-weighted count of common subsequences of ``codes[n]`` and ``marks[n or 0, m]``."""
    width = marks.shape[-1]
    later = np.arange(width)[None, :] - np.arange(width)[:, None] - 1
    gaps = np.where(later >= 0, float(decay) ** np.maximum(later, 0), 0).astype(np.float32)
    shape = (len(codes), *marks.shape[1:])
    # ends[l][n, m, j]: subsequences of l + 1 characters that end at j of the mark, decayed to the present character
    ends = [np.zeros(shape, np.float32) for _ in range(order - 1)]
    total = np.zeros(shape, np.float32)
    for at in range(codes.shape[1]):
        same = (codes[:, at, None, None] == marks).astype(np.float32) * np.float32(decay**2)
        for level in range(order - 1, -1, -1):
            grown = same * (ends[level - 1] @ gaps) if level else same
            if level == order - 1:
                total += grown
            else:
                ends[level] *= np.float32(decay)
                ends[level] += grown
    return total.sum(axis=2)


@dataclass
class ToxicityModel:
    """A fitted scorer; small enough to travel with a function."""

    landmarks: list[str]
    weights: np.ndarray
    slope: float
    offset: float

    def word_scores(self, strings: list[str]) -> np.ndarray:
        if not self.landmarks or not strings:
            return np.full(len(strings), -1.0)
        return kernel(strings, self.landmarks) @ self.weights[:-1] + self.weights[-1]

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _insults(toxic: Counter, clean: Counter, share: float) -> set[str]:
    """The words of ``toxic`` documents that are much rarer in ``clean`` ones, of which there are 1 / ``share`` as many."""
    return {w for w, n in toxic.items() if n > RATIO * clean[w] * share}


def _cover(toxic: list[set[str]], clean: list[set[str]], count: int) -> list[str]:
    """Starts of words that cover the most toxic documents, hardly found in clean ones.

    A chosen string explains the words that hold it; the next one is chosen by the
    words that are left.  Documents explained already count half, so that their
    other insults are found too.
    """
    def grams(word: str) -> set[str]:
        return {word[:n] for n in range(5, 11)} if len(word) > 4 and word[0] == START else set()

    known = Counter(w for words in clean for w in words)
    holders: dict[str, dict[str, None]] = defaultdict(dict)
    owners: dict[str, list[int]] = defaultdict(list)
    insults = _insults(Counter(w for words in toxic for w in words), known, len(toxic) / len(clean))
    for k, words in enumerate(toxic):
        for w in sorted(words & insults):
            owners[w].append(k)
    for w in owners:
        for g in grams(w):
            holders[g][w] = None
    support = {g: len({k for w in ws for k in owners[w]}) for g, ws in holders.items()}
    support = {g: n for g, n in support.items() if n >= 3}
    in_clean: Counter = Counter()
    for w, n in known.items():
        in_clean.update({g: n for g in grams(w) if g in support})
    left = {g for g, n in support.items() if RATIO * in_clean[g] * len(toxic) / len(clean) < n}
    chosen: list[str] = []
    covered: Counter = Counter()
    explained: set[str] = set()
    # Gains only shrink, so an old one is a bound: the best of the heap is taken once its gain is up to date.
    against = {g: RATIO * in_clean[g] * len(toxic) / len(clean) for g in left}
    least = max(2, len(toxic) / 100)
    heap = [(against[g] - support[g], -len(g), g) for g in left]
    heapify(heap)
    while heap and len(chosen) < count:
        bound, length, best = heappop(heap)
        docs = {k for w in holders[best] if w not in explained for k in owners[w]}
        gain = sum(0.5 ** covered[k] for k in docs) - against[best]
        if gain < least:
            continue
        if gain < -bound - 1e-9:
            heappush(heap, (-gain, length, best))
            continue
        chosen.append(best)
        covered.update(docs)
        explained.update(holders[best])
    return chosen


def _svm(x: np.ndarray, y: np.ndarray, seen: np.ndarray, cost: float = 1000.0, steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps.

    An example weighs by the documents it was ``seen`` in; both classes weigh the same.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    weigh = cost * seen / np.where(y > 0, seen[y > 0].sum(), seen[y < 0].sum())
    w = np.zeros(x.shape[1])
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-3
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa, ca = x[active], weigh[active]
        new = np.linalg.solve(keep + xa.T @ (xa * ca[:, None]), xa.T @ (ca * y[active]))
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _logistic(s: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of label 1, slightly smoothed so that separable labels stay finite."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x, w = np.stack([s, np.ones_like(s)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - target) + 1e-3 * w
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), grad)
    return float(w[0]), float(w[1])


def fit(texts: list[str], toxic: list[int], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the scorer on labelled texts. If they tell nothing, every text gets the share of toxic ones."""
    y = np.array(toxic, float)
    words = [{p for u in units(t) for p in pieces(u)} for t in texts]
    bad, good = [w for w, t in zip(words, toxic) if t], [w for w, t in zip(words, toxic) if not t]
    chosen = _cover(bad, good, landmarks) if bad and good else []
    if not chosen:
        p = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.0
        return ToxicityModel([], np.zeros(1), 0.0, float(np.log(max(p, 1e-6) / (1 - p))))
    every = sorted(set().union(*words))
    place = {w: k for k, w in enumerate(every)}
    near = kernel(every, chosen)
    known = Counter(w for doc in good for w in doc)
    insults = Counter(w for doc in bad for w in doc if w.startswith(tuple(chosen)))
    insults = Counter({w: insults[w] for w in _insults(insults, known, len(bad) / len(good))})
    clean = sorted(known.keys() - insults.keys())
    hardest = np.argsort(-near[[place[w] for w in clean]].max(axis=1), kind="stable")[:NEGATIVES]
    clean = [clean[k] for k in hardest]
    altered = [(w[:k] + mark + w[k:], n) for w, n in sorted(insults.items())[:ALTERED]
               for k in range(3, len(w) - 2) for mark in ("-", w[k])]
    x = np.vstack([near[[place[w] for w in [*sorted(insults), *clean]]], kernel([w for w, _ in altered], chosen)])
    y_words = np.r_[np.ones(len(insults)), -np.ones(len(clean)), np.ones(len(altered))]
    seen = np.r_[[insults[w] for w in sorted(insults)], [known[w] for w in clean], [0.3 * n for _, n in altered]]
    values, vectors = np.linalg.eigh(kernel(chosen, chosen).astype(np.float64))
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3 * values.max()))) @ vectors.T
    w = _svm(x.astype(np.float64) @ whiten, y_words, seen)
    weights = np.r_[whiten @ w[:-1], w[-1]].astype(np.float32)
    score = near @ weights[:-1] + weights[-1]
    worst = np.array([max((score[place[p]] for p in doc), default=-2.0) for doc in words])
    return ToxicityModel(chosen, weights, *_logistic(np.clip(worst, -2, 2), y))


def training_rows(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample`` labelled documents of each label, chosen by a hash of the id.

    A document is toxic if one of its label rows says so; null labels and ids are
    passed over.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == t).orderBy(*order).limit(sample) for t in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    return documents.select("doc_id", "text").join(few, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a scorer on a bounded sample of the labelled documents."""
    rows = sorted((r["text"], r["toxic"]) for r in training_rows(documents, labels, sample).toLocalIterator())
    return fit([t for t, _ in rows], [y for _, y in rows])


def toxicity(text: Column, model: ToxicityModel, remembered: int = 300_000) -> Column:
    """Probability that each text is toxic. Null counts as empty, and an empty text gets the lowest score.

    A task remembers the scores of up to ``remembered`` words, which changes no result.
    """
    known: dict[str, float] = {}

    def worst_words(docs: list[set[str]]) -> list[float]:
        fresh = list(set().union(*docs) - known.keys())
        if len(known) + len(fresh) > remembered:
            known.clear()
            fresh = list(set().union(*docs))
        parts = [pieces(u) for u in fresh]
        flat = list({p for ps in parts for p in ps})
        scores = dict(zip(flat, model.word_scores(flat).tolist()))
        known.update((u, max(scores[p] for p in ps)) for u, ps in zip(fresh, parts))
        return [max((known[u] for u in doc), default=-2.0) for doc in docs]

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        worst, docs, held = [], [], 0
        for value in text:
            docs.append(units(value.as_py() or ""))
            held += len(docs[-1])
            if held > 50_000:
                worst += worst_words(docs)
                docs, held = [], 0
        worst += worst_words(docs)
        return pa.array(model.probability(np.clip(np.array(worst), -2, 2)))

    return score(text)
