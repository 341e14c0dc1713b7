"""Learned fraud scores on reviews that the model has not seen, and learned anomalies."""

from __future__ import annotations

import os
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from tradewell.operators import fraud
from tradewell.operators import trades as T
from tradewell.sources.tables import read_table


def ranked_right(rows):
    """The share of pairs of a fraud and a cleared trade in which the fraud scores higher; ties count half."""
    bad, below, right = sum(y for _, y in rows), 0, 0.0
    for _, same in groupby(sorted(rows), key=lambda r: r[0]):
        labels = [y for _, y in same]
        right += sum(labels) * (below + (len(labels) - sum(labels)) / 2)
        below += len(labels) - sum(labels)
    return right / bad / (len(rows) - bad)


def test_fraud_scores_rank_unseen_reviews(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    reviews, traders = read_table(spark, root, "fraud_reviews"), read_table(spark, root, "traders")
    fold = F.crc32(F.col("event_id").cast("binary")) % 2
    rows, by_value = [], []
    for k in (0, 1):
        model = fraud.fit(reviews.where(fold != k), traders)
        unseen = reviews.where((fold == k) & F.col("outcome").isin(fraud.FRAUD, fraud.CLEARED))
        for r in fraud.score(unseen, traders, model).collect():
            rows.append((r["risk_score"], r["outcome"] == fraud.FRAUD))
            by_value.append(((r["quantity"] or 0) * r["price"], r["outcome"] == fraud.FRAUD))
    assert ranked_right(rows) > max(0.75, ranked_right(by_value) + 0.03)
    # The scores are probabilities: together they foretell about as many frauds as there were.
    assert 0.8 < sum(s for s, _ in rows) / sum(y for _, y in rows) < 1.25


def test_without_decided_reviews_there_is_no_score(spark, sf001):
    reviews, traders = read_table(spark, sf001, "fraud_reviews"), read_table(spark, sf001, "traders")
    assert fraud.fit(reviews.where("outcome is null"), traders) is None
    scored = fraud.score(reviews, traders, None)
    assert scored.where("risk_score is not null").count() == 0 and scored.count() == reviews.count()
