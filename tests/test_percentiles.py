"""Percentiles by selection against sorting every group."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tradewell.operators.percentiles import percentiles

SHARES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}


def _groups():
    rng = random.Random(11)
    groups = {
        "hot": [rng.gauss(50, 20) for _ in range(20_000)],
        "one value": [7.0] * 500,
        "mostly one value": [3.0] * 900 + [rng.random() * 6 for _ in range(100)],
        "single": [1.5],
        "pair": [1.0, 2.0],
        "far apart": [-1e300, 0.0, 1.0, 2.0, 1e300],
        None: [rng.randint(0, 9) * 1.0 for _ in range(333)],
    }
    return groups


def test_equal_sorting(spark):
    groups = _groups()
    rows = [(g, v) for g, values in groups.items() for v in values] + [("hot", None), ("no value", None)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r for r in percentiles(df, ["g"], "v", SHARES).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        for name, share in SHARES.items():
            assert got[g][name] == pytest.approx(np.quantile(values, share)), (g, name)


def test_only_values_near_the_wanted_rank_are_sorted(spark, monkeypatch):
    from tradewell.operators import percentiles as module

    sorted_rows = []
    number = module.number_within
    monkeypatch.setattr(module, "number_within", lambda df, *rest: sorted_rows.append(df.count()) or number(df, *rest))
    rng = random.Random(2)
    df = spark.createDataFrame([("a", rng.random()) for _ in range(50_000)], "g string, v double")
    percentiles(df, ["g"], "v", {"p99": 0.99}).collect()
    assert sum(sorted_rows) <= 200


def test_empty_table(spark):
    assert percentiles(spark.createDataFrame([], "g string, v double"), ["g"], "v", SHARES).collect() == []
