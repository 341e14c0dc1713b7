"""Pseudonyms in copied events, against a plain rewrite of the parsed payloads."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from test_brute_force import _pairs, _reject_constant
from tradewell.operators import staging, validation
from tradewell.plans import events as jobs
from tradewell.sources.tables import read_table


def parsed(text):
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except ValueError:
        return ValueError


def rewritten(value):
    if isinstance(value, list):
        return [rewritten(v) for v in value]
    if not isinstance(value, dict):
        return value
    name = lambda k, v: staging.pseudonym("s", k, v) if isinstance(v, str) else None
    return {k: name(k, v) if k in staging.PRIVATE_KEYS else rewritten(v) for k, v in value.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_only_people_change(spark, data_root, scratch, scale):
    root = os.path.join(data_root, scale)
    before = read_table(spark, root, "bus_events")
    after = jobs.build_staging_events(spark, root, "s", scratch)
    assert after.schema == before.schema and after.count() == before.count()
    new = {r["event_id"]: r for r in after.collect()}
    for r in before.collect():
        copy = new[r["event_id"]]
        assert [copy[c] for c in ("event_time", "source", "detail_type", "event_bus_name")] == [
            r[c] for c in ("event_time", "source", "detail_type", "event_bus_name")]
        if r["detail"] is None:
            assert copy["detail"] is None
        elif parsed(r["detail"]) is ValueError:
            assert copy["detail"] == staging.BROKEN
        else:
            assert parsed(copy["detail"]) == rewritten(parsed(r["detail"]))
        traders = [n.partition("trader:")[2] for n in r["resources"] or [] if "trader:" in n]
        assert [n.partition("trader:")[2] for n in copy["resources"] or [] if "trader:" in n] == [
            staging.pseudonym("s", "trader_id", t) for t in traders]
    check = lambda df: {tuple(r) for r in validation.validate_events(df).select(
        "event_id", "validation", "status_code", F.col("path").cast("string"), "ref_id").collect()}
    assert check(after) == check(before)
    known = {r["trader_id"] for r in spark.read.parquet(f"{scratch}/traders").collect()}
    assert known == {staging.pseudonym("s", "trader_id", r["trader_id"]) for r in read_table(spark, root, "traders").collect()}


def test_pseudonyms_are_unique_and_never_the_original():
    usual = [f"TRD{n:03}" for n in range(1000)]
    texts = usual + ["TRD001\n", "trd001", "TRD0001", "", " "]
    new = [staging.pseudonym("s", "trader_id", t) for t in texts]
    assert len(set(new)) == len(texts) and all(a != b for a, b in zip(texts, new)) and set(new[:1000]) == set(usual)
    assert new != [staging.pseudonym("other", "trader_id", t) for t in texts]


def test_private_keys_at_any_depth():
    # Made-up payloads: keys in text values, escaped keys, values that aren't strings.
    payload = '{"a": [{"trader_id" : "x", "note": "\\"trader_id\\": \\"x\\""}], "trader\\u005fid": {"trader_id": "x"}, "customer_id": 1.50, "p": 1.50}'
    new = staging.masked("s", payload)
    x = staging.pseudonym("s", "trader_id", "x")
    assert new == payload.replace('"trader_id" : "x"', f'"trader_id" : "{x}"', 1).replace('{"trader_id": "x"}', "null").replace('_id": 1.50', '_id": null')
