"""Copies of events for tests elsewhere, with people replaced by consistent pseudonyms.

A pseudonym depends on the key it stands under, the original and a secret, so the
same trader stays recognisable across events, resources and reference data without
being known.  Trader IDs of the usual form get another of that form, so events stay as valid
or invalid as they were.
"""

from __future__ import annotations

import hmac
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions import json as J

PRIVATE_KEYS = ("trader_id", "customer_id")
BROKEN = "{"

_STRING = re.compile(r'"(?:[^"\\]|\\.)*"', re.S)
_COLON = re.compile(r"\s*:\s*")
# TRD and three digits, which may end in a line break and still be valid.
_TRADER = re.compile(r"TRD([0-9]{3})(\n?)")


def _digest(secret: str, *parts: str) -> str:
    return hmac.new(secret.encode(), "\0".join(parts).encode("utf-8", "surrogatepass"), "sha256").hexdigest()


@lru_cache(maxsize=8)
def _trader_numbers(secret: str) -> dict[str, str]:
    """Each three-digit number's successor in a secret circle of all of them, which is never itself."""
    circle = sorted((f"{n:03}" for n in range(1000)), key=lambda n: _digest(secret, "number", n))
    return dict(zip(circle, circle[1:] + circle[:1]))


def pseudonym(secret: str, key: str, text: str) -> str:
    """What replaces ``text`` under ``key``; different texts get different ones."""
    if key == "trader_id" and (usual := _TRADER.fullmatch(text)):
        return f"TRD{_trader_numbers(secret)[usual[1]]}{usual[2]}"
    return f"{key.removesuffix('_id')}-{_digest(secret, key, text)[:32]}"


def masked(secret: str, payload: str) -> str:
    """Valid JSON text with the values of private keys replaced at any depth, and all else as it was.

    Under a private key a string becomes its pseudonym and any other value null.
    """
    if not any(key in payload for key in PRIVATE_KEYS) and "\\u" not in payload:
        return payload
    out, done, at, decoder = [], 0, 0, json.JSONDecoder(strict=False)
    while token := _STRING.search(payload, at):
        at = token.end()
        colon = _COLON.match(payload, at)
        if colon and (key := json.loads(token[0], strict=False)) in PRIVATE_KEYS:
            value, at = decoder.raw_decode(payload, colon.end())
            new = json.dumps(pseudonym(secret, key, value)) if isinstance(value, str) else "null"
            out += [payload[done:colon.end()], new]
            done = at
    return "".join(out) + payload[done:]


def _each(function, secret: str):
    """A column function that applies ``function(secret, text)`` to every text that isn't null."""
    @F.arrow_udf("string")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else function(secret, t) for t in texts.to_pylist()], pa.string())

    return apply


def trader_pseudonyms(trader_id: Column, secret: str) -> Column:
    return _each(lambda s, text: pseudonym(s, "trader_id", text), secret)(trader_id)


def staging_events(events: DataFrame, secret: str) -> DataFrame:
    """``events`` with pseudonyms in ``detail`` and ``resources``; payloads that aren't valid JSON become a lone brace."""
    def resource(s: str, name: str) -> str:
        before, sign, trader = name.partition("trader:")
        return before + sign + pseudonym(s, "trader_id", trader) if sign else name

    @F.arrow_udf("array<string>")
    def renamed(lists: pa.Array) -> pa.Array:
        return pa.array([names and [n and resource(secret, n) for n in names] for names in lists.to_pylist()], pa.list_(pa.string()))

    valid = F.when(J.parse("detail").isNotNull(), F.col("detail"))
    detail = F.when(F.col("detail").isNotNull(), F.coalesce(_each(masked, secret)(valid), F.lit(BROKEN)))
    return events.withColumns({"detail": detail, "resources": renamed("resources")})


def staging_traders(traders: DataFrame, secret: str) -> DataFrame:
    """The trader reference under the same pseudonyms, without names."""
    return traders.drop("name").withColumn("trader_id", trader_pseudonyms(F.col("trader_id"), secret))
