"""Fraud risk of high-value trades, learned from what the fraud desk decided.

A logistic regression is fitted by Spark on all decided reviews.  Its features
are the size of a trade, also against the trader's limit, the trader's standing,
the hour and day, and how often the desk found fraud with that trader before.
That history is smoothed towards the overall rate, and a review never counts in
its own history, so rare traders neither stand out nor give their outcome away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions import json as J
from tradewell.functions.timestamps import MICROS_PER_DAY, utc_hour

FRAUD, CLEARED = "FRAUD", "CLEARED"
#: Reviews' worth of the overall rate that each trader's history starts with.
PRIOR = 10.0
#: Hours in one indicator of the time of day.
HOURS = 4
#: A trade is in a band when it is so many times as likely fraud as a reviewed trade on average.
BANDS = [(4.0, "HIGH"), (1.5, "MEDIUM")]


@dataclass(frozen=True)
class FraudModel:
    """Weights of the features, the overall rate of fraud, and each trader's history (trader_id, past_reviews, past_fraud)."""

    bias: float
    weights: dict[str, float]
    rate: float
    history: DataFrame


def _log(c: Column) -> Column:
    return F.coalesce(F.log10(F.greatest(c, F.lit(1e-3))), F.lit(0.0))


def features(rate: float) -> dict[str, Column]:
    """The features of a trade joined with its trader and the trader's history."""
    value = F.col("quantity") * F.col("price")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    weekday = F.pmod(F.floor(F.unix_micros("event_time") / MICROS_PER_DAY) + 3, F.lit(7))  # 1970-01-01 was a Thursday
    n, bad = (F.coalesce(c, F.lit(0)) for c in ("past_reviews", "past_fraud"))
    hour = utc_hour("event_time")
    return {
        "quantity": _log(F.col("quantity")),
        "price": _log(F.col("price")),
        "limit_ratio": _log(value / F.col("max_trade_limit").cast("double")),
        "no_limit": F.col("max_trade_limit").isNull().cast("double"),
        "unknown_trader": F.col("authorization_level").isNull().cast("double"),
        "authorization_level": F.coalesce(F.col("authorization_level"), F.lit(0)).cast("double"),
        "weekend": flag(weekday >= 5),
        "history": F.log((bad + PRIOR * rate) / (n + PRIOR)),
        "buys": flag(F.col("direction") == "BUY"),
        **{f"from_{h}": flag((hour >= h) & (hour < h + HOURS)) for h in range(0, 24, HOURS)},
    }


def _with_traders(trades: DataFrame, traders: DataFrame) -> DataFrame:
    ref = traders.select(F.col("trader_id").alias("__t"), "authorization_level", "max_trade_limit")
    return trades.join(ref, F.col("trader_id") == F.col("__t"), "left").drop("__t")


def _with_history(trades: DataFrame, history: DataFrame) -> DataFrame:
    past = history.select(F.col("trader_id").alias("__t"), "past_reviews", "past_fraud")
    return trades.join(past, F.col("trader_id") == F.col("__t"), "left").drop("__t")


def fit(reviews: DataFrame, traders: DataFrame, penalty: float = 0.01) -> FraudModel | None:
    """Learn from all decided ``reviews``; None while there aren't both fraud and cleared trades."""
    decided = reviews.where(F.col("outcome").isin(FRAUD, CLEARED)).withColumn("label", (F.col("outcome") == FRAUD).cast("int"))
    total = decided.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad")).first()
    if not 0 < total["bad"] < total["n"]:
        return None
    rate = total["bad"] / total["n"]
    history = decided.groupBy("trader_id").agg(F.count("*").alias("past_reviews"), F.sum("label").alias("past_fraud"))
    known = _with_history(_with_traders(decided, traders), history).withColumns(
        {"past_reviews": F.col("past_reviews") - 1, "past_fraud": F.col("past_fraud") - F.col("label")})
    columns = features(rate)
    table = known.select(F.col("label").cast("double"), array_to_vector(F.array(*columns.values())).alias("features"))
    model = LogisticRegression(regParam=penalty, maxIter=50).fit(table)
    return FraudModel(float(model.intercept), dict(zip(columns, map(float, model.coefficients))), rate, history)


def score(trades: DataFrame, traders: DataFrame, model: FraudModel | None) -> DataFrame:
    """``trades`` with ``max_trade_limit``, ``risk_score`` (the probability of fraud) and ``risk_band``; null without a model."""
    joined = _with_traders(trades, traders)
    if model is None:
        return joined.drop("authorization_level").withColumns({"risk_score": F.lit(None).cast("double"), "risk_band": F.lit(None).cast("string")})
    logit = F.lit(model.bias)
    for name, column in features(model.rate).items():
        logit += F.lit(model.weights[name]) * column
    scored = _with_history(joined, model.history).withColumn("risk_score", 1 / (1 + F.exp(-logit)))
    band = F.lit("LOW")
    for times, name in reversed(BANDS):
        band = F.when(F.col("risk_score") >= times * model.rate, name).otherwise(band)
    return scored.withColumn("risk_band", band).drop("authorization_level", "past_reviews", "past_fraud")


def fraud_review_scores(routed: DataFrame, traders: DataFrame, model: FraudModel | None) -> DataFrame:
    """Scores of the events of ``routed`` (one row per event and target) that go to fraud review."""
    payload = F.col("__payload")
    trades = routed.where(F.col("target") == "fraud-review").withColumn("__payload", J.parse("detail")).select(
        "event_id", "event_time",
        *(J.string_field(payload, c).alias(c) for c in ("trade_id", "trader_id", "instrument", "direction")),
        *(J.number_field(payload, c).alias(c) for c in ("quantity", "price")))
    value = F.col("quantity") * F.col("price")
    return score(trades, traders, model).select(
        "event_id", "event_time", "trade_id", "trader_id", "instrument", "quantity", "price", value.alias("trade_value"),
        "max_trade_limit", (value / F.col("max_trade_limit").cast("double")).alias("limit_ratio"), "risk_score", "risk_band")
