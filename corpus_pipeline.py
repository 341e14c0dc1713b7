"""Turn a table of documents into packed training sequences, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
contaminated with benchmark passages go, credentials are masked, and what is left
is packed into sequences.  Each stage is a function ``(spark, docs, folder)``;
its result is written and read back before the next one, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm import credentials, decontamination, jobs, ngram_join, packing, tokens, toxicity
from tradewell.workspace import new_location


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject; null and empty texts are scored like others."""
    model = toxicity.train(docs, jobs.read(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles.

    Repeated rows are copies; texts without words all stay.
    """
    return ngram_join.without_copies(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more.

    Null and empty texts stay.
    """
    found = decontamination.benchmark_passages(F.col("text"), jobs.read(spark, folder, "benchmark"))
    searched = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return searched.where(~decontamination.contaminated(F.col("found"))).select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked in the text and ``n_chars`` counted anew where there were any."""
    row, spans = F.col("row"), F.col("spans")
    marked = docs.select(F.struct("*").alias("row"), credentials.credential_spans(F.col("text")).alias("spans"))
    text = credentials.redacted(row["text"], spans)
    n_chars = F.when(F.size(spans) > 0, F.length(text).cast("long")).otherwise(row["n_chars"])
    clean = {"text": text, "n_chars": n_chars}
    return marked.select(*(clean.get(c, row[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of every document, and where it lies in the training sequences."""
    return packing.packed(tokens.token_pieces(docs, jobs.SEQUENCE), jobs.SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("credentials", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_location(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
