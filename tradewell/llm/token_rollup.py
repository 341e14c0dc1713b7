"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change inserts (+1) or deletes (-1) a text; a revised text is a deletion of the
old and an insertion of the new one.  Each batch of changes adds one small table
of signed sums to the store.  Totals are the sums over all batches, so batches
can arrive in any order, and a batch that is sent or written twice counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def token_counts(changes: DataFrame, tokenizers: list[str], tokenizer_dir: str | None = None) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``sign`` and ``tokens`` of every change (text, source, lang, sign)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [encoder(tokenizer_dir, name) for name in tokenizers]
        for batch in batches:
            for name, known in zip(tokenizers, encoders):
                tokens = [len(known.encode(t.as_py() or "")) // 4 for t in batch.column(0)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], pa.array([name] * len(tokens)), pa.array(tokens, pa.int64())],
                    ["source", "lang", "sign", "tokenizer", "tokens"])

    rows = changes.select("text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("int"))
    return rows.mapInArrow(count, "source string, lang string, sign int, tokenizer string, tokens long")


def _committed(spark: SparkSession, store: str) -> DataFrame:
    """The sums of each batch once, however often it was written."""
    deltas = spark.read.schema(_DELTAS).option("recursiveFileLookup", True).parquet(store)
    once = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return deltas.join(once, ["batch", "attempt"])


def commit(changes: DataFrame, store: str, batch: str, tokenizers: list[str], tokenizer_dir: str | None = None) -> None:
    """Add one batch of ``changes`` to the totals in the folder ``store``; a batch that is there already adds nothing.

    Null texts have no tokens but count as documents; null sources and languages
    are groups of their own; rows without a sign change nothing.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{batch}")
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hadoop) and any(
            files.exists(hadoop.suffix(f"/{s.getPath().getName()}/_SUCCESS")) for s in files.listStatus(hadoop)):
        return
    counts = token_counts(changes.where("sign is not null"), tokenizers, tokenizer_dir)
    sums = counts.groupBy(KEYS).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    sums = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
    sums.coalesce(1).write.parquet(f"{store}/{batch}/{attempt}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed batches; empty groups are left out."""
    summed = _committed(spark, store).groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 or tokens != 0")
