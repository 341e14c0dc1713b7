"""Jobs ``job(spark, folder)`` that run the operators on a folder of Parquet tables.

Each one reads whole tables, calls its operator and reports a digest of what the
operator found: counts, spans and checksums instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm import credentials, decontamination, ngram_join, packing, sanitisation, simhash, tokens, toxicity, vector_search
from tradewell.workspace import new_location

SEQUENCE = 1024


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counts_and_digest(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """How many spans there are of each kind, the digest of those, and the list of all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return [
        *(F.size(F.filter(spans["kind"], F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    ]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out quarter."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the benchmark items they come from."""
    found = decontamination.benchmark_passages(F.col("text"), read(spark, folder, "benchmark"))
    found_in = read(spark, folder, "documents").select("doc_id", found.alias("found"))
    found = F.col("found")
    return found_in.select(
        "doc_id", found["n_words"].alias("n_words"), decontamination.hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        decontamination.contaminated(found).alias("contaminated"))


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, alone and linked."""
    found = read(spark, folder, "documents").select(
        "doc_id", credentials.credential_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *counts_and_digest(F.col("found"), credentials.KINDS[:3]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return piece_digest(packing.packed(tokens.token_pieces(read(spark, folder, "documents"), SEQUENCE), SEQUENCE))


def piece_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """The id matrix of all documents in sequences of 1024 tokens, written to the shared folder and read back."""
    pieces = tokens.token_pieces(read(spark, folder, "documents"), SEQUENCE)
    placed = packing.packed(pieces, SEQUENCE, packing.best_fit_decreasing)
    path = new_location(spark, "id-matrix")
    packing.id_matrix(placed, SEQUENCE).write.parquet(path)
    return spark.read.parquet(path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_documents(read(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the groups of those that differ in at most two bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, words that disclose it, and the digest of the text without both."""
    found = sanitisation.sanitised(read(spark, folder, "documents"))
    return found.select("doc_id", *counts_and_digest(F.col("spans"), sanitisation.KINDS[:4]), F.sha2("text", 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
