"""The corpus operators over whole tables, with production parameters.

Each function takes ``(spark, tables)``, where ``tables`` is the folder of Parquet tables, and returns a digest of the
operator's full result that can be compared between runs. Tokenizer files are looked up in the folder
that ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.llm import (
    bpe, centroids, chat, exact_dedup, neighbours, packing, repeated_passages, sharding, simhash, toxicity, vector_codes, warc,
    wavelet,
)
from fundusflow.llm.common import stored

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Put all documents into shards whose row counts differ by one at most."""
    docs = _table(spark, tables, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays."""
    return exact_dedup.mark_copies(_table(spark, tables, "documents"), keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256")
    )


def pack_documents(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all tokenised documents into sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, tables, "documents"), _tokenizer(tokenizer_path)))


def encode_documents(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and give digests of both."""
    coded = bpe.encode_documents(_table(spark, tables, "documents"), _tokenizer(tokenizer_path))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and read them back through the capture index."""
    return warc.archive_pages(_table(spark, tables, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_token_shards(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' tokens to shard files in order of their ids, and read them back."""
    shards = wavelet.write_shards(_table(spark, tables, "documents"), _tokenizer(tokenizer_path))
    return wavelet.read_shards(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def score_toxicity(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents with a model that has not seen the labels of the held-out quarter."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    labels = _table(spark, tables, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, toxicity.fit(labels, docs))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked by at most two bits."""
    return simhash.near_duplicates(_table(spark, tables, "documents"), words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and give digests of turns and targets."""
    read = chat.read_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    target = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"),
        F.sha2(target, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _joined_sha256(values: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()


def cluster_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 16 clusters, with the summed distances of each cluster and of all."""
    assigned, found = centroids.cluster(_table(spark, tables, "embeddings"))
    assigned = stored(assigned, "clusters")
    sums = {row["cluster"]: row["sum"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    # One row per centroid.
    of_cluster = spark.createDataFrame(
        [(number, sums.get(number, 0), sum(sums.values()), _joined_sha256(values)) for number, values in enumerate(found)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages of 35 words and more that also occur elsewhere."""
    return repeated_passages.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def compress_embeddings(spark: SparkSession, tables: str, salts: int = 32) -> DataFrame:
    """All embeddings as codes of eight bytes, with each code's error and the summed error of its label.

    A label that many rows share is joined in ``salts`` portions.
    """
    coded, codebooks = vector_codes.compress(_table(spark, tables, "embeddings"), keep=["label"])
    coded = stored(coded, "vector-codes").withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int"))
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.select(F.col("label").alias("of_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("of_salt"))
    same = coded["label"].eqNullSafe(sums["of_label"]) & (coded["salt"] == sums["of_salt"])
    return coded.join(sums, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(_joined_sha256(codebooks)).alias("codebooks_sha256")
    )
