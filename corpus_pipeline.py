"""Prepare a text corpus for training: drop toxic documents, then copies and near copies, and pack the rest.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is stored before the next stage reads it. All
but the last return documents with all their columns. ``tables`` is the folder of Parquet tables.

Rows are judged one by one, also where ids are missing or repeated. A null text counts as empty. Of rows that repeat
both id and text, one stays. An empty table passes through all stages and gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.llm import exact_dedup, packing, simhash, toxicity
from fundusflow.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str, threshold: float = 0.3) -> DataFrame:
    """Keep documents that score below the threshold; the model learns from all labels but the held-out ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.clean_documents(docs, toxicity.fit(labels, docs.select("doc_id", "text")), threshold)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with identical texts, keep the one with the smallest id (none counts as smallest), once."""
    rows = stored(exact_dedup.mark_copies(_by_row(docs), keep="smallest").select("doc_id", "kept"), "copies")
    single = _without(docs, rows.where(~F.col("kept")))
    repeated = stored(rows.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return single
    again = single.join(repeated, _row(single) == repeated["doc_id"], "left_semi")
    return _without(single, repeated).union(again.dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    grouped = simhash.near_duplicates(_by_row(docs), words=3, max_bits=2)
    return _without(docs, grouped.where(F.col("doc_id") != F.col("component_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


def _row(docs: DataFrame) -> Column:
    """What tells rows apart: the id with a hash of the text, as an id may stand for several texts.

    Rows without an id are told apart by their text alone, for which a short hash would not do.
    """
    digest = F.when(docs["doc_id"].isNull(), F.unhex(F.sha2(docs["text"], 256)))
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"), digest.alias("text_sha256"))


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(_row(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows named in the ``doc_id`` of ``dropped``, which comes from ``_by_row``.

    That list grows with the corpus, so both sides are sorted by row and never sent to every task.
    """
    dropped = stored(dropped.select("doc_id"), "dropped").hint("merge")
    return docs.join(dropped, _row(docs) == dropped["doc_id"], "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
