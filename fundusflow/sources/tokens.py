"""Tokenised questions: validation, quarantine and fixed-width token rows.

Per question id, the agreement of its valid rows is decided with one aggregate (min and max of
the whole row), so an id repeated many times is combined on the map side instead of being
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCAB = 5000  # token ids 1 .. VOCAB-1; 0 is padding
RAW_COLS = ["qid", "split", "tokens", "label"]


def row_problem(vocab: int = VOCAB) -> Column:
    """First reason a raw question row cannot be used, or null when it is valid."""
    tokens, label = F.col("tokens"), F.col("label")
    return (F.when(~F.coalesce(F.col("split").isin("train", "test"), F.lit(False)), F.lit("bad_split"))
            .when(tokens.isNull() | (F.size(tokens) == 0), F.lit("no_tokens"))
            .when(F.exists(tokens, lambda t: t.isNull() | (t < 1) | (t > vocab - 1)), F.lit("bad_token"))
            .when((F.col("split") == "train") & ~F.coalesce(label.isin(0.0, 1.0), F.lit(False)), F.lit("bad_label")))


def _agreement(valid: DataFrame) -> DataFrame:
    whole = F.struct(*[F.col(c) for c in ["split", "tokens", "label"]])
    return valid.groupBy("qid").agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))


def pad_tokens(tokens: Column, width: int) -> Column:
    """First ``width`` tokens, right-padded with 0 to exactly ``width``."""
    head = F.slice(tokens, 1, width)
    return F.concat(head, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(head)))


def token_table(rows: DataFrame, width: int = 64, vocab: int = VOCAB) -> DataFrame:
    """One row per usable qid: qid, split, tokens (exactly ``width``), label (null for test)."""
    valid = rows.where(row_problem(vocab).isNull())
    agreed = _agreement(valid).where(F.col("lo").eqNullSafe(F.col("hi")))
    return agreed.select(
        "qid", F.col("lo.split").alias("split"), pad_tokens(F.col("lo.tokens"), width).alias("tokens"),
        F.when(F.col("lo.split") == "train", F.col("lo.label")).cast("float").alias("label"))


def bad_token_rows(rows: DataFrame, vocab: int = VOCAB) -> DataFrame:
    """Raw rows not used by ``token_table``, with the first reason that applies."""
    tagged = rows.select(*RAW_COLS, row_problem(vocab).alias("reason"))
    invalid = tagged.where(F.col("reason").isNotNull())
    conflicts = _agreement(tagged.where(F.col("reason").isNull())).where(
        ~F.col("lo").eqNullSafe(F.col("hi"))).select("qid")
    conflicted = (tagged.where(F.col("reason").isNull()).join(conflicts, "qid", "left_semi")
                  .select(*RAW_COLS, F.lit("conflict").alias("reason")))
    return invalid.unionByName(conflicted)
