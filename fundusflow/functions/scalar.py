"""Scalar maths on score columns, all built-in expressions (JVM side, code-generated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """0-based position of the largest value, the first one on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_sum_exp(z: Column) -> Column:
    """log(sum(exp(z))) without overflow: max + log(sum(exp(z - max)))."""
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(logits: Column, label: Column) -> Column:
    """Multi-class cross-entropy of one row: logsumexp(z) - z[label] (label 0-based)."""
    return log_sum_exp(logits) - F.element_at(logits, label + 1)


def bce_with_logits(z: Column, y: Column) -> Column:
    """Binary cross-entropy on a logit, finite for any z."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def strict_threshold(p: Column, t: float) -> Column:
    """1 when p is strictly above t, else 0."""
    return F.when(p > F.lit(t), F.lit(1)).otherwise(F.lit(0)).cast("int")


def zero_pad(n: Column, width: int = 3) -> Column:
    """Decimal text padded with zeros to at least ``width`` digits; longer numbers are not cut."""
    s = n.cast("string")
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)
