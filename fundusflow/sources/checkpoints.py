"""Saved head parameters: completeness, latest saved epoch, and loading into numpy.

A checkpoint table holds one row per parameter tensor: run_id, fold, epoch, name ('weight' or
'bias'), shape and param_values (row-major). Parameters are model-sized, so loading one run's
heads onto the driver is bounded by the model, not by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAM_NAMES = ("weight", "bias")


def _well_formed():
    numel = F.aggregate(F.col("shape"), F.lit(1).cast("bigint"), lambda acc, x: acc * x)
    return (F.size("param_values") == numel) & F.col("name").isin(*PARAM_NAMES)


def latest_checkpoint(ckpts: DataFrame) -> DataFrame:
    """Per (run_id, fold): the largest epoch holding a well-formed weight and bias, and its size."""
    ok = _well_formed()
    per_epoch = ckpts.groupBy("run_id", "fold", "epoch").agg(
        F.max((ok & (F.col("name") == "weight")).cast("int")).alias("w"),
        F.max((ok & (F.col("name") == "bias")).cast("int")).alias("b"),
        F.sum(F.when(ok, F.size("param_values"))).cast("bigint").alias("n_values"))
    return (per_epoch.where((F.col("w") == 1) & (F.col("b") == 1))
            .groupBy("run_id", "fold").agg(F.max(F.struct("epoch", "n_values")).alias("l"))
            .select("run_id", "fold", F.col("l.epoch").alias("epoch"), F.col("l.n_values").alias("n_values")))


def latest_parameters(ckpts: DataFrame, run_id: int | None = None) -> DataFrame:
    """The well-formed weight and bias rows of each (run, fold)'s latest complete epoch."""
    if run_id is not None:
        ckpts = ckpts.where(F.col("run_id") == run_id)
    latest = latest_checkpoint(ckpts).select("run_id", "fold", "epoch")
    cond = ((ckpts["run_id"] == latest["run_id"]) & ckpts["fold"].eqNullSafe(latest["fold"])
            & (ckpts["epoch"] == latest["epoch"]))
    return (ckpts.where(_well_formed()).join(latest, cond, "left_semi")
            .select("run_id", "fold", "epoch", "name", "shape", "param_values"))


def runs_with_weight_shape(ckpts: DataFrame, shape: list[int]) -> DataFrame:
    return (ckpts.where((F.col("name") == "weight") & (F.col("shape") == F.array(*[F.lit(s) for s in shape])))
            .select("run_id").distinct())


def complete_heads(ckpts: DataFrame, weight_shape: list[int]) -> DataFrame:
    """run_id, epoch, weight and bias values of every head with exactly one complete row of each.

    A head whose weight or bias was saved twice is ambiguous and left out. Folds are ignored.
    """
    def shaped(name, shape):
        fits = F.col("shape") == F.array(*map(F.lit, shape))
        return (F.col("name") == name) & fits & _well_formed()

    named = [F.count_if(F.col("name") == name).alias(f"n_{name}") for name in PARAM_NAMES]
    values = [F.first(F.when(shaped(name, shape), F.col("param_values")), ignorenulls=True).alias(name)
              for name, shape in (("weight", weight_shape), ("bias", weight_shape[:1]))]
    return (ckpts.groupBy("run_id", "epoch").agg(*named, *values)
            .where("n_weight = 1 and n_bias = 1 and weight is not null and bias is not null")
            .select("run_id", "epoch", "weight", "bias"))


def default_run(ckpts: DataFrame, weight_shape: list[int]) -> int:
    """The smallest run id whose weight has the given shape (the head family to score with)."""
    row = runs_with_weight_shape(ckpts, weight_shape).agg(F.min("run_id")).collect()[0][0]
    if row is None:
        raise ValueError(f"no checkpoint run has a weight of shape {weight_shape}")
    return int(row)


def load_heads(ckpts: DataFrame, run_id: int) -> dict:
    """{fold: (weight ndarray, bias ndarray, epoch)} for one run's latest complete epochs."""
    heads: dict = {}
    for r in latest_parameters(ckpts, run_id).collect():
        entry = heads.setdefault(r.fold, {"epoch": r.epoch})
        entry[r.name] = np.asarray(r.param_values, dtype=np.float64).reshape(r.shape)
    return {f: (e["weight"], e["bias"], e["epoch"]) for f, e in heads.items()}
