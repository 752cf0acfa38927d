"""Evaluation of scoring runs: predicted grades, accuracy, confusion counts, macro F1, mean
cross-entropy, and the fold ensemble of probabilities with its strict threshold.

All are built-in aggregates with partial aggregation; intermediate tables (confusion counts)
are tiny per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.functions.scalar import argmax, cross_entropy, strict_threshold


def well_formed_logits(col: str = "logits", width: int = 5):
    c = F.col(col)
    return c.isNotNull() & (F.size(c) == width) & F.forall(c, lambda x: x.isNotNull())


def argmax_grade(scores: DataFrame, width: int = 5) -> DataFrame:
    """Distinct rows with ``width`` non-null logits and the first position of their maximum."""
    rows = scores.where(well_formed_logits("logits", width)).dropDuplicates(["run_id", "id_code", "logits", "label"])
    return rows.select("run_id", "id_code", "label", argmax(F.col("logits")).alias("predicted"))


def labelled(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("label").isNotNull())


def accuracy(preds: DataFrame, by: list[str] = ("run_id",)) -> DataFrame:
    """correct / n per group (a fraction; the percentage is 100 times it)."""
    correct = F.sum((F.col("predicted") == F.col("label")).cast("long"))
    return (preds.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), correct.alias("correct"))
            .select(*by, "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy")))


def confusion_counts(preds: DataFrame, by: list[str] = ("run_id",)) -> DataFrame:
    return preds.groupBy(*by, "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def macro_f1(preds: DataFrame, by: list[str] = ("run_id",), label: str = "label", pred: str = "predicted") -> DataFrame:
    """Plain mean over classes seen (as label or prediction) of 2 TP / (n_true + n_pred)."""
    by = list(by)
    conf = preds.groupBy(*by, label, pred).agg(F.count(F.lit(1)).alias("n"))
    per_side = conf.select(*by, F.explode(F.array(
        F.struct(F.col(label).alias("cls"), F.col("n").alias("n_true"), F.lit(0).cast("long").alias("n_pred"),
                 F.when(F.col(label) == F.col(pred), F.col("n")).otherwise(F.lit(0)).alias("tp")),
        F.struct(F.col(pred).alias("cls"), F.lit(0).cast("long").alias("n_true"), F.col("n").alias("n_pred"),
                 F.lit(0).cast("long").alias("tp")))).alias("s")).select(*by, "s.*")
    per_class = per_side.groupBy(*by, "cls").agg(
        F.sum("tp").alias("tp"), F.sum("n_true").alias("n_true"), F.sum("n_pred").alias("n_pred"))
    f1 = 2.0 * F.col("tp") / (F.col("n_true") + F.col("n_pred"))
    return per_class.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg(f1).alias("macro_f1"))


def mean_cross_entropy(scores: DataFrame, width: int = 5) -> DataFrame:
    """Plain mean over distinct well-formed rows of logsumexp(z) - z[label], per run."""
    rows = (scores.where(well_formed_logits("logits", width) & F.col("label").between(0, width - 1))
            .dropDuplicates(["run_id", "id_code", "logits", "label"]))
    return (rows.select("run_id", cross_entropy(F.col("logits"), F.col("label")).alias("l"))
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg("l").alias("mean_loss")))


def ensemble_mean(fold_scores: DataFrame, k: int = 5) -> DataFrame:
    """Mean of the k fold probabilities per run and question, null unless every fold is usable.

    A fold is usable when it has exactly one distinct non-null probability. Rows are shuffled
    once by (run_id, qid); both aggregates then run without another exchange.
    """
    rows = fold_scores.repartition("run_id", "qid")
    per_fold = rows.groupBy("run_id", "qid", "fold").agg(
        F.countDistinct("prob").alias("_d"), F.max("prob").alias("_p"))
    usable = (F.col("_d") == 1) & F.col("fold").between(0, k - 1)
    return per_fold.groupBy("run_id", "qid").agg(
        F.sum(usable.cast("int")).cast("int").alias("n_folds"),
        F.sum(F.when(usable, F.col("_p"))).alias("_s")).select(
        "run_id", "qid", "n_folds", F.when(F.col("n_folds") == k, F.col("_s") / F.lit(k)).alias("mean_prob"))


def threshold_ensemble(means: DataFrame, t: float = 0.5) -> DataFrame:
    return (means.where(F.col("mean_prob").isNotNull())
            .select("run_id", "qid", strict_threshold(F.col("mean_prob"), t).alias("prediction")))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The n rows with the smallest key (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def threshold_scores(probs: DataFrame, steps: int = 100) -> DataFrame:
    """Macro F1 at every threshold 1/steps, 2/steps .. below 1, from rows of mean_prob and label (0 or 1).

    Rows are first counted by the number of thresholds they exceed, so that only ``steps`` counts per
    label are sorted. Classes without any label or prediction do not enter the mean.
    """
    passed = F.greatest(F.ceil(F.col("mean_prob") * steps) - 1, F.lit(0)).cast("bigint")
    counts = probs.groupBy(passed.alias("id")).agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    above, everything = Window.orderBy(F.desc("id")), Window.partitionBy()
    sums = probs.sparkSession.range(steps).join(counts, "id", "left").select(
        "id", F.coalesce(F.sum("ones").over(above), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("zeros").over(above), F.lit(0)).alias("fp"),
        F.sum("ones").over(everything).alias("p"), F.sum("zeros").over(everything).alias("n"))
    errors = F.col("fp") + F.col("p") - F.col("tp")
    hits = [F.col("tp"), F.col("n") - F.col("fp")]
    f1 = [F.when(2 * hit + errors > 0, 2 * hit / (2 * hit + errors)) for hit in hits]
    seen = sum(f.isNotNull().cast("int") for f in f1)
    scores = sums.where("id > 0 and p + n > 0").select(
        (F.col("id") / steps).alias("threshold"), (F.col("tp") + F.col("fp")).alias("n_flagged"),
        (sum(F.coalesce(f, F.lit(0.0)) for f in f1) / seen).alias("macro_f1"))
    best = F.row_number().over(Window.orderBy(F.desc("macro_f1"), "threshold"))
    return scores.withColumn("chosen", best == 1)
