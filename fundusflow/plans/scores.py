"""Jobs over stored scores: predicted grades, accuracy, confusion counts, macro F1, mean
cross-entropy of image scoring runs, and the fold ensemble of text probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundusflow.operators import metrics as mt
from fundusflow.sources.tables import read_table


def _preds(spark, tables_dir):
    return mt.argmax_grade(read_table(spark, tables_dir, "image_scores"))


def argmax_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _preds(spark, tables_dir)


def image_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.accuracy(mt.labelled(_preds(spark, tables_dir)))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.confusion_counts(mt.labelled(_preds(spark, tables_dir)))


def macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.macro_f1(mt.labelled(_preds(spark, tables_dir)))


def cross_entropy_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.mean_cross_entropy(read_table(spark, tables_dir, "image_scores"))


def ensemble_mean(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return mt.ensemble_mean(read_table(spark, tables_dir, "fold_scores"), k)


def threshold_ensemble(spark: SparkSession, tables_dir: str, k: int = 5, t: float = 0.5) -> DataFrame:
    return mt.threshold_ensemble(ensemble_mean(spark, tables_dir, k), t)


def preview_submission(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return mt.preview(threshold_ensemble(spark, tables_dir), ["run_id", "qid"], n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ARGMAX_GRADE_SQL = """
SELECT run_id, id_code, label, (list_position(logits, list_max(logits)) - 1)::INT AS predicted
FROM (SELECT DISTINCT run_id, id_code, logits, label FROM image_scores
      WHERE logits IS NOT NULL AND len(logits) = 5 AND list_count(logits) = 5)
"""

_PREDS_CTE = f"WITH p AS ({ARGMAX_GRADE_SQL}), lp AS (SELECT * FROM p WHERE label IS NOT NULL)"

IMAGE_ACCURACY_SQL = _PREDS_CTE + """
SELECT run_id, count(*)::BIGINT AS n, sum((predicted = label)::INT)::BIGINT AS correct,
       sum((predicted = label)::INT) / count(*) AS accuracy
FROM lp GROUP BY run_id
"""

CONFUSION_COUNTS_SQL = _PREDS_CTE + """
SELECT run_id, label, predicted, count(*)::BIGINT AS n FROM lp GROUP BY run_id, label, predicted
"""

MACRO_F1_SQL = _PREDS_CTE + """
, classes AS (SELECT run_id, label AS c FROM lp UNION SELECT run_id, predicted FROM lp),
f AS (
  SELECT c.run_id, c.c,
         2.0 * (SELECT count(*) FROM lp WHERE lp.run_id = c.run_id AND label = c.c AND predicted = c.c)
         / ((SELECT count(*) FROM lp WHERE lp.run_id = c.run_id AND label = c.c)
            + (SELECT count(*) FROM lp WHERE lp.run_id = c.run_id AND predicted = c.c)) AS f1
  FROM classes c)
SELECT run_id, count(*)::INT AS n_classes, avg(f1) AS macro_f1 FROM f GROUP BY run_id
"""

CROSS_ENTROPY_LOSS_SQL = """
SELECT run_id, count(*)::BIGINT AS n,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
           - logits[label + 1]) AS mean_loss
FROM (SELECT DISTINCT run_id, id_code, logits, label FROM image_scores
      WHERE logits IS NOT NULL AND len(logits) = 5 AND list_count(logits) = 5 AND label BETWEEN 0 AND 4)
GROUP BY run_id
"""

ENSEMBLE_MEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM fold_scores),
pf AS (
  SELECT run_id, qid, fold, count(DISTINCT prob) AS nd, max(prob) AS p FROM d GROUP BY run_id, qid, fold),
u AS (SELECT *, (nd = 1 AND fold BETWEEN 0 AND 4) AS ok FROM pf)
SELECT run_id, qid, sum(ok::INT)::INT AS n_folds,
       CASE WHEN sum(ok::INT) = 5 THEN sum(p) FILTER (WHERE ok) / 5 END AS mean_prob
FROM u GROUP BY run_id, qid
"""

THRESHOLD_ENSEMBLE_SQL = f"""
SELECT run_id, qid, (mean_prob > 0.5)::INT AS prediction FROM ({ENSEMBLE_MEAN_SQL}) WHERE mean_prob IS NOT NULL
"""

PREVIEW_SUBMISSION_SQL = f"""
SELECT * FROM ({THRESHOLD_ENSEMBLE_SQL}) ORDER BY run_id, qid LIMIT 5
"""
