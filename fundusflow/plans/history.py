"""Jobs over training logs: cleaned batch log, epoch losses, loss reports, saves, stop rule,
best epoch, run summaries and report lines.

Each job has reference SQL (DuckDB, tables as views under their names) that tests compare it
with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundusflow.operators import history as hs
from fundusflow.session import work_dir
from fundusflow.sources.tables import read_table


def _log(spark, tables_dir):
    return hs.clean_batch_log(read_table(spark, tables_dir, "batch_losses"))


def _val(spark, tables_dir):
    return hs.validation_rows(read_table(spark, tables_dir, "epoch_metrics"))


def clean_batch_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated batch log as a table (partitioned by phase) and read it back."""
    out = (out_dir or work_dir(spark, "batch-log")).rstrip("/")
    _log(spark, tables_dir).write.mode("overwrite").partitionBy("phase").parquet(out)
    back = spark.read.parquet(out)
    return back.select("run_id", "fold", "epoch", "phase", "iteration", "n", "loss", "logged_at", "n_logged")


def epoch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.epoch_loss(_log(spark, tables_dir))


def loss_report(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    return hs.loss_report(_log(spark, tables_dir), every).drop("loss")


def mark_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.mark_improvements(_val(spark, tables_dir))


def early_stop(spark: SparkSession, tables_dir: str, lookback: int = 4) -> DataFrame:
    return hs.early_stop(_val(spark, tables_dir), lookback)


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.best_epoch(_val(spark, tables_dir).where("metric is not null"))


def training_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.training_history_report(_val(spark, tables_dir), hs.epoch_loss(_log(spark, tables_dir)))


def format_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.format_metric_lines(_val(spark, tables_dir))


def training_log_lines(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The lines an image training run prints: loss reports, accuracies per epoch, elapsed time."""
    return hs.log_lines(read_table(spark, tables_dir, "batch_losses"), read_table(spark, tables_dir, "epoch_metrics"), every)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_BATCH_LOG_SQL = """
SELECT run_id, fold, epoch, phase, iteration,
       arg_max(n, (logged_at, loss IS NOT NULL, -loss)) AS n,
       arg_max(loss, (logged_at, loss IS NOT NULL, -loss)) AS loss,
       max(logged_at) AS logged_at,
       count(*)::INT AS n_logged
FROM batch_losses
GROUP BY run_id, fold, epoch, phase, iteration
"""

_CLEAN_LOG_CTE = f"WITH log AS ({CLEAN_BATCH_LOG_SQL})"

EPOCH_LOSS_SQL = _CLEAN_LOG_CTE + """
SELECT run_id, fold, epoch, phase,
       coalesce(sum(n) FILTER (WHERE loss IS NOT NULL), 0)::BIGINT AS n_rows,
       sum(loss * n) FILTER (WHERE loss IS NOT NULL)
         / nullif(coalesce(sum(n) FILTER (WHERE loss IS NOT NULL), 0), 0) AS loss
FROM log GROUP BY run_id, fold, epoch, phase
"""

LOSS_REPORT_SQL = _CLEAN_LOG_CTE + """
, reports AS (
  SELECT run_id, fold, epoch, iteration FROM log WHERE phase = 'train' AND iteration % 20 = 0)
SELECT r.run_id, r.fold, r.epoch, r.iteration,
       count(l.loss)::INT AS n_batches, avg(l.loss) AS mean_loss
FROM reports r JOIN log l
  ON l.phase = 'train' AND l.run_id = r.run_id AND l.fold IS NOT DISTINCT FROM r.fold
 AND l.epoch = r.epoch AND l.iteration BETWEEN r.iteration - 19 AND r.iteration
GROUP BY r.run_id, r.fold, r.epoch, r.iteration
"""

MARK_IMPROVEMENTS_SQL = """
SELECT run_id, fold, epoch, metric,
       coalesce(metric > greatest(0, coalesce(max(metric) OVER (
         PARTITION BY run_id, fold ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), false) AS saved
FROM epoch_metrics WHERE phase = 'val'
"""

_FLAGS_CTE = """
WITH v AS (SELECT * FROM epoch_metrics WHERE phase = 'val' AND metric IS NOT NULL),
f AS (
  SELECT run_id, fold, epoch, metric,
         row_number() OVER w AS pos,
         (count(metric) OVER p = 4 AND metric < min(metric) OVER p) AS fires
  FROM v
  WINDOW w AS (PARTITION BY run_id, fold ORDER BY epoch),
         p AS (PARTITION BY run_id, fold ORDER BY epoch ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)),
s AS (
  SELECT run_id, fold, min(epoch) FILTER (WHERE fires) AS stop_epoch,
         coalesce(min(pos) FILTER (WHERE fires), count(*))::INT AS kept_epochs
  FROM f GROUP BY run_id, fold)
"""

EARLY_STOP_SQL = _FLAGS_CTE + "SELECT run_id, fold, stop_epoch, kept_epochs FROM s"

BEST_EPOCH_SQL = """
SELECT run_id, fold, arg_max(epoch, (metric, -epoch)) AS best_epoch, max(metric) AS best_metric
FROM epoch_metrics WHERE phase = 'val' AND metric > 0
GROUP BY run_id, fold
"""

TRAINING_HISTORY_REPORT_SQL = _FLAGS_CTE + """
, log AS (""" + CLEAN_BATCH_LOG_SQL + """),
el AS (
  SELECT run_id, fold, epoch,
         sum(loss * n) FILTER (WHERE loss IS NOT NULL) / nullif(sum(n) FILTER (WHERE loss IS NOT NULL), 0) AS loss
  FROM log WHERE phase = 'val' GROUP BY run_id, fold, epoch),
m AS (""" + MARK_IMPROVEMENTS_SQL + """),
g AS (SELECT run_id, fold, count(*)::INT AS n_epochs, sum(saved::INT)::INT AS n_saves FROM m GROUP BY run_id, fold),
k AS (
  SELECT f.run_id, f.fold, max(f.epoch) AS last_kept,
         arg_max(f.epoch, (f.metric, -f.epoch)) FILTER (WHERE f.metric > 0) AS best_epoch,
         max(f.metric) FILTER (WHERE f.metric > 0) AS best_metric
  FROM f JOIN s ON f.run_id = s.run_id AND f.fold IS NOT DISTINCT FROM s.fold
  WHERE f.pos <= s.kept_epochs GROUP BY f.run_id, f.fold)
SELECT g.run_id, g.fold, g.n_epochs, g.n_saves, s.stop_epoch, coalesce(s.kept_epochs, 0)::INT AS kept_epochs,
       k.best_epoch, k.best_metric, el.loss AS final_val_loss
FROM g
LEFT JOIN s ON g.run_id = s.run_id AND g.fold IS NOT DISTINCT FROM s.fold
LEFT JOIN k ON g.run_id = k.run_id AND g.fold IS NOT DISTINCT FROM k.fold
LEFT JOIN el ON g.run_id = el.run_id AND g.fold IS NOT DISTINCT FROM el.fold AND el.epoch = k.last_kept
"""

FORMAT_METRIC_LINES_SQL = """
SELECT run_id, fold, epoch,
  'Epoch: ' || lpad(CAST(epoch + 1 AS VARCHAR), greatest(3, length(CAST(epoch + 1 AS VARCHAR)))::INT, '0')
  || '/' || lpad(CAST(n AS VARCHAR), greatest(3, length(CAST(n AS VARCHAR)))::INT, '0')
  || ' | Validation ' || metric_name || ': '
  || CASE WHEN metric IS NULL THEN 'nan' ELSE printf('%.4f', round(metric, 4)) END AS line
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, fold) AS n FROM epoch_metrics WHERE phase = 'val')
"""
