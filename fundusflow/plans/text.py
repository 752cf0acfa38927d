"""Text screening jobs: token rows, stratified folds, saved fold heads, their scores and losses,
and the cross-validated training of binary token heads.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.functions.keys import seeded_hash
from fundusflow.functions.scalar import bce_with_logits, strict_threshold
from fundusflow.operators import heads as hd
from fundusflow.operators import learning as ln
from fundusflow.operators import metrics as mt
from fundusflow.operators import sampling
from fundusflow.session import work_dir
from fundusflow.sources import checkpoints as ck
from fundusflow.sources import sinks
from fundusflow.sources import tokens as tk
from fundusflow.sources.tables import read_table

SEED = sampling.DEFAULT_SEED
TEXT_HEAD_SHAPE = [1, tk.VOCAB]
WIDTH = 64


def tokens(spark: SparkSession, tables_dir: str, width: int = WIDTH) -> DataFrame:
    return tk.token_table(read_table(spark, tables_dir, "question_rows"), width)


def token_table(spark: SparkSession, tables_dir: str, width: int = WIDTH, out_dir: str | None = None) -> DataFrame:
    """Token rows; the rows it cannot use are written to a quarantine table with reasons."""
    out = (out_dir or work_dir(spark, "token-rows")).rstrip("/")
    raw = read_table(spark, tables_dir, "question_rows")
    tk.bad_token_rows(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return tk.token_table(raw, width)


def bad_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.bad_token_rows(read_table(spark, tables_dir, "question_rows"))


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    train = tokens(spark, tables_dir).where(F.col("split") == "train")
    return sampling.stratified_folds(train, "qid", "label", k, seed).select("qid", "label", "fold")


def latest_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.latest_checkpoint(read_table(spark, tables_dir, "checkpoints"))


def save_head_checkpoint(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every run's latest complete parameters to a table by run and epoch; read it back."""
    out = (out_dir or work_dir(spark, "head-params")).rstrip("/")
    params = ck.latest_parameters(read_table(spark, tables_dir, "checkpoints"))
    sinks.write_parameter_table(params, out)
    return sinks.read_parameter_table(spark, out)


def _text_run(spark, tables_dir, run_id):
    ckpts = read_table(spark, tables_dir, "checkpoints")
    run_id = ck.default_run(ckpts, TEXT_HEAD_SHAPE) if run_id is None else run_id
    return ck.load_heads(ckpts, run_id)


def score_text_head(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Probability of every valid test question under each fold head of one text run."""
    heads = _text_run(spark, tables_dir, run_id)
    test = tokens(spark, tables_dir).where(F.col("split") == "test")
    return hd.score_token_rows(test, heads)


def text_head_bce_loss(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Mean binary cross-entropy on logits of each fold head over the labelled questions."""
    heads = _text_run(spark, tables_dir, run_id)
    train = tokens(spark, tables_dir).where(F.col("split") == "train")
    scored = hd.score_token_rows(train, heads, label="label")
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(bce_with_logits(F.col("z"), F.col("label"))).alias("mean_loss"))


def choose_text_threshold(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Macro F1 of the averaged saved heads on the labelled questions at thresholds 0.01 to 0.99.

    ``chosen`` marks the best threshold, the smallest one on ties.
    """
    train = tokens(spark, tables_dir).where(F.col("split") == "train")
    scored = hd.score_token_rows(train, _text_run(spark, tables_dir, run_id), label="label")
    mean_probs = scored.groupBy("qid").agg(F.avg("prob").alias("mean_prob"), F.first("label").alias("label"))
    return mt.threshold_scores(mean_probs)


def score_test_questions(spark: SparkSession, tables_dir: str, run_id: int | None = None, k: int = 5,
                         threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Average the k fold probabilities per test question, threshold strictly, write the CSV."""
    scored = score_text_head(spark, tables_dir, run_id)
    per_q = scored.groupBy("qid").agg(F.countDistinct("fold").alias("n_folds"), F.avg("prob").alias("mean_prob"))
    per_q = per_q.checkpoint(eager=True)
    missing = per_q.where(F.col("n_folds") != k).limit(1).collect()
    if missing:
        raise ValueError(f"question {missing[0].qid} has {missing[0].n_folds} of {k} fold probabilities")
    result = per_q.select("qid", strict_threshold(F.col("mean_prob"), threshold).alias("prediction"))
    out = (out_dir or work_dir(spark, "text-submission")).rstrip("/")
    sinks.write_submission_csv(result, out, ["qid"])
    return result


# ---------------------------------------------------------------- cross-validated training

def _fold_rows(spark, tables_dir, k, seed):
    tt = tokens(spark, tables_dir).checkpoint(eager=True)
    train = sampling.stratified_folds(tt.where(F.col("split") == "train"), "qid", "label", k, seed)
    train = train.select("qid", "tokens", "label", "fold").checkpoint(eager=True)
    test = tt.where(F.col("split") == "test").select("qid", "tokens")
    return train, test


def fit_fold_heads(train: DataFrame, k: int = 5, epochs: int = 10, batch_size: int = 16, lr: float = 0.2,
                   seed: int = SEED, vocab: int = tk.VOCAB):
    """Train k binary token heads side by side (model m on the rows outside fold m).

    Each epoch shuffles the rows by a seeded hash and makes one Adam update per ``batch_size`` rows of a model (see
    ``operators.learning``). After it, every model is scored on its own fold; its parameters are kept when validation
    macro F1 strictly beats the best so far (which starts at 0). Returns (best heads, history rows).
    """
    head = ln.TokenHead(vocab)
    learners = {m: [ln.Learner(np.zeros(head.size), hd.Adam(lr))] for m in range(k)}
    best = {m: (*head.weights(np.zeros(head.size)), -1) for m in range(k)}
    best_f1 = np.zeros(k)
    history = []
    others = F.array_remove(F.sequence(F.lit(0), F.lit(k - 1)), F.col("fold"))
    rows = train.select("qid", "tokens", "label", F.explode(others).alias("model"))
    turns = ln.turns_of(train.count(), batch_size)
    for epoch in range(epochs):
        order = seeded_hash(seed, "text-batch", F.lit(epoch), F.col("qid"))
        dealt = ln.in_turns(rows, F.pmod(order, F.lit(turns)), F.struct(order, F.col("qid")), turns, k)
        logs = ln.train_epoch(dealt, turns, learners, head, ["tokens", "label"], batch_size)
        weights, biases = zip(*(head.weights(learners[m][0].theta) for m in range(k)))
        conf = hd.token_confusion(train, np.stack(weights), np.array(biases))
        for m in range(k):
            f1 = hd.binary_macro_f1(conf[m])
            saved = f1 > best_f1[m]
            if saved:
                best_f1[m] = f1
                best[m] = (weights[m], biases[m], epoch)
            losses = logs[m][0].losses
            history.append((m, epoch, float(np.mean(losses)) if losses else None, f1, bool(saved)))
    heads = {m: (weight.reshape(1, -1), np.array([bias]), epoch) for m, (weight, bias, epoch) in best.items()}
    return heads, history


HISTORY_SCHEMA = "fold int, epoch int, train_loss double, val_macro_f1 double, saved boolean"


def _heads_table(spark, heads, run_id=0):
    rows = []
    for m, (w, b, epoch) in heads.items():
        rows.append((run_id, m, epoch, "weight", list(w.shape), w.reshape(-1).tolist()))
        rows.append((run_id, m, epoch, "bias", list(b.shape), b.reshape(-1).tolist()))
    return spark.createDataFrame(rows, "run_id bigint, fold int, epoch int, name string, shape array<int>, param_values array<double>")


def cross_validated_text_predict(spark: SparkSession, tables_dir: str, k: int = 5, epochs: int = 10,
                                 batch_size: int = 16, lr: float = 0.2, threshold: float = 0.5,
                                 seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Stratified k-fold training, best epoch per fold by macro F1, averaged fold probabilities
    on the test questions, strict threshold. Writes the quarantine, per-fold histories, best heads
    and a CSV submission (qid, prediction) under ``out_dir``."""
    out = (out_dir or work_dir(spark, "text-cv")).rstrip("/")
    tk.bad_token_rows(read_table(spark, tables_dir, "question_rows")).write.mode("overwrite").parquet(f"{out}/quarantine")
    train, test = _fold_rows(spark, tables_dir, k, seed)
    heads, history = fit_fold_heads(train, k, epochs, batch_size, lr, seed)
    spark.createDataFrame(history, HISTORY_SCHEMA).write.mode("overwrite").parquet(f"{out}/history")
    sinks.write_parameter_table(_heads_table(spark, heads), f"{out}/heads")
    scored = hd.score_token_rows(test, heads)
    result = (scored.groupBy("qid").agg((F.sum("prob") / F.lit(k)).alias("mean_prob"))
              .select("qid", strict_threshold(F.col("mean_prob"), threshold).alias("prediction")))
    sinks.write_submission_csv(result, f"{out}/submission", ["qid"])
    return spark.read.option("header", True).schema("qid string, prediction int").csv(f"{out}/submission")


def fold_validation_history(spark: SparkSession, tables_dir: str, k: int = 5, epochs: int = 10,
                            batch_size: int = 16, lr: float = 0.2, seed: int = SEED,
                            out_dir: str | None = None) -> DataFrame:
    """Per fold and epoch: mean training batch loss, validation macro F1 and whether it saved."""
    out = (out_dir or work_dir(spark, "text-history")).rstrip("/")
    train, _ = _fold_rows(spark, tables_dir, k, seed)
    _, history = fit_fold_heads(train, k, epochs, batch_size, lr, seed)
    spark.createDataFrame(history, HISTORY_SCHEMA).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TAGGED_TOKENS = """
SELECT qid, split, tokens, label,
  CASE WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'bad_split'
       WHEN tokens IS NULL OR len(tokens) = 0 THEN 'no_tokens'
       WHEN NOT coalesce(list_bool_and(list_transform(tokens, lambda t: t BETWEEN 1 AND 4999)), false) THEN 'bad_token'
       WHEN split = 'train' AND (label IS NULL OR label NOT IN (0.0, 1.0)) THEN 'bad_label' END AS reason
FROM question_rows
"""

TOKEN_TABLE_SQL = f"""
WITH t AS ({_TAGGED_TOKENS}),
v AS (SELECT DISTINCT qid, split, tokens, label FROM t WHERE reason IS NULL),
ok AS (SELECT qid FROM v GROUP BY qid HAVING count(*) = 1)
SELECT qid, split, list_resize(tokens[1:64], 64, 0) AS tokens,
       CASE WHEN split = 'train' THEN label END AS label
FROM v WHERE qid IN (SELECT qid FROM ok)
"""

BAD_TOKEN_ROWS_SQL = f"""
WITH t AS ({_TAGGED_TOKENS}),
v AS (SELECT DISTINCT qid, split, tokens, label FROM t WHERE reason IS NULL),
c AS (SELECT qid FROM v GROUP BY qid HAVING count(*) > 1)
SELECT qid, split, tokens, label, reason FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT qid, split, tokens, label, 'conflict' FROM t WHERE reason IS NULL AND qid IN (SELECT qid FROM c)
"""

_LATEST_CTE = """
ok AS (
  SELECT * FROM checkpoints
  WHERE name IN ('weight', 'bias') AND len(param_values) = list_reduce(shape, lambda a, b: a * b)),
per_epoch AS (
  SELECT run_id, fold, epoch, sum(len(param_values))::BIGINT AS n_values FROM ok
  GROUP BY run_id, fold, epoch HAVING count(DISTINCT name) = 2),
lat AS (SELECT run_id, fold, max(epoch) AS epoch, arg_max(n_values, epoch) AS n_values FROM per_epoch GROUP BY run_id, fold)
"""

LATEST_CHECKPOINT_SQL = "WITH " + _LATEST_CTE + "SELECT run_id, fold, epoch, n_values FROM lat"

SAVE_HEAD_CHECKPOINT_SQL = "WITH " + _LATEST_CTE + """
SELECT ok.run_id, ok.fold, ok.epoch, ok.name, ok.shape, ok.param_values FROM ok
JOIN lat ON ok.run_id = lat.run_id AND ok.fold IS NOT DISTINCT FROM lat.fold AND ok.epoch = lat.epoch
"""

_TEXT_SCORE_CTE = f"""
WITH tt AS ({TOKEN_TABLE_SQL}), {_LATEST_CTE},
run AS (SELECT min(run_id) AS r FROM checkpoints WHERE name = 'weight' AND shape = [1, 5000]),
p AS (
  SELECT ok.fold, ok.name, ok.param_values FROM ok
  JOIN lat ON ok.run_id = lat.run_id AND ok.fold IS NOT DISTINCT FROM lat.fold AND ok.epoch = lat.epoch
  WHERE ok.run_id = (SELECT r FROM run)),
w AS (SELECT fold, param_values AS w FROM p WHERE name = 'weight'),
b AS (SELECT fold, param_values[1] AS b FROM p WHERE name = 'bias'),
z AS (
  SELECT tt.qid, tt.split, tt.label, w.fold,
         b.b + coalesce(list_sum(list_transform(list_filter(tt.tokens, lambda t: t > 0), lambda t: w.w[t + 1])), 0) AS z
  FROM tt CROSS JOIN w JOIN b ON b.fold = w.fold)
"""

SCORE_TEXT_HEAD_SQL = _TEXT_SCORE_CTE + "SELECT qid, fold, z, 1 / (1 + exp(-z)) AS prob FROM z WHERE split = 'test'"

TEXT_HEAD_BCE_LOSS_SQL = _TEXT_SCORE_CTE + """
SELECT fold, count(*)::BIGINT AS n, avg(greatest(z, 0) - z * label + ln(1 + exp(-abs(z)))) AS mean_loss
FROM z WHERE split = 'train' GROUP BY fold
"""

SCORE_TEST_QUESTIONS_SQL = _TEXT_SCORE_CTE + """
SELECT qid, (avg(1 / (1 + exp(-z))) > 0.5)::INT AS prediction FROM z WHERE split = 'test' GROUP BY qid
"""
