import pytest
from pyspark.sql import functions as F

from fundusflow.operators import history as hs
from fundusflow.operators import metrics as mt
from fundusflow.plans import history, scores
from tests.compare import assert_same, duck

JOBS = [
    (history.epoch_loss, history.EPOCH_LOSS_SQL),
    (history.loss_report, history.LOSS_REPORT_SQL),
    (history.mark_improvements, history.MARK_IMPROVEMENTS_SQL),
    (history.early_stop, history.EARLY_STOP_SQL),
    (history.best_epoch, history.BEST_EPOCH_SQL),
    (history.training_history_report, history.TRAINING_HISTORY_REPORT_SQL),
    (history.format_metric_lines, history.FORMAT_METRIC_LINES_SQL),
    (scores.argmax_grade, scores.ARGMAX_GRADE_SQL),
    (scores.image_accuracy, scores.IMAGE_ACCURACY_SQL),
    (scores.confusion_counts, scores.CONFUSION_COUNTS_SQL),
    (scores.macro_f1, scores.MACRO_F1_SQL),
    (scores.cross_entropy_loss, scores.CROSS_ENTROPY_LOSS_SQL),
    (scores.ensemble_mean, scores.ENSEMBLE_MEAN_SQL),
    (scores.threshold_ensemble, scores.THRESHOLD_ENSEMBLE_SQL),
    (scores.preview_submission, scores.PREVIEW_SUBMISSION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, d), duck(d), sql)


def test_clean_batch_log_matches_sql_and_is_idempotent(spark, sf001, scratch):
    out = history.clean_batch_log(spark, sf001, out_dir=scratch + "/log")
    assert_same(out, duck(sf001), history.CLEAN_BATCH_LOG_SQL)
    again = hs.clean_batch_log(out.drop("n_logged"))
    assert again.where("n_logged != 1").count() == 0
    assert again.drop("n_logged").exceptAll(out.drop("n_logged")).count() == 0


def _val(spark, values, run=1, fold=None):
    rows = [(run, fold, e, "val", "accuracy", None if v is None else float(v)) for e, v in enumerate(values)]
    return spark.createDataFrame(rows, "run_id bigint, fold int, epoch int, phase string, metric_name string, metric double")


def test_worked_cases_of_saves_stop_and_best(spark):
    saved = [r.saved for r in hs.mark_improvements(_val(spark, [0.5, 0.7, 0.7, 0.6])).orderBy("epoch").collect()]
    assert saved == [True, True, False, False]
    assert [r.saved for r in hs.mark_improvements(_val(spark, [0.0, 0.0])).collect()] == [False, False]
    assert hs.best_epoch(_val(spark, [0.5, 0.7, 0.7, 0.6])).collect()[0].best_epoch == 1
    assert hs.best_epoch(_val(spark, [0.0, 0.0])).count() == 0
    stop = hs.early_stop(_val(spark, [60, 70, 65, 68, 59, 80])).collect()[0]
    assert (stop.stop_epoch, stop.kept_epochs) == (4, 5)
    stop = hs.early_stop(_val(spark, [60, 70, 65, 68, 60])).collect()[0]
    assert (stop.stop_epoch, stop.kept_epochs) == (None, 5)


def test_null_metric_neither_saves_nor_resets_best(spark):
    df = _val(spark, [0.5, None, 0.4, 0.6])
    assert [r.saved for r in hs.mark_improvements(df).orderBy("epoch").collect()] == [True, False, False, True]


def test_epoch_loss_weighting_and_report_windows(spark):
    log = spark.createDataFrame(
        [(1, None, 0, "train", 0, 16, 1.0), (1, None, 0, "train", 1, 2, 4.0)],
        "run_id bigint, fold int, epoch int, phase string, iteration int, n int, loss double")
    row = hs.epoch_loss(log).collect()[0]
    assert row.loss == pytest.approx(1.333333, abs=1e-6)
    rows = [(1, None, 0, "train", i, 16, float(i)) for i in range(184)]
    log = spark.createDataFrame(rows, "run_id bigint, fold int, epoch int, phase string, iteration int, n int, loss double")
    rep = hs.loss_report(log, 20).orderBy("iteration").collect()
    assert [r.iteration for r in rep] == list(range(0, 184, 20))
    assert rep[0].n_batches == 1 and all(r.n_batches == 20 for r in rep[1:])


def test_metric_worked_cases(spark):
    preds = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 1, 0), (1, 0, 0)], "run_id bigint, label int, predicted int")
    assert mt.macro_f1(preds).collect()[0].macro_f1 == pytest.approx(0.733333, abs=1e-6)
    fs = spark.createDataFrame([(1, "q", 0, 0.25), (1, "q", 1, 0.75)], "run_id bigint, qid string, fold int, prob double")
    assert mt.threshold_ensemble(mt.ensemble_mean(fs, 2)).collect()[0].prediction == 0
    scores = spark.createDataFrame([(1, "a", [0.0] * 5, 2)], "run_id bigint, id_code string, logits array<double>, label int")
    assert mt.mean_cross_entropy(scores).collect()[0].mean_loss == pytest.approx(1.609438, abs=1e-6)
    ties = spark.createDataFrame([(1, "a", [1.0, 3.0, 3.0, 0.0, 0.0], None)], "run_id bigint, id_code string, logits array<double>, label int")
    assert mt.argmax_grade(ties).collect()[0].predicted == 1


def test_format_rounds_half_away_from_zero(spark):
    df = _val(spark, [0.61, 0.03125, None] + [0.5] * 22)
    lines = {r.epoch: r.line for r in hs.format_metric_lines(df).collect()}
    assert lines[0] == "Epoch: 001/025 | Validation accuracy: 0.6100"
    assert lines[1] == "Epoch: 002/025 | Validation accuracy: 0.0313"
    assert lines[2].endswith(": nan")
