import os

import numpy as np
import pytest

from fundusflow.operators import heads as hd
from fundusflow.plans import training


def test_adam_first_step_is_signed_learning_rate():
    opt = hd.Adam(lr=3e-5)
    g = np.array([0.5, -2.0, 0.0])
    step = opt.step(np.zeros(3), g)
    assert step[:2] == pytest.approx([-3e-5, 3e-5], rel=1e-6)
    assert step[2] == 0.0


def test_dense_gradients_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 6))
    y = rng.integers(0, 3, size=40)
    w, b = rng.normal(size=(3, 6)), rng.normal(size=3)
    df = spark.createDataFrame([(x[i].tolist(), int(y[i])) for i in range(40)], "x array<double>, y int").repartition(3)
    sums = hd.dense_softmax_gradients(df, w, b, n_classes=3)
    p = hd.softmax(hd.dense_logits(x, w, b))
    r = p.copy()
    r[np.arange(40), y] -= 1
    assert sums[:18] == pytest.approx((r.T @ x).reshape(-1))
    assert sums[18:21] == pytest.approx(r.sum(axis=0))
    assert sums[23] == 40


def test_resumed_training_gives_the_same_rows_and_the_stop_rule_holds(spark, sf001, scratch):
    whole = training.train_image_head(spark, sf001, os.path.join(scratch, "a"), epochs=6, early_stop=True)
    part = os.path.join(scratch, "b")
    training.train_image_head(spark, sf001, part, epochs=6, early_stop=True, stop_after_epoch=2)
    resumed = training.train_image_head(spark, sf001, part, epochs=6, early_stop=True)
    a = sorted(tuple(r) for r in whole.collect())
    b = sorted(tuple(r) for r in resumed.collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra[:2] == rb[:2]
        assert ra[2] == pytest.approx(rb[2], rel=1e-9) and ra[3] == pytest.approx(rb[3], rel=1e-9)
    # Every batch of 16 draws is logged, and reports cover the batches that were trained on.
    log = spark.read.parquet(os.path.join(scratch, "a", "batch_log")).where("epoch = 1").orderBy("iteration").collect()
    n_train = whole.sparkSession.read.parquet(os.path.join(scratch, "a", "features")).where("split = 'train'").count()
    assert sum(r.n for r in log) == n_train and [r.iteration for r in log] == list(range(-(-n_train // 16)))
    assert [(r.iteration, r.n_batches, r.mean_loss) for r in log if r.n_batches] == [(0, 1, log[0].loss)]
    accs = [r.accuracy for r in sorted(whole.where("phase = 'val'").collect(), key=lambda r: r.epoch)]
    for i in range(4, len(accs) - 1):
        assert not accs[i] < min(accs[i - 4:i])
