"""Saved heads, thresholds, image steps and log lines, on small made-up rows with hand-worked answers."""

import datetime as dt

import numpy as np
import pytest

from fundusflow.operators import heads as hd
from fundusflow.operators import history as hs
from fundusflow.operators import images as im
from fundusflow.operators import metrics as mt
from fundusflow.operators import pixels as px
from fundusflow.sources import checkpoints as ck
from fundusflow.sources.tables import SCHEMAS


def test_only_unambiguous_complete_heads_are_used(spark):
    def rows(run, epoch, weights=1, values=4, bias_shape=2):
        yield from [(run, None, epoch, "weight", [2, 2], [1.0] * values)] * weights
        yield run, None, epoch, "bias", [bias_shape], [0.0] * bias_shape

    table = spark.createDataFrame(
        [*rows(1, 0), *rows(1, 1, weights=2), *rows(2, 0, values=3), *rows(3, 0, weights=0), *rows(4, 0, bias_shape=3)],
        SCHEMAS["checkpoints"])
    assert [(r.run_id, r.epoch) for r in ck.complete_heads(table, [2, 2]).collect()] == [(1, 0)]


def test_each_head_predicts_each_image(spark):
    class Head:
        def __init__(self, run_id, weight, bias):
            self.run_id, self.epoch, self.weight, self.bias = run_id, 0, weight, bias

    features = spark.createDataFrame([("a", 1, [1.0, 0.0]), ("b", 0, [0.0, 1.0])], "id_code string, diagnosis int, x array<double>")
    heads = [Head(1, [1.0, 0.0, 0.0, 1.0], [0.0, 0.0]), Head(2, [0.0] * 4, [0.0, 0.0])]
    found = {(r.run_id, r.id_code): r.predicted for r in hd.predict_with_heads(features, heads).collect()}
    assert found == {(1, "a"): 0, (1, "b"): 1, (2, "a"): 0, (2, "b"): 0}


def test_thresholds_against_a_plain_count(spark):
    rng = np.random.default_rng(5)
    probs = [*rng.random(60).round(3).tolist(), 0.0, 1.0]
    labels = [float(p + rng.normal(0, 0.3) > 0.6) for p in probs]
    found = {round(r.threshold * 100): r for r in mt.threshold_scores(
        spark.createDataFrame(list(zip(probs, labels)), "mean_prob double, label double")).collect()}
    assert len(found) == 99
    expected = {}
    for t in range(1, 100):
        counts = np.zeros(4)
        for p, label in zip(probs, labels):
            counts[2 * int(label) + (p > t / 100)] += 1
        expected[t] = hd.binary_macro_f1(counts)
        assert found[t].n_flagged == counts[1] + counts[3] and found[t].macro_f1 == pytest.approx(expected[t])
    best = max(expected, key=lambda t: (round(expected[t], 12), -t))
    assert [t for t in found if found[t].chosen] == [best]
    assert mt.threshold_scores(spark.createDataFrame([], "mean_prob double, label double")).count() == 0


def test_steps_run_in_order_and_may_be_the_callers(spark):
    image = np.arange(12, dtype=np.uint8).reshape(2, 3, 2)
    df = spark.createDataFrame([("a", 2, 3, 2, image.tobytes())], "id_code string, height int, width int, channels int, data binary")
    plain = im.apply_steps(df, []).first()
    assert plain.shape == [2, 2, 3] and plain.tensor == pytest.approx((image.transpose(2, 0, 1) / 255).ravel())
    flipped = im.apply_steps(df, [lambda img: img[:, ::-1], px.to_rgb, px.to_tensor]).first()
    assert flipped.tensor == pytest.approx(px.to_tensor(px.to_rgb(image[:, ::-1])).ravel())


def test_log_lines(spark):
    def at(seconds):
        return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)

    log = [(7, None, 0, "train", i, 16, 1.0 if i else None, at(i)) for i in range(21)]
    log += [(7, None, 2, "val", 0, 16, 0.5, at(725.4)), (7, 1, 9, "train", 0, 16, 0.5, at(9999))]
    metrics = [(7, None, 0, "train", "accuracy", m, at(1)) for m in (0.5, 0.6125)]
    metrics += [(7, None, 0, "val", "accuracy", 0.58, at(1)), (7, None, 1, "val", "accuracy", 0.7, at(2))]
    lines = hs.log_lines(spark.createDataFrame(log, SCHEMAS["batch_losses"]), spark.createDataFrame(metrics, SCHEMAS["epoch_metrics"]))
    assert {(r.kind, r.epoch, r.iteration): r.line for r in lines.collect()} == {
        ("batch", 0, 0): "Epoch 001/003 | Batch: 001/021 | Cost: nan | Avg Loss: nan",
        ("batch", 0, 20): "Epoch 001/003 | Batch: 021/021 | Cost: 1.0000 | Avg Loss: 1.0000",
        ("epoch", 0, None): "Epoch: 001/003 Train Acc.: 61.25 | Validation Acc.: 58.00",
        ("end", None, None): "Training complete in 12m 5s",
    }
