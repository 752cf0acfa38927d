"""Image-head jobs: scoring the screening queue, the first Adam step, a class-weighted fit, and
the epoch training loop (balanced draws, augmentation, saves on improvement, the stop rule and
resumption).

The head is linear over the 16 x 16 normalised image (768 values) with 5 outputs. Rows stay on executors. Full-batch
steps are one Spark job each, which returns summed gradients (model-sized) to the driver; the epoch loop
updates on small batches inside long tasks.
"""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.functions.scalar import argmax
from fundusflow.operators import features as ft
from fundusflow.operators import heads as hd
from fundusflow.operators import learning as ln
from fundusflow.operators import sampling
from fundusflow.operators.images import PIXEL_FIELDS
from fundusflow.plans import grading
from fundusflow.session import ensure_checkpoint_dir, parquet_exists, work_dir
from fundusflow.sources import checkpoints as ck
from fundusflow.sources import files as fl
from fundusflow.sources import manifest as mf
from fundusflow.sources import sinks
from fundusflow.sources.tables import read_table

logger = logging.getLogger(__name__)

SEED = sampling.DEFAULT_SEED
SIZE = 16
N_CLASSES = 5
IMAGE_HEAD_SHAPE = [N_CLASSES, 3 * SIZE * SIZE]


# ---------------------------------------------------------------- scoring

def queue_files(spark: SparkSession, tables_dir: str, queue: DataFrame | None = None,
                pngs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(queued ids with a decodable test image and its path, checkpointed; queued ids without one).

    ``pngs`` are the files to look in, by default the whole test folder.
    """
    queue = queue if queue is not None else mf.clean_screening_queue(read_table(spark, tables_dir, "screening_queue"))
    pngs = pngs if pngs is not None else grading.flat_png_files(spark, tables_dir, fl.FLAT_TEST)
    # Queued files are found by name first, so that a small queue does not check a whole folder.
    pngs = pngs.join(queue.select("id_code"), "id_code", "left_semi")
    usable = grading.usable_images(queue.select("id_code"), pngs)
    ensure_checkpoint_dir(spark)
    usable = usable.checkpoint(eager=True)
    return usable, queue.join(usable, "id_code", "left_anti").select("id_code")


def queue_images(spark: SparkSession, tables_dir: str, queue: DataFrame | None = None,
                 pngs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(queued ids with a decodable test image and its pixels, queued ids without one)."""
    pngs = pngs if pngs is not None else grading.flat_png_files(spark, tables_dir, fl.FLAT_TEST)
    usable, missing = queue_files(spark, tables_dir, queue, pngs)
    return grading.with_pixels(usable, pngs).select("id_code", *PIXEL_FIELDS), missing


def load_image_head(spark: SparkSession, tables_dir: str, run_id: int | None = None):
    ckpts = read_table(spark, tables_dir, "checkpoints")
    run_id = ck.default_run(ckpts, IMAGE_HEAD_SHAPE) if run_id is None else run_id
    heads = ck.load_heads(ckpts, run_id)
    if None not in heads:
        raise ValueError(f"run {run_id} has no complete image head")
    w, b, _ = heads[None]
    return w, b.reshape(-1)


def score_queue_rows(images: DataFrame, weight: np.ndarray, bias: np.ndarray) -> DataFrame:
    scored = ft.score_images(images, ["id_code"], weight, bias, SIZE)
    return scored.select("id_code", argmax(F.col("logits")).alias("diagnosis"))


def score_screening_queue(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Predicted grade of every queued image with a decodable file; writes the submission CSV
    (id_code, diagnosis) and the list of queued ids without a decodable image."""
    out = (out_dir or work_dir(spark, "image-submission")).rstrip("/")
    weight, bias = load_image_head(spark, tables_dir, run_id)
    images, missing = queue_images(spark, tables_dir)
    missing.write.mode("overwrite").parquet(f"{out}/without_image")
    result = score_queue_rows(images, weight, bias)
    sinks.write_submission_csv(result, f"{out}/submission", ["id_code"])
    return spark.read.option("header", True).schema("id_code string, diagnosis int").csv(f"{out}/submission")


# ---------------------------------------------------------------- gradient steps

def _params_rows(weight: np.ndarray, bias: np.ndarray):
    rows = [("weight", i, float(v)) for i, v in enumerate(weight.reshape(-1))]
    rows += [("bias", i, float(v)) for i, v in enumerate(bias.reshape(-1))]
    return rows


def _pack(weight, bias):
    return np.concatenate([weight.reshape(-1), bias.reshape(-1)])


def _unpack(theta, k=N_CLASSES, d=3 * SIZE * SIZE):
    return theta[:k * d].reshape(k, d), theta[k * d:k * d + k]


def adam_first_step(spark: SparkSession, tables_dir: str, lr: float = 3e-5) -> DataFrame:
    """One Adam step of the 5 x 768 head from zero over all attached images as one batch."""
    att = grading.attached_images(spark, tables_dir).select("id_code", "diagnosis", *PIXEL_FIELDS)
    x = ft.image_features(att, ["diagnosis"], SIZE).withColumnRenamed("diagnosis", "y")
    k, d = IMAGE_HEAD_SHAPE
    w, b = np.zeros((k, d)), np.zeros(k)
    sums = hd.dense_softmax_gradients(x, w, b, "x", "y", n_classes=k)
    n = sums[k * d + k + 2]
    grad = sums[:k * d + k] / n
    theta = hd.Adam(lr).step(np.zeros(k * d + k), grad)
    w1, b1 = _unpack(theta)
    return spark.createDataFrame(_params_rows(w1, b1), "name string, idx int, param_value double")


def _fit_full_batch(rows: DataFrame, iterations: int, lr: float, sample_weight: str | None = None):
    k, d = IMAGE_HEAD_SHAPE
    w, b = np.zeros((k, d)), np.zeros(k)
    opt = hd.Adam(lr)
    for _ in range(iterations):
        sums = hd.dense_softmax_gradients(rows, w, b, "x", "y", sample_weight=sample_weight, n_classes=k)
        total = sums[k * d + k + 3]
        theta = opt.step(_pack(w, b), sums[:k * d + k] / total)
        w, b = _unpack(theta)
    return w, b


def _params_table(spark, run_id, epoch, w, b, fold=None):
    rows = [(run_id, fold, epoch, "weight", list(w.shape), w.reshape(-1).tolist()),
            (run_id, fold, epoch, "bias", list(b.shape), b.reshape(-1).tolist())]
    return spark.createDataFrame(rows, "run_id bigint, fold int, epoch int, name string, shape array<int>, param_values array<double>")


def fit_weighted_image_head(spark: SparkSession, tables_dir: str, iterations: int = 60, lr: float = 0.02,
                            seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Full-batch Adam on the class-weighted mean cross-entropy of the training split (weights
    N / n_class over the training rows; no resampling), then the validation predictions."""
    out = (out_dir or work_dir(spark, "weighted-head")).rstrip("/")
    images = grading.with_pixels(grading.split_rows(spark, tables_dir, seed=seed), grading.flat_png_files(spark, tables_dir))
    feats = ft.image_features(images, ["id_code", "diagnosis", "split"], SIZE)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(F.col("split") == "train")
    weights = sampling.class_weights(train.select("diagnosis"))
    rows = sampling.with_sample_weights(train, weights).withColumnRenamed("diagnosis", "y")
    w, b = _fit_full_batch(rows, iterations, lr, sample_weight="weight")
    sinks.write_parameter_table(_params_table(spark, 0, iterations, w, b), f"{out}/checkpoint")
    val = feats.where(F.col("split") == "val")
    pred = _predict(val, w, b)
    result = pred.select("id_code", "diagnosis", "predicted")
    result.write.mode("overwrite").parquet(f"{out}/predictions")
    feats.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def _predict(feats: DataFrame, w: np.ndarray, b: np.ndarray) -> DataFrame:
    """Predicted grade as a column expression: logits are dot products with literal rows of w."""
    def dot(row):
        coeffs = F.array(*[F.lit(float(v)) for v in row])
        return F.aggregate(F.zip_with(F.col("x"), coeffs, lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)

    logits = F.array(*[dot(w[k]) + F.lit(float(b[k])) for k in range(w.shape[0])])
    return feats.withColumn("predicted", argmax(logits))


# ---------------------------------------------------------------- epoch training

def log_batches(spark: SparkSession, path: str, epoch: int, every: int):
    """What ``learning.train_epoch`` calls after each round: writes its batches under ``path``, with loss reports among them.

    Rows are head, iteration, n, loss and, at every ``every``-th batch, the report: n_batches and mean_loss since the last
    one. A round that is repeated after an interruption writes the same file again.
    """
    done = 0

    def report(logs: dict[int, list[ln.BatchLog]]) -> None:
        nonlocal done
        rows = []
        for head, log in enumerate(logs[0]):
            reports = {at: (covered, mean) for at, covered, mean, _ in ln.loss_reports(log.losses, every, done)}
            for at, (_, mean) in reports.items():
                logger.info("Head %d | Epoch %03d | Batch %04d | Cost: %.4f | Avg Loss: %.4f", head, epoch + 1, at + 1, log.losses[at], mean)
            rows += [(head, i, log.sizes[i], log.losses[i], *reports.get(i, (None, None))) for i in range(done, len(log.losses))]
        schema = "head int, iteration int, n int, loss double, n_batches int, mean_loss double"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/epoch={epoch}/first={done}")
        done = len(logs[0][0].losses)

    return report


def train_image_head(spark: SparkSession, tables_dir: str, out_dir: str, epochs: int = 25, lr: float = 0.001,
                     batch_size: int = 16, seed: int = SEED, early_stop: bool = False,
                     report_every: int = 20, lookback: int = 4, stop_after_epoch: int | None = None):
    """The epoch loop shared by both training jobs; returns the history rows.

    Per epoch: balanced draws of n_train rows (seeded by epoch), seeded affine augmentation of each draw, 16 x 16
    features, and one Adam update per ``batch_size`` draws (see ``operators.learning``). Then the validation split is
    scored. The training row of an epoch tells loss and accuracy during its updates; with ``early_stop``, the
    training split is scored like the validation split, every batch and a loss report every ``report_every`` batches
    are written as they come, and the four-epoch rule is tested after saving.

    Parameters are saved under out_dir on each strict improvement of validation accuracy. The full state (parameters,
    Adam moments, history) is written after every epoch, and a run restarted with the same out_dir
    continues from it and produces the same later rows.
    """
    out = out_dir.rstrip("/")
    width = IMAGE_HEAD_SHAPE[1]
    pngs = grading.flat_png_files(spark, tables_dir)
    split = grading.split_rows(spark, tables_dir, seed=seed).checkpoint(eager=True)
    scored = split if early_stop else split.where(F.col("split") == "val")
    ft.image_features(grading.with_files(scored, pngs), ["split", "diagnosis"], SIZE).write.mode("overwrite").parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    train_keys = split.where(F.col("split") == "train").select("id_code", "diagnosis", "path")
    n_train = train_keys.count()
    turns = max(1, ln.turns_of(n_train, batch_size))
    # Compressed files are kept by turn and decoded there.
    copies = sampling.copies_of(train_keys, turns)
    kept = ln.keep_by_turn(pngs.select("path", "content").join(train_keys, "path").drop("path"), "id_code", copies, turns)

    learner = ln.Learner(np.zeros(N_CLASSES * (width + 1)), hd.Adam(lr))
    history, start, best_acc = _restore(spark, f"{out}/state", learner)
    if early_stop and _stopped(history, lookback):
        start = epochs
    for epoch in range(start, epochs):
        draws = sampling.balanced_sample(train_keys, n=n_train, seed=seed, epochs=[epoch]).select("draw", "id_code", copies.alias("copies"))
        drawn, drawn_turns = ln.drawn_by_turn(kept, draws, "id_code", turns, batch_size)
        drawn = drawn.withColumn("aug", F.concat_ws(":", F.col("place").cast("string"), F.col("id_code")))
        rows = ft.image_features(drawn, ["model", "turn", "place", "diagnosis"], SIZE, augment_key="aug", seed=seed, epoch=epoch)
        report = log_batches(spark, f"{out}/batch_log", epoch, report_every) if early_stop else None
        log = ln.train_epoch(rows.withColumnRenamed("diagnosis", "y"), drawn_turns, {0: [learner]}, ln.softmax_gradient, ["x", "y"],
                             batch_size, report)[0][0]
        scores = hd.softmax_scores(features, [ln.head_of(learner.theta, width)], label="diagnosis")
        train = scores.get(("train", 0)) if early_stop else (log.mean_loss(), log.accuracy())
        for phase, found in (("train", train), ("val", scores.get(("val", 0)))):
            history.append((epoch, phase, *(found or (None, None))))
        val_acc = history[-1][3]
        if val_acc is not None and val_acc > best_acc:
            best_acc = val_acc
            sinks.write_parameter_table(_params_table(spark, 0, epoch, *ln.head_of(learner.theta, width)), f"{out}/checkpoints")
        _save(spark, f"{out}/state", learner, history, best_acc, epoch)
        if epoch == stop_after_epoch or (early_stop and _stopped(history, lookback)):
            break
    kept.unpersist()
    hist = spark.createDataFrame(history, "epoch int, phase string, loss double, accuracy double")
    hist.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def _stopped(history, lookback=4) -> bool:
    accs = [a for _, phase, _, a in history if phase == "val" and a is not None]
    if len(accs) <= lookback:
        return False
    return accs[-1] < min(accs[-1 - lookback:-1])


def _save(spark: SparkSession, path: str, learner: ln.Learner, history: list, best: float, epoch: int) -> None:
    """Parameters, optimiser state and history after ``epoch``, one folder per epoch."""
    state = {"theta": learner.theta.tolist(), "slots": [slot.tolist() for slot in learner.optimizer.slots],
             "steps": learner.optimizer.steps, "history": history, "best": best}
    spark.createDataFrame([(json.dumps(state),)], "state string").write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _restore(spark: SparkSession, path: str, learner: ln.Learner) -> tuple[list, int, float]:
    """Bring a learner to the latest saved state; returns history, next epoch and best accuracy."""
    if not parquet_exists(spark, path):
        return [], 0, 0.0
    row = spark.read.parquet(path).orderBy(F.col("epoch").desc()).first()
    state = json.loads(row["state"])
    learner.theta = np.array(state["theta"])
    learner.optimizer.slots, learner.optimizer.steps = [np.array(slot) for slot in state["slots"]], state["steps"]
    return [tuple(h) for h in state["history"]], row["epoch"] + 1, state["best"]


def train_grade_classifier(spark: SparkSession, tables_dir: str, epochs: int = 25, lr: float = 0.001,
                           batch_size: int = 16, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Loss and accuracy per epoch and phase of the balanced, augmented training of the head."""
    out = out_dir or work_dir(spark, "grade-classifier")
    return train_image_head(spark, tables_dir, out, epochs, lr, batch_size, seed)


def train_with_early_stop(spark: SparkSession, tables_dir: str, epochs: int = 25, lr: float = 0.001,
                          batch_size: int = 16, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """As train_grade_classifier, plus batch loss reports, the four-epoch stop rule and resume."""
    out = out_dir or work_dir(spark, "grade-classifier-stop")
    return train_image_head(spark, tables_dir, out, epochs, lr, batch_size, seed, early_stop=True)


# ---------------------------------------------------------------- streaming entry points

def incremental_queue_scoring(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Stream the screening queue table and score each new id once (see streaming.queue_scoring)."""
    from fundusflow.streaming.queue_scoring import score_queue_incrementally

    out = out_dir or work_dir(spark, "queue-stream")
    return score_queue_incrementally(spark, f"{tables_dir}/screening_queue.parquet", tables_dir, out, run_id)
