"""Linear classifier heads: scoring and gradient sums, distributed over Arrow batches.

Two feature kinds are supported: dense vectors (normalised image tensors) and bags of token ids
(each token adds its weight; padding 0 adds nothing). Parameters are broadcast to the tasks; each
task returns its partial sums as one packed vector; these are added up in groups, so that few model-sized vectors reach
the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundusflow.operators.arrow_rows import in_slices, list_column


def token_logits(tokens: np.ndarray, weight: np.ndarray, bias: float) -> np.ndarray:
    """z = bias + sum of weight[t] over non-zero tokens (repeats counted). tokens: (n, L)."""
    w = np.concatenate([[0.0], weight[1:]]) if weight.shape[0] > 0 else weight
    return bias + w[tokens].sum(axis=1)


def score_token_rows(rows: DataFrame, heads: dict, key: str = "qid", label: str | None = None) -> DataFrame:
    """One row per (row, fold head): key, the label column if named, fold, z and prob = sigmoid(z)."""
    sc = rows.sparkSession.sparkContext
    folds = sorted(heads)
    packed = sc.broadcast({f: (heads[f][0].reshape(-1), float(heads[f][1].reshape(-1)[0])) for f in folds})

    def run(batches):
        params = packed.value
        for batch in batches:
            ids = batch.column(key).to_pylist()
            toks = batch.column("tokens").to_pylist()
            if not ids:
                continue
            width = max(len(t) for t in toks)
            mat = np.zeros((len(toks), width), dtype=np.int64)
            for i, t in enumerate(toks):
                mat[i, :len(t)] = t
            out_ids, out_fold, out_z = [], [], []
            for f in folds:
                w, b = params[f]
                z = token_logits(mat, w, b)
                out_ids.extend(ids)
                out_fold.extend([f] * len(ids))
                out_z.extend(z.tolist())
            columns = {key: pa.array(out_ids, pa.string()), "fold": pa.array(out_fold, pa.int32()), "z": pa.array(out_z)}
            if label:
                columns[label] = pa.array(batch.column(label).to_pylist() * len(folds), pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    kept = [label] if label else []
    schema = f"{key} string, fold int, z double" + "".join(f", {c} double" for c in kept)
    scored = rows.select(key, "tokens", *kept).mapInArrow(run, schema)
    return scored.withColumn("prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))))


def dense_logits(x: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return x @ weight.T + bias


def predict_with_heads(features: DataFrame, heads: list) -> DataFrame:
    """One row per head and image: run_id, epoch, id_code, diagnosis, predicted (first largest logit).

    ``heads`` are rows of run_id, epoch, weight and bias; they are sent to every task.
    """
    sent = features.sparkSession.sparkContext.broadcast(
        [(h.run_id, h.epoch, np.reshape(h.weight, (len(h.bias), -1)), np.asarray(h.bias)) for h in heads])

    def run(batches):
        for batch in in_slices(batches, ROWS_AT_ONCE):
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for run_id, epoch, weight, bias in sent.value:
                predicted = dense_logits(x, weight, bias).argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(run_id, pa.int64()), len(x)), pa.repeat(pa.scalar(epoch, pa.int32()), len(x)),
                     batch.column("id_code"), batch.column("diagnosis"), pa.array(predicted, pa.int32())],
                    ["run_id", "epoch", "id_code", "diagnosis", "predicted"])

    schema = "run_id bigint, epoch int, id_code string, diagnosis int, predicted int"
    return features.select("id_code", "diagnosis", "x").mapInArrow(run, schema)


def softmax(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    return e / e.sum(axis=1, keepdims=True)


#: Rows of features that are worked on at a time; copies of more would take hundreds of MB.
ROWS_AT_ONCE = 1024
#: Tasks whose sums are added up together, on the way to the driver.
FAN_IN = 32
PART_SCHEMA = "task int, sums binary"


def sum_rows(parts: DataFrame, n_models: int, size: int) -> np.ndarray:
    """Add up per-task sums in two steps: packed vectors, one per task, then one for each of at most ``FAN_IN`` groups of tasks.

    Both steps add in the order of the tasks, so that a repeated job gives the same digits.
    """
    def added(batches):
        total, first = np.zeros(n_models * size), None
        for batch in batches:
            for task, values in zip(batch.column("task").to_pylist(), batch.column("sums")):
                total += np.frombuffer(values.as_py())
                first = task if first is None else first
        if first is not None:
            yield pa.RecordBatch.from_pydict({"task": pa.array([first], pa.int32()), "sums": [total.tobytes()]})

    grouped = parts.repartition(FAN_IN, F.col("task") % FAN_IN).sortWithinPartitions("task")
    found = sorted(grouped.mapInArrow(added, PART_SCHEMA).collect(), key=lambda row: row["task"])
    return sum((np.frombuffer(row["sums"]) for row in found), np.zeros(n_models * size)).reshape(n_models, size)


def _emit(sums: np.ndarray):
    task = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.RecordBatch.from_pydict({"task": task, "sums": [sums.tobytes()]})


def feature_spread(rows: DataFrame, features: str = "x") -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each feature over all rows; empty without rows."""
    first = rows.select(F.size(features).alias("n")).first()
    width = first["n"] if first else 0

    def run(batches):
        sums = np.zeros((3, width))
        for batch in in_slices(batches, ROWS_AT_ONCE):
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, width)
            sums += np.stack([x.sum(axis=0), (x * x).sum(axis=0), np.full(width, len(x))])
        yield _emit(sums)

    total, squares, count = sum_rows(rows.select(features).mapInArrow(run, PART_SCHEMA), 3, width)
    mean = total / count
    return mean, np.sqrt(np.maximum(squares / count - mean * mean, 0))


def dense_softmax_gradients(rows: DataFrame, weight: np.ndarray, bias: np.ndarray,
                            features: str = "x", label: str = "y", sample_weight: str | None = None,
                            n_classes: int = 5) -> np.ndarray:
    """Summed statistics of a multinomial head over all rows, one Spark job.

    Returns a flat vector: [grad_weight (K*D), grad_bias (K), loss_sum, correct, n, weight_sum],
    where gradients are sums of w * (softmax(z) - onehot(y)) x and loss is w * cross-entropy.
    """
    sc = rows.sparkSession.sparkContext
    params = sc.broadcast((weight, bias))
    k, d = weight.shape
    size = k * d + k + 4
    cols = [features, label] + ([sample_weight] if sample_weight else [])

    def run(batches):
        w, b = params.value
        acc = np.zeros(size, dtype=np.float64)
        for batch in in_slices(batches, ROWS_AT_ONCE):
            if batch.num_rows == 0:
                continue
            x = batch.column(features).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, d)
            y = np.asarray(batch.column(label).to_pylist(), dtype=np.int64)
            sw = (np.asarray(batch.column(sample_weight).to_pylist(), dtype=np.float64)
                  if sample_weight else np.ones(len(y)))
            z = dense_logits(x, w, b)
            p = softmax(z)
            m = z.max(axis=1)
            lse = m + np.log(np.exp(z - m[:, None]).sum(axis=1))
            loss = lse - z[np.arange(len(y)), y]
            r = p.copy()
            r[np.arange(len(y)), y] -= 1.0
            r *= sw[:, None]
            acc[:k * d] += (r.T @ x).reshape(-1)
            acc[k * d:k * d + k] += r.sum(axis=0)
            pred = np.argmax(z, axis=1)
            acc[k * d + k] += float((sw * loss).sum())
            acc[k * d + k + 1] += float((pred == y).sum())
            acc[k * d + k + 2] += len(y)
            acc[k * d + k + 3] += float(sw.sum())
        yield _emit(acc[None, :])

    parts = rows.select(*cols).mapInArrow(run, PART_SCHEMA)
    return sum_rows(parts, 1, size)[0]


class Adam:
    """Adam (Kingma and Ba, 2015) with bias correction. ``slots`` and ``steps`` are its state."""

    def __init__(self, lr: float = 3e-5, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps
        self.steps, self.slots = 0, [np.zeros(1), np.zeros(1)]

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.steps += 1
        mean, square = self.slots
        mean = self.beta1 * mean + (1 - self.beta1) * grad
        square = self.beta2 * square + (1 - self.beta2) * grad * grad
        self.slots = [mean, square]
        scale = np.sqrt(square / (1 - self.beta2 ** self.steps)) + self.eps
        return params - self.lr / (1 - self.beta1 ** self.steps) * mean / scale


class Momentum:
    """Gradient descent whose velocity keeps ``momentum`` of itself. ``slots`` and ``steps`` are its state."""

    def __init__(self, lr: float = 0.001, momentum: float = 0.9):
        self.lr, self.momentum = lr, momentum
        self.steps, self.slots = 0, [np.zeros(1)]

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.slots = [self.momentum * self.slots[0] + grad]
        return params - self.lr * self.slots[0]


def token_confusion(rows: DataFrame, weights: np.ndarray, biases: np.ndarray, fold_col: str = "fold",
                    label: str = "label", threshold: float = 0.5) -> np.ndarray:
    """(k, 4) counts of (label, prediction) pairs, index 2*label + pred, of each fold model on
    its own fold's rows, with prediction sigmoid(z) > threshold."""
    sc = rows.sparkSession.sparkContext
    params = sc.broadcast((weights, biases))
    k = weights.shape[0]

    def run(batches):
        w, b = params.value
        acc = np.zeros((k, 4), dtype=np.float64)
        for bt in batches:
            if bt.num_rows == 0:
                continue
            toks = np.asarray(bt.column("tokens").to_pylist(), dtype=np.int64)
            y = np.asarray(bt.column(label).to_pylist(), dtype=np.float64).astype(np.int64)
            fold = np.asarray(bt.column(fold_col).to_pylist(), dtype=np.int64)
            for m in range(k):
                use = fold == m
                if not use.any():
                    continue
                wm = w[m].copy()
                wm[0] = 0.0
                z = b[m] + wm[toks[use]].sum(axis=1)
                pred = (1.0 / (1.0 + np.exp(-z)) > threshold).astype(np.int64)
                acc[m] += np.bincount(2 * y[use] + pred, minlength=4)[:4]
        yield _emit(acc)

    parts = rows.select("tokens", label, fold_col).mapInArrow(run, PART_SCHEMA)
    return sum_rows(parts, k, 4)


def binary_macro_f1(counts: np.ndarray) -> float:
    """Macro F1 over the classes seen (as label or prediction) from [tn, fp, fn, tp] counts."""
    tn, fp, fn, tp = counts
    scores = []
    for tp_c, n_true, n_pred in ((tn, tn + fp, tn + fn), (tp, tp + fn, tp + fp)):
        if n_true + n_pred > 0:
            scores.append(2.0 * tp_c / (n_true + n_pred))
    return float(np.mean(scores)) if scores else 0.0


def softmax_scores(rows: DataFrame, heads: list[tuple[np.ndarray, np.ndarray]], by: str = "split", features: str = "x", label: str = "y") -> dict:
    """Mean cross-entropy and accuracy of each head (weight, bias) in each group of rows: {(group, head): (loss, accuracy)}."""
    sent = rows.sparkSession.sparkContext.broadcast(heads)

    def run(batches):
        for batch in in_slices(batches, ROWS_AT_ONCE):
            if not batch.num_rows:
                continue
            x = batch.column(features).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y = batch.column(label).to_numpy(zero_copy_only=False)
            for head, (weight, bias) in enumerate(sent.value):
                z = dense_logits(x, weight, bias)
                loss = -np.log(np.maximum(softmax(z)[np.arange(len(y)), y], 1e-300))
                yield pa.RecordBatch.from_pydict({
                    by: batch.column(by), "head": np.full(len(y), head, np.int32), "loss": loss.astype(np.float64),
                    "correct": (z.argmax(axis=1) == y).astype(np.float64)})

    schema = f"{by} {rows.schema[by].dataType.simpleString()}, head int, loss double, correct double"
    # Decimals add up to the same digits in any order.
    loss = F.sum(F.col("loss").cast("decimal(28, 12)")).cast("double") / F.count("loss")
    scored = rows.select(by, features, label).mapInArrow(run, schema).groupBy(by, "head")
    found = scored.agg(loss.alias("loss"), F.avg("correct").alias("accuracy")).collect()
    return {(r[by], r["head"]): (r["loss"], r["accuracy"]) for r in found}


def head_logits(rows: DataFrame, weight: np.ndarray, bias: np.ndarray, keep: list[str], features: str = "x",
                head: str | None = None) -> DataFrame:
    """``keep`` columns and the ``logits`` of a linear head; with ``head``, that column says which of several scores a row."""
    sent = rows.sparkSession.sparkContext.broadcast((weight, bias))
    schema = ", ".join([*(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep), "logits array<double>"])

    def run(batches):
        for batch in in_slices(batches, ROWS_AT_ONCE):
            if not batch.num_rows:
                continue
            x = batch.column(features).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            weights, biases = sent.value
            if head is None:
                z = dense_logits(x, weights, biases)
            else:
                own = batch.column(head).to_numpy(zero_copy_only=False)
                z = np.empty((len(x), biases.shape[1]))
                for number in np.unique(own):
                    z[own == number] = dense_logits(x[own == number], weights[number], biases[number])
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, list_column(list(z), np.float64)], [*keep, "logits"])

    return rows.select(*dict.fromkeys([*keep, features])).mapInArrow(run, schema)
