"""Training histories: batch logs and per-epoch metrics of any number of runs.

Groups are (run_id, fold) with a null fold as its own group; Spark's grouping already treats
null as a value, and joins on fold use null-safe equality. Windows only ever span one run's
epochs (a few dozen rows); everything over batches is a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.functions.scalar import zero_pad

BATCH_KEY = ["run_id", "fold", "epoch", "phase", "iteration"]
RUN_KEY = ["run_id", "fold"]


def clean_batch_log(log: DataFrame) -> DataFrame:
    """One row per logged batch: the copy with the latest logged_at, then the smaller loss
    (nulls last); n_logged counts every raw copy."""
    pick = F.struct(F.col("logged_at"), F.col("loss").isNotNull().alias("has_loss"),
                    (-F.col("loss")).alias("neg_loss"), F.col("n"), F.col("loss"))
    return (log.groupBy(*BATCH_KEY)
            .agg(F.max(pick).alias("p"), F.count(F.lit(1)).cast("int").alias("n_logged"))
            .select(*BATCH_KEY, F.col("p.n").alias("n"), F.col("p.loss").alias("loss"),
                    F.col("p.logged_at").alias("logged_at"), "n_logged"))


def epoch_loss(clean_log: DataFrame) -> DataFrame:
    """Batch-size-weighted mean loss per run, fold, epoch and phase (null-loss batches skipped)."""
    counted = F.col("loss").isNotNull()
    n_rows = F.sum(F.when(counted, F.col("n")).otherwise(F.lit(0))).cast("bigint")
    weighted = F.sum(F.when(counted, F.col("loss") * F.col("n")))
    return (clean_log.groupBy("run_id", "fold", "epoch", "phase")
            .agg(n_rows.alias("n_rows"), weighted.alias("_w"))
            .select("run_id", "fold", "epoch", "phase", "n_rows",
                    F.when(F.col("n_rows") > 0, F.col("_w") / F.col("n_rows")).alias("loss")))


def loss_report(clean_log: DataFrame, every: int = 20, phase: str = "train") -> DataFrame:
    """Running-loss reports at every logged iteration i with i mod p = 0, covering i-p+1 .. i.

    ``loss`` is that of the reporting batch itself.

    Each batch belongs to exactly one report window (the next multiple of p at or after it), so
    this is one aggregate by report, not a sliding window.
    """
    p = F.lit(every)
    report_at = (F.ceil(F.col("iteration") / p) * p).cast("int")
    rows = clean_log.where(F.col("phase") == phase).withColumn("report", report_at)
    return (rows.groupBy("run_id", "fold", "epoch", "report")
            .agg(F.max((F.col("iteration") == F.col("report")).cast("int")).alias("_logged"),
                 F.count("loss").cast("int").alias("n_batches"), F.avg("loss").alias("mean_loss"),
                 F.max(F.when(F.col("iteration") == F.col("report"), F.col("loss"))).alias("loss"))
            .where(F.col("_logged") == 1)
            .select("run_id", "fold", "epoch", F.col("report").alias("iteration"), "n_batches", "mean_loss", "loss"))


def validation_rows(metrics: DataFrame, phase: str = "val") -> DataFrame:
    return metrics.where(F.col("phase") == phase)


def mark_improvements(val: DataFrame) -> DataFrame:
    """saved = metric strictly above 0 and above every earlier non-null metric of the run."""
    before = Window.partitionBy(*RUN_KEY).orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.greatest(F.lit(0.0), F.coalesce(F.max("metric").over(before), F.lit(0.0)))
    return val.select(*RUN_KEY, "epoch", "metric",
                      F.coalesce(F.col("metric") > best_before, F.lit(False)).alias("saved"))


def _stop_flags(val: DataFrame, lookback: int = 4) -> DataFrame:
    rows = val.where(F.col("metric").isNotNull())
    order = Window.partitionBy(*RUN_KEY).orderBy("epoch")
    prev = order.rowsBetween(-lookback, -1)
    return rows.select(
        *RUN_KEY, "epoch", "metric",
        F.row_number().over(order).alias("_pos"),
        ((F.count("metric").over(prev) == lookback) & (F.col("metric") < F.min("metric").over(prev))).alias("_fires"))


def early_stop(val: DataFrame, lookback: int = 4) -> DataFrame:
    """First epoch whose metric is strictly below the minimum of the previous ``lookback`` rows."""
    flags = _stop_flags(val, lookback)
    first = F.min(F.when(F.col("_fires"), F.struct("epoch", "_pos")))
    return (flags.groupBy(*RUN_KEY).agg(first.alias("s"), F.count(F.lit(1)).alias("_rows"))
            .select(*RUN_KEY, F.col("s.epoch").alias("stop_epoch"),
                    F.coalesce(F.col("s._pos"), F.col("_rows")).cast("int").alias("kept_epochs")))


def best_epoch(val: DataFrame) -> DataFrame:
    """Highest metric above 0 per run, the earliest epoch on ties (one aggregate, no window)."""
    best = F.max(F.struct(F.col("metric"), (-F.col("epoch")).alias("neg_epoch")))
    return (val.where(F.col("metric") > 0).groupBy(*RUN_KEY).agg(best.alias("b"))
            .select(*RUN_KEY, (-F.col("b.neg_epoch")).cast("int").alias("best_epoch"),
                    F.col("b.metric").alias("best_metric")))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def training_history_report(val: DataFrame, epoch_losses: DataFrame, lookback: int = 4) -> DataFrame:
    """Per run and fold: epochs, saves, stop point, best kept epoch and the last kept val loss."""
    flags = _stop_flags(val, lookback)
    stop = early_stop(val, lookback)
    kept = (flags.join(stop, _null_safe_on(flags, stop, RUN_KEY))
            .select(*[flags[c] for c in RUN_KEY], "epoch", "metric", "_pos", "kept_epochs"))
    kept = kept.where(F.col("_pos") <= F.col("kept_epochs"))
    best = F.max(F.when(F.col("metric") > 0, F.struct(F.col("metric"), (-F.col("epoch")).alias("neg_epoch"))))
    kept_summary = kept.groupBy(*RUN_KEY).agg(best.alias("b"), F.max("epoch").alias("last_kept"))
    saves = mark_improvements(val).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"), F.sum(F.col("saved").cast("int")).cast("int").alias("n_saves"))

    out = saves.join(stop, _null_safe_on(saves, stop, RUN_KEY), "left").select(
        *[saves[c] for c in RUN_KEY], "n_epochs", "n_saves", "stop_epoch", "kept_epochs")
    out = out.join(kept_summary, _null_safe_on(out, kept_summary, RUN_KEY), "left").select(
        *[out[c] for c in RUN_KEY], "n_epochs", "n_saves", "stop_epoch",
        F.coalesce(F.col("kept_epochs"), F.lit(0)).cast("int").alias("kept_epochs"),
        (-F.col("b.neg_epoch")).cast("int").alias("best_epoch"), F.col("b.metric").alias("best_metric"),
        "last_kept")
    losses = epoch_losses.where(F.col("phase") == "val").select(
        F.col("run_id").alias("_r"), F.col("fold").alias("_f"), F.col("epoch").alias("_e"), "loss")
    cond = (out["run_id"] == losses["_r"]) & out["fold"].eqNullSafe(losses["_f"]) & (out["last_kept"] == losses["_e"])
    return out.join(losses, cond, "left").select(
        *RUN_KEY, "n_epochs", "n_saves", "stop_epoch", "kept_epochs", "best_epoch", "best_metric",
        F.col("loss").alias("final_val_loss"))


def format_metric_lines(val: DataFrame) -> DataFrame:
    """'Epoch: 003/025 | Validation accuracy: 0.6100' per validation row (half away from zero)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*RUN_KEY))
    value = F.when(F.col("metric").isNull(), F.lit("nan")).otherwise(
        F.format_string("%.4f", F.round(F.col("metric"), 4)))
    line = F.concat(F.lit("Epoch: "), zero_pad(F.col("epoch") + 1), F.lit("/"), zero_pad(F.col("_n")),
                    F.lit(" | Validation "), F.col("metric_name"), F.lit(": "), value)
    return val.withColumn("_n", n).select(*RUN_KEY, "epoch", line.alias("line"))


def _number(value, decimals: int):
    """Fixed decimals, halves away from zero; 'nan' for null."""
    text = F.format_string(f"%.{decimals}f", F.round(value, decimals))
    return F.when(value.isNull() | F.isnan(value), F.lit("nan")).otherwise(text)


def log_lines(raw_log: DataFrame, metrics: DataFrame, every: int = 20) -> DataFrame:
    """The lines that unfolded runs print: run_id, kind ('batch', 'epoch' or 'end'), epoch, iteration, line."""
    raw = raw_log.where(F.col("fold").isNull())
    log = clean_batch_log(raw)
    seconds = F.max("logged_at").cast("double") - F.min("logged_at").cast("double")
    runs = raw.groupBy("run_id").agg((F.max("epoch") + 1).alias("epochs"), seconds.alias("seconds"))
    sizes = log.where(F.col("phase") == "train").groupBy("run_id", "epoch").agg((F.max("iteration") + 1).alias("batches"))

    def counter(column):
        return F.coalesce(zero_pad(column), F.lit("nan"))

    def of_total(value, total):
        return F.concat(counter(F.col(value) + 1), F.lit("/"), counter(F.col(total)))

    batch = F.concat(F.lit("Epoch "), of_total("epoch", "epochs"), F.lit(" | Batch: "), of_total("iteration", "batches"),
                     F.lit(" | Cost: "), _number(F.col("loss"), 4), F.lit(" | Avg Loss: "), _number(F.col("mean_loss"), 4))
    batches = (loss_report(log, every).join(sizes, ["run_id", "epoch"]).join(runs, "run_id")
               .select("run_id", F.lit("batch").alias("kind"), "epoch", "iteration", batch.alias("line")))

    def best(phase):
        return F.max(F.when(F.col("phase") == phase, F.col("metric") * 100)).alias(phase)

    both = (metrics.where(F.col("fold").isNull() & (F.col("metric_name") == "accuracy") & F.col("phase").isin("train", "val"))
            .groupBy("run_id", "epoch").agg(best("train"), best("val"), F.count_distinct("phase").alias("phases"))
            .where("phases = 2").join(runs, "run_id", "left"))
    epoch = F.concat(F.lit("Epoch: "), of_total("epoch", "epochs"), F.lit(" Train Acc.: "), _number(F.col("train"), 2),
                     F.lit(" | Validation Acc.: "), _number(F.col("val"), 2))
    none = F.lit(None).cast("int")
    epochs = both.select("run_id", F.lit("epoch").alias("kind"), "epoch", none.alias("iteration"), epoch.alias("line"))

    minutes = F.floor(F.col("seconds") / 60)
    rest = F.round(F.col("seconds") - minutes * 60).cast("int")
    end = F.format_string("Training complete in %dm %ds", minutes, rest)
    ends = runs.select("run_id", F.lit("end").alias("kind"), none.alias("epoch"), none.alias("iteration"), end.alias("line"))
    return batches.unionByName(epochs).unionByName(ends)
