"""Exact splits, stratified folds, class-balanced sampling and mini-batch assignment.

All randomness is ``seeded_hash`` of the seed and the row key, so results depend only on the seed
and the set of rows, never on row order, partitioning or task retries.

Ranking (``global_rank``) never windows over all rows or over a whole class: rows are cut into
buckets that are monotone in the sort order, the buckets are counted, and each row's rank is its
bucket's offset plus its position inside the bucket. Only one bucket's rows meet in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.functions.keys import hash_bucket, seeded_hash
from fundusflow.session import ensure_checkpoint_dir

DEFAULT_SEED = 42
RANK_BUCKET_BITS = 12
# A salted copy of a training row serves at most this many draws of the balanced sampler.
DRAWS_PER_KEY = 1 << 14


def global_rank(df: DataFrame, order: list[Column], bucket: Column, partition_by: list[str] = (),
                rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """0-based rank of each row within ``partition_by`` by ``order`` (no ties allowed).

    ``bucket`` must be non-decreasing along ``order``. With ``limit``, only rows ranked below it
    are returned, and buckets that start at or beyond it are dropped before any sorting.
    """
    part = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy(*part).orderBy("_bucket")) - F.col("_n"))
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < limit)
    offsets = offsets.drop("_n")
    # The offsets table has one row per (group, bucket): its size is set by the bucket count,
    # not by the data, so it can be broadcast when there are no groups or few of them.
    if not part:
        offsets = F.broadcast(offsets)
    joined = b.join(offsets, part + ["_bucket"])
    within = Window.partitionBy(*part, "_bucket").orderBy(*order)
    out = joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
    if limit is not None:
        out = out.where(F.col(rank_col) < limit)
    return out.drop("_bucket", "_offset")


def rank_by_key(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """0-based rank of each row by ``key``, whatever its values have in common.

    Rows are cut into sorted ranges of about equal size; a row's rank is its range's offset plus its
    place there. The ranges are checkpointed, so that both are taken from the same cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.checkpoint(eager=True).withColumn("_range", F.shiftright("_at", 33))
    counts = placed.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    # One row per range, i.e. per shuffle partition.
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    offsets = F.broadcast(counts.select("_range", (before - F.col("_first")).alias("_shift")))
    return placed.join(offsets, "_range").withColumn(rank_col, F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def split_train_size(n: int, fraction: float = 0.8) -> int:
    return int(math.floor(fraction * n + 0.5))


def exact_split(rows: DataFrame, key: str = "id_code", fraction: float = 0.8,
                sizes: tuple[int, int] | None = None, seed: int = DEFAULT_SEED,
                n_rows: int | None = None) -> DataFrame:
    """Disjoint 'train' / 'val' split of exact sizes, not stratified.

    Rows are ordered by a seeded hash of the key; the first n_train are 'train'. ``sizes`` must
    sum to the row count.
    """
    n = rows.count() if n_rows is None else n_rows
    if sizes is not None:
        if sum(sizes) != n:
            raise ValueError(f"split sizes {sizes} do not sum to the {n} input rows")
        n_train = sizes[0]
    else:
        n_train = split_train_size(n, fraction)
    h = seeded_hash(seed, "split", F.col(key))
    ranked = global_rank(rows.withColumn("_h", h), [F.col("_h"), F.col(key)],
                         hash_bucket(F.col("_h"), RANK_BUCKET_BITS), rank_col="_rank")
    return (ranked.withColumn("split", F.when(F.col("_rank") < n_train, "train").otherwise("val"))
            .drop("_h", "_rank"))


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows per split, with a zero row for an empty split."""
    spark = split.sparkSession
    names = spark.createDataFrame([("train",), ("val",)], "split string")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "split", "left").select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def stratified_folds(rows: DataFrame, key: str = "qid", label: str = "label", k: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold 0..k-1 per row; within each label, fold sizes differ by at most one.

    Rows of a label are ranked by a seeded hash and dealt round-robin, starting at a seeded
    offset per label so that every fold is equally likely for every row over seeds.
    """
    h = seeded_hash(seed, "fold", F.col(key))
    ranked = global_rank(rows.withColumn("_h", h), [F.col("_h"), F.col(key)],
                         hash_bucket(F.col("_h"), RANK_BUCKET_BITS), partition_by=[label], rank_col="_rank")
    start = F.pmod(seeded_hash(seed, "fold-start", F.col(label)), F.lit(k))
    return ranked.withColumn("fold", F.pmod(F.col("_rank") + start, F.lit(k)).cast("int")).drop("_h", "_rank")


def class_sizes(rows: DataFrame, label: str = "diagnosis") -> list[tuple[int, int]]:
    """(class, rows) for every class present, in ascending class order.

    Collected to the driver: one row per class, a size fixed by the label set, not the data.
    """
    return [(r[0], r[1]) for r in rows.groupBy(label).count().orderBy(label).collect()]


def balanced_sample(train: DataFrame, n: int | None = None, seed: int = DEFAULT_SEED, epochs=(0,),
                    key: str = "id_code", label: str = "diagnosis") -> DataFrame:
    """Draws with replacement: a uniform class among those present, then a uniform row in it.

    This is what a weighted sampler does when each row weighs N / n_class: every class has the
    same total weight. Returns epoch, draw, key, label for every epoch in ``epochs``.

    Draws are joined to training rows on (class, rank in class, salt). A row of a small class is
    drawn many times, so such rows are copied ``salt`` times and their draws spread over the
    copies; no join key serves more than about DRAWS_PER_KEY draws, whatever the class sizes.
    """
    sizes = class_sizes(train, label)
    if not sizes:
        raise ValueError("balanced_sample needs at least one training row")
    n_total = sum(c for _, c in sizes)
    n = n_total if n is None else n
    k = len(sizes)
    epochs = list(epochs)
    classes = [c for c, _ in sizes]
    counts = [c for _, c in sizes]
    salts = [max(1, math.ceil(n * len(epochs) / (k * c * DRAWS_PER_KEY))) for c in counts]

    h_rank = seeded_hash(seed, "rank", F.col(key))
    ranked = global_rank(train.select(key, label).withColumn("_h", h_rank), [F.col("_h"), F.col(key)],
                         hash_bucket(F.col("_h"), RANK_BUCKET_BITS), partition_by=[label], rank_col="_row")
    class_salt = F.element_at(F.create_map(*[x for c, s in zip(classes, salts) for x in (F.lit(c), F.lit(s))]),
                              F.col(label))
    copies = ranked.withColumn("_salt", F.explode(F.sequence(F.lit(0), class_salt - 1))).drop("_h")

    spark = train.sparkSession
    total = n * len(epochs)
    n_parts = total // 200_000 + 1
    draws = spark.range(0, total, 1, n_parts)
    epoch_arr = F.array(*[F.lit(e) for e in epochs])
    draws = draws.select(
        F.element_at(epoch_arr, (F.col("id") / F.lit(n)).cast("int") + 1).alias("epoch"),
        (F.col("id") % F.lit(n)).alias("draw"))
    tag = F.concat_ws(":", F.col("epoch").cast("string"), F.col("draw").cast("string"))
    cls_idx = F.pmod(seeded_hash(seed, "class", tag), F.lit(k)).cast("int") + 1
    draws = draws.withColumn("_ci", cls_idx).select(
        "epoch", "draw",
        F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("_ci")).alias(label),
        F.pmod(seeded_hash(seed, "row", tag), F.element_at(F.array(*[F.lit(c) for c in counts]),
                                                             F.col("_ci"))).alias("_row"),
        F.pmod(seeded_hash(seed, "salt", tag), F.element_at(F.array(*[F.lit(s) for s in salts]),
                                                              F.col("_ci"))).cast("int").alias("_salt"))
    return (draws.join(copies, [label, "_row", "_salt"])
            .select(F.col("epoch").cast("int").alias("epoch"), "draw", key, label))


def copies_of(train: DataFrame, most: int, label: str = "diagnosis", draws: int = 1024) -> Column:
    """In how many places, ``most`` at most, to keep a row of each class.

    When ``balanced_sample`` draws as many rows as there are, a place then serves about ``draws`` of one row's draws at most.
    """
    sizes = class_sizes(train, label)
    if not sizes:
        return F.lit(1)
    each = sum(count for _, count in sizes) / len(sizes)
    copies = [(c, min(most, math.ceil(each / (count * draws)))) for c, count in sizes]
    return F.element_at(F.create_map(*[F.lit(x) for pair in copies for x in pair]), F.col(label))


def assign_batches(rows: DataFrame, size: int = 16, key: str = "id_code", shuffle: bool = False,
                   seed: int = DEFAULT_SEED, epoch: int = 0) -> DataFrame:
    """Ordered mini-batches: rank by key (or by a seeded permutation), batch = rank div size."""
    if shuffle:
        h = seeded_hash(seed, "batch", F.lit(epoch), F.col(key))
        ranked = global_rank(rows.withColumn("_h", h), [F.col("_h"), F.col(key)],
                             hash_bucket(F.col("_h"), RANK_BUCKET_BITS), rank_col="_rank").drop("_h")
    else:
        ranked = rank_by_key(rows, key, rank_col="_rank")
    return ranked.select(key, (F.col("_rank") / F.lit(size)).cast("bigint").alias("batch"),
                         (F.col("_rank") % F.lit(size)).cast("int").alias("slot"))


def class_weights(rows: DataFrame, label: str = "diagnosis", classes=(0, 1, 2, 3, 4)) -> DataFrame:
    """weight = N / n_class for every declared class (not N / (K n_class)).

    N counts every row, including rows of undeclared classes. A declared class without rows is
    an error rather than a division by zero.
    """
    spark = rows.sparkSession
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # one row per class
    total = sum(counts.values())
    missing = [c for c in classes if counts.get(c, 0) == 0]
    if missing:
        raise ValueError(f"class {missing[0]} has no rows; its weight N / n would divide by zero")
    data = [(c, counts[c], float(total) / counts[c]) for c in classes]
    return spark.createDataFrame(data, f"{label} int, n bigint, weight double")


def with_sample_weights(rows: DataFrame, weights: DataFrame, label: str = "diagnosis") -> DataFrame:
    """Attach each row's class weight (the weights table has one row per class)."""
    return rows.join(F.broadcast(weights.select(label, "weight")), label)
