"""Session settings and shared-folder helpers.

Jobs that need to cut lineage or keep intermediate tables write under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is missing (a laptop or a test) do we
create a folder of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Image rows are wide (a few KB to a few hundred KB); keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app: str = "fundusflow", shuffle_partitions: int | None = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, Arrow, no web UI).

    With ``master=None`` the master and partition count come from spark-submit or the cluster.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local session without one gets a private folder.

    On a cluster a missing folder is an error, as each machine would write to a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="fundusflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/fundusflow-{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def spread(df, spark: SparkSession | None = None, min_partitions: int | None = None):
    """Round-robin repartition only when a heavy Python stage would otherwise run on too few tasks.

    Small inputs often arrive as one row group, i.e. one task; large inputs already arrive as many
    file splits, and then this is a no-op so that no bulk bytes are shuffled.
    """
    spark = spark or df.sparkSession
    target = min_partitions or default_parallelism(spark)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` (any file system Spark can read)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
