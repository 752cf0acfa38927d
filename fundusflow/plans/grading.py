"""Grading-manifest and image-set jobs: clean the manifest, attach decoded images, split, weight,
sample and batch the labelled images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.operators import sampling
from fundusflow.session import ensure_checkpoint_dir, work_dir
from fundusflow.sources import files as fl
from fundusflow.sources import manifest as mf
from fundusflow.sources.tables import read_table

SEED = sampling.DEFAULT_SEED


# ---------------------------------------------------------------- building blocks

def grading_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.clean_grading_manifest(read_table(spark, tables_dir, "grading_rows"))


def flat_png_files(spark: SparkSession, tables_dir: str, folder: str = fl.FLAT_TRAIN) -> DataFrame:
    """'.png' files (any case) directly in one flat folder, with their id."""
    return with_ids(fl.files_in_folder(read_table(spark, tables_dir, "fundus_files"), folder))


def with_ids(files: DataFrame) -> DataFrame:
    """The '.png' files (any case) of a listing, with their id."""
    return files.where(fl.is_png_name(F.col("path"))).withColumn("id_code", fl.id_of(F.col("path")))


def usable_images(listed: DataFrame, png_files: DataFrame) -> DataFrame:
    """The listed ids that have a decodable file, with that file's path, height, width and channels.

    Files are checked where they are scanned and only their names and sizes move on. When an id has
    several decodable files (e.g. '.png' and '.PNG'), the smallest path wins.
    """
    checked = fl.decode_attempts(png_files, keep=["id_code"], pixels=False).where("ok")
    first = checked.groupBy("id_code").agg(F.min(F.struct("path", "height", "width", "channels")).alias("f"))
    return listed.join(first.select("id_code", "f.*"), "id_code")


def with_files(chosen: DataFrame, png_files: DataFrame) -> DataFrame:
    """The compressed files of chosen images, for a pass that decodes them. They meet by path; pixels are never shuffled."""
    return png_files.select("path", "length", "content").join(chosen.drop("height", "width", "channels"), "path")


def with_pixels(chosen: DataFrame, png_files: DataFrame) -> DataFrame:
    """Decode the files of chosen images."""
    listed = with_files(chosen, png_files)
    keep = [name for name in listed.columns if name not in ("length", "content")]
    return fl.decode_attempts(listed, keep=keep, from_scan=False).where("ok").drop("ok", "length")


def usable_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest id with a decodable training image, without its pixels."""
    manifest = grading_manifest(spark, tables_dir).select("id_code", "diagnosis")
    return usable_images(manifest, flat_png_files(spark, tables_dir))


def attached_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows with their decoded image: id_code, diagnosis, path, height, width, channels, data."""
    return with_pixels(usable_labelled(spark, tables_dir), flat_png_files(spark, tables_dir))


def attached_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows with the compressed file of their image: path, length, content, id_code, diagnosis."""
    return with_files(usable_labelled(spark, tables_dir), flat_png_files(spark, tables_dir))


def usable_labelled_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id_code, diagnosis, path) of every manifest id with a decodable training image, checkpointed.

    The keys are what the split and the sampler rank; checkpointing them cuts the lineage (the
    file check) so that counting and ranking do not repeat it, and a lost executor does not either.
    """
    ensure_checkpoint_dir(spark)
    return usable_labelled(spark, tables_dir).select("id_code", "diagnosis", "path").checkpoint(eager=True)


def split_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    keys = usable_labelled_keys(spark, tables_dir)
    return sampling.exact_split(keys, "id_code", fraction=fraction, seed=seed)


# ---------------------------------------------------------------- jobs

def clean_grading_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current manifest (one row per id, sorted by id) and the quarantine of bad rows.

    Returns the manifest read back from the written table.
    """
    out = (out_dir or work_dir(spark, "grading-manifest")).rstrip("/")
    rows = read_table(spark, tables_dir, "grading_rows")
    manifest = mf.clean_grading_manifest(rows)
    (manifest.repartitionByRange("id_code").sortWithinPartitions("id_code")
     .write.mode("overwrite").parquet(f"{out}/manifest"))
    mf.bad_manifest_rows(rows).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/manifest")


def ingest_manifest_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current manifest from CSV files (``tables_dir`` is their folder, or one file).

    Lines that cannot be read are written to ``<out>/rejected_lines`` with their text.
    """
    out = (out_dir or work_dir(spark, "csv-manifest")).rstrip("/")
    rows, unread = mf.read_manifest_csv(spark, tables_dir)
    unread.write.mode("overwrite").parquet(f"{out}/rejected_lines")
    return mf.clean_grading_manifest(rows)


def bad_manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.bad_manifest_rows(read_table(spark, tables_dir, "grading_rows"))


def clean_screening_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.clean_screening_queue(read_table(spark, tables_dir, "screening_queue"))


def grade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.grade_counts(grading_manifest(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.class_weights(grading_manifest(spark, tables_dir))


def sample_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    manifest = grading_manifest(spark, tables_dir).select("id_code", "diagnosis").checkpoint(eager=True)
    weights = sampling.class_weights(manifest)
    return sampling.with_sample_weights(manifest, weights).select("id_code", "diagnosis", "weight")


def ids_of_grade(spark: SparkSession, tables_dir: str, grade: int = 4) -> DataFrame:
    return mf.ids_of_grade(grading_manifest(spark, tables_dir), grade)


def image_file_paths(spark: SparkSession, tables_dir: str, root: str = fl.DEFAULT_ROOT,
                     sorted_folder: str = "train_by_grade") -> DataFrame:
    return mf.image_file_paths(grading_manifest(spark, tables_dir), root, sorted_folder)


def attach_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest id with its decodable training image and the image's size."""
    return usable_labelled(spark, tables_dir).select("id_code", "diagnosis", "path", "height", "width", "channels")


def listed_without_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest ids with no decoded training image: 'unreadable' if a file exists, else 'no_file'."""
    manifest = grading_manifest(spark, tables_dir)
    attempts = fl.decode_attempts(flat_png_files(spark, tables_dir), keep=["id_code"], pixels=False)
    per_id = attempts.groupBy("id_code").agg(F.max(F.col("ok").cast("int")).alias("any_ok"))
    return (manifest.join(per_id, "id_code", "left")
            .where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
            .select("id_code", "diagnosis",
                    F.when(F.col("any_ok").isNull(), "no_file").otherwise("unreadable").alias("reason")))


def unlisted_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'.png' files in the flat training folder whose id no cleaned manifest row has."""
    manifest = grading_manifest(spark, tables_dir)
    return (flat_png_files(spark, tables_dir).join(manifest.select("id_code"), "id_code", "left_anti")
            .select("path", "id_code"))


def exact_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    return split_rows(spark, tables_dir, fraction, seed).select("id_code", "diagnosis", "split")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.split_sizes(split_rows(spark, tables_dir))


def balanced_sample(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = SEED,
                    epoch: int = 0) -> DataFrame:
    train = split_rows(spark, tables_dir, seed=seed).where(F.col("split") == "train").checkpoint(eager=True)
    return sampling.balanced_sample(train, n=n, seed=seed, epochs=[epoch]).drop("epoch")


def epoch_training_draws(spark: SparkSession, tables_dir: str, epochs: int = 25, seed: int = SEED,
                         batch_size: int = 16) -> DataFrame:
    """Balanced draws of every epoch at once (one join), cut into batches of ``batch_size``."""
    train = split_rows(spark, tables_dir, seed=seed).where(F.col("split") == "train").checkpoint(eager=True)
    draws = sampling.balanced_sample(train, seed=seed, epochs=range(epochs))
    return draws.select("epoch", "draw", "id_code", "diagnosis",
                        (F.col("draw") / F.lit(batch_size)).cast("bigint").alias("batch"))


def assign_batches(spark: SparkSession, tables_dir: str, split: str = "val", size: int = 16,
                   shuffle: bool = False, seed: int = SEED, epoch: int = 0) -> DataFrame:
    rows = split_rows(spark, tables_dir, seed=seed).where(F.col("split") == split)
    return sampling.assign_batches(rows, size=size, shuffle=shuffle, seed=seed, epoch=epoch)


def split_weight_draw_summary(spark: SparkSession, tables_dir: str, seed: int = SEED,
                              grades=mf.GRADES) -> DataFrame:
    """Per grade after an exact 80/20 split: training rows, weight n_train / rows, balanced draws."""
    train = split_rows(spark, tables_dir, seed=seed).where(F.col("split") == "train").checkpoint(eager=True)
    weights = sampling.class_weights(train, classes=grades)
    draws = (sampling.balanced_sample(train, seed=seed, epochs=[0])
             .groupBy("diagnosis").agg(F.count(F.lit(1)).alias("draws")))
    return (weights.join(draws, "diagnosis", "left")
            .select("diagnosis", F.col("n").alias("train_rows"), "weight",
                    F.coalesce("draws", F.lit(0)).cast("bigint").alias("draws")))


def sort_images_by_grade(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         classes=mf.GRADES) -> DataFrame:
    """Copy each listed training image into <out>/<version>/<grade>/<id_code>.png; inputs stay in place.

    Returns the rows written (id_code, diagnosis, source_path, content). Listed ids without a
    file are written to <out>/_listed_without_file. The version depends on the rows alone: a second
    run changes nothing, and after a regrade no old copy stands beside the new ones. The table
    <out>/_current names the folder of the latest run.
    """
    from fundusflow.sources.sinks import version_of, write_files_by_class

    out = (out_dir or work_dir(spark, "sorted-images")).rstrip("/")
    manifest = grading_manifest(spark, tables_dir).where(F.col("diagnosis").isin(*classes))
    pngs = flat_png_files(spark, tables_dir).select("id_code", F.col("path").alias("source_path"), "content")
    # Which file of an id is copied is settled on names; contents then meet the chosen ones once, on their way to the copy.
    first = pngs.groupBy("id_code").agg(F.min("source_path").alias("source_path"))
    ensure_checkpoint_dir(spark)
    chosen = manifest.select("id_code", "diagnosis").join(first, "id_code").checkpoint(eager=True)
    rows = pngs.drop("id_code").join(chosen, "source_path").select("id_code", "diagnosis", "source_path", "content")
    hashes = pngs.select("source_path", F.xxhash64("content").alias("hash"))
    folder = f"{out}/{version_of(hashes.join(chosen, 'source_path'))}"
    write_files_by_class(rows, folder, "diagnosis", "id_code", "content", suffix=".png")
    spark.createDataFrame([(folder,)], "folder string").write.mode("overwrite").parquet(f"{out}/_current")
    (manifest.join(chosen, "id_code", "left_anti").select("id_code", "diagnosis")
     .write.mode("overwrite").parquet(f"{out}/_listed_without_file"))
    return rows


def incremental_manifest_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the grading rows table into the upserted manifest (see streaming.manifest_ingest)."""
    from fundusflow.streaming.manifest_ingest import ingest_manifest

    out = out_dir or work_dir(spark, "manifest-stream")
    return ingest_manifest(spark, f"{tables_dir}/grading_rows.parquet", out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NORMALISED_ID = r"regexp_replace(lower(regexp_replace(id_code, '^\s+|\s+$', '', 'g')), '\.png$', '')"

CLEAN_GRADING_MANIFEST_SQL = f"""
WITH n AS (SELECT {_NORMALISED_ID} AS id_code, diagnosis, graded_at, delivered_at FROM grading_rows),
v AS (SELECT * FROM n WHERE regexp_full_match(id_code, '[0-9a-f]{{12}}') AND diagnosis BETWEEN 0 AND 4),
r AS (SELECT *, rank() OVER (PARTITION BY id_code
        ORDER BY (graded_at IS NOT NULL) DESC, graded_at DESC, delivered_at DESC) AS rk FROM v),
t AS (SELECT id_code, min(diagnosis) AS lo, max(diagnosis) AS hi, max(graded_at) AS g, max(delivered_at) AS d
      FROM r WHERE rk = 1 GROUP BY id_code)
SELECT id_code, hi AS diagnosis, g AS graded_at, d AS delivered_at FROM t WHERE lo = hi
"""

BAD_MANIFEST_ROWS_SQL = f"""
WITH raw AS (SELECT *, {_NORMALISED_ID} AS nid FROM grading_rows),
tagged AS (
  SELECT *, CASE WHEN NOT coalesce(regexp_full_match(nid, '[0-9a-f]{{12}}'), false) THEN 'bad_id'
                 WHEN diagnosis IS NULL THEN 'no_grade'
                 WHEN diagnosis NOT BETWEEN 0 AND 4 THEN 'grade_out_of_range' END AS reason
  FROM raw),
v AS (SELECT * FROM tagged WHERE reason IS NULL),
r AS (SELECT nid, diagnosis, rank() OVER (PARTITION BY nid
        ORDER BY (graded_at IS NOT NULL) DESC, graded_at DESC, delivered_at DESC) AS rk FROM v),
c AS (SELECT nid FROM r WHERE rk = 1 GROUP BY nid HAVING min(diagnosis) <> max(diagnosis))
SELECT id_code, diagnosis, source_file, graded_at, delivered_at, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT id_code, diagnosis, source_file, graded_at, delivered_at, 'conflict' FROM v WHERE nid IN (SELECT nid FROM c)
"""

CLEAN_SCREENING_QUEUE_SQL = f"""
SELECT id_code, min(queued_at) AS first_queued_at
FROM (SELECT {_NORMALISED_ID} AS id_code, queued_at FROM screening_queue)
WHERE regexp_full_match(id_code, '[0-9a-f]{{12}}') GROUP BY id_code
"""

_MANIFEST_CTE = f"WITH m AS ({CLEAN_GRADING_MANIFEST_SQL})"

GRADE_COUNTS_SQL = _MANIFEST_CTE + """
SELECT g.diagnosis, coalesce(c.n, 0)::BIGINT AS n,
       coalesce(c.n, 0) / nullif((SELECT count(*) FROM m), 0) AS share
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS diagnosis) g
LEFT JOIN (SELECT diagnosis, count(*) AS n FROM m GROUP BY diagnosis) c USING (diagnosis)
"""

CLASS_WEIGHTS_SQL = _MANIFEST_CTE + """
SELECT diagnosis, count(*)::BIGINT AS n, (SELECT count(*) FROM m) / count(*) AS weight
FROM m WHERE diagnosis BETWEEN 0 AND 4 GROUP BY diagnosis
"""

SAMPLE_WEIGHTS_SQL = _MANIFEST_CTE + """
SELECT id_code, diagnosis, (SELECT count(*) FROM m) / count(*) OVER (PARTITION BY diagnosis) AS weight FROM m
"""

IDS_OF_GRADE_SQL = _MANIFEST_CTE + "SELECT id_code FROM m WHERE diagnosis = 4"

IMAGE_FILE_PATHS_SQL = _MANIFEST_CTE + """
SELECT id_code, diagnosis,
       'file:/data/retina/train_images/' || id_code || '.png' AS flat_path,
       'file:/data/retina/train_by_grade/' || CAST(diagnosis AS VARCHAR) || '/' || id_code || '.png' AS class_path
FROM m
"""

UNLISTED_IMAGE_FILES_SQL = _MANIFEST_CTE + r"""
SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\.png$', '') AS id_code
FROM fundus_files
WHERE starts_with(path, 'file:/data/retina/train_images/')
  AND NOT contains(substr(path, length('file:/data/retina/train_images/') + 1), '/')
  AND lower(path) LIKE '%.png'
  AND regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\.png$', '') NOT IN (SELECT id_code FROM m)
"""
