"""Labelled and unlabelled image manifests: normalise ids, validate, keep one current row per id.

The current grade of an id is chosen with one hash aggregate (partial aggregation on the map
side), not a window, so an id that holds a large share of the rows does not land in one task
with all its rows.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from fundusflow.functions.keys import is_valid_id, normalise_id
from fundusflow.session import ensure_checkpoint_dir
from fundusflow.sources.tables import SCHEMAS

GRADES = (0, 1, 2, 3, 4)


def read_manifest_csv(spark: SparkSession, path: str, table: str = "grading_rows") -> tuple[DataFrame, DataFrame]:
    """Manifest rows from one or more CSV files, and the lines that cannot be read (``file, line``).

    Each file's header says which column is which; columns of the table that it lacks are null. A line with
    too few or too many fields, or with a value that is not of its column's type, is rejected whole.
    Times without a zone are UTC.
    """
    first = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where("file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
             .groupBy("file_path").agg(F.min_by("value", "at").alias("header")))
    layouts: dict[str, list[str]] = {}
    for row in first.collect():  # one row per file
        layouts.setdefault(row["header"], []).append(unquote(row["file_path"]))

    table_schema = SCHEMAS[table]
    reader = spark.read.options(header=True, escape='"', timeZone="UTC", columnNameOfCorruptRecord="_line")
    parts = [spark.createDataFrame([], StructType([*table_schema, StructField("_line", StringType()), StructField("_file", StringType())]))]
    for header, files in layouts.items():
        names = [name.strip() for name in next(csv.reader([header.lstrip("\ufeff")]))]
        kinds = [table_schema[n].dataType if n in table_schema.names else StringType() for n in names]
        schema = StructType([*map(StructField, names, kinds), StructField("_line", StringType())])
        part = reader.schema(schema).csv(files)
        columns = [(F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in table_schema]
        parts.append(part.select(*columns, "_line", F.col("_metadata.file_path").alias("_file")))
    # Checkpointed, as rejected lines are known only once all columns have been parsed.
    ensure_checkpoint_dir(spark)
    parsed = reduce(DataFrame.union, parts).checkpoint(eager=True)
    unread = parsed.where(F.col("_line").isNotNull()).select(F.col("_file").alias("file"), F.col("_line").alias("line"))
    return parsed.where(F.col("_line").isNull()).select(*table_schema.names), unread


def _row_problem(nid: Column, diagnosis: Column, grades=GRADES) -> Column:
    """First reason a raw grading row cannot be used, or null when it is valid."""
    return (F.when(~is_valid_id(nid), F.lit("bad_id"))
            .when(diagnosis.isNull(), F.lit("no_grade"))
            .when(~diagnosis.isin(*grades), F.lit("grade_out_of_range")))


def current_grades(rows: DataFrame, grades=GRADES) -> DataFrame:
    """Per normalised id: the current valid row and whether tied current rows disagree.

    The current row has the latest graded_at (null is earlier than any time), then the latest
    delivered_at. Returns id_code, diagnosis, graded_at, delivered_at, conflict.
    """
    valid = (rows.select(normalise_id(F.col("id_code")).alias("id_code"), "diagnosis",
                         "graded_at", "delivered_at")
             .where(_row_problem(F.col("id_code"), F.col("diagnosis"), grades).isNull()))
    key = F.struct(F.col("graded_at").isNotNull().alias("has_time"), F.col("graded_at"),
                   F.col("delivered_at"))
    # max over (key, grade) and (key, -grade): both pick the current key; the grades they carry
    # are the largest and smallest grade among the rows tied on that key.
    agg = valid.groupBy("id_code").agg(
        F.max(F.struct(key.alias("k"), F.col("diagnosis").alias("g"))).alias("hi"),
        F.max(F.struct(key.alias("k"), (-F.col("diagnosis")).alias("g"))).alias("lo"),
    )
    return agg.select(
        "id_code",
        F.col("hi.g").alias("diagnosis"),
        F.col("hi.k.graded_at").alias("graded_at"),
        F.col("hi.k.delivered_at").alias("delivered_at"),
        (F.col("hi.g") != -F.col("lo.g")).alias("conflict"),
    )


def clean_grading_manifest(rows: DataFrame, grades=GRADES) -> DataFrame:
    """One row per usable normalised id: id_code, diagnosis, graded_at, delivered_at."""
    return (current_grades(rows, grades).where(~F.col("conflict"))
            .select("id_code", "diagnosis", "graded_at", "delivered_at"))


RAW_COLUMNS = ["id_code", "diagnosis", "source_file", "graded_at", "delivered_at"]


def with_problems(rows: DataFrame, grades=GRADES) -> DataFrame:
    """Raw rows with their normalised id (_nid) and why they are invalid on their own (reason, or null)."""
    tagged = rows.select(*RAW_COLUMNS, normalise_id(F.col("id_code")).alias("_nid"))
    return tagged.withColumn("reason", _row_problem(F.col("_nid"), F.col("diagnosis"), grades))


def rejected(tagged: DataFrame, conflicting_ids: DataFrame) -> DataFrame:
    """The invalid rows, and as conflicts all valid rows of the given ids (_nid)."""
    conflicts = tagged.where(F.col("reason").isNull()).join(conflicting_ids, "_nid", "left_semi")
    return (tagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
            .unionByName(conflicts.select(*RAW_COLUMNS, F.lit("conflict").alias("reason"))))


def bad_manifest_rows(rows: DataFrame, grades=GRADES) -> DataFrame:
    """Raw rows that cannot be used, with the first reason that applies.

    Reasons: bad_id, no_grade, grade_out_of_range, and conflict for every valid row of an id
    whose tied current rows disagree on the grade. Superseded valid rows are not rejected.
    """
    conflicts = current_grades(rows, grades).where(F.col("conflict")).select(F.col("id_code").alias("_nid"))
    return rejected(with_problems(rows, grades), conflicts)


def clean_screening_queue(rows: DataFrame) -> DataFrame:
    """One row per valid normalised queued id with its earliest queued_at."""
    return (rows.select(normalise_id(F.col("id_code")).alias("id_code"), "queued_at")
            .where(is_valid_id(F.col("id_code")))
            .groupBy("id_code").agg(F.min("queued_at").alias("first_queued_at")))


def ids_of_grade(manifest: DataFrame, grade: int = 4) -> DataFrame:
    """Ids whose current grade equals ``grade``."""
    return manifest.where(F.col("diagnosis") == F.lit(grade)).select("id_code")


def grade_counts(manifest: DataFrame, grades=GRADES) -> DataFrame:
    """Ids per declared grade (zero rows included) and each grade's share of all ids."""
    spark = manifest.sparkSession
    declared = spark.createDataFrame([(g, True) for g in grades], "diagnosis int, declared boolean")
    counts = manifest.groupBy("diagnosis").agg(F.count("*").alias("n"))
    # The joined table has one row per grade, so the total over it is a tiny window.
    everything = Window.partitionBy()
    out = (counts.join(declared, "diagnosis", "full")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
           .withColumn("total", F.sum("n").over(everything)))
    return (out.where(F.col("declared"))
            .select("diagnosis", "n",
                    F.when(F.col("total") > 0, F.col("n") / F.col("total")).cast("double").alias("share")))


def image_file_paths(manifest: DataFrame, root: str = "file:/data/retina",
                     sorted_folder: str = "train_by_grade") -> DataFrame:
    """Flat and per-grade file paths of every manifest id (ids used as text, zeros kept)."""
    root = root.rstrip("/")
    return manifest.select(
        "id_code", "diagnosis",
        F.concat(F.lit(root + "/train_images/"), F.col("id_code"), F.lit(".png")).alias("flat_path"),
        F.concat(F.lit(f"{root}/{sorted_folder}/"), F.col("diagnosis").cast("string"), F.lit("/"),
                 F.col("id_code"), F.lit(".png")).alias("class_path"),
    )
