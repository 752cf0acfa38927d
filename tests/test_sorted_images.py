import os
from datetime import datetime

from pyspark.sql import functions as F

from fundusflow.plans import grading
from fundusflow.sources.tables import SCHEMAS


def test_sorted_folders_read_back_equal_the_rows_and_a_second_run_changes_nothing(spark, sf001, scratch):
    out = os.path.join(scratch, "sorted")
    rows = grading.sort_images_by_grade(spark, sf001, out_dir=out)
    assert rows.groupBy("id_code").count().where("count > 1").count() == 0
    back = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.png").load(out)
            .select(F.regexp_extract("path", r"/([^/]+)/[^/]+\.png$", 1).cast("int").alias("diagnosis"),
                    F.regexp_extract("path", r"([^/]+)\.png$", 1).alias("id_code"), "content"))
    expected = rows.select("diagnosis", "id_code", "content")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    grading.sort_images_by_grade(spark, sf001, out_dir=out)
    again = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.png").load(out)
    assert again.count() == rows.count()


def test_a_regraded_image_leaves_no_copy_in_the_current_folders(spark, scratch):
    files = [(f"file:/data/retina/train_images/{i:012x}.png", datetime(2026, 1, 1), 1, bytes([i])) for i in range(3)]
    spark.createDataFrame(files, SCHEMAS["fundus_files"]).write.parquet(f"{scratch}/fundus_files.parquet")
    for grades in ([0, 1, 2], [0, 4, 2]):
        graded = [(f"{i:012x}", g, None, None, None) for i, g in enumerate(grades)]
        spark.createDataFrame(graded, SCHEMAS["grading_rows"]).write.mode("overwrite").parquet(f"{scratch}/grading_rows.parquet")
        grading.sort_images_by_grade(spark, scratch, out_dir=f"{scratch}/sorted").count()
        folder = spark.read.parquet(f"{scratch}/sorted/_current").first()["folder"]
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path").collect()
        assert sorted(r["path"].split("/")[-2:] for r in found) == sorted([str(g), f"{i:012x}.png"] for i, g in enumerate(grades))
