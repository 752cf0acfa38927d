"""Written image folders against the jobs that they follow, over a made-up image set that changes between runs."""

import datetime as dt
import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from fundusflow.operators.png import encode_png
from fundusflow.plans import grading
from fundusflow.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 1, 1)


def images():
    rng = np.random.default_rng(3)
    found = {f"{i:012x}": rng.integers(0, 256, (12 + i, 15, 3 if i % 2 else 1), dtype=np.uint8) for i in range(6)}
    for image in found.values():
        image[:3] = image[:, -2:] = 0  # a dark margin
    found[f"{6:012x}"] = np.zeros((9, 9, 1), np.uint8)  # nothing is left of it
    return found


def write_tables(spark, folder, grades):
    rows = []
    for name, image in images().items():
        content = encode_png(*image.shape, image.tobytes())
        rows.append((f"file:/data/retina/train_images/{name}.png", NOW, len(content), bytearray(content)))
    rows.append((f"file:/data/retina/train_images/{0:012x}.PNG", NOW, 1, bytearray(b"x")))
    spark.createDataFrame(rows, SCHEMAS["fundus_files"]).write.parquet(f"{folder}/fundus_files.parquet")
    graded = [(name, grade, "a.csv", NOW, NOW) for name, grade in grades.items()]
    spark.createDataFrame(graded, SCHEMAS["grading_rows"]).write.parquet(f"{folder}/grading_rows.parquet")
    return folder


def files_of(spark, out):
    folder = spark.read.parquet(f"{out}/_current").first()["folder"].removeprefix("file:")
    return {os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder) for name in names if name.endswith(".png")}


@pytest.mark.parametrize("grades", [{f"{i:012x}": i % 5 for i in (0, 1, 3, 99)}])
def test_sorted_images_are_whole_copies(spark, tmp_path, scratch, grades):
    tables = write_tables(spark, f"{tmp_path}/a", grades)
    rows = grading.sort_images_by_grade(spark, tables, scratch).collect()
    contents = {r.path: bytes(r.content) for r in spark.read.parquet(f"{tables}/fundus_files.parquet").collect()}
    assert {(r.id_code, r.diagnosis) for r in rows} == {(n, g) for n, g in grades.items() if n != f"{99:012x}"}
    assert all(bytes(r.content) == contents[r.source_path] for r in rows)
    assert files_of(spark, scratch) == {f"{r.diagnosis}/{r.id_code}.png" for r in rows}
    assert [r.id_code for r in spark.read.parquet(f"{scratch}/_listed_without_file").collect()] == [f"{99:012x}"]
