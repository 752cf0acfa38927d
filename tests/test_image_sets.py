"""Jobs over listed images, on a few made-up images with hand-worked answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundusflow.operators.png import encode_png
from fundusflow.plans import grading, images, training
from fundusflow.sources import files
from fundusflow.sources.tables import SCHEMAS

WHEN = dt.datetime(2024, 1, 1)


def flat(value, height=2, width=2):
    return encode_png(height, width, 3, bytes(value) * (height * width))


def iid(n):
    return f"{n:012x}"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    train = "file:/data/retina/train_images"
    contents = {
        f"{train}/{iid(1)}.png": flat([10, 20, 30]),
        f"{train}/{iid(2)}.PNG": b"cut off",                       # the other copy decodes
        f"{train}/{iid(2)}.png": flat([30, 40, 50], 1, 2),
        f"{train}/{iid(3)}.png": flat([1, 1, 1])[:-5],             # damaged
        f"{train}/{iid(5)}.png": flat([9, 9, 9]),                  # not listed
        f"{train}/notes.txt": b"text",
        "file:/data/retina/graded/4/a.png": flat([100, 0, 50], 3, 3),
        "file:/data/retina/graded/4/b.png": flat([200, 0, 50], 5, 4),
        "file:/data/retina/graded/4/c.png": b"",
        "file:/data/retina/graded/4/d.txt": b"",
    }
    spark.createDataFrame([(p, WHEN, len(c), c) for p, c in contents.items()], SCHEMAS["fundus_files"]).write.parquet(
        f"{folder}/fundus_files.parquet")
    rows = [(iid(n), grade, "made-up.csv", WHEN, WHEN) for n, grade in [(1, 0), (2, 1), (3, 1), (4, 2)]]
    spark.createDataFrame(rows, SCHEMAS["grading_rows"]).write.parquet(f"{folder}/grading_rows.parquet")
    return folder


def test_listed_ids_meet_their_decodable_file(spark, tables):
    found = {r.id_code: r for r in grading.attach_images_job(spark, tables).collect()}
    assert set(found) == {iid(1), iid(2)}
    assert found[iid(2)].path.endswith(".png") and (found[iid(2)].height, found[iid(2)].width) == (1, 2)
    missing = {(r.id_code, r.reason) for r in grading.listed_without_image(spark, tables).collect()}
    assert missing == {(iid(3), "unreadable"), (iid(4), "no_file")}


def test_each_file_is_decoded_or_reported(spark, tables):
    decoded = {r.path: bytes(r.data) for r in images.decode_image_files(spark, tables).collect()}
    bad = {r.path.rsplit("/", 1)[1]: r.reason for r in images.unreadable_image_files(spark, tables).collect()}
    assert len(decoded) == 5 and decoded[f"file:/data/retina/train_images/{iid(1)}.png"] == bytes([10, 20, 30]) * 4
    assert bad == {f"{iid(2)}.PNG": "corrupt", f"{iid(3)}.png": "corrupt", "c.png": "corrupt",
                   "notes.txt": "not_png", "d.txt": "not_png"}


def test_channel_statistics_weigh_pixels(spark, tables):
    stats = {(r.diagnosis, r.channel): r for r in images.channel_stats(spark, tables).collect()}
    assert len(stats) == 9
    red = stats[None, 0]  # four pixels of 10 and two of 30
    assert red.n_values == 6 and red.mean == pytest.approx(100 / 6) and red.std == pytest.approx(np.std([10] * 4 + [30] * 2))
    grade = {r.channel: r for r in images.grade_channel_stats(spark, tables).collect()}
    assert (grade[0].n_images, grade[0].mean, grade[0].std) == (2, pytest.approx(150), pytest.approx(50))
    whole = {r.channel: r for r in images.estimate_normalization_constants(spark, tables, fraction=1.0).collect()}
    assert whole[2].n_images == 2 and whole[2].mean == pytest.approx(40 / 255)


def test_sheets_and_model_inputs(spark, tables):
    sheets = {r.diagnosis: r for r in images.contact_sheets(spark, tables, size=2, pad=1).collect()}
    assert {g: (s.n_images, s.height, s.width) for g, s in sheets.items()} == {0: (1, 4, 4), 1: (1, 4, 4)}
    assert np.frombuffer(sheets[0].data, np.uint8).reshape(4, 4, 3)[1:3, 1:3].tolist() == [[[10, 20, 30]] * 2] * 2
    inputs = {r.id_code: r for r in images.model_input_tensors(spark, tables, size=2).collect()}
    assert inputs[iid(1)].shape == [3, 2, 2]
    assert inputs[iid(1)].tensor[:4] == pytest.approx([(10 / 255 - 0.46) / 0.249] * 4, abs=1e-5)


def test_first_step_moves_every_parameter_by_the_rate(spark, tables):
    rows = {(r.name, r.idx): r.param_value for r in training.adam_first_step(spark, tables, lr=0.5).collect()}
    assert len(rows) == 5 * 768 + 5
    # Grades 0 and 1 hold one of two images each, more than the fifth that zero parameters expect.
    assert [round(rows["bias", k], 5) for k in range(5)] == [0.5, 0.5, -0.5, -0.5, -0.5]


def test_no_exchange_carries_pixels(spark, tables):
    plan = grading.attached_images(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    top = plan.split("Join")[0]
    assert "MapInArrow" in top and "data#" not in plan.split("Join", 1)[1]


def test_decoding_tasks_stay_small(spark, monkeypatch):
    content = flat([1, 2, 3])
    rows = [(f"file:/data/retina/train_images/{iid(n)}.png", WHEN, len(content), content) for n in range(400)]
    listing = spark.createDataFrame(rows, SCHEMAS["fundus_files"])
    monkeypatch.setattr(files, "BYTES_PER_TASK", 20 * len(content), raising=False)
    tasks = files.decode_image_files(listing).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) < 45
