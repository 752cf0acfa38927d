import datetime as dt
import os

from fundusflow.plans import grading, training
from fundusflow.sources import manifest as mf
from fundusflow.sources.image_index import files_of, write_image_index
from fundusflow.sources.tables import SCHEMAS, read_table
from fundusflow.streaming.manifest_ingest import ingest_manifest, read_manifest, read_quarantine, upsert_batch
from fundusflow.streaming.queue_scoring import score_queue_incrementally


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_manifest_follows_rows_in_any_batches_and_survives_restart(spark, odd, scratch):
    rows = read_table(spark, odd, "grading_rows")
    source, out = os.path.join(scratch, "rows"), os.path.join(scratch, "manifest")
    # Whole rows are dealt at random, so tied rows of an id and regrades arrive in different batches.
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.repartition(2).write.parquet(source)
    ingest_manifest(spark, source, out, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(source)
    found = ingest_manifest(spark, source, out, max_files_per_trigger=1)
    assert same(found, grading.grading_manifest(spark, odd))
    assert same(read_quarantine(spark, out), mf.bad_manifest_rows(rows))


def test_an_id_leaves_and_returns(spark, scratch):
    source, out = os.path.join(scratch, "rows"), os.path.join(scratch, "manifest")
    day = [dt.datetime(2026, 1, n) for n in range(1, 4)]
    batches = [("a" * 12, 1, "f", day[0], day[0])], [("a" * 12, 2, "f", day[0], day[0])], [("a" * 12, 3, "f", day[1], day[2])]
    grades = []
    for batch in batches:
        spark.createDataFrame(batch, SCHEMAS["grading_rows"]).coalesce(1).write.mode("append").parquet(source)
        grades.append([r["diagnosis"] for r in ingest_manifest(spark, source, out).collect()])
    assert grades == [[1], [], [3]]


def test_queue_table_in_part_files_is_scored_once_per_id(spark, sf001, scratch):
    source, out = os.path.join(scratch, "queue"), os.path.join(scratch, "scored")
    read_table(spark, sf001, "screening_queue").repartition(3).write.parquet(source)
    found = score_queue_incrementally(spark, source, sf001, out, max_files_per_trigger=2)
    want = training.score_screening_queue(spark, sf001)
    assert found.count() > 0 and same(found.select("id_code", "diagnosis"), want.select("id_code", "diagnosis"))


def test_small_deliveries_write_small_deltas(spark, scratch):
    def deliver(number, ids, grade):
        time = dt.datetime(2026, 1, 1 + number)
        rows = [(f"{i:012x}", grade, "f", time, time) for i in ids]
        upsert_batch(spark.createDataFrame(rows, SCHEMAS["grading_rows"]), number, scratch)
        return {name for name in os.listdir(os.path.join(scratch, "manifest")) if name != "-1"}

    def counts():
        return dict(read_manifest(spark, scratch).groupBy("diagnosis").count().collect())

    assert deliver(0, range(5000), 1) == {"0"}
    assert deliver(1, range(10), 2) == {"0"} and counts() == {1: 4990, 2: 10}
    assert deliver(1, range(10), 2) == {"0"} and counts() == {1: 4990, 2: 10}  # run again after a failure
    assert deliver(2, range(5000), 3) == {"0", "2"} and counts() == {3: 5000}
    assert deliver(2, range(5000), 3) == {"0", "2"} and counts() == {3: 5000}
    assert deliver(3, [], 0) == {"0", "2"} and counts() == {3: 5000}


def test_few_images_are_read_from_their_part_files_only(spark, scratch):
    listing, index = os.path.join(scratch, "files"), os.path.join(scratch, "index")
    time = dt.datetime(2026, 1, 1)
    rows = [(f"file:/images/{i:03d}.png", time, 1, bytes([i])) for i in range(200)]
    spark.createDataFrame(rows, SCHEMAS["fundus_files"]).repartitionByRange(8, "path").write.parquet(listing)
    files = spark.read.schema(SCHEMAS["fundus_files"]).parquet(listing)
    write_image_index(files, index)
    wanted = spark.createDataFrame([("003",), ("004",), ("none",)], "id_code string")
    found = files_of(wanted, index, files)
    assert len(found.inputFiles()) == 1 < len(files.inputFiles())
    assert sorted(bytes(r["content"])[0] for r in found.collect()) == [3, 4]
    assert files_of(wanted, index, files, most=1).count() == 200
    assert files_of(wanted.where("id_code = 'none'"), index, files).count() == 0
    assert files_of(wanted.limit(0), index, files).count() == 0
