import math

import pytest
from pyspark.sql import functions as F

from fundusflow.functions.keys import seeded_hash
from fundusflow.operators import sampling


def _ids(spark, n, classes=5):
    # Made-up hex ids and grades for the test; grade 0 is deliberately dominant.
    rows = [(f"{i * 7919:012x}", 0 if i % 3 else (i // 3) % classes) for i in range(n)]
    return spark.createDataFrame(rows, "id_code string, diagnosis int")


def test_hash_matches_documented_value(spark):
    assert spark.range(1).select(seeded_hash(42, "split", F.lit(7))).collect()[0][0] == 4140033937978777


def test_exact_split_sizes_and_partition_independence(spark):
    df = _ids(spark, 1001)
    a = sampling.exact_split(df)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"train": 801, "val": 200}
    b = sampling.exact_split(df.repartition(7))
    assert a.exceptAll(b).count() == 0
    with pytest.raises(ValueError):
        sampling.exact_split(df, sizes=(10, 10))


def test_stratified_folds_are_balanced(spark):
    df = _ids(spark, 503).withColumnRenamed("id_code", "qid").withColumnRenamed("diagnosis", "label")
    folds = sampling.stratified_folds(df, k=5)
    per = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("folds")).collect()
    assert all(r.spread <= 1 for r in per)
    assert folds.count() == 503


def test_balanced_sample_laws(spark):
    train = _ids(spark, 400)
    n = 5000
    draws = sampling.balanced_sample(train, n=n, seed=3)
    assert draws.count() == n
    assert draws.select("draw").distinct().count() == n
    joined = draws.join(train.withColumnRenamed("diagnosis", "g"), "id_code")
    assert joined.where("g != diagnosis").count() == 0
    k = 5
    for r in draws.groupBy("diagnosis").count().collect():
        assert abs(r["count"] - n / k) <= 5 * math.sqrt(n / k)
    again = sampling.balanced_sample(train.repartition(3), n=n, seed=3)
    assert draws.exceptAll(again).count() == 0


def test_balanced_sample_with_a_one_row_class_uses_salted_copies(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAWS_PER_KEY", 50)
    rows = [("a" * 12, 1)] + [(f"{i:012x}", 0) for i in range(100)]
    train = spark.createDataFrame(rows, "id_code string, diagnosis int")
    draws = sampling.balanced_sample(train, n=2000, seed=5)
    assert draws.count() == 2000
    assert draws.where("diagnosis = 1").select("id_code").distinct().count() == 1


def test_batches_keep_the_short_last_batch(spark):
    df = _ids(spark, 2930)
    b = sampling.assign_batches(df, size=16)
    sizes = sorted(r["count"] for r in b.groupBy("batch").count().collect())
    assert len(sizes) == 184 and sizes[0] == 2 and sizes[-1] == 16
    first = b.where("batch = 0").orderBy("slot").collect()
    assert [r.id_code for r in first] == sorted(r.id_code for r in df.collect())[:16]


def test_ranks_by_key_are_gapless_when_all_keys_share_a_prefix(spark):
    rows = spark.range(5000).select(F.format_string("000000%06x", F.col("id") * 7 % 5000).alias("id_code")).repartition(7)
    found = sampling.rank_by_key(rows, "id_code").collect()
    assert sorted((r["id_code"], r["rank"]) for r in found) == [(f"000000{i:06x}", i) for i in range(5000)]
    assert sampling.rank_by_key(rows.limit(0), "id_code").count() == 0
