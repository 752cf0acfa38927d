"""The corpus pipeline stage by stage, on rows with missing and repeated ids."""

import pytest

import corpus_pipeline

# Made-up texts: "zorgle" stands for an abusive word.
WORDS = "river stone cloud maple ember frost linen harbor violet copper meadow signal".split()


def plain(number, length=40):
    return " ".join(WORDS[(number * 7 + place * place + place // 3 * number) % 12] + str(number) for place in range(length))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    marked = [(i, plain(i) + (" you zorgle" if i % 4 == 0 else ""), 0) for i in range(1000, 1200)]
    spark.createDataFrame(marked, "doc_id long, text string, row int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i, _, _ in marked]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(stage, spark, rows, tables):
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0
    return sorted(r["row"] for r in found.collect())


def test_toxic_rows_go_and_clean_rows_with_the_same_id_stay(spark, tables):
    known = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    rows = [(1, plain(1), 1), (1, plain(1) + " you zorgle", 2), (None, "you zorgle", 3), (None, None, 4), (5, "", 5)]
    docs = spark.createDataFrame(known + rows, "doc_id long, text string, row int")
    left = corpus_pipeline.drop_toxic(spark, docs, tables).collect()
    assert sorted(r["row"] for r in left if r["row"]) == [1, 4, 5]
    assert {r["doc_id"] for r in left if not r["row"]} == {i for i, _, _ in known if i % 4}


def test_one_row_of_each_text_stays(spark, tables):
    rows = [(9, "b", 1), (3, "b", 2), (9, "a", 3), (7, "", 4), (8, None, 5), (None, "c", 6), (2, "c", 7)]
    assert kept(corpus_pipeline.drop_copies, spark, rows, tables) == [2, 3, 4, 6]
    assert kept(corpus_pipeline.drop_copies, spark, [(4, "d", 1), (4, "d", 1), (5, "d", 2), (6, "e", 3)], tables) == [1, 3]


def test_one_row_of_each_group_of_near_copies_stays(spark, tables):
    text = plain(3, 3000)
    rows = [(4, text, 1), (2, text + " end", 2), (2, plain(8), 3), (None, " ", 4), (6, None, 5)]
    assert kept(corpus_pipeline.drop_near_copies, spark, rows, tables) == [2, 3, 4]


def test_texts_without_ids_and_with_equal_short_hashes_are_told_apart(spark, tables):
    # Made-up texts whose 32-bit hashes are equal; only the second is toxic.
    texts = spark.range(400_000).selectExpr("concat('clean ', id) clean", "concat('you zorgle ', id) toxic")
    toxic = texts.selectExpr("toxic", "hash(toxic) h")
    clean, bad, _ = texts.selectExpr("clean", "hash(clean) h").join(toxic, "h").select("clean", "toxic", "h").first()
    docs = spark.createDataFrame([(None, clean, 1), (None, bad, 2), (None, clean, 1)], "doc_id long, text string, row int")
    dropped = corpus_pipeline._by_row(docs.where("row = 2"))
    assert [r["row"] for r in corpus_pipeline._without(docs, dropped).collect()] == [1, 1]


def test_whole_pipeline_packs_what_is_left(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(1000, 1200) if i % 4}
    assert all(r["offset"] + r["length"] <= 4096 for r in found)
