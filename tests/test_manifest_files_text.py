import os

import pytest

from fundusflow.plans import grading, images, text
from tests.compare import assert_same, duck

JOBS = [
    (grading.clean_grading_manifest, grading.CLEAN_GRADING_MANIFEST_SQL),
    (grading.bad_manifest_rows, grading.BAD_MANIFEST_ROWS_SQL),
    (grading.clean_screening_queue, grading.CLEAN_SCREENING_QUEUE_SQL),
    (grading.grade_counts, grading.GRADE_COUNTS_SQL),
    (grading.sample_weights, grading.SAMPLE_WEIGHTS_SQL),
    (grading.ids_of_grade, grading.IDS_OF_GRADE_SQL),
    (grading.image_file_paths, grading.IMAGE_FILE_PATHS_SQL),
    (grading.unlisted_image_files, grading.UNLISTED_IMAGE_FILES_SQL),
    (images.list_image_files, images.LIST_IMAGE_FILES_SQL),
    (images.read_class_folders, images.READ_CLASS_FOLDERS_SQL),
    (images.read_one_grade, images.READ_ONE_GRADE_SQL),
    (text.token_table, text.TOKEN_TABLE_SQL),
    (text.bad_token_rows, text.BAD_TOKEN_ROWS_SQL),
    (text.latest_checkpoint, text.LATEST_CHECKPOINT_SQL),
    (text.save_head_checkpoint, text.SAVE_HEAD_CHECKPOINT_SQL),
    (text.score_text_head, text.SCORE_TEXT_HEAD_SQL),
    (text.text_head_bce_loss, text.TEXT_HEAD_BCE_LOSS_SQL),
    (text.score_test_questions, text.SCORE_TEST_QUESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, d), duck(d), sql, rel=1e-7)


def test_class_weights_match_sql_where_every_grade_has_rows(spark, sf001):
    assert_same(grading.class_weights(spark, sf001), duck(sf001), grading.CLASS_WEIGHTS_SQL)


def test_class_weights_fail_on_an_empty_declared_class(spark):
    from fundusflow.operators.sampling import class_weights
    rows = spark.createDataFrame([(0,), (0,), (1,)], "diagnosis int")
    with pytest.raises(ValueError, match="class 2"):
        class_weights(rows, classes=(0, 1, 2))
    w = {r.diagnosis: r.weight for r in class_weights(spark.createDataFrame([(0,), (0,), (0,), (1,), (2,), (2,)], "diagnosis int"), classes=(0, 1, 2)).collect()}
    assert w == {0: 2.0, 1: 6.0, 2: 3.0}
