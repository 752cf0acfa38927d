"""Cross-validated text heads: their quality over several seeds, and the history and submission that come with them."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundusflow.plans import text


@pytest.mark.parametrize("seed", [42, 1, 2, 3])
def test_folds_reach_their_floor_on_few_rows(spark, sf001, seed):
    train, _ = text._fold_rows(spark, sf001, 5, seed)
    _, history = text.fit_fold_heads(train, seed=seed)
    best = [max(f1 for fold, _, _, f1, _ in history if fold == m) for m in range(5)]
    assert np.mean(best) > 0.6


def test_history_and_predictions(spark, sf001, scratch):
    found = text.fold_validation_history(spark, sf001, epochs=3).collect()
    assert {(r.fold, r.epoch) for r in found} == {(m, e) for m in range(5) for e in range(3)}
    for m in range(5):
        best = 0.0
        for row in sorted((r for r in found if r.fold == m), key=lambda r: r.epoch):
            assert row.saved == (row.val_macro_f1 > best)
            best = max(best, row.val_macro_f1)
    predicted = text.cross_validated_text_predict(spark, sf001, epochs=3, out_dir=scratch)
    test = text.tokens(spark, sf001).where(F.col("split") == "test")
    assert {r.qid for r in predicted.collect()} == {r.qid for r in test.collect()}
    heads = text.ck.load_heads(spark.read.parquet(f"{scratch}/heads"), 0)
    want = {}
    for row in test.collect():
        z = [weight[0][[t for t in row.tokens if t]].sum() + bias[0] for weight, bias, _ in heads.values()]
        want[row.qid] = int(np.mean(1 / (1 + np.exp(-np.array(z)))) > 0.5)
    assert {r.qid: r.prediction for r in predicted.collect()} == want
