from callscore.plans.scores import upsert_current_scores
from callscore.operators.scores import current_scores

from conftest import data_dir


def test_upsert_any_batches_any_order_and_rerun(spark):
    rows = spark.read.parquet(data_dir("sf0.01") + "/score_rows.parquet")
    want = sorted(current_scores(rows).collect())
    a, b, c = rows.randomSplit([0.4, 0.3, 0.3], seed=5)
    for name, order in (("fwd", (a, b, c)), ("rev", (c, b, a))):
        for batch in order:
            out = upsert_current_scores(spark, batch, name=f"current-{name}")
        assert sorted(out.collect()) == want
        again = upsert_current_scores(spark, b, name=f"current-{name}")
        assert sorted(again.collect()) == want
