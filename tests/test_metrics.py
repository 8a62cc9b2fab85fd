from collections import Counter

import pytest

from callscore.operators import metrics as mops

LOG_SCHEMA = "seq long, doc_path string, category string, model_score long, human_score long, comment string"

# The golden review log: row 6 revises row 0.
GOLDEN = [
    (0, "a", "stability", 1, -2, "x"),
    (1, "a", "macro", 1, 1, "x"),
    (2, "a", "demand", 1, 0, "x"),
    (3, "b", "stability", -1, -1, "x"),
    (4, "b", "macro", -1, -2, "x"),
    (5, "b", "demand", 2, 1, "x"),
    (6, "a", "stability", 1, 1, "x"),
]


def brute_force(rows):
    latest = {}
    for seq, doc, cat, model, human, _ in sorted(rows):
        latest[(doc, cat)] = (model, human)
    pairs = list(latest.values())
    n = len(pairs)
    if n == 0:
        return 0.0, 0.0, 0.0, 0
    support = Counter(h for _, h in pairs)
    predicted = Counter(m for m, _ in pairs)
    tp = Counter(h for m, h in pairs if m == h)
    precision = sum(support[c] * tp[c] / predicted[c] for c in support if predicted[c]) / n
    accuracy = sum(tp.values()) / n
    return precision, accuracy, accuracy, len({d for d, _ in latest})


def test_agreement_golden(spark):
    row = mops.agreement_metrics(spark.createDataFrame(GOLDEN, LOG_SCHEMA)).first()
    assert row.precision == pytest.approx(5 / 12)
    assert row.recall == pytest.approx(0.5)
    assert row.accuracy == pytest.approx(0.5)
    assert row.n_documents == 2


def test_agreement_empty_log(spark):
    row = mops.agreement_metrics(spark.createDataFrame([], LOG_SCHEMA)).first()
    assert (row.precision, row.recall, row.accuracy, row.n_documents) == (0.0, 0.0, 0.0, 0)


def test_agreement_matches_brute_force_with_off_scale(spark):
    import random

    rnd = random.Random(7)
    rows = [
        (i, f"d{rnd.randrange(12)}", rnd.choice(["stability", "macro", "demand"]), rnd.choice([-2, -1, 0, 1, 2, 7]),
         rnd.choice([-2, -1, 0, 1, 2, 3]), None)
        for i in range(400)
    ]
    row = mops.agreement_metrics(spark.createDataFrame(rows, LOG_SCHEMA)).first()
    p, r, a, n = brute_force(rows)
    assert row.precision == pytest.approx(p)
    assert row.recall == pytest.approx(r)
    assert row.accuracy == pytest.approx(a)
    assert row.n_documents == n


def test_by_category_and_confusion_add_up(spark):
    log = spark.createDataFrame(GOLDEN, LOG_SCHEMA)
    per_cat = {r.category: r for r in mops.agreement_by_category(log).collect()}
    assert per_cat["stability"].n_pairs == 2 and per_cat["stability"].accuracy == 1.0
    conf = mops.confusion_counts(log).collect()
    pooled = sum(r.n_pairs for r in conf if r.category == "all")
    assert pooled == sum(r.n_pairs for r in conf if r.category != "all") == 6


def test_latest_reviews_is_idempotent(spark):
    from callscore.operators.review import latest_reviews

    log = spark.createDataFrame(GOLDEN, LOG_SCHEMA)
    once = latest_reviews(log)
    twice = latest_reviews(once.drop("n_revisions"))
    assert sorted(once.drop("n_revisions").collect()) == sorted(twice.drop("n_revisions").collect())


def test_weighted_precision_matches_mllib(spark):
    import random

    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rnd = random.Random(11)
    pairs = [(float(rnd.choice([-2, -1, 0, 1, 2])), float(rnd.choice([-2, -1, 0, 1, 2, 3]))) for _ in range(500)]
    df = spark.createDataFrame(pairs, "human_score double, model_score double")
    ours = mops.weighted_precision(df.selectExpr("cast(human_score as long) human_score", "cast(model_score as long) model_score")).first()
    evaluator = MulticlassClassificationEvaluator(labelCol="human_score", predictionCol="model_score", metricName="weightedPrecision")
    assert ours.precision == pytest.approx(evaluator.evaluate(df))
    recall = MulticlassClassificationEvaluator(labelCol="human_score", predictionCol="model_score", metricName="weightedRecall")
    assert mops.weighted_recall(df).first().recall == pytest.approx(recall.evaluate(df))


def test_results_do_not_depend_on_partitioning(spark):
    log = spark.createDataFrame(GOLDEN * 3, LOG_SCHEMA)
    base = mops.agreement_metrics(log).first()
    for n in (1, 3, 7):
        assert mops.agreement_metrics(log.repartition(n)).first() == base


def test_agreement_by_model(spark):
    # Made-up review rows and score rows for the test.
    log = spark.createDataFrame(
        [
            (1, "a", "macro", 1, 1, ""),
            (2, "a", "demand", 2, 0, ""),
            (3, "b", "macro", -1, -1, ""),
            (4, "b", "macro", -1, 1, "revised"),
            (5, "c", "macro", 0, 0, ""),
        ],
        LOG_SCHEMA,
    )
    scores = spark.createDataFrame(
        [(10, "a", "m1"), (11, "b", "m2"), (12, "a", "m2")], "seq long, doc_path string, model_name string"
    )
    got = {r.model_name: r for r in mops.agreement_by_model(log, scores).collect()}
    assert set(got) == {"m1", "m2", None}
    m1 = got["m1"]
    assert (m1.n_pairs, m1.n_documents, m1.accuracy, m1.mean_abs_error, m1.bias) == (2, 1, 0.5, 1.0, 1.0)
    # Classes of m1: human 1 (support 1, tp 1, predicted 1) and human 0 (support 1, never predicted).
    assert m1.precision == pytest.approx(0.5)
    m2 = got["m2"]
    assert (m2.n_pairs, m2.accuracy, m2.bias) == (1, 0.0, -2.0)
    assert (got[None].n_pairs, got[None].accuracy) == (1, 1.0)


def test_agreement_weekly(spark):
    from datetime import datetime

    from callscore.operators import review as rops

    # Invented reviews.  2026-01-04 is a Sunday, 2026-01-05 a Monday.
    rows = [
        (1, "a", "stability", 1, 0, datetime(2026, 1, 4, 23, 59)),
        (2, "b", "stability", 2, 2, datetime(2026, 1, 4, 12, 0)),
        (3, "a", "macro", -1, -2, datetime(2026, 1, 5, 0, 0)),
        (4, "c", "macro", 0, None, datetime(2026, 1, 6, 9, 0)),
        # Revises a/stability a week later: the pair moves to that week.
        (5, "a", "stability", 1, 1, datetime(2026, 1, 12, 8, 0)),
    ]
    log = spark.createDataFrame(
        rows, "seq long, doc_path string, category string, model_score long, human_score long, logged_at timestamp"
    )
    got = {r.week.isoformat(): r for r in rops.agreement_weekly(log).collect()}
    assert sorted(got) == ["2025-12-29", "2026-01-05", "2026-01-12"]
    first = got["2025-12-29"]
    assert (first.n_pairs, first.n_documents, first.n_agree, first.accuracy, first.mean_abs_error, first.bias) == (
        1, 1, 1, 1.0, 0.0, 0.0
    )
    second = got["2026-01-05"]
    assert (second.n_pairs, second.n_documents, second.n_agree, second.accuracy) == (2, 2, 0, 0.0)
    assert (second.mean_abs_error, second.bias) == (1.0, 1.0)
    third = got["2026-01-12"]
    assert (third.n_pairs, third.n_agree, third.accuracy) == (1, 1, 1.0)


def test_outdated_reviews(spark):
    from datetime import datetime

    from callscore.operators import review as rops

    t = datetime(2026, 1, 1)
    # Invented score rows: a rescored (seq 2 replaces seq 0), b scored once with a null macro.
    scores = spark.createDataFrame(
        [
            (0, "a", 1, 0, 0, 0, 0, 0, 0, 1, t),
            (1, "b", None, 0, 0, 0, 0, 0, 0, -1, t),
            (2, "a", 2, 0, 0, 0, 0, 0, 0, -1, datetime(2026, 2, 1)),
        ],
        "seq long, doc_path string, macro long, supply_chain long, production_quality long, competence long, "
        "demand long, pricing_power long, strategy_execution long, stability long, scored_at timestamp",
    )
    # Invented reviews.
    log = spark.createDataFrame(
        [
            (10, "a", "stability", 1, 0, t),
            (11, "a", "stability", 1, -1, t),  # revision: the latest review counts
            (12, "a", "macro", 1, 1, t),
            (13, "a", "demand", 0, 0, t),  # still current
            (14, "b", "macro", None, 1, t),  # null against null: current
            (15, "b", "stability", 2, None, t),
            (16, "z", "macro", 0, 0, t),  # never scored
        ],
        "seq long, doc_path string, category string, model_score long, human_score long, logged_at timestamp",
    )
    got = sorted(
        (r.doc_path, r.category, r.reviewed_score, r.current_score, r.human_score, r.human_agrees_now)
        for r in rops.outdated_reviews(log, scores).collect()
    )
    assert got == [
        ("a", "macro", 1, 2, 1, False),
        ("a", "stability", 1, -1, -1, True),
        ("b", "stability", 2, -1, None, False),
    ]
