import pytest

from callscore.operators import scores as ops

SCORE_SCHEMA = ("seq long, doc_path string, macro long, supply_chain long, production_quality long, competence long, "
                "demand long, pricing_power long, strategy_execution long, stability long")
GOLDEN = [
    (0, "a", 1, -2, 0, 1, 1, 0, 2, 1),
    (1, "b", -1, -1, 0, 1, 2, 1, 1, -1),
    (2, "c", -2, -1, 0, 0, 1, 0, 1, 1),
    (3, "d", 0, 0, 0, 0, 0, 0, 1, 7),
]


def test_driver_report_golden(spark):
    rows = ops.driver_report(spark.createDataFrame(GOLDEN, SCORE_SCHEMA)).orderBy("position").collect()
    assert [r.driver for r in rows] == ["supply_chain", "macro", "production_quality", "pricing_power", "competence",
                                        "demand", "strategy_execution"]
    assert [r.mean_score for r in rows] == pytest.approx([-1, -0.5, 0, 0.25, 0.5, 1, 1.25])
    assert [r.polarity for r in rows] == ["Negative", "Negative"] + ["Positive"] * 5


def test_stability_distribution_and_summary(spark):
    scores = spark.createDataFrame(GOLDEN, SCORE_SCHEMA)
    dist = {r.score: r.n_documents for r in ops.stability_distribution(scores).collect()}
    assert dist == {-2: 0, -1: 1, 0: 0, 1: 2, 2: 0}
    assert ops.score_summary(scores).first().mean_stability == pytest.approx(2.0)


def test_empty_score_table(spark):
    empty = spark.createDataFrame([], SCORE_SCHEMA + ", model_name string")
    row = ops.score_summary(empty).first()
    assert row.n_rows == 0 and row.mean_stability is None
    dist = ops.stability_distribution(empty).collect()
    assert [(r.n_documents, r.share) for r in dist] == [(0, 0.0)] * 5


def test_driver_labels(spark):
    rows = {r.driver: r for r in ops.driver_labels(spark.createDataFrame(GOLDEN, SCORE_SCHEMA)).collect()}
    assert rows["strategy_execution"].mean_label == "1.25"
    assert rows["strategy_execution"].score_label == "+1"
    assert rows["macro"].score_label in ("0", "-0")
    assert rows["supply_chain"].score_label == "-1"
    assert rows["production_quality"].score_label == "0"
    assert rows["macro"].category_label == "Kategori: macro"


def test_current_and_first_scores(spark):
    rows = GOLDEN + [(9, "a", 2, 2, 2, 2, 2, 2, 2, 2)]
    scores = spark.createDataFrame(rows, SCORE_SCHEMA)
    first = {r.doc_path: r.seq for r in ops.first_scores(scores).collect()}
    current = {r.doc_path: (r.seq, r.n_versions) for r in ops.current_scores(scores).collect()}
    assert first["a"] == 0 and current["a"] == (9, 2) and current["b"] == (1, 1)
    changes = ops.rescoring_changes(scores).collect()
    assert {r.category for r in changes} == {"macro", "supply_chain", "production_quality", "competence", "demand",
                                             "pricing_power", "stability"}


def test_rescoring_consistency(spark):
    rows = [
        # "a" is scored three times: only the first and the latest row count.
        (0, "a", 1, -2, 0, 1, 1, 0, 2, 1),
        (5, "a", 2, 2, 2, 2, 2, 2, 2, 2),
        (9, "a", 1, -1, None, 1, 2, 7, 2, 0),
        # "b": one off-scale first value and a null on both sides.
        (1, "b", 3, 0, 0, 0, 0, 0, None, 0),
        (7, "b", 1, 0, 0, 0, 0, 1, None, 0),
        # "c" is scored once and is not counted.
        (2, "c", -2, -2, -2, -2, -2, -2, -2, -2),
    ]
    got = {r.category: r for r in ops.rescoring_consistency(spark.createDataFrame(rows, SCORE_SCHEMA)).collect()}
    assert list(got) == ["stability", "macro", "supply_chain", "production_quality", "competence", "demand",
                         "pricing_power", "strategy_execution"]
    assert all(r.n_documents == 2 for r in got.values())
    macro = got["macro"]
    assert (macro.n_compared, macro.n_changed, macro.n_skipped, macro.share_unchanged) == (1, 0, 1, 1.0)
    assert (got["supply_chain"].n_up, got["supply_chain"].mean_abs_delta) == (1, 0.5)
    assert (got["production_quality"].n_compared, got["production_quality"].n_skipped) == (1, 1)
    pricing = got["pricing_power"]
    assert (pricing.n_compared, pricing.n_up, pricing.n_skipped) == (1, 1, 1)
    strategy = got["strategy_execution"]
    assert (strategy.n_compared, strategy.n_skipped, strategy.share_unchanged) == (1, 1, 1.0)
    stability = got["stability"]
    assert (stability.n_compared, stability.n_down, stability.mean_abs_delta) == (2, 1, 0.5)
    assert stability.share_unchanged == pytest.approx(0.5)


def test_rescoring_consistency_without_rescoring(spark):
    once = spark.createDataFrame(GOLDEN, SCORE_SCHEMA)
    rows = ops.rescoring_consistency(once).collect()
    assert len(rows) == 8
    assert all(r.n_documents == 0 and r.share_unchanged is None and r.mean_abs_delta is None for r in rows)


def test_category_distribution(spark):
    rows = GOLDEN + [(4, "e", None, 3, -2, 0, 0, 0, 0, None)]
    dist = ops.category_distribution(spark.createDataFrame(rows, SCORE_SCHEMA))
    got = {(r.category, r.score): (r.n_rows, r.share) for r in dist.collect()}
    assert len(got) == 40
    assert got[("stability", 1)] == (2, pytest.approx(2 / 3))
    assert got[("stability", -1)] == (1, pytest.approx(1 / 3))
    assert got[("stability", 2)] == (0, 0.0)
    # macro: 1, -1, -2, 0 and a null; supply_chain: -2, -1, -1, 0 and an off-scale 3.
    assert [got[("macro", k)][0] for k in range(-2, 3)] == [1, 1, 1, 1, 0]
    assert [got[("supply_chain", k)][0] for k in range(-2, 3)] == [1, 2, 1, 0, 0]
    assert got[("supply_chain", -1)][1] == pytest.approx(0.5)


def test_category_distribution_of_empty_table(spark):
    rows = ops.category_distribution(spark.createDataFrame([], SCORE_SCHEMA)).collect()
    assert len(rows) == 40 and all(r.n_rows == 0 and r.share == 0.0 for r in rows)


def test_scores_by_document_length(spark):
    rows = [
        (0, "t/a.txt", 1, 1, 1, 1, 1, 1, 1, 2),
        (1, "t\\b.txt", -1, 0, 0, 0, 0, 0, 0, -2),
        (2, "t/c.txt", 0, 0, 0, 0, 0, 0, 0, 7),
        (3, "t/a.txt", 1, 1, 1, 1, 1, 1, 1, None),
    ]
    # Invented documents: two words, five words, and none stored for c.
    docs = spark.createDataFrame(
        [("t/a.txt", "to ord"), ("t/b.txt", "en to tre fire fem")], "doc_path string, text string"
    )
    bands = ops.scores_by_document_length(spark.createDataFrame(rows, SCORE_SCHEMA), docs, (3, 5))
    got = {r.band: r for r in bands.collect()}
    assert set(got) == {"<3", "5+", "no_document"}
    short = got["<3"]
    assert (short.band_order, short.n_rows, short.n_documents, short.mean_words, short.mean_stability) == (0, 2, 1, 2.0, 2.0)
    assert (got["5+"].band_order, got["5+"].mean_macro) == (2, -1.0)
    assert (got["no_document"].band_order, got["no_document"].mean_words, got["no_document"].mean_stability) == (3, None, 7.0)


def test_driver_stability_correlation(spark):
    rows = [
        # seq, doc, macro, supply_chain, production_quality, competence, demand, pricing_power, strategy, stability
        (0, "a", -2, 2, 0, 1, 1, 0, 0, -2),
        (1, "b", 0, 0, 0, 1, 1, 0, 0, 0),
        (2, "c", 2, -2, 0, 1, 1, 0, 0, 2),
        (3, "d", 1, 9, 0, -1, 1, 0, 0, 1),
        (4, "e", 2, 0, 0, 0, 1, 0, 0, 2),
        (5, "e", 1, 0, 0, 0, None, 0, 0, 1),
    ]
    got = {r.driver: r for r in ops.driver_stability_correlation(spark.createDataFrame(rows, SCORE_SCHEMA)).collect()}
    assert list(got) == ["macro", "supply_chain", "production_quality", "competence", "demand", "pricing_power",
                         "strategy_execution"]
    assert got["macro"].n_documents == 5 and got["macro"].correlation == pytest.approx(1.0)
    # d's supply_chain 9 is off scale; e's latest row has supply_chain 0.
    supply = got["supply_chain"]
    assert supply.n_documents == 4 and supply.correlation == pytest.approx(-32 / 1120**0.5)
    assert got["production_quality"].correlation is None
    # e's latest demand is null, so e is left out; the rest is constant.
    assert got["demand"].n_documents == 4 and got["demand"].correlation is None


def test_stale_scores(spark):
    from datetime import datetime

    scores = spark.createDataFrame(
        [
            ("t/a.txt", datetime(2026, 1, 1, 0, 0)),
            ("t\\a.txt", datetime(2026, 1, 2, 0, 0)),
            ("t/a.txt", None),
            ("t/b.txt", datetime(2026, 1, 5, 0, 0)),
            ("t/c.txt", datetime(2026, 1, 3, 0, 0)),
            ("t/d.txt", None),
            ("t/gone.txt", datetime(2026, 1, 1, 0, 0)),
        ],
        "doc_path string, scored_at timestamp",
    )
    # Invented documents: a changed after its latest score, b before its score,
    # c at the very moment of its score, d only scored without a time, e never scored.
    docs = spark.createDataFrame(
        [
            ("t/a.txt", datetime(2026, 1, 2, 6, 30)),
            ("t/b.txt", datetime(2026, 1, 4, 0, 0)),
            ("t/c.txt", datetime(2026, 1, 3, 0, 0)),
            ("t/d.txt", datetime(2026, 1, 3, 0, 0)),
            ("t/e.txt", datetime(2026, 1, 3, 0, 0)),
        ],
        "doc_path string, modified_at timestamp",
    )
    rows = ops.stale_scores(scores, docs).collect()
    assert [(r.doc_path, r.last_scored_at, r.n_score_rows, r.stale_hours) for r in rows] == [
        ("t/a.txt", datetime(2026, 1, 2, 0, 0), 3, 6.5)
    ]


def test_stale_scores_brute_force(spark):
    import random

    rng = random.Random(7)
    paths = [f"d/{i}.txt" for i in range(40)]
    score_rows = [(rng.choice(paths), rng.randrange(0, 1000)) for _ in range(300)]
    doc_rows = [(p, rng.randrange(0, 1000)) for p in paths if rng.random() < 0.8]
    scores = spark.createDataFrame(score_rows, "doc_path string, t long").selectExpr(
        "doc_path", "timestamp_seconds(t * 60) AS scored_at"
    )
    docs = spark.createDataFrame(doc_rows, "doc_path string, t long").selectExpr(
        "doc_path", "timestamp_seconds(t * 60) AS modified_at"
    )
    got = {(r.doc_path, r.n_score_rows, r.stale_hours) for r in ops.stale_scores(scores, docs).collect()}
    expected = set()
    for path, modified in doc_rows:
        times = [t for p, t in score_rows if p == path]
        if times and modified > max(times):
            expected.add((path, len(times), (modified - max(times)) / 60.0))
    assert got == expected and expected
