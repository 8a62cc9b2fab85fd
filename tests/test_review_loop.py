"""Jobs that change what later ones see: reviews taken in, older logs, refreshed calls and tried prompts."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from callscore.plans import calls, corpus, review, scoring_run
from callscore.sources.tables import read_table

from conftest import data_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this file


@pytest.fixture
def live(spark, tmp_path):
    """A store of its own, with reports that read the stored review log."""
    before = spark.conf.get("spark.callscore.storage")
    spark.conf.set("spark.callscore.storage", str(tmp_path / "store"))
    spark.conf.set(review.LIVE_CONF, "true")
    yield data_dir("sf0.001")
    spark.conf.set("spark.callscore.storage", before)
    spark.conf.unset(review.LIVE_CONF)


class Fixed:
    """Answers every prompt in the same way."""

    def __init__(self, task):
        self.task = task

    def __call__(self):
        return self

    def generate(self, prompt):
        return {"translate": "En god oversettelse.", "stability": "1", "drivers": "1, 1, 1, 1, 1, 1, 1"}[self.task]


def test_refreshed_calls_need_no_second_run(spark, live):
    first = calls.refresh_changed_calls(spark, live, Fixed).collect()
    assert {row.reason for row in first} >= {"no_document", "outdated"}
    new = calls._refreshed(spark, live)
    assert {row.call_id for row in new.collect()} == {row.call_id for row in first}
    assert new.select("doc_path").distinct().count() == len(first)
    assert calls.refresh_changed_calls(spark, live, Fixed).count() == 0


def test_backtest_scores_reviewed_documents_with_other_prompts(spark, live):
    out = scoring_run.prompt_backtest(spark, live, {"stability": "{transcript_text}", "drivers": "{stability_score}"}, Fixed)
    latest = review.latest_reviews(spark, live)
    assert out.count() == latest.count()
    assert {(True, 1)} <= {(row.scored, row.new_score) for row in out.select("scored", "new_score").distinct().collect()} <= {(True, 1), (False, None)}
    both = out.join(latest.select("doc_path", "category", F.col("human_score").alias("human"), "model_score"), ["doc_path", "category"])
    assert both.where("human = human_score and model_score <=> old_score").count() == out.count()


def test_report_from_a_file_with_other_headers(spark, tmp_path):
    names = ["Stabilitet", "Prismakt", "Filnavn", "Makroforhold", "Forsyningskjede", "Produksjonskvalitet", "Kompetanse",
             "Etterspørselsmønstre", "Strategigjennomføring"]
    (tmp_path / "scores.csv").write_text(";".join(names) + "\n1;-2;a.txt;1;;0;0;0;0\n1;-1;a.txt;2;;0;0;0;7\n")
    rows = {(r.part, r.item): (r.position, r.value, r.label) for r in corpus.report_from_score_csv(spark, "", str(tmp_path / "scores.csv")).collect()}
    assert rows["driver", "pricing_power"] == (1, -1.5, "Negative") and rows["driver", "supply_chain"] == (7, None, "Positive")
    assert rows["stability", "1"] == (4, 2.0, "Kategori: +1") and rows["stability", "-2"] == (1, 0.0, "Kategori: -2")
    (tmp_path / "short.csv").write_text("Filnavn;Stabilitet\na.txt;1\n")
    with pytest.raises(ValueError, match="Makroforhold"):
        corpus.report_from_score_csv(spark, "", str(tmp_path / "short.csv"))
