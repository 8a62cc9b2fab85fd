"""Finishing a stopped scoring run, with backends that note every request they get."""

import sys

import pytest
from pyspark import cloudpickle

from callscore.operators.inference import PromptBlocked
from callscore.plans.scoring_run import resume_scoring_run


cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this file


class Stopped(BaseException):
    """Ends the run, as nothing catches it."""


class Noting:
    """Notes each prompt in a file, then answers by rules; ``stop`` ends the run at that text."""

    def __init__(self, folder, task, stop=None):
        self.folder, self.task, self.stop = str(folder), task, stop

    def __call__(self):
        return self

    def generate(self, prompt):
        if self.stop and self.stop in prompt:
            raise Stopped
        with open(f"{self.folder}/requests", "a") as file:
            file.write(f"{self.task} {prompt}\n")
        if "refused" in prompt:
            raise PromptBlocked
        return "Score: 2" if self.task == "stability" else "1, -1, 2022"


@pytest.fixture
def tables(spark, tmp_path):
    """A made-up run that stopped: recorded, refused, failed and open documents."""
    docs = [("a\\1.txt", "one"), ("a/2.txt", "two"), ("a/3.txt", "three"), ("a/4.txt", "refused now"), ("a/5.txt", " \n"),
            ("a/6.txt", "TRANSLATION FAILED: x"), ("a/7.txt", "seven")]
    calls = [(1, "a/1.txt", "stability", "ok", "-1"), (3, "a\\1.txt", "stability", "ok", "-2"), (4, "a/1.txt", "drivers", "ok", "1,2,3,4,5,6,7,8"),
             (5, "a/1.txt", "stability", "blocked", None), (6, "a/2.txt", "stability", "blocked", None), (7, "a/3.txt", "stability", "error", None),
             (8, "a/3.txt", "drivers", "blocked", None), (9, "a/7.txt", "translate", "ok", None)]
    templates = [("s1", "stability", 1, "{transcript_text}", True), ("d1", "drivers", 1, "{stability_score} {transcript_text}", True)]
    for name, rows, schema in (("transcript_docs", docs, "doc_path string, text string"),
                               ("model_calls", calls, "request_id long, doc_path string, task string, outcome string, reply string"),
                               ("prompt_templates", templates, "template_id string, task string, version long, body string, active boolean")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


WANTED = {
    ("a\\1.txt", 1, 2, 3, 4, 5, 6, 7, -2, "recorded", "recorded"), ("a/2.txt", 1, -1, 2022, 0, 0, 0, 0, 0, "blocked", "called"),
    ("a/3.txt", 0, 0, 0, 0, 0, 0, 0, 2, "called", "blocked"), ("a/4.txt", 0, 0, 0, 0, 0, 0, 0, 0, "called", "called"),
    ("a/7.txt", 1, -1, 2022, 0, 0, 0, 0, 2, "called", "called")}
REQUESTS = ["drivers 0 refused now", "drivers 0 two", "drivers 2 seven", "stability refused now", "stability seven", "stability three"]


def requests(folder):
    return sorted(open(f"{folder}/requests").read().splitlines())


def test_only_open_requests_are_sent_and_none_twice(spark, tables):
    run = lambda: resume_scoring_run(spark, str(tables), lambda task: Noting(tables, task), tasks=2, requests_per_second=1000, wave=2)
    assert set(map(tuple, run().collect())) == WANTED
    assert requests(tables) == REQUESTS
    assert set(map(tuple, run().collect())) == WANTED
    assert requests(tables) == REQUESTS


def test_a_stopped_run_goes_on_where_it_stopped(spark, tables):
    with pytest.raises(Exception, match="Stopped"):
        resume_scoring_run(spark, str(tables), lambda task: Noting(tables, task, stop="0 two"), tasks=1, wave=1)
    before = requests(tables)
    assert "stability seven" in before and "drivers 0 two" not in before
    out = resume_scoring_run(spark, str(tables), lambda task: Noting(tables, task), tasks=1, wave=1)
    assert set(map(tuple, out.collect())) == WANTED
    assert requests(tables) == REQUESTS
