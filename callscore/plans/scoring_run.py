"""Scoring runs that build on earlier ones: finishing a stopped run, and trying new prompts on reviewed documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.functions.numbers import first_number, padded_vector, reply_numbers
from callscore.functions.templates import render
from callscore.functions.text import base_name, normalize_path
from callscore.operators.backends import DryRunFactory
from callscore.operators.corpus import good_documents
from callscore.operators.model_calls import recorded_answers
from callscore.operators.review import latest_reviews
from callscore.operators.scoring import active_templates
from callscore.plans.modeling import small_arrow_batches
from callscore.rubric import CATEGORIES, DOCUMENT_DIR, DRIVERS, SCORING_TASKS
from callscore.session import source_tag
from callscore.sources.requests import WAVE, RequestRecord
from callscore.sources.store import replace_table
from callscore.sources.tables import read_table

Backends = Callable[[str], Callable[[], object]]


def score_missing(
    docs: DataFrame,
    known: DataFrame,
    templates: dict[str, str],
    record: RequestRecord,
    backends: Backends = DryRunFactory,
    tasks: int | None = None,
    requests_per_second: float | None = None,
    wave: int = WAVE,
) -> DataFrame:
    """Scores every document of ``docs`` (``key``, ``text``), asking the model only where no answer is known.

    ``known`` holds earlier answers: ``key``, ``task``, ``source`` and
    ``reply``.  ``templates`` gives the prompt of each scoring task; that for
    the drivers is filled with the stability score as well.

    Returns ``key``, the seven drivers, ``stability``, ``source_stability`` and
    ``source_drivers``: the known answer's source, or 'called' where this run,
    or an earlier one with the same ``record``, asked the model.  A missing
    reply scores 0.
    """
    docs = docs.groupBy("key").agg(F.min("text").alias("text"))

    def numbers(task: str, asked: DataFrame) -> DataFrame:
        earlier = known.where(F.col("task") == task).select("key", "source", "reply")
        prompt = render(templates[task], {"transcript_text": F.col("text"), "stability_score": F.col("stability")})
        with small_arrow_batches(docs.sparkSession):
            answers = record.answer(asked.join(earlier, "key", "left_anti"), prompt, task, backends(task), tasks, requests_per_second, wave)
        # After a lost executor a request may have two answers: the first one counts.
        answers = answers.groupBy("key").agg(F.min_by("reply", "answered_at").alias("reply")).join(earlier, "key", "left_anti")
        found = earlier.unionByName(answers.withColumn("source", F.lit("called")))
        return found.select("key", F.col("source").alias(f"source_{task}"), reply_numbers(F.col("reply")).alias("numbers"))

    stability = numbers("stability", docs.withColumn("stability", F.lit(0))).withColumn("stability", first_number(F.col("numbers"))).drop("numbers")
    drivers = numbers("drivers", docs.join(stability.select("key", "stability"), "key"))
    vector = padded_vector(F.col("numbers"), len(DRIVERS))
    scores = stability.join(drivers, "key").join(docs.select("key"), "key", "left_semi")
    return scores.select("key", *(vector[k].alias(name) for k, name in enumerate(DRIVERS)), "stability", "source_stability", "source_drivers")


def resume_scoring_run(
    spark: SparkSession,
    base_dir: str,
    backends: Backends = DryRunFactory,
    tasks: int | None = None,
    requests_per_second: float | None = None,
    wave: int = WAVE,
) -> DataFrame:
    """Finishes a stopped scoring run and stores one row of scores per usable document.

    Recorded replies are used as they are and refused prompts score 0; only
    the other documents and tasks go to the model, at ``requests_per_second``
    over all ``tasks`` together.  New answers are recorded after every
    ``wave`` requests, so a run that stops can be started again and asks for
    the rest alone.
    """
    docs = good_documents(read_table(spark, base_dir, "transcript_docs", ["doc_path", "text"])).withColumn("key", normalize_path(F.col("doc_path")))
    calls = read_table(spark, base_dir, "model_calls", ["request_id", "doc_path", "task", "outcome", "reply"])
    templates = {task: body for task, (_, body) in active_templates(read_table(spark, base_dir, "prompt_templates"), SCORING_TASKS).items()}
    record = RequestRecord(spark, f"scoring_requests-{source_tag(base_dir)}")
    scores = score_missing(docs.select("key", "text"), recorded_answers(calls), templates, record, backends, tasks, requests_per_second, wave)
    wide = docs.select("doc_path", "key").join(scores, "key").drop("key")
    return replace_table(spark, f"resumed_scores-{source_tag(base_dir)}", wide)


def prompt_backtest(
    spark: SparkSession,
    base_dir: str,
    candidates: dict[str, str] | None = None,
    backends: Backends = DryRunFactory,
    tasks: int | None = None,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Scores all reviewed documents with candidate templates and sets the new scores beside the reviewers' answers.

    ``candidates`` gives the template text of the tasks 'stability' and
    'drivers'; the default is each task's highest version.  Every document is
    scored once, however often it was reviewed, in a table of its own:
    current scores and active templates stay as they are.  Answers are
    recorded per pair of templates, so a second run with the same ones asks
    nothing again.  The accuracy of old and new scores is stored as
    ``backtest_accuracy``.
    """
    if candidates is None:
        templates = read_table(spark, base_dir, "prompt_templates", ["task", "version", "body"]).where(F.col("task").isin(*SCORING_TASKS))
        newest = templates.groupBy("task").agg(F.max_by("body", "version").alias("body"))
        candidates = {row["task"]: row["body"] for row in newest.collect()}  # a row per scoring task
    log = read_table(spark, base_dir, "review_log", ["seq", "doc_path", "category", "human_score", "model_score"])
    reviews = latest_reviews(log, with_revisions=False).select("doc_path", "category", "human_score", F.col("model_score").alias("old_score"))

    # Which stored document a reviewed path means is settled on paths alone; then each text is read once.
    docs = read_table(spark, base_dir, "transcript_docs", ["doc_path", "text"]).withColumn("key", normalize_path(F.col("doc_path")))
    stored = docs.select("key").distinct()
    own = normalize_path(F.col("doc_path"))
    paths = reviews.select("doc_path").distinct().select("doc_path", own.alias("own"), F.concat(F.lit(f"{DOCUMENT_DIR}/"), base_name(own)).alias("other"))
    paths = paths.join(stored.select(F.col("key").alias("own"), F.lit(True).alias("exact")), "own", "left")
    paths = paths.select("doc_path", F.when(F.col("exact"), F.col("own")).otherwise(F.col("other")).alias("key"))

    usable = good_documents(docs.join(paths.select("key").distinct(), "key", "left_semi")).select("key", "text")
    tag = hashlib.sha256(repr(sorted(candidates.items())).encode()).hexdigest()[:12]
    record = RequestRecord(spark, f"backtest_requests-{source_tag(base_dir)}-{tag}")
    nothing = spark.createDataFrame([], "key string, task string, source string, reply string")
    scores = score_missing(usable, nothing, candidates, record, backends, tasks, requests_per_second)
    vector = F.create_map(*[x for name in CATEGORIES for x in (F.lit(name), F.col(name))])
    new = paths.join(scores.select("key", vector.alias("scores")), "key").select("doc_path", "scores")
    compared = reviews.join(new, "doc_path", "left").select(
        "doc_path", "category", "human_score", "old_score", F.col("scores")[F.col("category")].alias("new_score"), F.col("scores").isNotNull().alias("scored"))
    compared = replace_table(spark, f"backtest-{source_tag(base_dir)}-{tag}", compared)
    accuracy = [F.coalesce(F.avg((F.col("human_score") == F.col(name)).cast("double")), F.lit(0.0)).alias(name) for name in ("old_score", "new_score")]
    replace_table(spark, f"backtest_accuracy-{source_tag(base_dir)}-{tag}", compared.where("scored").agg(F.count("*").alias("n_answers"), *accuracy))
    return compared
