"""Operators over the log of model requests.

Each row is one request for one document and task (translate, stability or
drivers), with its attempt number, outcome (ok, error, empty, blocked), the
error text, the reply and its latency.  Some requests are logged twice under
a new request_id; those share doc_path, task and attempt, and the copy with
the smallest request_id is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscore.functions.numbers import all_within, first_number, padded_vector, reply_numbers, within
from callscore.functions.text import normalize_path, utc_date
from callscore.rubric import DRIVERS, SCALE_MAX, SCALE_MIN, SCORING_TASKS

MAX_ATTEMPTS = 5
RATE_LIMIT_WAIT = 30
TRANSLATE_ERROR_WAIT = 5
TRANSLATE_EMPTY_WAIT = 2


def is_rate_limited(outcome: Column, error: Column) -> Column:
    """An error whose text mentions 429 or quota, in any case."""
    text = F.lower(F.coalesce(error, F.lit("")))
    return (outcome == F.lit("error")) & (text.contains("429") | text.contains("quota"))


def dedup_model_calls(calls: DataFrame) -> DataFrame:
    """Each (doc_path, task, attempt) once: the row with the smallest request_id, plus n_copies."""
    key = ["doc_path", "task", "attempt"]
    others = [c for c in calls.columns if c not in key and c != "request_id"]
    grouped = calls.groupBy(*key).agg(
        F.min(F.struct(F.col("request_id"), *[F.col(c) for c in others])).alias("row"),
        F.count(F.lit(1)).cast("long").alias("n_copies"),
    )
    return grouped.select("row.request_id", *key, *[f"row.{c}" for c in others], "n_copies").select(
        *calls.columns, "n_copies"
    )


def _walk(attempts: Column, translate: Column) -> Column:
    """Replays one retry policy over the sorted attempts of one document and task.

    Translation retries other errors after 5 s and empty replies after 2 s
    and stops on a blocked prompt; scoring stops at once on either.  Rate
    limits wait 30 s times the attempt number under both.  The fifth
    retryable failure ends as 'exhausted' without a wait after it.
    """
    init = F.struct(F.lit(None).cast("string").alias("status"), F.lit(0).alias("attempts"), F.lit(0).cast("long").alias("wait"))

    def step(acc, x):
        k = acc["attempts"] + 1
        running = acc["status"].isNull() & (acc["attempts"] < MAX_ATTEMPTS)
        outcome = x["outcome"]
        rate = is_rate_limited(outcome, x["error"])
        other_error = (outcome == "error") & ~rate | ~outcome.isin("ok", "error", "empty", "blocked")
        stop = (
            F.when(outcome == "ok", F.lit("ok"))
            .when(outcome == "blocked", F.lit("blocked"))
            .when(other_error & ~translate, F.lit("error"))
            .when((outcome == "empty") & ~translate, F.lit("empty"))
        )
        wait = (
            F.when(rate, F.lit(RATE_LIMIT_WAIT) * k)
            .when(other_error, F.lit(TRANSLATE_ERROR_WAIT))
            .when(outcome == "empty", F.lit(TRANSLATE_EMPTY_WAIT))
        ).cast("long")
        status = (
            F.when(~running, acc["status"])
            .when(stop.isNotNull(), stop)
            .when(k >= MAX_ATTEMPTS, F.lit("exhausted"))
        )
        new_wait = F.when(running & stop.isNull() & (k < MAX_ATTEMPTS), acc["wait"] + wait).otherwise(acc["wait"])
        return F.struct(
            status.alias("status"),
            F.when(running, k).otherwise(acc["attempts"]).alias("attempts"),
            new_wait.alias("wait"),
        )

    return F.aggregate(attempts, init, step)


def retry_outcomes(calls: DataFrame) -> DataFrame:
    """Final status, attempts used and back-off wait per (doc_path, task).

    A (document, task) has at most a handful of attempts, so its list is
    small; the policy walk is a higher-order function inside the JVM.
    """
    kept = dedup_model_calls(calls.select("request_id", "doc_path", "task", "attempt", "outcome", "error"))
    grouped = kept.groupBy("doc_path", "task").agg(
        F.array_sort(F.collect_list(F.struct("attempt", "request_id", "outcome", "error"))).alias("tries")
    )
    walked = grouped.select("doc_path", "task", _walk(F.col("tries"), F.col("task") == F.lit("translate")).alias("w"))
    return walked.select(
        "doc_path",
        "task",
        F.coalesce(F.col("w.status"), F.lit("incomplete")).alias("status"),
        F.col("w.attempts").cast("long").alias("attempts"),
        F.col("w.wait").cast("long").alias("wait_seconds"),
    )


def rate_limit_report(calls: DataFrame) -> DataFrame:
    """Requests and failure kinds per UTC day and task, after removing logged-twice rows."""
    kept = dedup_model_calls(calls.select("request_id", "doc_path", "task", "attempt", "outcome", "error", "latency_ms", "requested_at"))
    outcome = F.col("outcome")
    rate = is_rate_limited(outcome, F.col("error"))
    return kept.groupBy(utc_date(F.col("requested_at")).alias("day"), "task").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests"),
        F.count_if(outcome == "ok").cast("long").alias("n_ok"),
        F.count_if(rate).cast("long").alias("n_rate_limited"),
        F.count_if((outcome == "error") & ~rate).cast("long").alias("n_other_errors"),
        F.count_if(outcome == "empty").cast("long").alias("n_empty"),
        F.count_if(outcome == "blocked").cast("long").alias("n_blocked"),
        F.avg(F.col("latency_ms").cast("double")).alias("mean_latency_ms"),
    )


def model_latency_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per (task, outcome); counts and maxima exact.

    ``percentile_approx`` keeps a bounded sketch per group, so a large group
    needs no sort; its rank error is about n / ``accuracy``.
    """
    latency = F.col("latency_ms")
    grouped = calls.groupBy("task", "outcome").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests"),
        F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy).alias("p"),
        F.max(latency).cast("long").alias("max_ms"),
    )
    return grouped.select(
        "task",
        "outcome",
        "n_requests",
        F.col("p")[0].cast("long").alias("p50_ms"),
        F.col("p")[1].cast("long").alias("p95_ms"),
        F.col("p")[2].cast("long").alias("p99_ms"),
        "max_ms",
    )


def extract_stability_scores(calls: DataFrame) -> DataFrame:
    """The stability score of every recorded stability reply."""
    nums = reply_numbers(F.col("reply"))
    rows = calls.where(F.col("task") == "stability").select("request_id", "doc_path", nums.alias("nums"))
    score = first_number(F.col("nums"))
    return rows.select(
        "request_id", "doc_path", score.alias("score"), (F.size("nums") > 0).alias("parsed"), within(score).alias("in_range")
    )


def extract_driver_vectors(calls: DataFrame, k: int = len(DRIVERS)) -> DataFrame:
    """The seven driver scores of every recorded drivers reply, padded or cut."""
    nums = reply_numbers(F.col("reply"))
    rows = calls.where(F.col("task") == "drivers").select("request_id", "doc_path", nums.alias("nums"))
    vec = padded_vector(F.col("nums"), k)
    return rows.select(
        "request_id",
        "doc_path",
        vec.alias("drivers"),
        F.size("nums").cast("long").alias("n_found"),
        all_within(vec).alias("in_range"),
    )


def reply_parse_quality(calls: DataFrame, k: int = len(DRIVERS)) -> DataFrame:
    """Unparsed, off-scale, short and long ok replies per scoring task."""
    ok = calls.where((F.col("outcome") == "ok") & F.col("task").isin("stability", "drivers"))
    rows = ok.select("task", reply_numbers(F.col("reply")).alias("nums"))
    n = F.size("nums")
    drivers = F.col("task") == "drivers"
    off = F.when(drivers, ~all_within(padded_vector(F.col("nums"), k))).otherwise(~within(first_number(F.col("nums"))))
    return rows.groupBy("task").agg(
        F.count(F.lit(1)).cast("long").alias("n_replies"),
        F.count_if(n == 0).cast("long").alias("n_unparsed"),
        F.count_if(off).cast("long").alias("n_off_scale"),
        F.count_if(drivers & (n < k)).cast("long").alias("n_short"),
        F.count_if(drivers & (n > k)).cast("long").alias("n_long"),
    )


def reply_state(calls: DataFrame) -> DataFrame:
    """Per document: the latest ok reply and the last attempt of each scoring task.

    Merging two states is a ``max`` per document and field, so a state can
    be built from batches in any order, and merging a batch twice changes
    nothing.
    """
    scoring = calls.where(F.col("task").isin("stability", "drivers"))
    ok = F.col("outcome") == "ok"

    def latest_ok(task: str) -> Column:
        return F.max(F.when((F.col("task") == task) & ok, F.struct("request_id", "reply"))).alias(f"{task}_ok")

    def last_try(task: str) -> Column:
        return F.max(F.when(F.col("task") == task, F.struct("attempt", "request_id", "outcome"))).alias(f"{task}_last")

    return scoring.groupBy("doc_path").agg(latest_ok("stability"), last_try("stability"), latest_ok("drivers"), last_try("drivers"))


STATE_FIELDS = ("stability_ok", "stability_last", "drivers_ok", "drivers_last")


def merge_reply_state(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return stored.unionByName(batch).groupBy("doc_path").agg(*[F.max(c).alias(c) for c in STATE_FIELDS])


def scores_from_state(state: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """The wide score row of every document of a reply state."""
    stab_nums = reply_numbers(F.col("stability_ok.reply"))
    drv_nums = reply_numbers(F.col("drivers_ok.reply"))
    shaped = state.select(
        "doc_path",
        first_number(stab_nums).alias("stability"),
        padded_vector(drv_nums, len(drivers)).alias("vec"),
        F.least(F.size(drv_nums), F.lit(len(drivers))).cast("long").alias("n_parsed"),
        F.when(F.col("stability_ok").isNotNull(), F.lit("ok")).otherwise(F.col("stability_last.outcome")).alias("status_stability"),
        F.when(F.col("drivers_ok").isNotNull(), F.lit("ok")).otherwise(F.col("drivers_last.outcome")).alias("status_drivers"),
    )
    return shaped.select(
        "doc_path",
        *[F.col("vec")[i].alias(d) for i, d in enumerate(drivers)],
        "stability",
        "status_stability",
        "status_drivers",
        "n_parsed",
    )


def scores_from_replies(calls: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """The wide score table rebuilt from recorded replies, one row per document.

    Per document and scoring task the reply used is that of the ok row with
    the highest request_id; one aggregate per document collects both tasks.
    """
    return scores_from_state(reply_state(calls), drivers)


def recorded_answers(calls: DataFrame) -> DataFrame:
    """What earlier scoring calls have settled: ``key``, ``task``, ``source`` and ``reply``.

    ``key`` is the document's path with '/' as separator.  The source is
    'recorded' with the latest reply of an ok call (highest request_id), or
    'blocked', without a reply, where no call was ok and one was refused.
    """
    settled = calls.where(F.col("task").isin(*SCORING_TASKS) & F.col("outcome").isin("ok", "blocked"))
    latest = settled.groupBy(normalize_path(F.col("doc_path")).alias("key"), "task").agg(
        F.max(F.struct((F.col("outcome") == "ok").alias("ok"), "request_id", "reply")).alias("call"))
    return latest.select("key", "task", F.when(F.col("call.ok"), "recorded").otherwise("blocked").alias("source"),
                         F.when(F.col("call.ok"), F.col("call.reply")).alias("reply"))


def prompt_version_report(calls: DataFrame, templates: DataFrame, low: int = SCALE_MIN, high: int = SCALE_MAX) -> DataFrame:
    """Per task and prompt template: how many requests gave a reply that needs no repair.

    ``templates`` names the ``template_id`` of each ``request_id``; without one
    it is 'unknown'.  A usable stability reply has its first number on the
    scale, a usable drivers reply has exactly as many numbers as there are
    drivers, all on the scale; for other tasks every ok request is usable.
    """
    once = dedup_model_calls(calls.select("request_id", "doc_path", "task", "attempt", "outcome", "reply"))
    numbers = reply_numbers(F.col("reply"))
    usable = (F.when(F.col("task") == "stability", F.coalesce(F.get(numbers, 0).between(low, high), F.lit(False)))
              .when(F.col("task") == "drivers", (F.size(numbers) == len(DRIVERS)) & all_within(numbers, low, high)).otherwise(True))
    ok = F.col("outcome") == "ok"
    judged = once.select("request_id", "task", ok.alias("ok"), (ok & usable).alias("usable"))
    named = judged.join(templates.select("request_id", "template_id"), "request_id", "left")
    out = named.groupBy("task", F.coalesce("template_id", F.lit("unknown")).alias("template_id")).agg(
        F.count("*").alias("n_requests"), F.count_if("ok").alias("n_ok"), F.count_if("usable").alias("n_usable"))
    return out.withColumn("usable_share", F.col("n_usable") / F.col("n_requests"))
