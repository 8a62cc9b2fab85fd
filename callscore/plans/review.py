"""Jobs of the human review: work list, form, submissions, log and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.operators import metrics as mops
from callscore.operators import review as ops
from callscore.rubric import CATEGORIES
from callscore.session import source_tag, table_path
from callscore.sources.reviews import append_review_rows, reset_review_log, review_log_store, seed_review_log
from callscore.sources.store import VersionedTable
from callscore.sources.tables import read_table

LOG_COLUMNS = ["seq", "submission_id", "doc_path", "category", "model_score", "human_score", "comment", "logged_at"]


#: Set to true, all reports on reviews read the stored log, with what has been taken in since it was started.
LIVE_CONF = "spark.callscore.liveReviews"


def log_root(spark: SparkSession, base_dir: str) -> str:
    """Where the stored review log for the tables of ``base_dir`` lies."""
    return table_path(spark, f"review_log-{source_tag(base_dir)}")


def _log(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    log = read_table(spark, base_dir, "review_log", columns)
    if spark.conf.get(LIVE_CONF, "false").lower() != "true":
        return log
    stored = review_log_store(spark, log_root(spark, base_dir)).read()
    return log if stored is None else stored.select(*log.columns)


def _scores(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, base_dir, "score_rows", columns)


_LATEST_SQL = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_path, category ORDER BY seq DESC) AS rn FROM review_log
  ) WHERE rn = 1
)"""

LATEST_REVIEWS_SQL = """
SELECT seq, submission_id, doc_path, category, model_score, human_score, comment, logged_at, n_revisions FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path, category ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY doc_path, category) AS n_revisions
  FROM review_log
) WHERE rn = 1
"""


def latest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current answer per document and category, with its revision count."""
    return ops.latest_reviews(_log(spark, base_dir, LOG_COLUMNS))


def review_history(spark: SparkSession, base_dir: str, doc_path: str | None = None, category: str = "stability") -> DataFrame:
    """All revisions of one document and category, oldest first.

    Without a path, the most reviewed document of the log is shown: the
    path with the most rows, ties broken by the smallest path.
    """
    log = _log(spark, base_dir, LOG_COLUMNS)
    if doc_path is None:
        top = log.groupBy("doc_path").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "doc_path").first()
        doc_path = top["doc_path"] if top else ""
    return ops.review_history(log, doc_path, category)


REVIEW_HISTORY_SQL = """
WITH top AS (SELECT doc_path FROM review_log GROUP BY doc_path ORDER BY count(*) DESC, doc_path LIMIT 1)
SELECT *, row_number() OVER (ORDER BY seq) AS revision FROM review_log
WHERE doc_path = (SELECT doc_path FROM top) AND category = 'stability'
"""

AGREEMENT_METRICS_SQL = f"""
WITH {_LATEST_SQL},
n AS (SELECT count(*) AS n FROM latest),
sup AS (SELECT human_score AS c, count(*) AS s FROM latest GROUP BY 1),
pred AS (SELECT model_score AS c, count(*) AS p FROM latest GROUP BY 1),
tp AS (SELECT human_score AS c, count(*) AS t FROM latest WHERE human_score = model_score GROUP BY 1),
w AS (SELECT sum(CASE WHEN pred.p > 0 THEN sup.s * coalesce(tp.t, 0) / pred.p ELSE 0 END) AS wp, sum(coalesce(tp.t, 0)) AS t
      FROM sup LEFT JOIN pred USING (c) LEFT JOIN tp USING (c))
SELECT CASE WHEN n.n > 0 THEN w.wp / n.n ELSE 0.0 END AS precision,
       CASE WHEN n.n > 0 THEN w.t / n.n ELSE 0.0 END AS recall,
       CASE WHEN n.n > 0 THEN w.t / n.n ELSE 0.0 END AS accuracy,
       (SELECT count(DISTINCT doc_path) FROM latest) AS n_documents
FROM n, w
"""


def agreement_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted precision and recall, accuracy and reviewed documents over the latest answers."""
    return mops.agreement_metrics(_log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "comment"]))


AGREEMENT_BY_CATEGORY_SQL = f"""
WITH {_LATEST_SQL},
sup AS (SELECT category, human_score AS c, count(*) AS s FROM latest GROUP BY 1, 2),
pred AS (SELECT category, model_score AS c, count(*) AS p FROM latest GROUP BY 1, 2),
tp AS (SELECT category, human_score AS c, count(*) AS t FROM latest WHERE human_score = model_score GROUP BY 1, 2),
w AS (SELECT category, sum(CASE WHEN pred.p > 0 THEN sup.s * coalesce(tp.t, 0) / pred.p ELSE 0 END) AS wp,
             sum(coalesce(tp.t, 0)) AS t, sum(sup.s) AS n
      FROM sup LEFT JOIN pred USING (category, c) LEFT JOIN tp USING (category, c) GROUP BY category),
e AS (SELECT category, avg(abs(human_score - model_score)) AS mae, count(DISTINCT doc_path) AS docs FROM latest GROUP BY 1)
SELECT w.category, w.n AS n_pairs, w.wp / w.n AS precision, w.t / w.n AS recall, w.t / w.n AS accuracy,
       e.mae AS mean_abs_error, e.docs AS n_documents
FROM w JOIN e USING (category)
"""


def agreement_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement measures for each review category."""
    return mops.agreement_by_category(_log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "comment"]))


CONFUSION_COUNTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT category, human_score, model_score, count(*) AS n_pairs FROM latest GROUP BY 1, 2, 3
UNION ALL
SELECT 'all', human_score, model_score, count(*) FROM latest GROUP BY 2, 3
"""


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Human against model score counts, per category and pooled."""
    return mops.confusion_counts(_log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "comment"]))


MODEL_HUMAN_BIAS_SQL = f"""
WITH {_LATEST_SQL}
SELECT category, count(*) AS n_pairs, avg(model_score) AS mean_model, avg(human_score) AS mean_human,
       avg(model_score) - avg(human_score) AS bias,
       count(*) FILTER (WHERE model_score > human_score) AS n_higher,
       count(*) FILTER (WHERE model_score < human_score) AS n_lower
FROM latest GROUP BY category
"""


def model_human_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the model scores above or below reviewers, per category."""
    return mops.model_human_bias(_log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "comment"]))


DISAGREEMENTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT doc_path, category, seq, model_score, human_score, human_score - model_score AS gap, comment
FROM latest WHERE abs(human_score - model_score) >= 2
"""


def disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest answers two or more points away from the model, with comments."""
    return mops.disagreements(_log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "comment"]))


REVIEW_THROUGHPUT_DAILY_SQL = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT submission_id) AS n_submissions, count(DISTINCT doc_path) AS n_documents,
       avg(CAST(human_score = model_score AS DOUBLE)) AS agree_share
FROM review_log GROUP BY 1
"""


def review_throughput_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review activity per UTC day."""
    return mops.review_throughput_daily(
        _log(spark, base_dir, ["submission_id", "doc_path", "model_score", "human_score", "logged_at"])
    )


REVIEW_QUEUE_SQL = """
WITH d AS (SELECT doc_path, min(seq) AS first_seq FROM score_rows GROUP BY doc_path),
f AS (SELECT d.*, doc_path IN (SELECT doc_path FROM review_log) AS reviewed FROM d)
SELECT row_number() OVER (ORDER BY reviewed, first_seq) AS position, doc_path, first_seq, reviewed,
       CASE WHEN reviewed THEN '✅ ' ELSE '📄 ' END || regexp_extract(doc_path, '[^/]*$') AS label
FROM f
"""


def review_queue(spark: SparkSession, base_dir: str, hide_done: bool = False, limit: int | None = None) -> DataFrame:
    """The reviewer's work list, unreviewed documents first."""
    return ops.review_queue(_scores(spark, base_dir, ["seq", "doc_path"]), _log(spark, base_dir, ["doc_path"]), hide_done, limit)


REVIEW_SHEET_SQL = f"""
WITH {_LATEST_SQL},
docs AS (SELECT DISTINCT doc_path FROM score_rows),
cats AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(CATEGORIES))}) AS t(position, category))
SELECT docs.doc_path, cats.position, cats.category,
       coalesce(latest.human_score, 0) AS human_score, coalesce(latest.comment, '') AS comment,
       latest.seq IS NOT NULL AS prefilled
FROM docs CROSS JOIN cats
LEFT JOIN latest ON latest.doc_path = docs.doc_path AND latest.category = cats.category
"""


def review_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blind review form for every scored document."""
    return ops.review_sheet(_scores(spark, base_dir, ["doc_path"]), _log(spark, base_dir, ["seq", "doc_path", "category", "human_score", "comment"]))


PENDING_DOCUMENTS_SQL = """
SELECT doc_path, min(seq) AS first_seq FROM score_rows
WHERE doc_path NOT IN (SELECT doc_path FROM review_log) GROUP BY doc_path
"""


def pending_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored documents no reviewer has looked at yet."""
    return ops.pending_documents(_scores(spark, base_dir, ["seq", "doc_path"]), _log(spark, base_dir, ["doc_path"]))


REVIEW_STATUS_SQL = """
WITH d AS (SELECT DISTINCT doc_path FROM score_rows),
r AS (SELECT doc_path, count(DISTINCT category) AS n_categories, max(logged_at) AS last_logged_at FROM review_log GROUP BY 1)
SELECT d.doc_path, r.doc_path IS NOT NULL AS reviewed, coalesce(r.n_categories, 0) AS n_categories, r.last_logged_at
FROM d LEFT JOIN r USING (doc_path)
"""


def review_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed flag and reviewed categories of every scored document."""
    return ops.review_status(_scores(spark, base_dir, ["doc_path"]), _log(spark, base_dir, ["doc_path", "category", "logged_at"]))


ATTACH_TEXT_SQL = """
WITH s AS (SELECT DISTINCT doc_path FROM score_rows),
d AS (SELECT replace(doc_path, '\\', '/') AS k, min(text) AS text FROM transcript_docs GROUP BY 1),
p AS (SELECT doc_path, replace(doc_path, '\\', '/') AS n,
             'transcripts/' || regexp_extract(replace(doc_path, '\\', '/'), '[^/]*$') AS fb FROM s)
SELECT p.doc_path, CASE WHEN e.k IS NOT NULL THEN e.text ELSE f.text END AS text,
       CASE WHEN e.k IS NOT NULL THEN 'exact' WHEN f.k IS NOT NULL THEN 'fallback' ELSE 'none' END AS match
FROM p LEFT JOIN d e ON e.k = p.n LEFT JOIN d f ON f.k = p.fb
"""


def attach_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored document's text by exact path, else by file name in the transcript folder."""
    return ops.attach_text(_scores(spark, base_dir, ["doc_path"]), read_table(spark, base_dir, "transcript_docs", ["doc_path", "text"]))


REVIEW_COVERAGE_SQL = f"""
WITH docs AS (SELECT DISTINCT doc_path FROM score_rows),
cats AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(CATEGORIES))}) AS t(position, category)),
r AS (SELECT category, count(DISTINCT doc_path) AS n FROM review_log WHERE doc_path IN (SELECT doc_path FROM docs) GROUP BY 1)
SELECT cats.category, (SELECT count(*) FROM docs) AS n_scored, coalesce(r.n, 0) AS n_reviewed,
       CASE WHEN (SELECT count(*) FROM docs) > 0 THEN coalesce(r.n, 0) / (SELECT count(*) FROM docs) ELSE 0.0 END AS share
FROM cats LEFT JOIN r USING (category)
"""


def review_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed share of the scored corpus per category."""
    return ops.review_coverage(_scores(spark, base_dir, ["doc_path"]), _log(spark, base_dir, ["doc_path", "category"]))


_BLANK_SQL = r"NOT regexp_matches(comment, '[^\s\p{Z}\x0b\x1c-\x1f\x{85}]')"

SUBMISSION_VALIDATION_SQL = f"""
WITH g AS (
  SELECT submission_id, min(doc_path) AS doc_path, count(*) AS n_rows,
         bool_or(comment IS NULL OR {_BLANK_SQL}) AS blank,
         bool_or(category IS NULL) OR list_sort(list(category)) <> {sorted(CATEGORIES)!r} AS bad_cat,
         bool_or(human_score IS NULL OR human_score NOT BETWEEN -2 AND 2) AS bad_score
  FROM review_submissions GROUP BY submission_id
),
r AS (SELECT g.*, CASE WHEN blank THEN 'blank_comment' WHEN bad_cat THEN 'bad_category' WHEN bad_score THEN 'bad_score'
                       WHEN doc_path NOT IN (SELECT doc_path FROM score_rows) THEN 'unscored' END AS reason FROM g)
SELECT submission_id, doc_path, n_rows, reason IS NULL AS accepted, reason FROM r
"""


def submission_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each review submission is accepted, and why not."""
    subs = read_table(spark, base_dir, "review_submissions", ["submission_id", "doc_path", "category", "human_score", "comment"])
    return ops.validate_submissions(subs, _scores(spark, base_dir, ["doc_path"]))


INGEST_REVIEWS_SQL = f"""
WITH v AS ({SUBMISSION_VALIDATION_SQL}),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq) rn FROM score_rows) WHERE rn = 1),
shown AS ({" UNION ALL ".join(f"SELECT doc_path, '{c}' AS category, {c} AS model_score FROM first" for c in CATEGORIES)}),
acc AS (SELECT s.* FROM review_submissions s JOIN v USING (submission_id)
        WHERE v.accepted AND s.submission_id NOT IN (SELECT submission_id FROM review_log WHERE submission_id IS NOT NULL))
SELECT (SELECT coalesce(max(seq), 0) FROM review_log)
         + (acc.submission_id - least((SELECT max(submission_id) FROM review_log), (SELECT min(submission_id) - 1 FROM acc))) * 8
         + list_position({list(CATEGORIES)!r}, acc.category) AS seq,
       acc.submission_id, acc.doc_path, acc.category, shown.model_score, acc.human_score, acc.comment
FROM acc LEFT JOIN shown ON shown.doc_path = acc.doc_path AND shown.category = acc.category
"""


SUBMISSION_COLUMNS = ["submission_id", "doc_path", "category", "human_score", "comment"]


def accepted_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Log rows of accepted submissions not in the review log yet, and every verdict."""
    subs = read_table(spark, base_dir, "review_submissions", SUBMISSION_COLUMNS)
    scores = _scores(spark, base_dir, ["seq", "doc_path", *CATEGORIES])
    log = _log(spark, base_dir, ["seq", "submission_id"])
    verdicts = ops.validate_submissions(subs, scores.select("doc_path"))
    logged = log.where(F.col("submission_id").isNotNull()).select("submission_id").distinct()
    paired = ops.pair_reviews(subs.join(logged, "submission_id", "left_anti"), verdicts, scores)
    with_seq = ops.assign_log_seq(paired, log)
    rows = with_seq.select("seq", "submission_id", "doc_path", "category", "model_score", "human_score", "comment")
    return rows, verdicts


def take_in(spark: SparkSession, base_dir: str, rows: DataFrame, verdicts: DataFrame) -> None:
    """Appends accepted rows to the stored log, each submission once, and puts rejected submissions in quarantine.

    The stored log starts as a copy of the review log.  The quarantine holds
    every row of a rejected submission with the reason.
    """
    subs = read_table(spark, base_dir, "review_submissions", SUBMISSION_COLUMNS)
    rejected = subs.join(verdicts.where(~F.col("accepted")).select("submission_id", "reason"), "submission_id")
    VersionedTable(spark, f"review_quarantine-{source_tag(base_dir)}").commit(rejected)
    bounds = subs.agg(F.min("submission_id").alias("low"), F.max("submission_id").alias("high")).first()
    id_range = (bounds["low"], bounds["high"]) if bounds["low"] is not None else None
    root = log_root(spark, base_dir)
    seed_review_log(spark, read_table(spark, base_dir, "review_log", LOG_COLUMNS), root)
    append_review_rows(spark, rows.withColumn("logged_at", F.current_timestamp()), root=root, id_range=id_range)


def ingest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates submissions, quarantines rejected ones and appends accepted rows to the stored log.

    Returns the accepted rows.  Each is appended at most once: a rerun
    finds its submissions already in the stored log.
    """
    rows, verdicts = accepted_rows(spark, base_dir)
    take_in(spark, base_dir, rows, verdicts)
    return rows


RESET_REVIEWS_SQL = "SELECT * FROM review_log WHERE false"


def reset_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrites the stored review log with an empty table of the log's columns and types."""
    schema = _log(spark, base_dir, LOG_COLUMNS).schema
    return reset_review_log(spark, schema, root=log_root(spark, base_dir))


REVIEW_TURNAROUND_SQL = """
WITH s AS (SELECT doc_path, min(scored_at) AS first_scored_at FROM score_rows GROUP BY 1),
r AS (SELECT doc_path, min(logged_at) AS first_reviewed_at FROM review_log GROUP BY 1)
SELECT s.doc_path, s.first_scored_at, r.first_reviewed_at,
       (epoch_us(r.first_reviewed_at) - epoch_us(s.first_scored_at)) / 3600000000.0 AS hours_to_review
FROM s LEFT JOIN r USING (doc_path)
"""


def review_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from each document's first score row to its first review."""
    return ops.review_turnaround(_scores(spark, base_dir, ["doc_path", "scored_at"]), _log(spark, base_dir, ["doc_path", "logged_at"]))


AGREEMENT_BY_MODEL_SQL = f"""
WITH {_LATEST_SQL},
fm AS (SELECT doc_path, arg_min(model_name, seq) AS model_name FROM score_rows GROUP BY doc_path),
p AS (SELECT l.doc_path, l.human_score, l.model_score, fm.model_name FROM latest l LEFT JOIN fm ON fm.doc_path = l.doc_path),
sup AS (SELECT model_name, human_score AS c, count(*) AS s FROM p GROUP BY 1, 2),
pred AS (SELECT model_name, model_score AS c, count(*) AS pr FROM p GROUP BY 1, 2),
tp AS (SELECT model_name, human_score AS c, count(*) AS t FROM p WHERE human_score = model_score GROUP BY 1, 2),
w AS (SELECT sup.model_name,
             sum(CASE WHEN pred.pr > 0 THEN sup.s * coalesce(tp.t, 0) / pred.pr ELSE 0 END) AS wp,
             sum(coalesce(tp.t, 0)) AS t, sum(sup.s) AS n
      FROM sup
      LEFT JOIN pred ON pred.model_name IS NOT DISTINCT FROM sup.model_name AND pred.c = sup.c
      LEFT JOIN tp ON tp.model_name IS NOT DISTINCT FROM sup.model_name AND tp.c = sup.c
      GROUP BY sup.model_name),
e AS (SELECT model_name, count(DISTINCT doc_path) AS docs, avg(abs(human_score - model_score)) AS mae,
             avg(model_score - human_score) AS bias
      FROM p GROUP BY model_name)
SELECT w.model_name, w.n::BIGINT AS n_pairs, e.docs::BIGINT AS n_documents, w.wp / w.n AS precision,
       w.t / w.n AS recall, w.t / w.n AS accuracy, e.mae AS mean_abs_error, e.bias
FROM w JOIN e ON e.model_name IS NOT DISTINCT FROM w.model_name
"""


def agreement_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement with reviewers per scoring model, to choose between models.

    Each latest review is attributed to the model of the score row the
    reviewer was shown, the document's first one.
    """
    log = _log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "comment"])
    return mops.agreement_by_model(log, _scores(spark, base_dir, ["seq", "doc_path", "model_name"]))


REVIEW_BACKLOG_DAILY_SQL = """
WITH e AS (SELECT doc_path, CAST(timezone('UTC', min(scored_at)) AS DATE) AS entered FROM score_rows GROUP BY 1),
r AS (SELECT doc_path, CAST(timezone('UTC', min(logged_at)) AS DATE) AS reviewed FROM review_log GROUP BY 1),
d AS (SELECT e.entered, CASE WHEN r.reviewed IS NOT NULL THEN greatest(e.entered, r.reviewed) END AS left_day
      FROM e LEFT JOIN r USING (doc_path)),
m AS (SELECT entered AS day, 1 AS n_in, 0 AS n_out FROM d
      UNION ALL SELECT left_day AS day, 0 AS n_in, 1 AS n_out FROM d WHERE left_day IS NOT NULL),
p AS (SELECT day, sum(n_in)::BIGINT AS n_scored, sum(n_out)::BIGINT AS n_reviewed FROM m GROUP BY day)
SELECT day, n_scored, n_reviewed,
       (sum(n_scored) OVER w - sum(n_reviewed) OVER w)::BIGINT AS backlog
FROM p WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def review_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, scored documents entering and leaving the review queue, and the queue's size.

    Reviewers fall behind when documents are scored faster than reviewed;
    the daily backlog shows when, and by how much, to plan their capacity.
    """
    return ops.review_backlog_daily(
        _scores(spark, base_dir, ["doc_path", "scored_at"]), _log(spark, base_dir, ["doc_path", "logged_at"])
    )


AGREEMENT_WEEKLY_SQL = f"""
WITH {_LATEST_SQL}
SELECT CAST(date_trunc('week', CAST(timezone('UTC', logged_at) AS DATE)) AS DATE) AS week,
       count(*)::BIGINT AS n_pairs, count(DISTINCT doc_path)::BIGINT AS n_documents,
       count(*) FILTER (WHERE human_score = model_score)::BIGINT AS n_agree,
       count(*) FILTER (WHERE human_score = model_score) / count(*) AS accuracy,
       avg(abs(model_score - human_score)) AS mean_abs_error, avg(model_score - human_score) AS bias
FROM latest GROUP BY 1
"""


def agreement_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly agreement between the model and its reviewers, to watch it over time."""
    return ops.agreement_weekly(
        _log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "logged_at"])
    )


OUTDATED_REVIEWS_SQL = f"""
WITH {_LATEST_SQL},
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq DESC) AS rn FROM score_rows) WHERE rn = 1),
c AS ({" UNION ALL ".join(f"SELECT doc_path, '{c}' AS category, {c}::BIGINT AS current_score, scored_at FROM cur" for c in CATEGORIES)})
SELECT l.doc_path, l.category, l.model_score AS reviewed_score, c.current_score, l.human_score, l.logged_at,
       c.scored_at AS current_scored_at, coalesce(l.human_score = c.current_score, false) AS human_agrees_now
FROM latest l JOIN c ON c.doc_path = l.doc_path AND c.category = l.category
WHERE l.model_score IS DISTINCT FROM c.current_score
"""


def outdated_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reviews whose model score is not the current score of the document, to review again."""
    return ops.outdated_reviews(
        _log(spark, base_dir, ["seq", "doc_path", "category", "model_score", "human_score", "logged_at"]),
        _scores(spark, base_dir, ["seq", "doc_path", "scored_at", *CATEGORIES]),
    )
