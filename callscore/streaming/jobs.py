"""Streaming jobs: the segment feed, the model call log and the review log as streams.

Each job reads its table as a file stream, keeps a checkpoint below its own
folder and writes an exactly-once sink: the Parquet file sink for
append-mode windows and sessions, or ``foreachBatch`` merges into versioned
tables whose merge is idempotent, so a batch replayed after a crash changes
nothing.  Each job function processes what is available, closes open
windows when asked to, and returns the job's current result.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.functions.text import has_text, word_count
from callscore.operators import metrics as mops
from callscore.operators import model_calls as cops
from callscore.operators import review as rops
from callscore.plans.model_calls import SCORE_DOCUMENTS_FROM_REPLIES_SQL
from callscore.rubric import CATEGORIES, DRIVERS
from callscore.sources.store import VersionedTable
from callscore.sources.tables import read_table
from callscore.streaming.feed import job_root, read_feed, read_stream, run_until_idle

SESSION_GAP = datetime.timedelta(minutes=30)
SESSION_WATERMARK = "3 days"
MONITOR_WATERMARK = "1 day"


def _micros(delta: datetime.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def transcript_sessions(segments: DataFrame, gap: datetime.timedelta = SESSION_GAP, watermark: str = SESSION_WATERMARK) -> DataFrame:
    """Session-window assembly of segments that arrive as a stream.

    A session holds the segments of one call whose arrivals are at most
    ``gap`` apart (so the window gap is one microsecond wider).
    """
    start = F.coalesce(F.col("start_ts"), F.lit(0.0))
    end = F.coalesce(F.col("end_ts"), start)
    text = F.col("transcription")
    rows = segments.select(
        F.col("file_id").alias("call_id"),
        "arrived_at",
        F.when(has_text(text), F.struct(start.alias("start_ts"), F.col("seg_id").alias("seq"), text.alias("text"))).alias("segment"),
        F.when(has_text(text), end).alias("end_ts"),
        F.when(has_text(text), word_count(text)).alias("words"),
    )
    window = F.session_window("arrived_at", f"{_micros(gap) + 1} microseconds")
    sessions = rows.withWatermark("arrived_at", watermark).groupBy("call_id", window.alias("session")).agg(
        F.collect_list("segment").alias("segments"),
        F.max("end_ts").alias("max_end"),
        F.sum("words").alias("words"),
    )
    return sessions.where(F.size("segments") > 0).select(
        "call_id",
        F.col("session.start").alias("session_start"),
        (F.col("session.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        F.array_join(F.transform(F.array_sort("segments"), lambda s: s["text"]), " ").alias("text"),
        (F.col("max_end") / F.lit(60.0)).alias("duration_min"),
        F.col("words").cast("long").alias("word_count"),
        F.col("segments")["seq"].alias("seg_ids"),
    )


def stream_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcripts of call sessions, stored once each session has been quiet for the gap.

    The result also has the sessions that may still go on, as they stand now;
    those aren't stored, and a later run continues them.  A call's sessions
    are stored in order, so whatever arrived up to the end of its last stored
    one is part of a stored session or came too late.  Segments that came too
    late are no longer added to any session but listed in the table ``late``
    of the job's folder.
    """
    root = job_root(spark, "transcripts", base_dir)
    columns = ["file_id", "arrived_at", "transcription", "start_ts", "end_ts", "seg_id"]
    feed = read_stream(spark, base_dir, "speech_segments").select(*columns)
    run_until_idle(
        transcript_sessions(feed).writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/sessions").option("checkpointLocation", f"{root}/checkpoint")
    )
    rows = read_feed(spark, base_dir, "speech_segments", columns)
    closed = spark.read.schema(transcript_sessions(rows).schema).parquet(f"{root}/sessions")
    ends = closed.groupBy(F.col("call_id").alias("file_id")).agg(F.max("session_end").alias("stored_to"))
    rows = rows.join(ends, "file_id", "left").withColumn("open", F.coalesce(F.col("arrived_at") > F.col("stored_to"), F.lit(True)))
    late = rows.where(~F.col("open") & has_text(F.col("transcription"))).select("seg_id", "file_id", "arrived_at")
    late = late.join(closed.select(F.explode("seg_ids").alias("seg_id")), "seg_id", "left_anti")
    VersionedTable(spark, "late", root=f"{root}/late").commit(late)
    return closed.unionByName(transcript_sessions(rows.where("open"))).drop("seg_ids")


STREAM_TRANSCRIPTS_SQL = r"""
WITH s AS (
  SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL
                   OR epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM speech_segments WINDOW w AS (PARTITION BY file_id ORDER BY arrived_at, seg_id)
),
g AS (SELECT *, sum(brk) OVER (PARTITION BY file_id ORDER BY arrived_at, seg_id ROWS UNBOUNDED PRECEDING) AS sid FROM s),
t AS (SELECT file_id, sid, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 30 MINUTE AS session_end,
             string_agg(CASE WHEN transcription <> '' THEN transcription END, ' '
                        ORDER BY coalesce(start_ts, 0.0), seg_id) AS text,
             max(CASE WHEN transcription <> '' THEN coalesce(end_ts, start_ts, 0.0) END) / 60.0 AS duration_min,
             sum(CASE WHEN transcription <> '' THEN len(regexp_extract_all(transcription, '[^\s\p{Z}\x0b\x1c-\x1f\x{85}]+')) END)::BIGINT AS word_count
      FROM g GROUP BY file_id, sid)
SELECT file_id AS call_id, session_start, session_end, text, duration_min, word_count FROM t WHERE text IS NOT NULL
"""


def rate_limit_windows(calls: DataFrame, watermark: str = MONITOR_WATERMARK) -> DataFrame:
    """Hourly request, rate-limit and failure counts."""
    outcome = F.col("outcome")
    real = F.col("request_id").isNotNull()
    hourly = calls.withWatermark("requested_at", watermark).groupBy(F.window("requested_at", "1 hour").alias("w")).agg(
        F.count_if(real).cast("long").alias("n_requests"),
        F.count_if(real & cops.is_rate_limited(outcome, F.col("error"))).cast("long").alias("n_rate_limited"),
        F.count_if(real & (outcome != "ok")).cast("long").alias("n_failed"),
    )
    return hourly.where(F.col("n_requests") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_requests", "n_rate_limited", "n_failed"
    )


def stream_rate_limit_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly request and rate-limit counts of the model call log, stored as each hour closes.

    The result also has the hours that are still open, as they stand now.
    """
    root = job_root(spark, "rate_limit_monitor", base_dir)
    columns = ["request_id", "outcome", "error", "requested_at"]
    feed = read_stream(spark, base_dir, "model_calls").select(*columns)
    run_until_idle(
        rate_limit_windows(feed).writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/windows").option("checkpointLocation", f"{root}/checkpoint")
    )
    now = rate_limit_windows(read_feed(spark, base_dir, "model_calls", columns))
    closed = spark.read.schema(now.schema).parquet(f"{root}/windows")
    return closed.unionByName(now.join(closed, "window_start", "left_anti").select(*now.columns))


STREAM_RATE_LIMIT_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_requests,
       count(*) FILTER (WHERE outcome = 'error' AND (lower(coalesce(error, '')) LIKE '%429%' OR lower(coalesce(error, '')) LIKE '%quota%')) AS n_rate_limited,
       count(*) FILTER (WHERE outcome <> 'ok') AS n_failed
FROM model_calls GROUP BY 1, 2
"""


def _merge_into(spark: SparkSession, table: VersionedTable, batch: DataFrame, key: list[str]) -> DataFrame:
    """Replaces the stored rows of the batch's keys by the batch rows (values are cumulative)."""
    stored = table.read()
    merged = batch if stored is None else stored.join(batch.select(*key), key, "left_anti").unionByName(batch)
    return table.commit_and_read(merged)


def stream_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running control totals of the segment feed.

    Spark keeps exact per-call counts as streaming state; each batch's
    updated calls replace their rows in a stored per-call table, and the
    totals are an aggregate of that table.
    """
    root = job_root(spark, "ingest_summary", base_dir)
    per_call = VersionedTable(spark, "per_call", root=f"{root}/per_call")
    text = F.col("transcription")
    counts = read_stream(spark, base_dir, "speech_segments").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~has_text(text)).alias("n_empty"),
        F.count_if(text.isNull()).alias("n_null"),
        F.count_if(has_text(text)).alias("n_text"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_into(spark, per_call, batch, ["file_id"])

    run_until_idle(counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint"))
    stored = per_call.read()
    if stored is None:
        stored = spark.createDataFrame([], "file_id string, n long, n_empty long, n_null long, n_text long")
    return stored.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_segments"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("long").alias("n_null"),
        F.count(F.lit(1)).cast("long").alias("n_calls"),
        F.count_if(F.col("n_text") > 0).cast("long").alias("n_calls_with_text"),
    )


def stream_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement metrics kept current while review rows stream into the log.

    The state is the latest answer per (document, category); merging a
    batch keeps the row with the larger seq, so a revision replaces an
    answer however old, and replaying a batch changes nothing.  After each
    batch the metrics are recomputed from that state and stored.
    """
    root = job_root(spark, "agreement", base_dir)
    latest = VersionedTable(spark, "latest", root=f"{root}/latest")
    metrics = VersionedTable(spark, "metrics", root=f"{root}/metrics")
    cols = ["seq", "doc_path", "category", "model_score", "human_score", "comment"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols)
        stored = latest.read()
        state = rows if stored is None else stored.unionByName(rows)
        current = latest.commit_and_read(rops.latest_reviews(state, with_revisions=False))
        metrics.commit(mops.agreement_metrics(current))

    feed = read_stream(spark, base_dir, "review_log")
    run_until_idle(feed.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint"))
    stored = metrics.read()
    if stored is None:
        empty = spark.createDataFrame([], "seq long, doc_path string, category string, model_score long, human_score long, comment string")
        return mops.agreement_metrics(empty)
    return stored


def stream_scores_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current wide score table, upserted from the model call log as replies arrive."""
    root = job_root(spark, "scores_upsert", base_dir)
    state = VersionedTable(spark, "replies", root=f"{root}/replies")
    scores = VersionedTable(spark, "scores", root=f"{root}/scores")

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = cops.reply_state(batch)
        stored = state.read()
        merged = fresh if stored is None else cops.merge_reply_state(stored, fresh)
        current = state.commit_and_read(merged)
        scores.commit(cops.scores_from_state(current).select("doc_path", *DRIVERS, "stability"))

    feed = read_stream(spark, base_dir, "model_calls")
    run_until_idle(feed.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint"))
    stored = scores.read()
    if stored is None:
        return spark.createDataFrame([], "doc_path string, " + ", ".join(f"{c} long" for c in (*DRIVERS, "stability")))
    return stored


STREAM_SCORES_UPSERT_SQL = (
    "SELECT doc_path, macro, supply_chain, production_quality, competence, demand, pricing_power, "
    "strategy_execution, stability FROM (" + SCORE_DOCUMENTS_FROM_REPLIES_SQL + ")"
)


def stream_ingest_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review submissions taken in as they arrive, each in the log at most once.

    Each micro-batch stores its rows below its own number, so a replayed
    batch replaces itself.  A submission is judged on all rows received so
    far, however far apart they came; the log and the rejected answers with
    their reasons are then published as new versions, each as a whole.
    """
    root = job_root(spark, "ingest_submissions", base_dir)
    feed = read_stream(spark, base_dir, "review_submissions").select("submission_id", "doc_path", "category", "human_score", "comment")

    def receive(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/received/batch={batch_id}")

    run_until_idle(feed.writeStream.foreachBatch(receive).option("checkpointLocation", f"{root}/checkpoint"))
    scores = read_table(spark, base_dir, "score_rows", ["seq", "doc_path", *CATEGORIES])
    log = read_table(spark, base_dir, "review_log", ["seq", "submission_id"])
    rows = spark.read.schema(feed.schema).parquet(f"{root}/received")
    verdicts = rops.validate_submissions(rows, scores.select("doc_path"))
    fresh = rows.join(log.where("submission_id is not null").select("submission_id").distinct(), "submission_id", "left_anti")
    accepted = rops.assign_log_seq(rops.pair_reviews(fresh, verdicts, scores), log)
    rejected = rows.join(verdicts.where(~F.col("accepted")).drop("doc_path"), "submission_id")
    VersionedTable(spark, "quarantine", root=f"{root}/quarantine").commit(rejected)
    return VersionedTable(spark, "log", root=f"{root}/log").commit_and_read(
        accepted.select("seq", "submission_id", "doc_path", "category", "model_score", "human_score", "comment"))
