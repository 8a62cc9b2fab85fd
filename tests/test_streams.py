import glob
import shutil
import tempfile

from callscore.operators import assemble
from callscore.streaming import jobs

from conftest import data_dir


def _single_file(df, folder, name):
    staging = tempfile.mkdtemp(prefix="part-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    shutil.copy(glob.glob(staging + "/out/*.parquet")[0], f"{folder}/{name}")


def test_stream_resumes_from_checkpoint_and_takes_new_parts(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    full = spark.read.parquet(data_dir("sf0.001") + "/speech_segments.parquet")
    first, second = full.randomSplit([0.5, 0.5], seed=1)
    _single_file(first, feed, "speech_segments.parquet")

    once = jobs.stream_ingest_summary(spark, feed).first()
    assert once == assemble.ingest_summary(first).first()
    assert jobs.stream_ingest_summary(spark, feed).first() == once

    _single_file(second, feed, "speech_segments-2.parquet")
    after = jobs.stream_ingest_summary(spark, feed).first()
    assert after == assemble.ingest_summary(full).first()


def test_stream_transcripts_equal_across_restart(spark):
    folder = data_dir("sf0.001")
    once = sorted(jobs.stream_transcripts(spark, folder).collect())
    assert once == sorted(jobs.stream_transcripts(spark, folder).collect())
    assert len(once) > 0


def test_late_segments_are_stored_apart_and_no_text_repeats(spark):
    """Segments dealt at random over two deliveries, so that many come long after their session was stored."""
    from callscore.functions.text import has_text
    from callscore.sources.store import VersionedTable
    from callscore.streaming.feed import job_root

    rows = spark.read.parquet(data_dir("sf0.01") + "/speech_segments.parquet").drop("audio")
    first, second = rows.randomSplit([0.5, 0.5], seed=4)
    feed = tempfile.mkdtemp(prefix="feed-")
    _single_file(first, feed, "speech_segments.parquet")
    jobs.stream_transcripts(spark, feed)
    _single_file(second, feed, "speech_segments-2.parquet")
    words = jobs.stream_transcripts(spark, feed).agg({"word_count": "sum"}).first()[0]
    late = VersionedTable(spark, "late", root=job_root(spark, "transcripts", feed) + "/late").read()
    assert late.count() > 0 and late.join(first, "seg_id").count() == 0
    spoken = rows.where(has_text(rows.transcription)).join(late, "seg_id", "left_anti")
    assert words == spoken.agg(jobs.F.sum(jobs.word_count(jobs.F.col("transcription")))).first()[0]


def test_submission_split_across_files_is_judged_whole(spark):
    from pyspark.sql import functions as F

    from callscore.plans import review

    source = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="subs-")
    for name in ("score_rows", "review_log"):
        shutil.copy(f"{source}/{name}.parquet", f"{feed}/{name}.parquet")
    subs = spark.read.parquet(source + "/review_submissions.parquet")
    accepted = review.submission_validation(spark, source).where("accepted").select("submission_id")
    last = (subs.join(accepted, "submission_id", "left_semi")
            .orderBy(F.col("submitted_at").desc(), F.col("submission_id").desc()).first().submission_id)
    split = subs.where(F.col("submission_id") == last)
    first_half = split.orderBy("row_id").limit(4)
    part1 = subs.where(F.col("submission_id") != last).unionByName(first_half)
    part2 = split.join(first_half.select("row_id"), "row_id", "left_anti")
    _single_file(part1, feed, "review_submissions.parquet")

    partial = jobs.stream_ingest_submissions(spark, feed)
    assert partial.where(F.col("submission_id") == last).count() == 0

    _single_file(part2, feed, "review_submissions-2.parquet")
    final = sorted(jobs.stream_ingest_submissions(spark, feed).collect())
    batch = sorted(review.ingest_reviews(spark, source).collect())
    assert final == batch
    assert any(r.submission_id == last for r in final)


def test_submission_with_rows_hours_apart_is_judged_whole(spark):
    from pyspark.sql import functions as F

    from callscore.plans import review

    source = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="subs-")
    for name in ("score_rows", "review_log"):
        shutil.copy(f"{source}/{name}.parquet", f"{feed}/{name}.parquet")
    subs = spark.read.parquet(source + "/review_submissions.parquet")
    accepted = review.submission_validation(spark, source).where("accepted").select("submission_id")
    chosen = subs.join(accepted, "submission_id", "left_semi").agg(F.min("submission_id")).first()[0]
    last_row = subs.where(F.col("submission_id") == chosen).agg(F.max("row_id")).first()[0]
    # The chosen form's last row comes hours after its other seven.
    stamp = F.when(F.col("row_id") == last_row, F.col("submitted_at") + F.expr("INTERVAL 5 HOURS")).otherwise(F.col("submitted_at"))
    shifted = subs.withColumn(
        "submitted_at", F.when(F.col("submission_id") == chosen, stamp).otherwise(F.col("submitted_at"))
    )
    _single_file(shifted, feed, "review_submissions.parquet")
    streamed = jobs.stream_ingest_submissions(spark, feed)
    assert streamed.where(F.col("submission_id") == chosen).count() == 8
    assert sorted(streamed.collect()) == sorted(review.ingest_reviews(spark, feed).collect())


def _feed_with(spark, source, copies, name, parts):
    feed = tempfile.mkdtemp(prefix="feed-")
    for table in copies:
        shutil.copy(f"{source}/{table}.parquet", f"{feed}/{table}.parquet")
    _single_file(parts[0], feed, f"{name}.parquet")
    return feed


def test_stream_agreement_resumes_and_takes_new_parts(spark):
    from callscore.operators import metrics as mops

    log = spark.read.parquet(data_dir("sf0.001") + "/review_log.parquet")
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    feed = _feed_with(spark, data_dir("sf0.001"), (), "review_log", (first,))
    assert jobs.stream_agreement(spark, feed).collect() == mops.agreement_metrics(first).collect()
    assert jobs.stream_agreement(spark, feed).collect() == mops.agreement_metrics(first).collect()
    _single_file(second, feed, "review_log-2.parquet")
    assert jobs.stream_agreement(spark, feed).collect() == mops.agreement_metrics(log).collect()


def test_stream_scores_upsert_resumes_and_takes_new_parts(spark):
    from callscore.operators import model_calls as cops
    from callscore.rubric import DRIVERS

    calls = spark.read.parquet(data_dir("sf0.001") + "/model_calls.parquet")
    first, second = calls.randomSplit([0.5, 0.5], seed=5)
    feed = _feed_with(spark, data_dir("sf0.001"), (), "model_calls", (first,))
    cols = ["doc_path", *DRIVERS, "stability"]

    def batch(df):
        return sorted(cops.scores_from_replies(df).select(*cols).collect())

    assert sorted(jobs.stream_scores_upsert(spark, feed).collect()) == batch(first)
    _single_file(second, feed, "model_calls-2.parquet")
    assert sorted(jobs.stream_scores_upsert(spark, feed).collect()) == batch(calls)
    assert sorted(jobs.stream_scores_upsert(spark, feed).collect()) == batch(calls)


def test_stream_rate_limit_monitor_emits_each_window_once(spark):
    import duckdb
    from pyspark.sql import functions as F

    source = data_dir("sf0.001")
    calls = spark.read.parquet(source + "/model_calls.parquet")
    middle = calls.agg(F.percentile_approx(F.unix_micros("requested_at"), 0.5)).first()[0]
    early = calls.where(F.unix_micros("requested_at") <= middle)
    late = calls.where(F.unix_micros("requested_at") > middle)
    feed = _feed_with(spark, source, (), "model_calls", (early,))
    partial = jobs.stream_rate_limit_monitor(spark, feed).collect()
    _single_file(late, feed, "model_calls-2.parquet")
    final = sorted(tuple(r) for r in jobs.stream_rate_limit_monitor(spark, feed).collect())
    assert len(final) == len({r[0] for r in final})
    assert {r.window_start for r in partial} <= {r[0] for r in final}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW model_calls AS SELECT * FROM '{source}/model_calls.parquet'")
    want = sorted(tuple(r) for r in con.execute(jobs.STREAM_RATE_LIMIT_MONITOR_SQL).fetchall())
    assert [tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") else x for x in r) for r in final] == [
        tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") else x for x in r) for r in want
    ]


def test_stream_transcripts_across_parts_equal_sql(spark):
    import math

    import duckdb
    from pyspark.sql import functions as F

    source = data_dir("sf0.001")
    segs = spark.read.parquet(source + "/speech_segments.parquet")
    middle = segs.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    feed = _feed_with(spark, source, (), "speech_segments", (segs.where(F.unix_micros("arrived_at") <= middle),))
    jobs.stream_transcripts(spark, feed)
    _single_file(segs.where(F.unix_micros("arrived_at") > middle), feed, "speech_segments-2.parquet")
    final = jobs.stream_transcripts(spark, feed)

    def norm(rows):
        out = []
        for r in rows:
            vals = [x.replace(tzinfo=None) if hasattr(x, "tzinfo") else x for x in r]
            out.append(tuple(round(x, 6) if isinstance(x, float) and not math.isnan(x) else x for x in vals))
        return sorted(out, key=str)

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW speech_segments AS SELECT * FROM '{source}/speech_segments.parquet'")
    assert norm(final.collect()) == norm(con.execute(jobs.STREAM_TRANSCRIPTS_SQL).fetchall())


def _folder_feed(spark, name, copies=()):
    """A table stored as a folder of part files, the second of which comes later."""
    source, feed = data_dir("sf0.001"), tempfile.mkdtemp(prefix="feed-")
    for table in copies:
        shutil.copy(f"{source}/{table}.parquet", f"{feed}/{table}.parquet")
    halves = spark.read.parquet(f"{source}/{name}.parquet").randomSplit([0.5, 0.5], seed=3)
    halves[0].repartition(3).write.parquet(f"{feed}/{name}.parquet")
    return feed, lambda: halves[1].repartition(2).write.mode("append").parquet(f"{feed}/{name}.parquet")


def test_streams_read_tables_stored_as_folders(spark):
    from callscore.plans import assembly, review

    source = data_dir("sf0.001")
    for name, stream, batch, copies in (
        ("speech_segments", jobs.stream_ingest_summary, assembly.ingest_summary, ()),
        ("review_log", jobs.stream_agreement, review.agreement_metrics, ()),
        ("review_submissions", jobs.stream_ingest_submissions, review.ingest_reviews, ("score_rows", "review_log")),
    ):
        feed, add_rest = _folder_feed(spark, name, copies)
        stream(spark, feed)
        add_rest()
        assert sorted(stream(spark, feed).collect()) == sorted(batch(spark, source).collect())


def test_interrupted_append_is_completed_once(spark):
    from callscore.sources.reviews import append_review_rows

    rows = spark.createDataFrame([(k, 5, f"c{k}") for k in range(8)], "seq long, submission_id long, category string")
    root = tempfile.mkdtemp(prefix="log-")
    append_review_rows(spark, rows.where("seq < 3"), root)  # a stopped append leaves some rows
    for _ in range(2):
        assert sorted(append_review_rows(spark, rows, root).collect()) == sorted(rows.collect())
