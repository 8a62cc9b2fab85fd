"""From speech segments to one stitched transcript per call.

A call's segments arrive interleaved with other calls and out of order.  The
transcript joins the texts of a call's non-empty segments by start offset
(ties by arrival order) with single spaces; its duration is the largest end
offset in minutes and its word count the number of white-space separated
words.

One long call can hold a large share of all segments, so stitching never
collects a whole call in one step: segments are first stitched per call and
time bucket of ``bucket_seconds`` of call time, and only the short bucket
texts are joined per call.  Bucket order equals start-offset order, and word
counts add up because the pieces are joined with white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscore.functions.text import base_name, call_document_path, has_text, normalize_path, word_count

SEGMENT_COLUMNS = ("seq", "call_id", "text", "start_ts", "end_ts")
DEFAULT_BUCKET_SECONDS = 300.0
BROADCAST_CALL_LIMIT = 100_000


def drop_payload(raw: DataFrame, cols: tuple[str, ...] = ("audio",)) -> DataFrame:
    """Drops the audio payload; Parquet then never reads it."""
    return raw.drop(*[c for c in cols if c in raw.columns])


def _text_column(raw: DataFrame) -> Column:
    # Fall back on an absent column, never on a null value.
    if "transcription" in raw.columns:
        return F.col("transcription")
    if "sentence" in raw.columns:
        return F.col("sentence")
    return F.lit("")


def normalize_segments(raw: DataFrame) -> DataFrame:
    """Segments in one shape: seq, call_id, text, start_ts, end_ts.

    ``seq`` is the arrival order (``seg_id``), ``call_id`` the ``file_id``.
    A null start counts as 0 and a null end as the segment's start; an end
    below its start is kept.  A null call id fails the job, since it would
    otherwise gather every such segment into one group.
    """
    start = F.coalesce(F.col("start_ts").cast("double"), F.lit(0.0)) if "start_ts" in raw.columns else F.lit(0.0)
    end = F.coalesce(F.col("end_ts").cast("double"), start) if "end_ts" in raw.columns else start
    call_id = F.when(
        F.col("file_id").isNull(), F.raise_error(F.lit("segment without file_id"))
    ).otherwise(F.col("file_id").cast("string"))
    return raw.select(
        F.col("seg_id").cast("long").alias("seq"),
        call_id.alias("call_id"),
        _text_column(raw).cast("string").alias("text"),
        start.alias("start_ts"),
        end.alias("end_ts"),
    )


def drop_empty_segments(segments: DataFrame) -> DataFrame:
    """Keeps segments with text; null and '' go, white space alone stays."""
    return segments.where(has_text(F.col("text")))


def stitch_transcripts(
    segments: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """One row per call with text: call_id, text, duration_min, word_count.

    Expects normalized segments; empty ones are dropped here.  Copies of a
    segment stay, and a call without text has no row.
    """
    pieces = (
        drop_empty_segments(segments)
        .select(
            "call_id",
            F.floor(F.col("start_ts") / F.lit(bucket_seconds)).alias("bucket"),
            F.struct("start_ts", "seq", "text").alias("segment"),
            "end_ts",
        )
        .groupBy("call_id", "bucket")
        .agg(F.array_sort(F.collect_list("segment")).alias("segments"), F.max("end_ts").alias("max_end"))
        .select(
            "call_id",
            "bucket",
            F.array_join(F.transform("segments", lambda s: s["text"]), " ").alias("text"),
            "max_end",
        )
        # Counted on the joined piece, after the shuffle, so the regex runs on
        # every reduce task; pieces join with spaces, so counts still add up.
        .select("call_id", F.struct("bucket", "text").alias("piece"), "max_end", word_count(F.col("text")).alias("words"))
    )
    return (
        pieces.groupBy("call_id")
        .agg(
            F.array_sort(F.collect_list("piece")).alias("pieces"),
            F.max("max_end").alias("max_end"),
            F.sum("words").alias("words"),
        )
        .select(
            "call_id",
            F.array_join(F.transform("pieces", lambda p: p["text"]), " ").alias("text"),
            (F.col("max_end") / F.lit(60.0)).alias("duration_min"),
            F.col("words").cast("long").alias("word_count"),
        )
    )


def with_document_path(transcripts: DataFrame, folder: str = "transcripts", lang: str = "NO") -> DataFrame:
    return transcripts.withColumn("doc_path", call_document_path(F.col("call_id"), folder, lang))


def assemble(segments: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Normalized segments to transcripts with their document path."""
    return with_document_path(stitch_transcripts(segments, bucket_seconds)).select(
        "call_id", "doc_path", "text", "duration_min", "word_count"
    )


def call_first_appearance(segments: DataFrame) -> DataFrame:
    """call_id and the smallest seq of any of its segments, empty ones included."""
    return segments.groupBy("call_id").agg(F.min("seq").alias("first_seq"))


def first_n_calls(segments: DataFrame, n: int = 26, mode: str = "complete") -> DataFrame:
    """Segments of the first ``n`` calls in arrival order.

    ``complete`` keeps every segment of the chosen calls.  ``prefix`` keeps
    the arrival prefix that ends at the first segment of call ``n``, so later
    segments of earlier calls are lost and call ``n`` keeps one segment.
    With fewer than ``n`` calls everything is kept.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    firsts = call_first_appearance(segments)
    chosen = firsts.orderBy("first_seq").limit(n)
    if mode == "complete":
        ids = chosen.select("call_id")
        # The chosen calls are at most n rows; broadcast them only while n is small.
        if n <= BROADCAST_CALL_LIMIT:
            ids = F.broadcast(ids)
        return segments.join(ids, "call_id", "left_semi")
    if mode == "prefix":
        cutoff = chosen.agg(
            F.when(F.count(F.lit(1)) == F.lit(n), F.max("first_seq")).alias("cutoff")
        ).scalar()
        return segments.where(cutoff.isNull() | (F.col("seq") <= cutoff))
    raise ValueError(f"unknown mode {mode!r}")


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Control totals of a segment load, in one row.

    Counts are combined per call first, so the distinct-call counts need no
    second pass and a long call is pre-aggregated on the map side.
    """
    text = F.col("transcription")
    per_call = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~has_text(text)).alias("n_empty"),
        F.count_if(text.isNull()).alias("n_null"),
        F.count_if(has_text(text)).alias("n_text"),
    )
    return per_call.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_segments"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("long").alias("n_null"),
        F.count(F.lit(1)).cast("long").alias("n_calls"),
        F.count_if(F.col("n_text") > 0).cast("long").alias("n_calls_with_text"),
    )


def name_documents(raw: DataFrame, docs: DataFrame, folder: str = "transcripts", lang: str = "NO") -> DataFrame:
    """Each call's document path and base name, and whether that document exists."""
    calls = raw.select(F.col("file_id").alias("call_id")).distinct()
    existing = docs.select(normalize_path(F.col("doc_path")).alias("doc_path")).distinct().withColumn("exists", F.lit(True))
    named = calls.withColumn("doc_path", call_document_path(F.col("call_id"), folder, lang))
    return named.join(existing, "doc_path", "left").select(
        "call_id",
        "doc_path",
        base_name(F.col("doc_path")).alias("base_name"),
        F.coalesce(F.col("exists"), F.lit(False)).alias("exists"),
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of re-delivered segments: same call, offsets, text and payload.

    Payloads are compared by SHA-256 digest and length, so the grouping
    shuffle never carries the audio itself.  Nulls equal nulls.
    """
    audio = F.col("audio")
    keyed = raw.select(
        "seg_id",
        "file_id",
        "transcription",
        "start_ts",
        "end_ts",
        F.sha2(audio, 256).alias("audio_digest"),
        F.octet_length(audio).alias("audio_bytes"),
        "arrived_at",
    )
    groups = keyed.groupBy("file_id", "transcription", "start_ts", "end_ts", "audio_digest", "audio_bytes").agg(
        F.min("seg_id").alias("first_seg_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.collect_list("seg_id").alias("seg_ids"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("file_id").alias("call_id"),
        "first_seg_id",
        F.col("n_copies").cast("long").alias("n_copies"),
        "last_arrived_at",
        F.array_sort(F.filter("seg_ids", lambda s: s != F.col("first_seg_id"))).alias("dropped_seg_ids"),
    )


def late_segments(raw: DataFrame, gap_seconds: float = 1800.0, bucket_seconds: int = 3600) -> DataFrame:
    """Segments that arrived more than ``gap_seconds`` after the previous one of their call.

    The previous segment is found per call and hour bucket of arrival, in
    parallel; the first segment of a bucket takes the last arrival of the
    nearest earlier bucket of its call from a small per-bucket table.
    """
    micros = F.unix_micros(F.col("arrived_at"))
    rows = raw.select(
        "seg_id",
        F.col("file_id").alias("call_id"),
        "arrived_at",
        F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("call_id", "bucket").orderBy("arrived_at", "seg_id")
    with_prev = rows.select(
        "*",
        F.lag("arrived_at").over(in_bucket).alias("prev_at"),
        F.lag("seg_id").over(in_bucket).alias("prev_id"),
    )
    tails = rows.groupBy("call_id", "bucket").agg(F.max(F.struct("arrived_at", "seg_id")).alias("last"))
    by_bucket = Window.partitionBy("call_id").orderBy("bucket")
    tails = tails.select("call_id", "bucket", F.lag("last").over(by_bucket).alias("before"))
    joined = with_prev.join(tails, ["call_id", "bucket"])
    prev_at = F.coalesce(F.col("prev_at"), F.col("before.arrived_at"))
    prev_id = F.coalesce(F.col("prev_id"), F.col("before.seg_id"))
    lag_seconds = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(prev_at)) / F.lit(1_000_000.0)
    return joined.select(
        "seg_id",
        "call_id",
        "arrived_at",
        prev_id.alias("prev_seg_id"),
        lag_seconds.alias("lag_seconds"),
    ).where(F.col("lag_seconds") > F.lit(gap_seconds))


def segment_gaps(
    segments: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS, buckets_per_group: int = 1024
) -> DataFrame:
    """Per call, the stretches of call time that no segment covers.

    Expects normalized segments; every segment counts, with or without
    text, as audio covering [start_ts, max(start_ts, end_ts)].  In the
    order (start_ts, seq), the silence before a segment is its start minus
    the largest end of all segments before it, where positive.

    That running maximum is built in three levels so that no window holds a
    whole call: inside buckets of ``bucket_seconds`` of call time, across
    the buckets of a group of ``buckets_per_group`` buckets, and across the
    groups of a call.  The two upper levels work on small per-bucket and
    per-group tables.

    Returns call_id, n_segments, first_start, last_end, n_gaps,
    total_gap_seconds, largest_gap_seconds, gap_start, gap_end and
    next_seg_id (the segment that ends the largest silence; ties go to the
    earliest silence).  A call without silence has zeros and null bounds.
    """
    if bucket_seconds <= 0 or buckets_per_group < 1:
        raise ValueError("bucket_seconds and buckets_per_group must be positive")
    rows = segments.select(
        "call_id",
        "seq",
        "start_ts",
        F.greatest(F.col("start_ts"), F.col("end_ts")).alias("end_ts"),
        F.floor(F.col("start_ts") / F.lit(bucket_seconds)).alias("bucket"),
    ).withColumn("group", F.floor(F.col("bucket") / F.lit(buckets_per_group)))

    def earlier(*keys: str, order: tuple[str, ...]) -> Window:
        return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # Level 1: largest end of the earlier segments of the same bucket.
    in_bucket = rows.withColumn(
        "end_in_bucket", F.max("end_ts").over(earlier("call_id", "bucket", order=("start_ts", "seq")))
    )
    # Level 2: largest end of the earlier buckets of the same group.
    buckets = rows.groupBy("call_id", "group", "bucket").agg(F.max("end_ts").alias("bucket_end"))
    buckets = buckets.withColumn(
        "end_in_group", F.max("bucket_end").over(earlier("call_id", "group", order=("bucket",)))
    )
    # Level 3: largest end of the earlier groups of the same call.
    groups = buckets.groupBy("call_id", "group").agg(F.max("bucket_end").alias("group_end"))
    groups = groups.select(
        "call_id", "group", F.max("group_end").over(earlier("call_id", order=("group",))).alias("end_before_group")
    )
    before_bucket = buckets.join(groups, ["call_id", "group"]).select(
        "call_id", "bucket", F.greatest("end_in_group", "end_before_group").alias("end_before_bucket")
    )

    prev_end = F.greatest(F.col("end_in_bucket"), F.col("end_before_bucket"))
    silences = in_bucket.join(before_bucket, ["call_id", "bucket"]).select(
        "call_id",
        "seq",
        "start_ts",
        "end_ts",
        prev_end.alias("prev_end"),
        (F.col("start_ts") - prev_end).alias("silence"),
    )
    is_gap = F.col("silence") > F.lit(0.0)
    # The largest silence first, then the earliest; prev_end rides along.
    ranked = F.struct(
        F.col("silence"), (-F.col("start_ts")).alias("neg_start"), (-F.col("seq")).alias("neg_seq"), F.col("prev_end")
    )
    largest = F.max(F.when(is_gap, ranked))
    per_call = silences.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        F.count_if(is_gap).alias("n_gaps"),
        F.sum(F.when(is_gap, F.col("silence"))).alias("total_gap"),
        largest.alias("largest"),
    )
    gap = F.col("largest.silence")
    return per_call.select(
        "call_id",
        F.col("n_segments").cast("long").alias("n_segments"),
        "first_start",
        "last_end",
        F.col("n_gaps").cast("long").alias("n_gaps"),
        F.coalesce(F.col("total_gap"), F.lit(0.0)).alias("total_gap_seconds"),
        F.coalesce(gap, F.lit(0.0)).alias("largest_gap_seconds"),
        F.col("largest.prev_end").alias("gap_start"),
        (-F.col("largest.neg_start")).alias("gap_end"),
        (-F.col("largest.neg_seq")).alias("next_seg_id"),
    )


def call_stats(segments: DataFrame) -> DataFrame:
    """Per call with text: duration_min and word_count, without building the text.

    Words are counted per segment before the shuffle and summed per call,
    which equals counting the stitched text since pieces join with white
    space; only counts and offsets travel.
    """
    nonempty = drop_empty_segments(segments)
    return nonempty.groupBy("call_id").agg(
        (F.max("end_ts") / F.lit(60.0)).alias("duration_min"),
        F.sum(word_count(F.col("text"))).cast("long").alias("word_count"),
    )


def call_health(
    raw: DataFrame, docs: DataFrame, late_gap_seconds: float = 1800.0, folder: str = "transcripts", lang: str = "NO"
) -> DataFrame:
    """One row per call with the signals that its transcript may be poor.

    n_segments and n_empty (null or '' text), n_late (segments after a
    quiet spell of more than ``late_gap_seconds`` in arrival), n_gaps and
    largest_gap_seconds (call time no segment covers), duration_min,
    word_count and words_per_minute of the text, and has_document (the
    call's document path exists, separators normalized).  Every input is
    reduced to one row per call before the joins, and the audio payload is
    never read.
    """
    segments = normalize_segments(raw)
    text = F.col("text")
    per_call = segments.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(~has_text(text)).alias("n_empty"),
        F.max(F.when(has_text(text), F.col("end_ts"))).alias("max_end"),
        F.sum(F.when(has_text(text), word_count(text))).alias("words"),
    )
    late = late_segments(raw, late_gap_seconds).groupBy("call_id").agg(F.count(F.lit(1)).alias("n_late"))
    gaps = segment_gaps(segments).select("call_id", "n_gaps", "largest_gap_seconds")
    existing = docs.select(normalize_path(F.col("doc_path")).alias("doc_path")).distinct().withColumn("found", F.lit(True))
    duration = F.col("max_end") / F.lit(60.0)
    return (
        per_call.join(late, "call_id", "left")
        .join(gaps, "call_id", "left")
        .withColumn("doc_path", call_document_path(F.col("call_id"), folder, lang))
        .join(existing, "doc_path", "left")
        .select(
            "call_id",
            F.col("n_segments").cast("long").alias("n_segments"),
            F.col("n_empty").cast("long").alias("n_empty"),
            F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"),
            "n_gaps",
            "largest_gap_seconds",
            duration.alias("duration_min"),
            F.coalesce(F.col("words"), F.lit(0)).cast("long").alias("word_count"),
            F.when(duration > 0, F.col("words") / duration).alias("words_per_minute"),
            F.coalesce(F.col("found"), F.lit(False)).alias("has_document"),
        )
    )
