"""Jobs over the segment feed: scanning, cleaning, assembling transcripts.

Every job takes the session and the folder holding the service tables.  SQL
constants beside a job state the same result in portable SQL; the tests run
them on DuckDB against the same Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from callscore.operators import assemble as ops
from callscore.sources.segments import read_segments
from callscore.sources.store import replace_table
from callscore.sources.tables import read_table

SEGMENT_TEXT_COLUMNS = ["seg_id", "file_id", "transcription", "start_ts", "end_ts"]

# Word count in SQL: maximal runs of characters that Python's str.split
# treats as non-white-space.
WORD_COUNT_SQL = r"len(regexp_extract_all({col}, '[^\s\p{{Z}}\x0b\x1c-\x1f\x{{85}}]+'))"

_ASSEMBLE_BODY_SQL = """
SELECT call_id,
       'transcripts/transcript_NO_' || call_id || '.txt' AS doc_path,
       string_agg(text, ' ' ORDER BY start_ts, seg_id) AS text,
       max(end_ts) / 60.0 AS duration_min,
       CAST(sum({wc}) AS BIGINT) AS word_count
FROM seg
WHERE text IS NOT NULL AND text <> ''
GROUP BY call_id
""".format(wc=WORD_COUNT_SQL.format(col="text"))

_NORMALIZED_SQL = """
SELECT seg_id, file_id AS call_id, transcription AS text,
       coalesce(start_ts, 0.0) AS start_ts,
       coalesce(end_ts, start_ts, 0.0) AS end_ts
FROM speech_segments
"""

ASSEMBLE_TRANSCRIPTS_SQL = f"WITH seg AS ({_NORMALIZED_SQL}) {_ASSEMBLE_BODY_SQL}"


def assemble_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call's stitched transcript, stored as a new table version.

    The audio payload is never read.  The stored table replaces the earlier
    one only once it is completely written.
    """
    segments = ops.normalize_segments(read_table(spark, base_dir, "speech_segments", SEGMENT_TEXT_COLUMNS))
    return replace_table(spark, "transcripts", ops.assemble(segments))


def _first_calls_sql(n: int) -> str:
    return f"""
WITH norm AS ({_NORMALIZED_SQL}),
firsts AS (SELECT call_id, min(seg_id) AS first_seq FROM norm GROUP BY call_id),
chosen AS (SELECT call_id FROM firsts ORDER BY first_seq LIMIT {n}),
seg AS (SELECT * FROM norm WHERE call_id IN (SELECT call_id FROM chosen))
{_ASSEMBLE_BODY_SQL}"""


def _prefix_sql(n: int) -> str:
    return f"""
WITH norm AS ({_NORMALIZED_SQL}),
firsts AS (SELECT call_id, min(seg_id) AS first_seq FROM norm GROUP BY call_id),
chosen AS (SELECT first_seq FROM firsts ORDER BY first_seq LIMIT {n}),
cut AS (SELECT CASE WHEN count(*) = {n} THEN max(first_seq) END AS cutoff FROM chosen),
seg AS (SELECT norm.* FROM norm, cut WHERE cut.cutoff IS NULL OR norm.seg_id <= cut.cutoff)
{_ASSEMBLE_BODY_SQL}"""


ASSEMBLE_FIRST_CALLS_SQL = _first_calls_sql(26)
ASSEMBLE_FIRST_CALLS_PREFIX_SQL = _prefix_sql(26)


def assemble_first_calls(spark: SparkSession, base_dir: str, n: int = 26) -> DataFrame:
    """Transcripts of the first ``n`` calls in arrival order, each call complete."""
    segments = ops.normalize_segments(read_table(spark, base_dir, "speech_segments", SEGMENT_TEXT_COLUMNS))
    return ops.assemble(ops.first_n_calls(segments, n, "complete"))


def assemble_first_calls_prefix(spark: SparkSession, base_dir: str, n: int = 26) -> DataFrame:
    """Transcripts from the arrival prefix ending at the first segment of call ``n``."""
    segments = ops.normalize_segments(read_table(spark, base_dir, "speech_segments", SEGMENT_TEXT_COLUMNS))
    return ops.assemble(ops.first_n_calls(segments, n, "prefix"))


NORMALIZE_SEGMENTS_SQL = """
SELECT seg_id AS seq, file_id AS call_id, transcription AS text,
       coalesce(start_ts, 0.0) AS start_ts, coalesce(end_ts, start_ts, 0.0) AS end_ts
FROM speech_segments
"""

NONEMPTY_SEGMENTS_SQL = NORMALIZE_SEGMENTS_SQL + " WHERE transcription IS NOT NULL AND transcription <> ''"


def normalize_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw segments in one clean shape; a null call id fails the job."""
    return ops.normalize_segments(read_table(spark, base_dir, "speech_segments", SEGMENT_TEXT_COLUMNS))


def nonempty_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized segments that carry text."""
    return ops.drop_empty_segments(normalize_segments(spark, base_dir))


INGEST_SUMMARY_SQL = """
SELECT count(*) AS n_segments,
       count(*) FILTER (WHERE transcription IS NULL OR transcription = '') AS n_empty,
       count(*) FILTER (WHERE transcription IS NULL) AS n_null,
       count(DISTINCT file_id) AS n_calls,
       count(DISTINCT file_id) FILTER (WHERE transcription IS NOT NULL AND transcription <> '') AS n_calls_with_text
FROM speech_segments
"""


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals of the segment table."""
    return ops.ingest_summary(read_table(spark, base_dir, "speech_segments", ["file_id", "transcription"]))


NAME_DOCUMENTS_SQL = """
WITH calls AS (SELECT DISTINCT file_id AS call_id FROM speech_segments),
docs AS (SELECT DISTINCT replace(doc_path, '\\', '/') AS p FROM transcript_docs)
SELECT call_id,
       'transcripts/transcript_NO_' || call_id || '.txt' AS doc_path,
       'transcript_NO_' || call_id || '.txt' AS base_name,
       ('transcripts/transcript_NO_' || call_id || '.txt') IN (SELECT p FROM docs) AS exists
FROM calls
"""


def name_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's document path and whether that document exists."""
    segments = read_table(spark, base_dir, "speech_segments", ["file_id"])
    docs = read_table(spark, base_dir, "transcript_docs", ["doc_path"])
    return ops.name_documents(segments, docs)


DUPLICATE_DELIVERIES_SQL = """
WITH g AS (
  SELECT file_id AS call_id, min(seg_id) AS first_seg_id, count(*) AS n_copies,
         max(arrived_at) AS last_arrived_at, list_sort(list(seg_id)) AS ids
  FROM speech_segments
  GROUP BY file_id, transcription, start_ts, end_ts, audio
  HAVING count(*) >= 2
)
SELECT call_id, first_seg_id, n_copies, last_arrived_at, ids[2:] AS dropped_seg_ids FROM g
"""


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments delivered more than once under different ids."""
    cols = ["seg_id", "file_id", "transcription", "start_ts", "end_ts", "audio", "arrived_at"]
    return ops.duplicate_deliveries(read_table(spark, base_dir, "speech_segments", cols))


LATE_SEGMENTS_SQL = """
WITH ordered AS (
  SELECT seg_id, file_id AS call_id, arrived_at,
         lag(arrived_at) OVER w AS prev_at, lag(seg_id) OVER w AS prev_seg_id
  FROM speech_segments
  WINDOW w AS (PARTITION BY file_id ORDER BY arrived_at, seg_id)
)
SELECT seg_id, call_id, arrived_at, prev_seg_id,
       (epoch_us(arrived_at) - epoch_us(prev_at)) / 1000000.0 AS lag_seconds
FROM ordered
WHERE prev_at IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(prev_at)) > 1800 * 1000000
"""


def late_segments(spark: SparkSession, base_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Segments that arrived after their call had been quiet for more than the gap."""
    segments = read_table(spark, base_dir, "speech_segments", ["seg_id", "file_id", "arrived_at"])
    return ops.late_segments(segments, gap_minutes * 60.0)


SEGMENT_GAP_PROFILE_SQL = """
WITH seg AS (
  SELECT seg_id, file_id AS call_id,
         coalesce(start_ts, 0.0) AS start_ts,
         greatest(coalesce(start_ts, 0.0), coalesce(end_ts, start_ts, 0.0)) AS end_ts
  FROM speech_segments
),
prev AS (
  SELECT *, max(end_ts) OVER (PARTITION BY call_id ORDER BY start_ts, seg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM seg
),
silence AS (SELECT *, start_ts - prev_end AS silence FROM prev),
largest AS (
  SELECT call_id, silence, prev_end, start_ts, seg_id,
         row_number() OVER (PARTITION BY call_id ORDER BY silence DESC, start_ts, seg_id) AS rk
  FROM silence WHERE silence > 0
),
per_call AS (
  SELECT call_id, count(*) AS n_segments, min(start_ts) AS first_start, max(end_ts) AS last_end,
         count(*) FILTER (WHERE silence > 0) AS n_gaps,
         coalesce(sum(silence) FILTER (WHERE silence > 0), 0.0) AS total_gap_seconds
  FROM silence GROUP BY call_id
)
SELECT p.call_id, p.n_segments, p.first_start, p.last_end, p.n_gaps, p.total_gap_seconds,
       coalesce(l.silence, 0.0) AS largest_gap_seconds,
       l.prev_end AS gap_start, l.start_ts AS gap_end, l.seg_id AS next_seg_id
FROM per_call p LEFT JOIN largest l ON l.call_id = p.call_id AND l.rk = 1
"""


def segment_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call, the stretches of call time no segment covers, led by the largest.

    A long uncovered stretch inside a call points at audio that never
    reached the feed, so its transcript has a hole.  Every segment counts,
    with or without text.
    """
    columns = ["seg_id", "file_id", "start_ts", "end_ts"]
    segments = ops.normalize_segments(read_table(spark, base_dir, "speech_segments", columns))
    return ops.segment_gaps(segments)


CALL_HEALTH_SQL = f"""
WITH c AS (
  SELECT file_id AS call_id, count(*) AS n_segments,
         count(*) FILTER (WHERE transcription IS NULL OR transcription = '') AS n_empty,
         max(coalesce(end_ts, start_ts, 0.0)) FILTER (WHERE transcription <> '') / 60.0 AS duration_min,
         sum({WORD_COUNT_SQL.format(col="transcription")}) FILTER (WHERE transcription <> '') AS words
  FROM speech_segments GROUP BY file_id
),
l AS (SELECT call_id, count(*) AS n_late FROM ({LATE_SEGMENTS_SQL}) GROUP BY call_id),
g AS ({SEGMENT_GAP_PROFILE_SQL}),
d AS (SELECT DISTINCT replace(doc_path, '\\', '/') AS p FROM transcript_docs)
SELECT c.call_id, c.n_segments, c.n_empty, coalesce(l.n_late, 0)::BIGINT AS n_late, g.n_gaps, g.largest_gap_seconds,
       c.duration_min, coalesce(c.words, 0)::BIGINT AS word_count,
       CASE WHEN c.duration_min > 0 THEN c.words / c.duration_min END AS words_per_minute,
       ('transcripts/transcript_NO_' || c.call_id || '.txt') IN (SELECT p FROM d) AS has_document
FROM c LEFT JOIN l ON l.call_id = c.call_id LEFT JOIN g ON g.call_id = c.call_id
"""


def call_health(spark: SparkSession, base_dir: str, late_gap_minutes: float = 30.0) -> DataFrame:
    """Per call, the signals that its transcript may be poor, in one row.

    Empty and late segments, uncovered call time, speech rate and a missing
    document each point at a different failure of the feed; seeing them
    side by side tells which calls to re-fetch before they are translated
    and scored.
    """
    raw = read_table(spark, base_dir, "speech_segments", ["seg_id", "file_id", "transcription", "start_ts", "end_ts", "arrived_at"])
    docs = read_table(spark, base_dir, "transcript_docs", ["doc_path"])
    return ops.call_health(raw, docs, late_gap_minutes * 60.0)


READ_SEGMENT_SPLIT_SQL = """
SELECT seg_id, config, split, file_id, transcription, start_ts, end_ts, arrived_at
FROM speech_segments WHERE config = 'full' AND split = 'test'
"""


def read_segment_split(spark: SparkSession, base_dir: str, config: str = "full", split: str = "test") -> DataFrame:
    """One configuration and split of the segments, without the audio payload."""
    return read_segments(spark, base_dir, config=config, split=split)


def transcripts_with_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcripts of every call, computed without storing (used by the model jobs)."""
    segments = ops.normalize_segments(read_table(spark, base_dir, "speech_segments", SEGMENT_TEXT_COLUMNS))
    return ops.assemble(segments)
