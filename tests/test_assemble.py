import pytest
from pyspark.sql import functions as F

from callscore.operators import assemble as ops

SEG_SCHEMA = "seg_id long, file_id string, transcription string, start_ts double, end_ts double"

# The golden segments: out-of-order arrival, ties, an empty and a null text.
GOLDEN = [
    (0, "A", "world", 5.0, 9.0),
    (1, "A", "hello", 0.0, 5.0),
    (2, "B", "zeta", 0.0, 30.0),
    (3, "B", "alpha", 0.0, 90.0),
    (4, "A", "", 9.0, 600.0),
    (5, "C", "cut", 0.0, 6.0),
    (6, "C", "short", 6.0, 12.0),
    (7, "A", "again", 20.0, 30.0),
    (8, "D", None, 0.0, 4.0),
]


def _assembled(df):
    return {r.call_id: (r.text, round(r.duration_min, 6), r.word_count) for r in df.collect()}


def test_stitch_golden(spark):
    segs = ops.normalize_segments(spark.createDataFrame(GOLDEN, SEG_SCHEMA))
    got = _assembled(ops.assemble(segs))
    assert got == {
        "A": ("hello world again", 0.5, 3),
        "B": ("zeta alpha", 1.5, 2),
        "C": ("cut short", 0.2, 2),
    }


def test_first_calls_complete_and_prefix(spark):
    segs = ops.normalize_segments(spark.createDataFrame(GOLDEN, SEG_SCHEMA))
    complete = _assembled(ops.assemble(ops.first_n_calls(segs, 3, "complete")))
    assert complete == {"A": ("hello world again", 0.5, 3), "B": ("zeta alpha", 1.5, 2), "C": ("cut short", 0.2, 2)}
    prefix = _assembled(ops.assemble(ops.first_n_calls(segs, 3, "prefix")))
    assert prefix == {"A": ("hello world", 0.15, 2), "B": ("zeta alpha", 1.5, 2), "C": ("cut", 0.1, 1)}
    everything = _assembled(ops.assemble(ops.first_n_calls(segs, 50, "prefix")))
    assert set(everything) == {"A", "B", "C"}
    with pytest.raises(ValueError):
        ops.first_n_calls(segs, 0)


def test_ingest_summary_golden(spark):
    raw = spark.createDataFrame(GOLDEN, SEG_SCHEMA)
    row = ops.ingest_summary(raw).first()
    assert (row.n_segments, row.n_empty, row.n_null, row.n_calls, row.n_calls_with_text) == (9, 2, 1, 4, 3)


def test_word_count_matches_python_split(spark):
    # Made-up texts with every kind of white space Python splits on.
    texts = ["a\tb\nc", " lead and trail ", "x\x1cy\x1dz\x1e\x1fw", "nb\xa0sp\u3000ideo\u2028ls", "\x85\x0b\x0c", "one", "",
             "zero\u200bwidth", "\u180emongol"]
    rows = [(i, "K", t, float(i), float(i)) for i, t in enumerate(texts)]
    segs = ops.normalize_segments(spark.createDataFrame(rows, SEG_SCHEMA))
    got = ops.assemble(segs).first()
    joined = " ".join(t for t in texts if t)
    assert got.text == joined
    assert got.word_count == len(joined.split())


def test_hot_call_buckets_keep_order(spark):
    # One call spread over many time buckets, arriving in reverse order.
    rows = [(1000 - i, "HOT", f"w{i}", float(i * 37 % 5000), float(i * 37 % 5000) + 1) for i in range(1000)]
    segs = ops.normalize_segments(spark.createDataFrame(rows, SEG_SCHEMA))
    got = ops.stitch_transcripts(segs, bucket_seconds=60.0).first()
    expected = [r[2] for r in sorted(rows, key=lambda r: (r[3], r[0]))]
    assert got.text == " ".join(expected)
    assert got.word_count == 1000


def test_null_call_id_fails(spark):
    raw = spark.createDataFrame([(1, None, "x", 0.0, 1.0)], SEG_SCHEMA)
    with pytest.raises(Exception):
        ops.normalize_segments(raw).collect()


def test_null_offsets_take_defaults(spark):
    raw = spark.createDataFrame([(1, "A", "x", None, None), (2, "A", "y", 3.0, None), (3, "A", "z", 1.0, 0.5)], SEG_SCHEMA)
    rows = {r.seq: (r.start_ts, r.end_ts) for r in ops.normalize_segments(raw).collect()}
    assert rows == {1: (0.0, 0.0), 2: (3.0, 3.0), 3: (1.0, 0.5)}


def test_late_segments_brute_force(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 5, 0, 0)
    # Arrival minutes per call, including ties and a gap of exactly 30 minutes.
    minutes = {"A": [0, 10, 40, 41, 200, 230, 261, 2000], "B": [5, 5, 36, 67]}
    rows = []
    seg = 0
    for call, ms in minutes.items():
        for m in ms:
            rows.append((seg, call, base + dt.timedelta(minutes=m)))
            seg += 1
    df = spark.createDataFrame(rows, "seg_id long, file_id string, arrived_at timestamp")
    got = {(r.seg_id, r.prev_seg_id, r.lag_seconds) for r in ops.late_segments(df, 1800.0, bucket_seconds=3600).collect()}
    want = set()
    for call in minutes:
        ordered = sorted((r for r in rows if r[1] == call), key=lambda r: (r[2], r[0]))
        for prev, cur in zip(ordered, ordered[1:]):
            lag = (cur[2] - prev[2]).total_seconds()
            if lag > 1800:
                want.add((cur[0], prev[0], lag))
    assert got == want


def test_duplicate_deliveries(spark):
    rows = [(1, "A", "x", 0.0, 1.0, b"\x01"), (5, "A", "x", 0.0, 1.0, b"\x01"), (3, "A", "x", 0.0, 1.0, b"\x01"),
            (2, "A", "x", 0.0, 1.0, None), (4, "A", None, 0.0, 1.0, None), (6, "A", None, 0.0, 1.0, None)]
    df = spark.createDataFrame([(*r, None) for r in rows],
                               SEG_SCHEMA + ", audio binary, arrived_at timestamp").withColumn("arrived_at", F.current_timestamp())
    got = {(r.first_seg_id, r.n_copies, tuple(r.dropped_seg_ids)) for r in ops.duplicate_deliveries(df).collect()}
    assert got == {(1, 3, (3, 5)), (4, 2, (6,))}


def _gap_profile_brute_force(rows):
    """Silences by walking each call's segments in (start, seg_id) order."""
    calls = {}
    for seg_id, call, _text, start, end in rows:
        start = 0.0 if start is None else start
        end = start if end is None else max(start, end)
        calls.setdefault(call, []).append((start, seg_id, end))
    out = {}
    for call, segs in calls.items():
        segs.sort()
        reach = None
        gaps = []
        for start, seg_id, end in segs:
            if reach is not None and start - reach > 0:
                gaps.append((start - reach, start, seg_id, reach))
            reach = end if reach is None else max(reach, end)
        best = min(gaps, key=lambda g: (-g[0], g[1], g[2])) if gaps else None
        out[call] = (
            len(segs),
            min(s[0] for s in segs),
            max(s[2] for s in segs),
            len(gaps),
            round(sum(g[0] for g in gaps), 6),
            round(best[0], 6) if best else 0.0,
            best[3] if best else None,
            best[1] if best else None,
            best[2] if best else None,
        )
    return out


@pytest.mark.parametrize("bucket_seconds,per_group", [(300.0, 1024), (10.0, 2), (1.0, 1)])
def test_segment_gaps_brute_force(spark, bucket_seconds, per_group):
    rows = [
        # A: a segment covering later ones, then silences across bucket and group bounds.
        (0, "A", "x", 0.0, 50.0),
        (1, "A", "x", 5.0, 8.0),
        (2, "A", "x", 60.0, 61.0),
        (3, "A", "x", 61.0, 70.0),
        (4, "A", "x", 95.5, 96.0),
        (5, "A", "", 130.0, 140.0),
        (6, "A", None, 105.0, 125.0),
        # B: ties of start, an end below its start, null offsets, a copy.
        (7, "B", "y", None, 4.0),
        (8, "B", "y", 0.0, None),
        (9, "B", "y", 10.0, 2.0),
        (10, "B", "y", 10.0, 12.0),
        (11, "B", "y", 12.0, 12.0),
        (12, "B", "y", 30.0, 31.0),
        (13, "B", "y", 30.0, 31.0),
        # C: one segment; D: two equal silences, the earlier wins.
        (14, "C", "z", 3.0, 4.0),
        (15, "D", "w", 0.0, 1.0),
        (16, "D", "w", 6.0, 7.0),
        (17, "D", "w", 12.0, 13.0),
    ]
    segs = ops.normalize_segments(spark.createDataFrame(rows, SEG_SCHEMA))
    got = {
        r.call_id: (
            r.n_segments,
            r.first_start,
            r.last_end,
            r.n_gaps,
            round(r.total_gap_seconds, 6),
            round(r.largest_gap_seconds, 6),
            r.gap_start,
            r.gap_end,
            r.next_seg_id,
        )
        for r in ops.segment_gaps(segs, bucket_seconds, per_group).collect()
    }
    assert got == _gap_profile_brute_force(rows)
    assert got["C"] == (1, 3.0, 4.0, 0, 0.0, 0.0, None, None, None)
    assert got["D"][6:] == (1.0, 6.0, 16)


def test_call_stats_equal_stitched_counts(spark):
    from conftest import data_dir

    rows = GOLDEN + [
        # Padded, multi-space, tab, no-break and ideographic space texts, and white space alone.
        (9, "E", "  two  words ", 0.0, 3.0),
        (10, "E", "tab\there", 3.0, None),
        (11, "E", "nb\u00a0sp\u3000ideo", None, 1.0),
        (12, "F", " \t\n", 0.0, 2.0),
    ]
    built = spark.createDataFrame(rows, SEG_SCHEMA)
    raw = spark.read.parquet(data_dir("sf0.001") + "/speech_segments.parquet").select(
        "seg_id", "file_id", "transcription", "start_ts", "end_ts"
    )
    for source in (built, raw):
        segs = ops.normalize_segments(source)
        want = {r.call_id: (round(r.duration_min, 9), r.word_count) for r in ops.assemble(segs).collect()}
        got = {r.call_id: (round(r.duration_min, 9), r.word_count) for r in ops.call_stats(segs).collect()}
        assert got == want


@pytest.mark.parametrize("bucket_seconds,per_group", [(300.0, 1024), (7.0, 3), (2.5, 1), (50.0, 2)])
def test_segment_gaps_random(spark, bucket_seconds, per_group):
    import random

    rng = random.Random(11)
    rows = []
    for seg_id in range(400):
        start = round(rng.uniform(0, 600), 1) if rng.random() > 0.03 else None
        length = rng.choice([0.0, 0.5, 2.0, 5.0, 30.0, -1.0])
        end = None if start is None or rng.random() < 0.05 else round(start + length, 1)
        rows.append((seg_id, f"call{rng.randint(0, 5)}", "t", start, end))
    segs = ops.normalize_segments(spark.createDataFrame(rows, SEG_SCHEMA))
    got = {
        r.call_id: (
            r.n_segments,
            r.first_start,
            r.last_end,
            r.n_gaps,
            round(r.total_gap_seconds, 6),
            round(r.largest_gap_seconds, 6),
            r.gap_start,
            r.gap_end,
            r.next_seg_id,
        )
        for r in ops.segment_gaps(segs, bucket_seconds, per_group).collect()
    }
    assert got == _gap_profile_brute_force(rows)
