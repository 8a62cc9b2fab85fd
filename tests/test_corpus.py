"""Corpus checks: failed translations and translations measured against their sources."""

from callscore.operators import assemble
from callscore.operators import corpus as ops

SEG_SCHEMA = "seg_id long, file_id string, transcription string, start_ts double, end_ts double"
DOC_SCHEMA = "doc_path string, text string"

# Invented segments and documents for the test.
SEGMENTS = [
    (0, "1", "one two three four", 0.0, 1.0),
    (1, "1", "five six", 1.0, 2.0),
    (2, "2", "alpha beta gamma delta", 0.0, 1.0),
    (3, "3", "a b", 0.0, 1.0),
    (4, "4", "x y z", 0.0, 1.0),
    (5, "5", " \t", 0.0, 1.0),
    (6, "6", "nothing translated", 0.0, 1.0),
    (7, "7", "p q r s", 0.0, 1.0),
    (8, "8", None, 0.0, 1.0),
]
DOCS = [
    ("transcripts/transcript_NO_1.txt", "en to tre fire fem seks"),
    ("transcripts/transcript_NO_2.txt", "kort"),
    ("transcripts\\transcript_NO_3.txt", "a b c d e f g h i j"),
    ("transcripts/transcript_NO_4.txt", "\ufeff  TRANSLATION FAILED: quota"),
    ("transcripts/transcript_NO_5.txt", "noe tekst"),
    ("transcripts/transcript_NO_7.txt", "  \n"),
    ("transcripts/transcript_NO_1.txt".replace("/", "\\"), "en to"),
    ("archive/transcript_NO_6.txt", "ikke her"),
]


def test_translation_coverage_statuses(spark):
    segments = assemble.normalize_segments(spark.createDataFrame(SEGMENTS, SEG_SCHEMA))
    docs = spark.createDataFrame(DOCS, DOC_SCHEMA)
    got = {r.call_id: (r.source_words, r.doc_words, r.status) for r in ops.translation_coverage(segments, docs).collect()}
    assert got == {
        "1": (6, 6, "ok"),
        "2": (4, 1, "short"),
        "3": (2, 10, "long"),
        "4": (3, 4, "failed"),
        "5": (0, 2, "long"),
        "6": (2, None, "no_document"),
        "7": (4, 0, "empty"),
    }


def test_translation_coverage_ratio(spark):
    segments = assemble.normalize_segments(spark.createDataFrame(SEGMENTS[:3], SEG_SCHEMA))
    docs = spark.createDataFrame(DOCS[:2], DOC_SCHEMA)
    ratios = {r.call_id: r.word_ratio for r in ops.translation_coverage(segments, docs, low=0.2, high=3.0).collect()}
    assert ratios == {"1": 1.0, "2": 0.25}


def test_dataset_manifest_ignores_order_and_sees_every_change(spark):
    # Invented documents for the test.
    rows = [("a", "one"), ("ab", "é"), ("b", None), ("c", ""), (None, "x")]

    def manifest(rows, parts=1):
        return tuple(ops.dataset_manifest(spark.createDataFrame(rows, DOC_SCHEMA).repartition(parts)).first())

    whole = manifest(rows)
    assert whole[1:] == (6, 5) and manifest(rows[::-1], 4) == whole
    changed = [("a", "onE"), ("a", "bé"), ("d", None), ("c", None), ("", "x")]
    digests = {manifest(rows[:k] + [row] + rows[k + 1:])[0] for k, row in enumerate(changed)}
    assert len(digests | {whole[0]}) == 6
