import tempfile

from callscore.sources import csv_io

LOG_SCHEMA = "seq long, doc_path string, category string, model_score long, human_score long, comment string"


def test_review_log_csv_keeps_comments(spark):
    # Made-up reviewer comments with quotes, commas, newlines and the literal NA.
    comments = ['plain', 'with "quotes", and commas', 'multi\nline\r\ntext', '  leading spaces', 'NA', 'null', '', None,
                'æøå ÆØÅ']
    rows = [(i, f"transcripts\\dok {i}.txt", "macro", 1, -1, c) for i, c in enumerate(comments)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    back = csv_io.export_review_log_csv(spark, log, tempfile.mkdtemp(prefix="csv-"))
    got = {r.seq: (r.Filnavn, r.Kategori, r.Kommentar) for r in back.collect()}
    for i, c in enumerate(comments):
        assert got[i] == (f"transcripts\\dok {i}.txt", "Makroforhold", c if c is not None else "")


def test_score_csv_round_trip_and_reader(spark):
    from callscore.rubric import DRIVERS

    schema = "seq long, doc_path string, " + ", ".join(f"{c} long" for c in (*DRIVERS, "stability"))
    rows = [(1, "a b\\c,æ.txt", *range(7), 2), (2, 'q"uote.txt', *([None] * 7), 2022)]
    scores = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="csv-")
    back = csv_io.publish_score_csv(spark, scores, root)
    assert sorted(back.collect()) == sorted(scores.collect())
    read = csv_io.read_score_csv(spark, csv_io.current_csv(spark, root)).collect()
    assert [r.doc_path for r in read] == ["a b\\c,æ.txt", 'q"uote.txt']
    assert read[1].stability == 2022 and read[1].macro is None


def test_missing_files(spark):
    missing = tempfile.mkdtemp(prefix="csv-") + "/none.csv"
    assert csv_io.read_review_csv(spark, missing).count() == 0
    assert csv_io.read_score_csv(spark, missing, missing="empty").count() == 0
    import pytest

    with pytest.raises(Exception):
        csv_io.read_score_csv(spark, missing)


def test_score_csv_headers_follow_the_rubric_table(spark):
    import pytest

    from callscore.rubric import DRIVERS

    rubric = [("stability", "Stabilitet")] + [(d, f"H_{d}") for d in DRIVERS]
    headers = csv_io.rubric_csv_headers(spark.createDataFrame(rubric, "category string, header_no string"))
    assert list(headers) == ["doc_path", *DRIVERS, "stability"]
    assert headers["macro"] == "H_macro" and headers["stability"] == "Forretningsstabilitet"

    schema = "seq long, doc_path string, " + ", ".join(f"{c} long" for c in (*DRIVERS, "stability"))
    scores = spark.createDataFrame([(1, "a.txt", *range(7), 1)], schema)
    root = tempfile.mkdtemp(prefix="csv-")
    csv_io.publish_score_csv(spark, scores, root, headers=headers)
    with open(next(__import__("glob").iglob(csv_io.current_csv(spark, root) + "/*.csv")), encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == ";".join(["Filnavn", *[f"H_{d}" for d in DRIVERS], "Forretningsstabilitet"])

    with pytest.raises(ValueError, match="no header"):
        csv_io.rubric_csv_headers(spark.createDataFrame(rubric[:-1], "category string, header_no string"))
