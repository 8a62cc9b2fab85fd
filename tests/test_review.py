from callscore.operators import review as ops

SCORE_SCHEMA = "seq long, doc_path string, stability long, macro long"
LOG_SCHEMA = "seq long, doc_path string, category string, model_score long, human_score long, comment string"
SCORES = [(0, "a", 1, 1), (1, "b", -1, -1), (2, "c", 1, -2), (3, "d", 7, 0)]
LOG = [
    (0, "a", "stability", 1, -2, "x"),
    (1, "a", "macro", 1, 1, "x"),
    (2, "a", "demand", 1, 0, "x"),
    (3, "b", "stability", -1, -1, "x"),
    (4, "b", "macro", -1, -2, "x"),
    (5, "b", "demand", 2, 1, "x"),
    (6, "a", "stability", 1, 1, "latest"),
]


def test_queue_pending_and_sheet(spark):
    scores = spark.createDataFrame(SCORES, SCORE_SCHEMA)
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    queue = ops.review_queue(scores, log).orderBy("position").collect()
    assert [r.doc_path for r in queue] == ["c", "d", "a", "b"]
    assert [r.position for r in queue] == [1, 2, 3, 4]
    assert queue[0].label == "📄 c" and queue[2].label == "✅ a"
    assert [r.doc_path for r in ops.review_queue(scores, log, hide_done=True).collect()] in (["c", "d"], ["d", "c"])
    assert {r.doc_path for r in ops.pending_documents(scores, log).collect()} == {"c", "d"}
    sheet = ops.review_sheet(scores, log).collect()
    assert len(sheet) == 32
    assert sum(r.prefilled for r in sheet) == 6
    a_stab = [r for r in sheet if r.doc_path == "a" and r.category == "stability"][0]
    assert (a_stab.human_score, a_stab.comment, a_stab.position) == (1, "latest", 0)


def test_attach_text_rules(spark):
    scores = spark.createDataFrame([(0, "transcripts/x.txt"), (1, "runs\\y.txt"), (2, "runs/z.txt")], "seq long, doc_path string")
    docs = spark.createDataFrame([("transcripts\\x.txt", "X"), ("transcripts/y.txt", "Y")], "doc_path string, text string")
    got = {r.doc_path: (r.text, r.match) for r in ops.attach_text(scores, docs).collect()}
    assert got == {"transcripts/x.txt": ("X", "exact"), "runs\\y.txt": ("Y", "fallback"), "runs/z.txt": (None, "none")}


def test_attach_text_on_odd_rows(spark):
    paths = ["a\\b.txt", "a/b.txt", "a/b.txt", "x/b.txt", "x/c.txt", "runs/", "", None, "transcripts/none.txt"]
    scores = spark.createDataFrame([(p,) for p in paths], "doc_path string")
    # Two spellings of one path, a repeated path, a text that is null, and paths that are null or have no file name.
    docs = spark.createDataFrame(
        [("a/b.txt", "second"), ("a\\b.txt", "first"), ("transcripts/b.txt", "B"), ("transcripts/b.txt", None), ("x/c.txt", None),
         ("transcripts/c.txt", "C"), ("transcripts/", "folder"), (None, "no path")],
        "doc_path string, text string",
    )
    rows = ops.attach_text(scores, docs).collect()
    assert len(rows) == 8
    assert {r.doc_path: (r.text, r.match) for r in rows} == {
        "a\\b.txt": ("first", "exact"),
        "a/b.txt": ("first", "exact"),
        "x/b.txt": ("B", "fallback"),
        "x/c.txt": (None, "exact"),
        "runs/": ("folder", "fallback"),
        "": ("folder", "fallback"),
        None: (None, "none"),
        "transcripts/none.txt": (None, "none"),
    }


def test_attach_text_joins_the_texts_once(spark):
    scores = spark.createDataFrame([("a",)], "doc_path string")
    docs = spark.createDataFrame([("a", "A")], "doc_path string, text string")
    plan = ops.attach_text(scores, docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("min(text") == 1


def test_validate_submissions_reasons(spark):
    cats = ["stability", "macro", "supply_chain", "production_quality", "competence", "demand", "pricing_power",
            "strategy_execution"]

    def sub(sid, doc, comments=None, scores=None, categories=None):
        categories = categories or cats
        return [(sid, doc, c, (scores or {}).get(c, 0), (comments or {}).get(c, "ok")) for c in categories]

    # Made-up submissions: one blank comment (ideographic space), a repeated
    # category, an off-scale score, an unscored document and a good one.
    rows = (sub(1, "a", comments={"macro": "\u3000\t"}) + sub(2, "a", categories=cats[:7] + ["macro"])
            + sub(3, "a", scores={"demand": 3}) + sub(4, "zz") + sub(5, "a"))
    subs = spark.createDataFrame(rows, "submission_id long, doc_path string, category string, human_score long, comment string")
    scores = spark.createDataFrame([("a",)], "doc_path string")
    got = {r.submission_id: r.reason for r in ops.validate_submissions(subs, scores).collect()}
    assert got == {1: "blank_comment", 2: "bad_category", 3: "bad_score", 4: "unscored", 5: None}


def test_review_backlog_daily(spark):
    import datetime as dt

    from callscore.operators import review as rops

    def day(d, h=12):
        return dt.datetime(2026, 2, d, h, 0)

    scores = spark.createDataFrame(
        [("a", day(1)), ("a", day(5)), ("b", day(1)), ("c", day(2)), ("d", day(3))],
        "doc_path string, scored_at timestamp",
    )
    log = spark.createDataFrame(
        [("a", day(3)), ("a", day(4)), ("c", day(1)), ("d", day(3, 20)), ("x", day(2))],
        "doc_path string, logged_at timestamp",
    )
    got = [tuple(r) for r in rops.review_backlog_daily(scores, log).orderBy("day").collect()]
    assert got == [
        (dt.date(2026, 2, 1), 2, 0, 2),
        (dt.date(2026, 2, 2), 1, 1, 2),
        (dt.date(2026, 2, 3), 1, 2, 1),
    ]


def test_append_review_rows_once_per_submission(spark, tmp_path):
    from callscore.sources.reviews import append_review_rows

    schema = "seq long, submission_id long, doc_path string, category string, human_score long"
    # Made-up log rows for the test.
    first = spark.createDataFrame([(1, 10, "a", "macro", 1), (2, 11, "b", "macro", 0)], schema)
    root = str(tmp_path / "log")
    append_review_rows(spark, first, root=root)
    again = append_review_rows(spark, first, root=root)
    assert sorted(r.submission_id for r in again.collect()) == [10, 11]
    mixed = spark.createDataFrame([(2, 11, "b", "macro", 0), (3, 12, "c", "macro", -1)], schema)
    log = append_review_rows(spark, mixed, root=root, id_range=(11, 12))
    assert sorted(r.submission_id for r in log.collect()) == [10, 11, 12]


def test_new_submission_below_logged_ids_is_numbered_above_the_log(spark, tmp_path):
    from callscore.operators import review as rops
    from callscore.sources.reviews import append_review_rows

    # Made-up log and submission rows for the test.
    log = spark.createDataFrame([(5, 20)], "seq long, submission_id long")
    paired = spark.createDataFrame([(21, 0), (19, 1), (19, 0)], "submission_id long, position long")
    low = {(r.submission_id, r.position): r.seq for r in rops.assign_log_seq(paired, log).collect()}
    assert 5 < low[19, 0] < low[19, 1] < low[21, 0]
    ok = rops.assign_log_seq(paired.where("submission_id > 20"), log).collect()
    assert [r.seq for r in ok] == [5 + 8 + 0 + 1]
    empty = rops.assign_log_seq(paired, log.limit(0)).where("submission_id = 19").collect()
    assert sorted(r.seq for r in empty) == [9, 10]

    schema, root = "seq long, submission_id long, category string", str(tmp_path / "log")
    append_review_rows(spark, spark.createDataFrame([(14, 21, "macro"), (15, 21, "demand")], schema), root=root)
    later = append_review_rows(spark, spark.createDataFrame([(14, 19, "macro"), (15, 19, "demand")], schema), root=root)
    assert sorted(later.collect()) == [(14, 21, "macro"), (15, 21, "demand"), (16, 19, "macro"), (17, 19, "demand")]
