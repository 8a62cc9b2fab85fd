"""The blind human review: work list, review sheet, submissions and the log.

The review log is append-only; a (document, category) pair may be answered
many times and the row with the highest ``seq`` is the current answer.
Latest rows are picked with a ``max`` over a struct led by ``seq``; its
partial aggregate on the map side reduces the one document with very many
reviews to a row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscore.functions.labels import file_label
from callscore.functions.text import base_name, is_blank, normalize_path, utc_date
from callscore.operators.ordering import number_rows, running_sums
from callscore.operators.scores import current_scores
from callscore.rubric import CATEGORIES, DOCUMENT_DIR

LOG_COLUMNS = ("seq", "submission_id", "doc_path", "category", "model_score", "human_score", "comment", "logged_at")


def latest_reviews(log: DataFrame, with_revisions: bool = True) -> DataFrame:
    """The last appended row per (doc_path, category), all columns unchanged."""
    others = [c for c in log.columns if c not in ("doc_path", "category", "seq")]
    row = F.max(F.struct(F.col("seq"), *[F.col(c) for c in others])).alias("row")
    aggs = [row]
    if with_revisions:
        aggs.append(F.count(F.lit(1)).cast("long").alias("n_revisions"))
    grouped = log.groupBy("doc_path", "category").agg(*aggs)
    out = grouped.select("doc_path", "category", "row.*", *(["n_revisions"] if with_revisions else []))
    return out.select(*log.columns, *(["n_revisions"] if with_revisions else []))


def review_history(log: DataFrame, doc_path: str, category: str) -> DataFrame:
    """Every revision of one document and category, numbered in seq order."""
    rows = log.where((F.col("doc_path") == F.lit(doc_path)) & (F.col("category") == F.lit(category)))
    return number_rows(rows, "seq", name="revision")


def reviewed_paths(log: DataFrame) -> DataFrame:
    return log.select("doc_path").distinct()


def scored_documents(scores: DataFrame) -> DataFrame:
    """Distinct scored paths with the seq of their first score row."""
    return scores.groupBy("doc_path").agg(F.min("seq").alias("first_seq"))


def pending_documents(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Scored documents without any review row of exactly the same path."""
    return scored_documents(scores).join(reviewed_paths(log), "doc_path", "left_anti")


def review_status(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Reviewed flag, distinct reviewed categories and last review time per scored document."""
    per_doc = log.groupBy("doc_path").agg(
        F.count_distinct("category").cast("long").alias("n_categories"),
        F.max("logged_at").alias("last_logged_at"),
    )
    docs = scores.select("doc_path").distinct()
    return docs.join(per_doc, "doc_path", "left").select(
        "doc_path",
        F.col("n_categories").isNotNull().alias("reviewed"),
        F.coalesce(F.col("n_categories"), F.lit(0)).cast("long").alias("n_categories"),
        "last_logged_at",
    )


def review_queue(scores: DataFrame, log: DataFrame, hide_done: bool = False, limit: int | None = None) -> DataFrame:
    """Every scored document once, unreviewed first, each group in first-appearance order."""
    flagged = scored_documents(scores).join(
        reviewed_paths(log).withColumn("reviewed", F.lit(True)), "doc_path", "left"
    ).select("doc_path", "first_seq", F.coalesce(F.col("reviewed"), F.lit(False)).alias("reviewed"))
    if hide_done:
        flagged = flagged.where(~F.col("reviewed"))
    numbered = number_rows(flagged, "first_seq", prefix=("reviewed",))
    if limit is not None:
        numbered = numbered.where(F.col("position") <= F.lit(limit))
    return numbered.select(
        "position", "doc_path", "first_seq", "reviewed", file_label(F.col("doc_path"), F.col("reviewed")).alias("label")
    )


def _category_rows(categories: tuple[str, ...]):
    return F.explode(
        F.array(*[F.struct(F.lit(i).cast("long").alias("position"), F.lit(c).alias("category")) for i, c in enumerate(categories)])
    )


def review_sheet(scores: DataFrame, log: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Eight form rows per scored document, prefilled from the latest answers.

    The model score is withheld so that the review stays blind.
    """
    docs = scores.select("doc_path").distinct()
    rows = docs.select("doc_path", _category_rows(categories).alias("c")).select("doc_path", "c.position", "c.category")
    latest = latest_reviews(log.select("seq", "doc_path", "category", "human_score", "comment"), with_revisions=False)
    latest = latest.select("doc_path", "category", "human_score", "comment", F.lit(True).alias("prefilled"))
    return rows.join(latest, ["doc_path", "category"], "left").select(
        "doc_path",
        "position",
        "category",
        F.coalesce(F.col("human_score"), F.lit(0)).cast("long").alias("human_score"),
        F.coalesce(F.col("comment"), F.lit("")).alias("comment"),
        F.coalesce(F.col("prefilled"), F.lit(False)).alias("prefilled"),
    )


def attach_text(scores: DataFrame, docs: DataFrame, fallback_dir: str = DOCUMENT_DIR) -> DataFrame:
    """Each scored document's text: by exact path, else by base name in the transcript folder.

    Paths compare after turning backslashes into slashes.  ``match`` says
    which rule found the text: 'exact', 'fallback' or 'none' (text null).
    """
    paths = scores.select("doc_path").distinct().withColumn("norm", normalize_path(F.col("doc_path")))
    # Which of the two paths to look up is settled on paths alone, so that each text is shuffled only once.
    stored = docs.select(normalize_path(F.col("doc_path")).alias("norm")).distinct().withColumn("exact_hit", F.lit(True))
    fallback = F.concat(F.lit(fallback_dir + "/"), base_name(F.col("norm")))
    wanted = paths.join(stored, "norm", "left").select(
        "doc_path", "exact_hit", F.when(F.col("exact_hit"), F.col("norm")).otherwise(fallback).alias("key")
    )
    texts = docs.select(normalize_path(F.col("doc_path")).alias("key"), "text")
    # A normalized path can come from several stored spellings; keep one text per key.
    texts = texts.groupBy("key").agg(F.min("text").alias("text")).withColumn("hit", F.lit(True))
    match = F.when(F.col("exact_hit"), F.lit("exact")).when(F.col("hit"), F.lit("fallback")).otherwise(F.lit("none"))
    return wanted.join(texts, "key", "left").select("doc_path", "text", match.alias("match"))


def review_coverage(scores: DataFrame, log: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Per category: scored documents, those reviewed in that category, and the share."""
    docs = scores.select("doc_path").distinct()
    reviewed = log.select("doc_path", "category").distinct().join(docs, "doc_path", "left_semi")
    per_cat = reviewed.groupBy("category").agg(F.count(F.lit(1)).alias("n_reviewed"))
    n_scored = docs.agg(F.count(F.lit(1)).cast("long").alias("n_scored"))
    cats = n_scored.select("n_scored", _category_rows(categories).alias("c")).select("c.position", "c.category", "n_scored")
    out = cats.join(per_cat, "category", "left").select(
        "category",
        "n_scored",
        F.coalesce(F.col("n_reviewed"), F.lit(0)).cast("long").alias("n_reviewed"),
        "position",
    )
    share = F.when(F.col("n_scored") > 0, F.col("n_reviewed") / F.col("n_scored")).otherwise(F.lit(0.0))
    return out.select("category", "n_scored", "n_reviewed", share.alias("share"))


# Reasons a submission is rejected, in the order they are checked.
REJECT_REASONS = ("blank_comment", "bad_category", "bad_score", "unscored")


def validate_submissions(
    submissions: DataFrame, scores: DataFrame, categories: tuple[str, ...] = CATEGORIES, low: int = -2, high: int = 2
) -> DataFrame:
    """One row per submission: its path, row count, whether it is accepted and why not.

    A submission is taken or rejected whole.  Its rows must carry every
    category exactly once, scores within the scale and no blank comment, and
    its document must have a score row.
    """
    expected = F.array(*[F.lit(c) for c in sorted(categories)])
    per_sub = submissions.groupBy("submission_id").agg(
        F.min("doc_path").alias("doc_path"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.max(is_blank(F.col("comment")).cast("int")).alias("any_blank"),
        F.max(F.col("category").isNull().cast("int")).alias("any_null_category"),
        F.array_sort(F.collect_list("category")).alias("categories"),
        F.max((F.col("human_score").isNull() | ~F.col("human_score").between(low, high)).cast("int")).alias("any_bad_score"),
    )
    scored = scores.select("doc_path").distinct().withColumn("is_scored", F.lit(True))
    checked = per_sub.join(scored, "doc_path", "left")
    bad_category = (F.col("any_null_category") == 1) | (F.col("categories") != expected)
    reason = (
        F.when(F.col("any_blank") == 1, F.lit("blank_comment"))
        .when(bad_category, F.lit("bad_category"))
        .when(F.col("any_bad_score") == 1, F.lit("bad_score"))
        .when(F.col("is_scored").isNull(), F.lit("unscored"))
    )
    return checked.select(
        "submission_id", "doc_path", "n_rows", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def pair_reviews(
    submissions: DataFrame, verdicts: DataFrame, scores: DataFrame, categories: tuple[str, ...] = CATEGORIES
) -> DataFrame:
    """Accepted submission rows with the model score shown at review time.

    The shown score is that of the document's first score row, so a later
    rescoring does not change what the reviewer answered against.
    """
    from callscore.operators.scores import first_scores, score_long

    shown = score_long(first_scores(scores.select("seq", "doc_path", *categories)), categories).select(
        "doc_path", "category", "model_score"
    )
    accepted = verdicts.where(F.col("accepted")).select("submission_id")
    rows = submissions.join(accepted, "submission_id", "left_semi")
    position = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category")) - 1
    return rows.join(shown, ["doc_path", "category"], "left").select(
        "submission_id",
        "doc_path",
        "category",
        position.cast("long").alias("position"),
        "model_score",
        "human_score",
        "comment",
    )


def assign_log_seq(paired: DataFrame, log: DataFrame, slots: int = len(CATEGORIES)) -> DataFrame:
    """New log seq values above every existing one, increasing with submission_id.

    seq = max logged seq + (submission_id - offset) * slots + position + 1.
    The offset is the highest logged submission id, or lies just below the
    lowest new one if that is smaller, so the values are unique and ordered
    without any global sort.
    """
    base = log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("b")).scalar()
    before = paired.agg(F.min("submission_id")).scalar() - F.lit(1)
    offset = F.least(log.agg(F.max("submission_id")).scalar(), before)  # ignores the null of an empty log
    seq = base + (F.col("submission_id") - offset) * F.lit(slots) + F.col("position") + F.lit(1)
    return paired.withColumn("seq", seq.cast("long"))


def review_turnaround(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Per scored document: when it was first scored, first reviewed, and the hours between.

    Unreviewed documents have null review time and hours; reviews of paths
    that were never scored are ignored.
    """
    scored = scores.groupBy("doc_path").agg(F.min("scored_at").alias("first_scored_at"))
    reviewed = log.groupBy("doc_path").agg(F.min("logged_at").alias("first_reviewed_at"))
    hours = (F.unix_micros(F.col("first_reviewed_at")) - F.unix_micros(F.col("first_scored_at"))) / F.lit(3_600_000_000.0)
    return scored.join(reviewed, "doc_path", "left").select(
        "doc_path", "first_scored_at", "first_reviewed_at", hours.alias("hours_to_review")
    )


def review_backlog_daily(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC day: documents that entered and left the review backlog, and its size.

    A scored document enters on the day of its first score row and leaves on
    the day of its first review, or on its entry day when it was reviewed
    before it was scored.  Review rows of unscored paths are ignored.  Days
    on which nothing entered or left have no row; the backlog carries over.
    """
    entered = scores.groupBy("doc_path").agg(F.min("scored_at").alias("scored_at")).select(
        "doc_path", utc_date(F.col("scored_at")).alias("entered")
    )
    reviewed = log.groupBy("doc_path").agg(F.min("logged_at").alias("logged_at"))
    first_review = utc_date(F.col("logged_at"))
    # greatest() skips nulls, so an unreviewed document must stay null here.
    left = F.when(first_review.isNotNull(), F.greatest(F.col("entered"), first_review))
    docs = entered.join(reviewed, "doc_path", "left").select("entered", left.alias("left"))
    moves = docs.select(
        F.explode(
            F.array(
                F.struct(F.col("entered").alias("day"), F.lit(1).alias("n_in"), F.lit(0).alias("n_out")),
                F.struct(F.col("left").alias("day"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out")),
            )
        ).alias("m")
    ).where(F.col("m.day").isNotNull())
    per_day = moves.groupBy(F.col("m.day").alias("day")).agg(
        F.sum("m.n_in").cast("long").alias("n_scored"), F.sum("m.n_out").cast("long").alias("n_reviewed")
    )
    keyed = per_day.withColumn("day_no", F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
    totals = running_sums(keyed, "day_no", ["n_scored", "n_reviewed"])
    return totals.select(
        "day",
        "n_scored",
        "n_reviewed",
        (F.col("n_scored_to_date") - F.col("n_reviewed_to_date")).cast("long").alias("backlog"),
    )


def agreement_weekly(log: DataFrame) -> DataFrame:
    """Per UTC week (starting Monday): how closely the model agreed with its reviewers.

    Each document and category counts once, with its latest review, in the
    week that review was logged.  Per week: n_pairs, n_documents, n_agree
    (human score equal to model score), accuracy (n_agree / n_pairs),
    mean_abs_error and bias (mean of model minus human), the last two over
    pairs with both scores.  A falling accuracy or a growing bias from week
    to week shows the model drifting away from the reviewers.  The latest
    row per key is picked by a partial aggregate, so a heavily revised
    document never lands whole in one task.
    """
    latest = latest_reviews(log.select("seq", "doc_path", "category", "model_score", "human_score", "logged_at"), False)
    week = F.date_trunc("week", utc_date(F.col("logged_at"))).cast("date")
    human, model = F.col("human_score"), F.col("model_score")
    return (
        latest.groupBy(week.alias("week"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_pairs"),
            F.count_distinct("doc_path").cast("long").alias("n_documents"),
            F.count_if(human == model).cast("long").alias("n_agree"),
            F.avg(F.abs(model - human).cast("double")).alias("mean_abs_error"),
            F.avg((model - human).cast("double")).alias("bias"),
        )
        .select(
            "week", "n_pairs", "n_documents", "n_agree",
            (F.col("n_agree") / F.col("n_pairs")).alias("accuracy"), "mean_abs_error", "bias",
        )
    )


def outdated_reviews(log: DataFrame, scores: DataFrame) -> DataFrame:
    """Latest reviews that judged a model score which is no longer the current one.

    The current score of a document and category comes from its latest
    score row (largest seq).  A latest review (largest seq per document and
    category) is outdated when its model_score differs from that current
    score, nulls compared as values.  Per such review: doc_path, category,
    reviewed_score (the model score the reviewer saw), current_score,
    human_score, logged_at, current_scored_at and human_agrees_now (the
    reviewer's score equals the current score, so no new review is needed
    to confirm it).  The mismatch may come from rescoring after the review
    or from a review of a score that was never the current one; either way
    the review does not judge the score now in use.  Reviews of paths never scored are left out.  Both sides
    reduce to one row per key map-side before they meet in the join.
    """
    current = current_scores(scores.select("seq", "doc_path", "scored_at", *CATEGORIES))
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("long").alias("current_score")) for c in CATEGORIES])
    )
    current_long = current.select("doc_path", F.col("scored_at").alias("current_scored_at"), entries.alias("e")).select(
        "doc_path", "e.category", "e.current_score", "current_scored_at"
    )
    reviews = latest_reviews(log.select("seq", "doc_path", "category", "model_score", "human_score", "logged_at"), False)
    joined = reviews.alias("r").join(current_long, ["doc_path", "category"])
    return joined.where(~F.col("r.model_score").eqNullSafe(F.col("current_score"))).select(
        "doc_path",
        "category",
        F.col("r.model_score").alias("reviewed_score"),
        "current_score",
        "human_score",
        "logged_at",
        "current_scored_at",
        F.coalesce(F.col("human_score") == F.col("current_score"), F.lit(False)).alias("human_agrees_now"),
    )
