"""Agreement between the model and human reviewers.

Measured on the latest answer per (document, category).  The human score is
the truth and the model score the prediction; every distinct integer is a
class, off-scale ones included.  Weighted precision sums, over classes,
support x tp / predicted and divides by the number of pairs (a class never
predicted adds nothing); weighted recall reduces to accuracy.

Every step is an aggregate: the latest answers, then a confusion table with
one row per (human, model) class pair, then per-class sums over that small
table.  No pair list ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscore.operators.review import latest_reviews


def latest_pairs(log: DataFrame, *others: str) -> DataFrame:
    """The scores of each latest review, with the columns ``others``."""
    return latest_reviews(log.select("seq", "doc_path", "category", "model_score", "human_score", *others), with_revisions=False)


def confusion(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., human_score, model_score, n_pairs) for combinations that occur."""
    return pairs.groupBy(*by, "human_score", "model_score").agg(F.count(F.lit(1)).cast("long").alias("n_pairs"))


def _class_scores(table: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per group: pairs, true positives, weighted precision numerator and absolute error.

    Each confusion cell counts once as support of its human class and once
    as a prediction of its model class, so one explode and two small
    aggregates give every per-class sum without a join.
    """
    n = F.col("n_pairs")
    human, model = F.col("human_score"), F.col("model_score")
    zero = F.lit(0).cast("long")
    roles = F.explode(
        F.array(
            F.struct(human.alias("cls"), n.alias("support"), zero.alias("predicted"),
                     F.when(human == model, n).otherwise(zero).alias("tp"),
                     (F.abs(human - model) * n).alias("abs_error")),
            F.struct(model.alias("cls"), zero.alias("support"), n.alias("predicted"), zero.alias("tp"),
                     zero.alias("abs_error")),
        )
    )
    per_class = table.select(*by, roles.alias("r")).groupBy(*by, F.col("r.cls").alias("cls")).agg(
        F.sum("r.support").alias("support"),
        F.sum("r.predicted").alias("predicted"),
        F.sum("r.tp").alias("tp"),
        F.sum("r.abs_error").alias("abs_error"),
    )
    weighted = F.when(F.col("predicted") > 0, F.col("support") * F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    return per_class.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.sum(weighted).alias("weighted"),
        F.sum("abs_error").alias("abs_error"),
    )


def reviewed_count(log: DataFrame) -> DataFrame:
    """Exact number of distinct reviewed documents."""
    return log.agg(F.count_distinct("doc_path").cast("long").alias("n_documents"))


def accuracy(pairs: DataFrame) -> DataFrame:
    """Share of (human_score, model_score) pairs that agree; 0 for no pairs."""
    return pairs.agg(F.coalesce(F.avg((F.col("human_score") == F.col("model_score")).cast("double")), F.lit(0.0)).alias("accuracy"))


def weighted_precision(pairs: DataFrame) -> DataFrame:
    """Support-weighted precision over human-score classes; 0 for no pairs."""
    scores = _class_scores(confusion(pairs), ()).agg(F.sum("n").alias("n"), F.sum("weighted").alias("w"))
    return scores.select(F.when(F.col("n") > 0, F.col("w") / F.col("n")).otherwise(F.lit(0.0)).alias("precision"))


def weighted_recall(pairs: DataFrame) -> DataFrame:
    """Support-weighted recall, which reduces to accuracy."""
    return accuracy(pairs).withColumnRenamed("accuracy", "recall")


def agreement_metrics(log: DataFrame) -> DataFrame:
    """One row: precision, recall, accuracy and reviewed documents; zeros for an empty log."""
    pairs = latest_pairs(log)
    scores = _class_scores(confusion(pairs), ())
    n_documents = log.agg(F.count_distinct("doc_path").cast("long")).scalar()
    totals = scores.agg(F.sum("n").alias("n"), F.sum("tp").alias("tp"), F.sum("weighted").alias("weighted"))
    n = F.col("n")

    def ratio(num):
        return F.when(n > 0, num / n).otherwise(F.lit(0.0))

    return totals.select(
        ratio(F.col("weighted")).alias("precision"),
        ratio(F.col("tp")).alias("recall"),
        ratio(F.col("tp")).alias("accuracy"),
        F.coalesce(n_documents, F.lit(0)).cast("long").alias("n_documents"),
    )


def agreement_by_category(log: DataFrame) -> DataFrame:
    """The same measures per category, with mean absolute error and document count.

    Latest answers are unique per (document, category), so a category's
    document count equals its number of pairs.
    """
    scores = _class_scores(confusion(latest_pairs(log), ("category",)), ("category",))
    n = F.col("n")
    return scores.select(
        "category",
        n.cast("long").alias("n_pairs"),
        (F.col("weighted") / n).alias("precision"),
        (F.col("tp") / n).alias("recall"),
        (F.col("tp") / n).alias("accuracy"),
        (F.col("abs_error") / n).alias("mean_abs_error"),
        n.cast("long").alias("n_documents"),
    )


def confusion_counts(log: DataFrame) -> DataFrame:
    """Per category and pooled ('all') counts of (human_score, model_score)."""
    per_cat = confusion(latest_pairs(log), ("category",))
    pooled = per_cat.groupBy("human_score", "model_score").agg(F.sum("n_pairs").cast("long").alias("n_pairs"))
    return per_cat.select("category", "human_score", "model_score", "n_pairs").unionByName(
        pooled.select(F.lit("all").alias("category"), "human_score", "model_score", "n_pairs")
    )


def model_human_bias(log: DataFrame) -> DataFrame:
    """Per category: mean model and human scores, their difference, and higher/lower counts."""
    pairs = latest_pairs(log)
    model = F.col("model_score")
    human = F.col("human_score")
    out = pairs.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("n_pairs"),
        F.avg(model.cast("double")).alias("mean_model"),
        F.avg(human.cast("double")).alias("mean_human"),
        F.count_if(model > human).cast("long").alias("n_higher"),
        F.count_if(model < human).cast("long").alias("n_lower"),
    )
    return out.select(
        "category", "n_pairs", "mean_model", "mean_human", (F.col("mean_model") - F.col("mean_human")).alias("bias"), "n_higher", "n_lower"
    )


def disagreements(log: DataFrame, min_gap: int = 2) -> DataFrame:
    """Latest answers where human and model differ by ``min_gap`` or more."""
    pairs = latest_pairs(log, "comment")
    gap = F.col("human_score") - F.col("model_score")
    return pairs.where(F.abs(gap) >= F.lit(min_gap)).select(
        "doc_path", "category", "seq", "model_score", "human_score", gap.alias("gap"), "comment"
    )


def review_throughput_daily(log: DataFrame) -> DataFrame:
    """Per UTC day: rows logged, submissions, documents touched and agreement share."""
    from callscore.functions.text import utc_date

    return log.groupBy(utc_date(F.col("logged_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("submission_id").cast("long").alias("n_submissions"),
        F.count_distinct("doc_path").cast("long").alias("n_documents"),
        F.avg((F.col("human_score") == F.col("model_score")).cast("double")).alias("agree_share"),
    )


def agreement_by_model(log: DataFrame, scores: DataFrame) -> DataFrame:
    """The agreement measures per scoring model, to compare models against reviewers.

    A review answers the score the reviewer was shown: the document's first
    score row, so its model_name names the model.  Documents without a
    score row form the group with a null model_name.  Per model: n_pairs,
    n_documents, precision, recall, accuracy, mean_abs_error and bias (mean
    model minus human score).  The latest answers are at most eight per
    document, so the join to the per-document model is free of hot keys.
    """
    first_model = scores.groupBy("doc_path").agg(F.min(F.struct("seq", "model_name")).alias("first"))
    pairs = latest_pairs(log).join(
        first_model.select("doc_path", F.col("first.model_name").alias("model_name")), "doc_path", "left"
    )
    by = ("model_name",)
    class_scores = _class_scores(confusion(pairs, by), by)
    extra = pairs.groupBy(*by).agg(
        F.count_distinct("doc_path").cast("long").alias("n_documents"),
        F.avg((F.col("model_score") - F.col("human_score")).cast("double")).alias("bias"),
    )
    n = F.col("s.n")
    return class_scores.alias("s").join(extra.alias("e"), F.col("s.model_name").eqNullSafe(F.col("e.model_name"))).select(
        F.col("s.model_name").alias("model_name"),
        n.cast("long").alias("n_pairs"),
        F.col("e.n_documents"),
        (F.col("s.weighted") / n).alias("precision"),
        (F.col("s.tp") / n).alias("recall"),
        (F.col("s.tp") / n).alias("accuracy"),
        (F.col("s.abs_error") / n).alias("mean_abs_error"),
        F.col("e.bias"),
    )


def review_round_measures(log: DataFrame, rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Agreement and pending work before and after ``rows`` join the log, from one pass over both.

    Five rows: ``measure``, ``before``, ``after``.  The new rows have higher
    ``seq`` values than the log.  Pairs without a model score count only in
    ``n_documents``; ``n_pending`` counts documents of ``scores`` without a
    review.  Everything is 0 for an empty log, but for the pending documents.
    """
    columns = ["seq", "doc_path", "category", "model_score", "human_score"]
    answer = F.struct("seq", "model_score", "human_score")
    both = log.select(*columns, F.lit(False).alias("new")).unionByName(rows.select(*columns, F.lit(True).alias("new")))
    latest = both.groupBy("doc_path", "category").agg(F.max(F.when(~F.col("new"), answer)).alias("before"), F.max(answer).alias("after"))

    stages = F.explode(F.array(*[F.struct(F.lit(name).alias("stage"), F.col(name).alias("row")) for name in ("before", "after")]))
    pairs = latest.select(stages.alias("s")).select("s.stage", "s.row.*").where("model_score is not null and human_score is not null")
    agreement = _class_scores(confusion(pairs, ("stage",)), ("stage",))
    shares = {"precision": F.col("weighted") / F.col("n"), "recall": F.col("tp") / F.col("n"), "accuracy": F.col("tp") / F.col("n")}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in shares.items()]))
    shares_by_stage = agreement.select("stage", values.alias("v")).groupBy("v.measure").agg(
        *[F.max(F.when(F.col("stage") == name, F.col("v.value"))).alias(name) for name in ("before", "after")])

    reviewed = latest.groupBy("doc_path").agg(F.max(F.col("before").isNotNull()).alias("before")).withColumn("after", F.lit(True))
    scored = scores.select("doc_path").distinct().withColumn("scored", F.lit(True))
    documents = reviewed.join(scored, "doc_path", "full_outer")
    done = {name: F.coalesce(name, F.lit(False)) for name in ("before", "after")}
    counts = documents.agg(F.array(
        F.struct(F.lit("n_documents").alias("measure"), *[F.count_if(x).cast("double").alias(name) for name, x in done.items()]),
        F.struct(F.lit("n_pending").alias("measure"), *[F.count_if(F.col("scored") & ~x).cast("double").alias(name) for name, x in done.items()]),
        *[F.struct(F.lit(name).alias("measure"), F.lit(0.0).alias("before"), F.lit(0.0).alias("after")) for name in shares],
    ).alias("rows")).select(F.inline("rows"))
    joined = counts.unionByName(shares_by_stage).groupBy("measure")
    return joined.agg(*[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("before", "after")])
