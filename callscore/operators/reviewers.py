"""How reviewers agree with the model and among themselves.

Answers to one item, a document and category, are compared through the item's
counts and sums instead of by pairs, so an item that everybody answered costs
no more than its answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM = ("doc_path", "category")


def reviewer_answers(log: DataFrame, reviewers: DataFrame) -> DataFrame:
    """The latest answer of every known reviewer to every item: ``reviewer_id``, the item, ``human_score``, ``model_score``.

    ``reviewers`` names the ``reviewer_id`` of each ``submission_id``; log rows
    that it doesn't cover are left out.
    """
    known = log.join(reviewers.where(F.col("reviewer_id").isNotNull()), "submission_id")
    latest = known.groupBy("reviewer_id", *ITEM).agg(F.max(F.struct("seq", "human_score", "model_score")).alias("row"))
    return latest.select("reviewer_id", *ITEM, "row.human_score", "row.model_score")


def reviewer_agreement(answers: DataFrame) -> DataFrame:
    """Per reviewer: agreement with the model, and with every other reviewer of the same items.

    Of an item with n answers that add up to s, one answer a has n - 1
    comparisons, and the differences to the others add up to n * a - s.
    """
    same = answers.groupBy(*ITEM, "human_score").agg(F.count("*").alias("same"))
    items = same.groupBy(*ITEM).agg(F.sum("same").alias("n"), F.sum(F.col("human_score") * F.col("same")).alias("total"),
                                    F.map_from_entries(F.collect_list(F.struct("human_score", "same"))).alias("counts"))
    compared = answers.join(items, list(ITEM))
    out = compared.groupBy("reviewer_id").agg(
        F.count("*").alias("n_answers"),
        F.count_if(F.col("human_score") == F.col("model_score")).alias("n_model"),
        F.sum(F.col("n") - 1).alias("n_comparisons"),
        F.sum(F.element_at("counts", F.col("human_score")) - 1).alias("n_same"),
        F.sum(F.col("n") * F.col("human_score") - F.col("total")).alias("difference"),
    )
    return out.select(
        "reviewer_id", "n_answers", (F.col("n_model") / F.col("n_answers")).alias("model_agreement"), "n_comparisons",
        F.try_divide("n_same", "n_comparisons").alias("peer_agreement"), F.try_divide("difference", "n_comparisons").alias("peer_bias"))


def reviewer_reliability(answers: DataFrame) -> DataFrame:
    """Krippendorff's alpha for interval data per category, over items with two answers or more.

    The squared differences of all ordered pairs of m values with the sum s
    and the sum of squares q add up to 2 * (m * q - s * s).
    """
    value = F.col("human_score")
    items = answers.groupBy(*ITEM).agg(F.count("*").alias("m"), F.sum(value).alias("s"), F.sum(value * value).alias("q")).where("m > 1")
    within = 2 * (F.col("m") * F.col("q") - F.col("s") * F.col("s")) / (F.col("m") - 1)
    sums = items.groupBy("category").agg(F.count("*").alias("n_items"), F.sum("m").alias("n_answers"), F.sum(within).alias("within"),
                                         F.sum("s").alias("s"), F.sum("q").alias("q"))
    n = F.col("n_answers")
    observed = F.col("within") / n
    expected = 2 * (n * F.col("q") - F.col("s") * F.col("s")) / (n * (n - 1))
    return sums.select("category", "n_items", "n_answers", F.round(1 - F.try_divide(observed, expected), 6).alias("alpha"))
